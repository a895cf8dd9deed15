"""Event types that the shop's tracker writes to the `collection` field."""

PRODUCT_VIEW = "view_product_detail"
OPTION_SELECTION = "select_product_option"
QUALITY_SELECTION = "select_product_option_quality"
CART_ADD = "add_to_cart_action"
CART_VIEW = "view_shopping_cart"
CHECKOUT = "checkout"
PURCHASE = "checkout_success"
SEARCH = "search_box_action"
RECOMMENDATION_VISIBLE = "product_detail_recommendation_visible"
RECOMMENDATION_NOTICED = "product_detail_recommendation_noticed"
RECOMMENDATION_CLICK = "product_detail_recommendation_clicked"
RECOMMENDATION_LIST_CLICK = "product_view_all_recommend_clicked"

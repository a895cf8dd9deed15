"""Pure-Python reference implementation of IP geolocation and product crawl enrichment."""

import bisect
import ipaddress
import re
from collections import defaultdict
from html.parser import HTMLParser

from clickmart import schemas
from tests.plain.documents import event_id, get_field_text, parse_object, text

CATALOG_URL = "https://shop.example/catalog/"


def locations(documents, ip_ranges):
    """Return a location row for each distinct valid IPv4 address in the documents."""
    ip_ranges = sorted(ip_ranges, key=lambda row: row["ip_from"])
    rows = []
    for address in {get_field_text(document, "ip") for document in documents} - {None}:
        try:
            ip_number = int(ipaddress.IPv4Address(address))
        except ValueError:
            continue
        candidates = ip_ranges[
            : bisect.bisect(ip_ranges, ip_number, key=lambda row: row["ip_from"])
        ][-1:]
        match = (
            candidates[0] if candidates and ip_number <= candidates[0]["ip_to"] else {}
        )
        rows.append(
            {
                "ip": address,
                **{name: match.get(name, "-") for name in schemas.LOCATION_FIELDS},
            }
        )
    return rows


def extract_product_references(documents):
    """Yield (event ID, product ID, URL) for each document that references a product."""
    product_event_pattern = re.compile(
        "view_product_detail|select_product_option(_quality)?|add_to_cart_action"
        "|product_detail_recommendation_(visible|noticed)"
    )
    for document in documents:
        event_type = get_field_text(document, "collection") or ""
        if product_event_pattern.fullmatch(event_type):
            keys = "product_id", "current_url"
        elif event_type == "product_view_all_recommend_clicked":
            keys = "viewing_product_id", "referrer_url"
        else:
            continue
        yield event_id(document), *[get_field_text(document, key) for key in keys]


def product_urls(documents):
    """Map each product ID to the URL from its reference with the lowest event ID."""
    references_desc = sorted(
        extract_product_references(documents), key=lambda ref: ref[0], reverse=True
    )
    return {product_id: url for _, product_id, url in references_desc}


class PageParser(HTMLParser):
    """HTML parser that collects script contents and the text of the first h1 element."""

    def __init__(self, html):
        super().__init__()
        self.scripts = []
        self.heading = None
        self._open = None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.scripts.append("")
            self._open = tag
        elif tag == "h1" and self.heading is None:
            self.heading, self._open = "", tag

    def handle_endtag(self, tag):
        if tag == self._open:
            self._open = None

    def handle_data(self, data):
        if self._open == "script":
            self.scripts[-1] += data
        elif self._open == "h1":
            self.heading += data


def extract_product_literal(fetch):
    """Return the object literal assigned to `react_data` in an HTTP 200 response, or None."""
    for script in PageParser(fetch["html"]).scripts if fetch["status"] == 200 else []:
        match = re.search(r"var react_data\s*=\s*(?=\{)", script)
        body, terminator, _ = (
            script[match.end() :].partition("};") if match else ("", "", "")
        )
        if terminator:
            return body + "}"
    return None


def extract_embedded_product(fetch):
    """Return the product fields embedded in an HTTP 200 response as strings, or None."""
    data = parse_object(extract_product_literal(fetch) or "", repeats_allowed=True)
    if data is None:
        return None
    product_id = (
        text(data["product_id"]) if "product_id" in data else fetch["product_id"]
    )
    field_names = ("name", *schemas.PRODUCT_ATTRIBUTES)
    return {
        "product_id": product_id,
        **{name: text(data.get(name)) for name in field_names},
    }


def extract_product_name(fetch):
    """Return (product name, extraction method) for a fetch."""
    if fetch["status"] != 200:
        return None, "none"
    if name := (extract_embedded_product(fetch) or {}).get("name"):
        return name, "react_data"
    heading = (PageParser(fetch["html"]).heading or "").strip()
    return (heading, "h1") if heading else (None, "none")


def get_crawl_outcomes(fetches):
    """Map each (product ID, crawl round) to its (outcome, URL, name, selected fetch)."""
    attempts = defaultdict(list)
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["priority"], fetch["fetch_id"])
    ):
        attempts[fetch["product_id"], fetch["round"]].append(fetch)
    return {key: _resolve_outcome(group) for key, group in attempts.items()}


def _resolve_outcome(attempts):
    product_id = attempts[0]["product_id"]
    catalog_url = None if product_id is None else CATALOG_URL + product_id
    for fetch in attempts:
        name, method = extract_product_name(fetch)
        if name:
            url_source = "catalog" if fetch["url"] == catalog_url else "original"
            return f"{method}_{url_source}", fetch["url"], name, fetch
    last = attempts[-1]
    if last["status"] in (200, 429) or (last["priority"], last["url"]) == (
        1,
        catalog_url,
    ):
        return "failed_all", catalog_url or last["url"], None, last
    return f"failed_{last['status'] or 'exception'}", last["url"], None, last


def build_crawled_products(documents, existing_products, fetches):
    """Build rows for successfully crawled products that are not in `existing_products`."""
    outcomes, rows = get_crawl_outcomes(fetches), []
    for product_id in product_urls(documents).keys() - {
        row["product_id"] for row in existing_products
    }:
        for round_no in (1, 2, 3):
            outcome, url, name, fetch = outcomes.get(
                (product_id, round_no), ("failed_404", 0, 0, 0)
            )
            if name:
                data = (
                    extract_embedded_product(fetch)
                    if outcome.startswith("react_data")
                    else {}
                )
                attributes = [data.get(key, "") for key in schemas.PRODUCT_ATTRIBUTES]
                values = [
                    product_id,
                    name,
                    *attributes,
                    url,
                    f"round{round_no}_{outcome}",
                ]
                rows.append(dict(zip(schemas.PRODUCT_DETAILS.names, values)))
            if name or outcome == "failed_404":
                break
    return rows

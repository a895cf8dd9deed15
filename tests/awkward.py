"""Input tables sampled from small pools of edge-case values, so ties and collisions are common.

All people, addresses and pages are synthetic, and much of the data is deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from clickmart import kinds, schemas
from tests.support import make_raw_event

START_EPOCH_SECONDS = 1_705_881_600
CHECK_EPOCH_SECONDS = 1_707_091_200

TIMESTAMPS = [
    *[
        str(START_EPOCH_SECONDS + offset)
        for offset in (0, 1, 299, 300, 301, 1800, 1801, 3600, 3601, 5402)
    ],
    *[
        str(START_EPOCH_SECONDS + offset)
        for offset in (-604_801, -604_800, -86_400, -1, 604_800, 604_801)
    ],
    *[
        str(CHECK_EPOCH_SECONDS + offset)
        for offset in (-86_401, -86_400, -86_399, -43_201, -43_200, 0, 1)
    ],
    *[
        "0",
        "99",
        "0000000100",
        "1577836799",
        "1705881600000",
        "-5",
        " 17",
        "17\n",
        "",
        None,
    ],
]
EVENT_TYPES = [
    *[kinds.PRODUCT_VIEW, kinds.PURCHASE, kinds.CART_ADD, kinds.CHECKOUT] * 3,
    *[kinds.CART_VIEW, kinds.SEARCH, kinds.OPTION_SELECTION, kinds.RECOMMENDATION_CLICK]
    * 2,
    *[
        kinds.QUALITY_SELECTION,
        kinds.RECOMMENDATION_LIST_CLICK,
        kinds.RECOMMENDATION_VISIBLE,
    ],
    *["listing_page_recommendation_noticed", "Checkout_Success", "", None],
]
IP_ADDRESSES = [
    *["10.0.254.255", "10.0.255.0", "10.1.0.0", "10.1.0.255", "10.1.1.0", "10.9.8.7"],
    *[
        "0.0.0.0",
        "255.255.255.255",
        "10.0.0.256",
        "10.01.0.1",
        "10.1.0.1\n",
        " 10.1.0.1",
    ],
    *["::1", "abc", "-", "", None],
]
PRODUCT_IDS = [
    "7",
    "007",
    "8",
    "9",
    "10",
    "11",
    "gift-card",
    "9" * 19,
    "-3",
    "é",
    "",
    None,
]
PRICES = [
    *[
        "10.00",
        "10,00",
        "1,234.56",
        "1.234,56",
        "1234,56",
        "1 234,56",
        "€1.234,56",
        "-5.00",
    ],
    *["12,34\n", "1.234.567", "5.", ".5", ".", "free", "٣٤٠", "", None],
]
TEXTS = ["a", "A", "a ", "b", "é", "😀", "～", 'q"\\', "line\nbreak", "-", "", None]

# Raw JSON values in formats that a parser might normalize.
JSON_SCALARS = [
    *[
        "null",
        "true",
        "false",
        '"true"',
        '"false"',
        '"null"',
        '""',
        '" "',
        '" lead"',
        '"12.0"',
    ],
    *[
        "0",
        "-0",
        "7",
        "12.0",
        "1.50",
        "-0.0",
        "4200000001.0",
        "0.0001",
        "1" * 45,
        "1" * 42 + ".10",
    ],
    *[
        json.dumps(text)
        for text in ('say "hi" ', "back\\", '\\"', "{}", "[1.50]", ":1.0,", "é\t")
    ],
    *[
        '"😀"',
        '{"$oid": "abc"}',
        '{"$oid": "abc", "x": 1}',
        '{"z": [1.50, "a b", " "], "a": null}',
    ],
    *[
        r'"\u0022 x"',
        r'"\\u0022 "',
        r'"\u007b}"',
        r'"fals\u0065"',
        r'"\u0020"',
        "-7",
        "-1.0",
    ],
    *["[]", '[1, "2", {"k\\"": true}]'],
]
OPTIONS = [
    *[
        "null",
        '""',
        '"gold"',
        '"[1]"',
        "7",
        "2.0",
        "false",
        "[]",
        "{}",
        "[{}]",
        '{"$oid": "x"}',
    ],
    '[{"option_label": "metal", "option_id": 1, "value_label": null, "x": 2}]',
    '[{"value_id": 4.0, "option_label": 1.50}, "gift", null, true, ["a"], {"b": 1, "a": 2}]',
    '[{"option_label": null}, {"option_label": ""}, {"option_label": false}]',
    '[{"size": 52, "metal": "gold"}]',
    '{"size": 52.0, "boxed": false, "a.b": "false", "": {"z": 1, "a": 2}, "Size": null}',
    '{"option_label": "metal", "value_label": "gold"}',
]
INVALID_DOCUMENTS = [
    *[
        "null",
        "[1,2]",
        '[{"_id": "x"}]',
        '"text"',
        "cursor lost",
        '{"_id": "x"',
        "{'_id': 'x'}",
    ],
    *['{"_id": "x"}]', '{"_id": "x"}}', '{"_id": "x"} x', '{"_id": "x"},{"_id": "y"}'],
    *['{"_id": "x"},"seal":1}', '{"_id": "x", "n": NaN}', '{"_id": "x", "n": 01.5}'],
    *['{"_id": "x", "n": "raw\ttab"}', '{"_id": "x",}', '{"_id": "x", 1.5: 2.5}'],
]
DUPLICATE_KEY_DOCUMENTS = [
    '{"_id": "r1", "a": 1, "a": 2}',
    '{"_id": {"$oid": "r2"}, "option": [{"k": 1, "k": 2}]}',
    '{"_id": "r3", "a/": 1, "a\\/": 2}',
    r'{"\u005fid": "r4", "a": 1, "\u0061": 2}',
    '{"_id": 4, "a": 1, "a": 2}',
    '{"_id": "r5", "a": 1, "a": 2}]',
]

SCRIPTS = [
    "",
    '<script>var react_data = {"name": "Band", "product_id": 5, "price": 120.0};</script>',
    '<SCRIPT a="x>y">var react_data={"name":" ","product_id":null,"sku":[1.50,true]};</SCRIPT >',
    '<script>var react_data\n=\n{"name": "", "gender": false, "sku": "a", "sku": "b"};</script>',
    '<script>var react_data = {"name": "cut}; here"};</script>',
    '<script>var react_data = {"name": "Two"} || {};</script>',
    '<script>var react_data = {name: f()};</script><script>var react_data = {"name":"L"};</script>',
    '<script>var react_data = {"open": 1</script><script>var react_data = {"name": 0};</script>',
    '<!-- <script>var react_data = {"name": "Draft"};</script> -->',
    '<script>var a = "<!--", b = "<h1>Decoy</h1>";</script>',
    '<p>var react_data = {"name": "Prose"};</p><scripted>',
    '<a title="<!--">x</a><script>var react_data = {"name": "Seen"};</script>',
    '<meta content="<h1>Decoy</h1>"><style>/* <h1>Decoy</h1> */</style><div data-x="<script>">',
]
HEADINGS = [
    "",
    "<h1>Hoop</h1>",
    '<H1 title="a>b">\n <b>Ring</b> &amp;amp; &apos;Co&#x27;<!-- x -->  1 < 2&nbsp;</H1>',
    "<h1>&nbsp;&#8195;</h1><h1>Reviews</h1>",
    "<!-- <h1>Draft</h1> --><h10>No</h10><h1>Cuff</h1>",
]


def tables(seed=7):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    uploads = _uploads(rng)
    return {
        "raw_events": _generate_raw_events(rng),
        "event_docs": _generate_event_docs(rng),
        "landing_files": uploads,
        "backfill_files": _uploads(random.Random(seed + 1)),
        "file_notices": _generate_notifications(rng, uploads),
        "page_fetches": _generate_fetches(rng),
        "product_details": _generate_product_details(rng),
        "ip_locations": _add_duplicates(rng, [_location(rng) for _ in range(20)]),
        "ip_ranges": [
            _make_ip_range(0, 0, "XA"),
            _make_ip_range(0x0A00FF00, 0x0A0100FF, "XB"),
            _make_ip_range(0x0A020000, 0xFFFFFFFF, "-"),
        ],
        "exchange_rates": [
            {"currency": "EUR", "rate_to_usd": 1.25},
            {"currency": "USD", "rate_to_usd": 1.0},
            {"currency": "NZD", "rate_to_usd": None},
            {"currency": "", "rate_to_usd": 9.0},
        ],
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_raw_events(rng):
    choice = rng.choice

    def make_options():
        values = ["1", "m", "M", "", None]
        return [{name: choice(values) for name in schemas.OPTION_FIELDS}] * choice(
            [0, 1, 1, 2]
        )

    def make_cart_line():
        return {
            "product_id": choice(PRODUCT_IDS),
            "amount": choice(["1", "2", "0", "1.0", "1" * 10, "", None]),
            "currency": choice(["EUR", "EUR", "eur", "USD", "NZD", "", None]),
            "price": choice(PRICES),
            "option": make_options(),
        }

    def make_event(index):
        cart = [make_cart_line() for _ in range(choice([0, 1, 2, 4]))]
        use_hot_keys = index % 3
        return make_raw_event(
            f"{rng.getrandbits(32):08x}",
            choice(EVENT_TYPES),
            choice(TIMESTAMPS),
            store_id=(
                choice(["1", "1", "2", "", None]) if use_hot_keys else str(index % 50)
            ),
            device_id=(
                choice(["d1", "d1", "d2", "c1", "", None])
                if use_hot_keys
                else f"d{index % 97}"
            ),
            user_id_db=(
                choice(["c1", "c1", "c2", "", None])
                if use_hot_keys
                else f"c{index % 199}"
            ),
            email_address=choice(["a@mail.example", "A@mail.example", "", None]),
            ip=choice(IP_ADDRESSES),
            user_agent=choice(TEXTS),
            product_id=choice(PRODUCT_IDS),
            viewing_product_id=choice(PRODUCT_IDS[2:]),
            recommendation_product_id=choice(PRODUCT_IDS),
            key_search=choice(["Öl  Ring", "\töl\x0bring ", "ring\xa0", " ", "", None]),
            utm_source=choice(["mail", "ads", "False", "false", "FALSE", "", None]),
            utm_medium=choice(["cpc", "", None]),
            order_id=choice(["1", "1.0", "", None]),
            is_paypal=choice(["True", None]),
            option=make_options(),
            cart_products=cart
            + [{**line, "option": make_options()} for line in cart[:1]],
        )

    return _add_duplicates(rng, [make_event(index) for index in range(700)])


def _format_json_object(rng, fields):
    colon, comma = rng.choice([(":", ","), (": ", ", "), (" :\t", " , ")])
    return (
        "{"
        + comma.join(f'"{key}"{colon}{value}' for key, value in fields.items())
        + "}"
    )


def _sample_fields(rng, fields):
    return {key: value for key, value in fields.items() if rng.random() < 0.85}


def _generate_event_docs(rng):
    choice = rng.choice

    def make_cart_line():
        fields = {
            name: choice(JSON_SCALARS) for name in (*schemas.CART_LINE_FIELDS, "note")
        }
        return _format_json_object(
            rng, _sample_fields(rng, {**fields, "option": choice(OPTIONS)})
        )

    def make_document(index):
        fields = {
            "collection": json.dumps(choice(EVENT_TYPES)),
            "time_stamp": choice(
                [
                    str(START_EPOCH_SECONDS + index),
                    "9999999999",
                    "10000000000",
                    "-1",
                    *JSON_SCALARS,
                ]
            ),
            "ip": json.dumps(choice(IP_ADDRESSES)),
            "IP": choice(JSON_SCALARS),
            "user_id_db": choice(['"c1"', '"c2"', '""', "null"]),
            "email_address": choice(['"a@mail.example"', '"b@mail.example"']),
            "product_id": json.dumps(
                choice([*PRODUCT_IDS, index % 60, str(index % 60)] * 2)
            ),
            "viewing_product_id": json.dumps(str(index % 60)),
            "current_url": json.dumps(
                choice([f"https://shop.example/p/{index}", "", None])
            ),
            "referrer_url": json.dumps(f"https://shop.example/r/{index}"),
            "order_id": choice(JSON_SCALARS),
            "utm_source": choice(JSON_SCALARS),
            "option": choice(OPTIONS),
            "cart_products": choice(
                [
                    f"[{make_cart_line()}, 5, null, {make_cart_line()}]",
                    make_cart_line(),
                    "null",
                    '""',
                    "[]",
                    "{}",
                ]
            ),
        }
        if index % 2:
            fields["product_id"] = json.dumps(str(index // 2 % 60))
        event_id = f'"{rng.getrandbits(32):08x}"'
        id_field = {"_id": choice([event_id, f'{{"$oid": {event_id}}}'])}
        return (
            choice(["", " "])
            + _format_json_object(rng, id_field | _sample_fields(rng, fields))
            + choice(["", "\r"])
        )

    lines = [
        *map(make_document, range(400)),
        *INVALID_DOCUMENTS,
        *DUPLICATE_KEY_DOCUMENTS,
        "",
        "  ",
    ]
    return [
        {"line_no": 2 * i, "doc": line}
        for i, line in enumerate(_add_duplicates(rng, lines))
    ]


def _uploads(rng):
    choice = rng.choice

    def make_event():
        fields = {
            "_id": choice([f'"e{rng.randrange(40)}"', "null"]),
            "collection": json.dumps(choice(EVENT_TYPES)),
            "key_search": json.dumps(choice(TEXTS), ensure_ascii=choice([True, False])),
            "order_id": choice(['"1.0"', "4200000001.0", "null"]),
            "unknown": choice(JSON_SCALARS),
            "option": choice(['[{"option_label": "m", "x": 1}, {}]', "[]", "null"]),
            "cart_products": choice(
                ['[{"product_id": "7", "option": [{}]}]', "[]", "null"]
            ),
        }
        return _format_json_object(rng, _sample_fields(rng, fields))

    def make_lookup_record():
        fields = {
            "product_id": choice(['"007"', "7", '"-1"', '""', "null"]),
            "price": choice(['"1.50"', "4200000001.0", '"3"', '""']),
            "long": choice(['"1"', f'"{"9" * 19}"']),
            "Price": choice(['"1,5"', '"2"', '""', "true"]),
            "a.b": '"1."',
            "exponent": "1e5",
            "batch": '""',
            "record": "null",
        }
        return choice(
            [_format_json_object(rng, _sample_fields(rng, fields))] * 9
            + ['{"price": "x", "price": "1"}']
        )

    schema_mismatches = [
        '{"option": ""}',
        '{"option": {}}',
        '{"option": [null]}',
        '{"cart_products": ["x"]}',
    ]
    schema_mismatches += [
        f'{{"cart_products": [{{"option": {value}}}]}}'
        for value in ('""', "[null]", "{}")
    ]
    schema_mismatches += [
        '{"_id": 1.50, "option": ["x", {"a": 1, "b": 2}], "cart_products": {"option": [1]}}'
    ]
    bad_lines_per_file = [
        [line]
        for line in [*INVALID_DOCUMENTS, *schema_mismatches, *DUPLICATE_KEY_DOCUMENTS]
    ] + [[]] * 30
    files = []
    for index, bad_lines in enumerate(bad_lines_per_file):
        lookup_table = choice(["ip_locations", "product_details"])
        for table, make_record in [
            ("summary", make_event),
            (lookup_table, make_lookup_record),
        ]:
            lines = (
                [make_record() for _ in range(choice([0, 1, 3]))]
                + bad_lines
                + choice([[], ["", " \t"]])
            )
            rng.shuffle(lines)
            stem = choice(["part_", "part.", "by hand/100% a+b [", "é/{"]) + str(
                index % 45
            )
            files.append(
                (f"processed/{table}/{stem}.jsonl", choice(["\n", "\r\n"]).join(lines))
            )
    unrouted = [
        "Processed/summary/a.jsonl",
        "processed/summary/a.JSONL",
        "processed/summary.jsonl",
    ]
    files += [
        (name, make_event()) for name in [*unrouted, *[name for name, _ in files[:8]]]
    ]
    return [
        {
            "upload_id": i,
            "name": name,
            "uploaded_at": _random_timestamp(rng),
            "content": content,
        }
        for i, (name, content) in enumerate(files)
    ]


def _random_timestamp(rng):
    return datetime.fromtimestamp(START_EPOCH_SECONDS, timezone.utc) + timedelta(
        seconds=rng.uniform(0, 99)
    )


def _generate_notifications(rng, uploads):
    names = [upload["name"] for upload in uploads if rng.random() < 0.9]
    names += ["processed/summary/gone.jsonl", "elsewhere/gone.jsonl"]
    messages = [
        {"message_id": i, "bucket": "landing", "name": name}
        for i, name in enumerate(names)
    ]
    return [
        {**message, "delivered_at": _random_timestamp(rng)}
        for message in _add_duplicates(rng, messages)
    ]


def _generate_fetches(rng):
    choice = rng.choice
    pages = [script + heading for script in SCRIPTS for heading in HEADINGS] + [None]
    responses = [(200, page) for page in pages * 2]
    responses += [
        (status, "<h1>Error</h1>") for status in (404, 429, 500, 503, None) * 40
    ]
    rng.shuffle(responses)
    fetches = []
    for fetch_id, (status, page) in enumerate(responses):
        product_id = choice([*map(str, range(60)), "", None, None])
        urls = [
            f"https://shop.example/catalog/{product_id}",
            f"https://shop.example/p/{fetch_id}",
        ]
        fetch = {
            "fetch_id": fetch_id,
            "product_id": product_id,
            "status": status,
            "html": page,
        }
        request = {
            "round": choice([1, 1, 2, 3]),
            "priority": choice([0, 1]),
            "url": choice(urls),
        }
        fetches.append(
            {
                **fetch,
                **request,
                "error": None if status else choice(["timed out", None]),
            }
        )
    return fetches


def _generate_product_details(rng):
    rows = [
        {name: rng.choice(TEXTS) for name in schemas.PRODUCT_DETAILS.names}
        | {"product_id": product_id, "catalog_url": "u", "source": "round1_h1_catalog"}
        | {
            "sku": rng.choice(["s", "", None]),
            "product_name": rng.choice(["n", "", None]),
        }
        for product_id in rng.choices(PRODUCT_IDS[:-1], k=25)
    ]
    return _add_duplicates(rng, rows)


def _location(rng):
    location = {
        name: rng.choice(["XB", "XB", "-", "", None])
        for name in schemas.LOCATION_FIELDS
    }
    return {"ip": rng.choice(IP_ADDRESSES[2:-1]), **location}


def _make_ip_range(ip_from, ip_to, location):
    return {
        "ip_from": ip_from,
        "ip_to": ip_to,
        **dict.fromkeys(schemas.LOCATION_FIELDS, location),
    }

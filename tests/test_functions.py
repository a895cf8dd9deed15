"""Example-based and property-based tests for column expressions."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmart.functions import json_text
from clickmart.functions.addresses import ipv4_number
from clickmart.functions.columns import bind, surrogate_key
from clickmart.functions.pages import first_heading, extract_script_object
from clickmart.functions.prices import parse_price
from clickmart.functions.times import calendar_columns, event_time, utc_date

# Each Hypothesis example is a whole column of values, so a few examples are enough.
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_parse_price(spark):
    cases = {
        **dict.fromkeys(["1,234.56", "1.234,56", "1234.56", "1234,56"], 1234.56),
        **dict.fromkeys(["1'234.56", "$1,234.56"], 1234.56),
        **{
            "1,234": 1234,
            "1.234": 1.234,
            "1 234,56": 123456,
            "12,5": 125,
            "12,50\n": 1250,
        },
        **{"€1.234,56": 1.23456, "-5.00": 5},
        **dict.fromkeys(["1.234.567", "free", ".", "", None]),
    }
    assert evaluate(spark, parse_price, list(cases)) == list(cases.values())


@fast_settings
@given(amounts=st.lists(st.integers(0, 10**12), min_size=50))
def test_formatted_prices_round_trip(spark, amounts):
    prices = [cents / 100 for cents in amounts]
    dot_decimal = [format(price, spec) for spec in (",.2f", ".2f") for price in prices]
    comma_decimal = [text.translate(str.maketrans(",.", ".,")) for text in dot_decimal]
    assert evaluate(spark, parse_price, dot_decimal + comma_decimal) == prices * 4


@fast_settings
@given(addresses=st.lists(st.ip_addresses(v=4), min_size=50))
def test_ipv4_addresses_convert_to_integers(spark, addresses):
    assert evaluate(spark, ipv4_number, list(map(str, addresses))) == list(
        map(int, addresses)
    )


def test_weeks_start_on_sunday(spark):
    def to_calendar_struct(time_stamp):
        return F.struct(*calendar_columns(utc_date(event_time(time_stamp))))

    days = evaluate(
        spark,
        to_calendar_struct,
        ["1577836800", "1586044799", "1586044800", "1609459200"],
    )
    assert [
        (day.date_key, day.week_of_year, day.day_of_week, day.day_name) for day in days
    ] == [
        (20200101, 0, 4, "Wednesday"),
        (20200404, 13, 7, "Saturday"),
        (20200405, 14, 1, "Sunday"),
        (20210101, 0, 6, "Friday"),
    ]


def test_surrogate_keys_are_stable(spark):
    keys = evaluate(
        spark, lambda text: surrogate_key(F.lit(42), text), ["a@example.com", "", None]
    )
    assert keys == [
        "d35703dc2eeef6f7f0c0ed2552d6b340",
        "c66a896878f0c13f741bc538469af1c8",
        "e61eb73c8ac50c521c4e951d601b8a02",
    ]


edge_case_text = st.text('"\\ {}[],:.-01u2é\n', max_size=8)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.integers().map(float)
    | edge_case_text,
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(edge_case_text, values, max_size=3),
    max_leaves=6,
).filter(lambda value: "e+" not in json.dumps(value))


def member_text(text):
    return bind(json_text.get_member(json_text.to_node(text), "v"), json_text.node_text)


@fast_settings
@given(values=st.lists(json_values, min_size=25, max_size=40))
def test_nested_json_preserves_key_order_and_literal_format(spark, values):
    texts = [json.dumps({"v": [value]}, indent=1) for value in values]
    compact = [
        json.dumps([value], separators=(",", ":"), ensure_ascii=False)
        for value in values
    ]
    assert evaluate(spark, member_text, texts) == compact


def test_long_inputs_are_not_truncated(spark):
    value = ['a\\"' * 200_000, *[1.5] * 50_000]
    compact = json.dumps(value, separators=(",", ":"))
    assert evaluate(spark, member_text, [json.dumps({"v": value})]) == [compact]

    filler = "<p class='a'>x</p><!-- y --><script>z</script>" * 20_000
    page = f"{filler}<script>var data = {{{'1,' * 200_000}}};</script><h1>Ring</h1>"
    assert evaluate(spark, first_heading, [page]) == ["Ring"]
    assert (
        len(
            evaluate(spark, lambda html: extract_script_object(html, "data"), [page])[0]
        )
        == 400_002
    )

"""Route landed files to raw tables, parse and validate their lines, and reconcile the loads."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmart import schemas
from clickmart.functions import json_text
from clickmart.functions.columns import bind, sum_or_zero
from clickmart.functions.options import cart_records, option_records
from clickmart.operators.skew import join_lookup

EVENTS_TABLE = "summary"
LOOKUP_TABLES = ("ip_locations", "product_details")

LOADED = "loaded"
FAILED = "failed"
RECOVERED = "recovered"

# Parse error codes and their load log messages. A line is assigned the first code that applies.
PARSE_ERRORS = {
    "invalid_json": "a line is not valid JSON",
    "not_object": "a line is not a JSON object",
    "bad_option": "option is not an array of objects",
    "bad_cart": "cart_products is not an array of objects",
    "bad_cart_option": "a cart line's option is not an array of objects",
}
UNRECOVERABLE_ERRORS = ("invalid_json", "not_object")


@dataclass(frozen=True)
class Routing:
    """Routes a file named `<prefix><table>/...<suffix>` to its table. Case-sensitive."""

    tables: tuple[str, ...] = (EVENTS_TABLE, *LOOKUP_TABLES)
    prefix: str = "processed/"
    suffix: str = ".jsonl"

    def folder(self, landing_dir: str, table: str) -> str:
        """Return the directory for a table's files under `landing_dir`."""
        return f"{landing_dir}/{self.prefix}{table}"

    def table_name(self) -> Column:
        """Return the target table for the file in the `name` column, or NULL if none matches."""
        name = F.col("name")
        matches = [
            F.when(name.startswith(f"{self.prefix}{table}/"), table)
            for table in self.tables
        ]
        return F.when(name.endswith(self.suffix), F.coalesce(*matches))


def _has_content(line: Column) -> Column:
    return line.rlike(r"\P{IsWhite_Space}")


def route_uploads(uploads: DataFrame, routing: Routing = Routing()) -> DataFrame:
    """Add `table_name`, `schema_mode` and `is_first`, which flags a file name's first upload."""
    first_uploads = uploads.groupBy("name").agg(F.min("upload_id").alias("first_id"))
    table = routing.table_name()
    mode = F.when(table == EVENTS_TABLE, "declared").when(table.isNotNull(), "detected")
    is_first = F.col("upload_id") == F.col("first_id")
    routed = join_lookup(uploads, first_uploads, "name").withColumns(
        {"table_name": table, "schema_mode": mode, "is_first": is_first}
    )
    return routed.drop("first_id")


def _parse_event(line: Column) -> Column:
    """Parse the line with the declared event schema, or return NULL if it does not conform."""

    def has_null(elements: Column) -> Column:
        return F.exists(elements, F.isnull).eqNullSafe(True)

    def null_if_malformed(event: Column) -> Column:
        has_invalid_cart = F.exists(
            event.cart_products, lambda item: item.isNull() | has_null(item.option)
        )
        return F.when(
            ~has_null(event.option) & ~has_invalid_cart.eqNullSafe(True), event
        )

    return bind(
        json_text.parse_json_strict(line, schemas.RAW_EVENTS), null_if_malformed
    )


def _classify_parse_error(line: Column) -> Column:
    """Return the `PARSE_ERRORS` code for a line that failed to parse."""

    def is_malformed(node: Column) -> Column:
        all_objects = F.forall(json_text.array_elements(node), json_text.is_object)
        return node.isNotNull() & ~(json_text.is_array(node) & all_objects).eqNullSafe(
            True
        )

    def classify(node: Column) -> Column:
        option = json_text.get_member(node, "option")
        cart = json_text.get_member(node, "cart_products")
        return (
            F.when(line.rlike(r"\A[ \t\r]*+null[ \t\r]*+\z"), "not_object")
            .when(node.isNull(), "invalid_json")
            .when(~json_text.is_object(node), "not_object")
            .when(bind(option, is_malformed), "bad_option")
            .when(bind(cart, is_malformed), "bad_cart")
            .otherwise("bad_cart_option")
        )

    return bind(
        json_text.parse_json_strict(json_text.to_node(line), StringType()), classify
    )


def parse_lines(lines: DataFrame, routing: Routing = Routing()) -> DataFrame:
    """Parse each non-blank `line`, adding its `table_name` and its `event`, `record` or `fault`.

    `event` has the declared schema, and `record` maps a lookup's keys to strings. A valid line is
    parsed only once, in the task that reads it.
    """
    line = F.col("line")
    is_event = F.col("table_name") == EVENTS_TABLE
    parse_result = F.struct(
        F.when(is_event, _parse_event(F.col("spelled"))).alias("event"),
        F.when(~is_event, json_text.parse_flat_record(line)).alias("record"),
    )
    return (
        lines.where(_has_content(line))
        .withColumn("table_name", routing.table_name())
        .withColumn("spelled", F.when(is_event, json_text.preserve_number_format(line)))
        .select(*lines.columns, "table_name", F.inline(F.array(parse_result)))
        .withColumn(
            "fault",
            F.when(F.isnull("event") & F.isnull("record"), _classify_parse_error(line)),
        )
    )


def repair_lines(parsed: DataFrame) -> DataFrame:
    """Populate `event` for parsed lines whose only error is a malformed option or cart array.

    Both arrays are rebuilt in the export format, and other keys are unchanged. `status` marks each
    line as 'intact', 'repaired' or 'quarantined'.
    """
    line, error_code = F.col("line"), F.col("fault")
    status = (
        F.when(error_code.isNull(), "intact")
        .when(error_code.isin(*UNRECOVERABLE_ERRORS), "quarantined")
        .otherwise("repaired")
    )

    def rebuild_event(text_values: Column) -> Column:
        node = json_text.to_node(line)
        return F.struct(
            *[text_values[name].alias(name) for name in schemas.EVENT_TEXT_FIELDS],
            bind(json_text.get_member(node, "option"), option_records).alias("option"),
            bind(json_text.get_member(node, "cart_products"), cart_records).alias(
                "cart_products"
            ),
        )

    text_schema = schemas.RAW_EVENTS[: len(schemas.EVENT_TEXT_FIELDS)]
    text_values = json_text.parse_json_strict(
        json_text.preserve_number_format(line), text_schema
    )
    event = F.when(status == "repaired", bind(text_values, rebuild_event)).otherwise(
        F.col("event")
    )
    return parsed.withColumns({"event": event, "status": status})


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return each non-empty file's `line_count` and, if any line failed to parse, the `reason`.

    If a file has several errors, the first in `PARSE_ERRORS` is reported. Only per-file aggregates
    are shuffled, so files can be of any size.
    """
    min_error_rank = F.min(F.array_position(F.lit(list(PARSE_ERRORS)), F.col("fault")))
    reason = F.get(F.lit(list(PARSE_ERRORS.values())), min_error_rank.cast("int") - 1)
    return parsed.groupBy("name").agg(
        F.count("*").alias("line_count"), reason.alias("reason")
    )


def find_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the files with parse errors, each with its first invalid `line_number` and error."""
    bad_line_number = F.when(F.isnotnull("fault"), F.col("line_number"))
    return (
        parsed.groupBy("name", "table_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count("fault").alias("bad_lines"),
            F.min(bad_line_number).alias("first_bad_line"),
            F.min_by("fault", bad_line_number).alias("fault"),
        )
        .where("bad_lines > 0")
    )


def build_load_log_entries(
    files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Build a load log entry per file: 'ignored' (no table), 'missing', 'failed' or 'loaded'."""
    status = (
        F.when(F.col("table_name").isNull(), "ignored")
        .when(F.col("upload_id").isNull(), "missing")
        .when(F.col("reason").isNotNull(), FAILED)
        .otherwise(LOADED)
    )
    return files.join(validation_results, "name", "left").select(
        "name",
        "upload_id",
        "table_name",
        status.alias("status"),
        "reason",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )


def event_rows(parsed: DataFrame) -> DataFrame:
    """Select `file_name` and the declared columns of parsed events. NULL arrays become empty."""
    array_columns = ("option", "cart_products")
    return parsed.where(F.isnotnull("event")).select(
        F.col("name").alias("file_name"),
        *[f"event.{name}" for name in schemas.EVENT_TEXT_FIELDS],
        *[F.coalesce(f"event.{name}", F.array()).alias(name) for name in array_columns],
    )


def lookup_records(parsed: DataFrame) -> DataFrame:
    """Select `file_name` and `record` from parsed lookup lines."""
    return parsed.where(F.isnotnull("record")).select(
        F.col("name").alias("file_name"), "record"
    )


def recovery_entries(repaired: DataFrame) -> DataFrame:
    """Report the outcome of each line from `repair_lines`. Only quarantined rows keep `line`."""
    cart = F.col("event.cart_products")

    def count_elements(elements: Column) -> Column:
        return F.when(
            F.isnotnull("event"), F.coalesce(F.array_size(elements), F.lit(0))
        )

    return repaired.select(
        "name",
        "line_number",
        "table_name",
        "fault",
        "status",
        F.coalesce("event._id", F.col("record")["_id"]).alias("record_id"),
        count_elements(F.col("event.option")).alias("option_count"),
        count_elements(cart).alias("cart_line_count"),
        count_elements(F.flatten(F.array_compact(cart["option"]))).alias(
            "cart_option_count"
        ),
        F.when(F.col("status") == "quarantined", F.col("line")).alias("line"),
    )


def reconcile(
    uploads: DataFrame,
    load_statuses: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    routing: Routing = Routing(),
    quarantined: DataFrame | None = None,
) -> DataFrame:
    """Reconcile uploaded line counts with stored row counts for each raw table.

    A line that is not stored was superseded by an earlier upload of the same file name, had no
    arrival notification, or failed: with its whole file, or as a `quarantined` line of a recovered
    file. `balanced` is true when these causes account for the entire difference.
    """
    line_count = F.size(F.filter(F.split("content", "\n"), _has_content))
    line_counts = uploads.where(routing.table_name().isNotNull()).select(
        "upload_id", "name", line_count.alias("rows")
    )
    outcome = (
        F.when(~F.col("is_first"), "superseded")
        .when(F.col("status").isNull(), "unannounced")
        .when(F.col("status") == RECOVERED, LOADED)
        .otherwise(F.col("status"))
    )
    uploaded = join_lookup(
        route_uploads(line_counts, routing),
        load_statuses.select("name", "status"),
        "name",
    )
    row_counts = [uploaded.select("table_name", outcome.alias("fate"), "rows")] + [
        df.select(F.lit(name), F.lit("actual"), F.count("*"))
        for name, df in raw_tables.items()
    ]
    if quarantined is not None:
        for outcome, delta in ((FAILED, 1), (LOADED, -1)):
            row_counts.append(
                quarantined.select("table_name", F.lit(outcome), F.lit(delta))
            )

    def sum_rows_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    categories = ("superseded", "unannounced", FAILED, "actual")
    totals = (
        reduce(DataFrame.union, row_counts)
        .groupBy("table_name")
        .agg(
            sum_rows_if(F.col("fate") != "actual").alias("expected_rows"),
            *[
                sum_rows_if(F.col("fate") == category).alias(f"{category}_rows")
                for category in categories
            ],
        )
    )
    accounted_rows = sum(F.col(f"{category}_rows") for category in categories)
    return totals.withColumn("balanced", accounted_rows == F.col("expected_rows"))


def delivery_report(uploads: DataFrame, notifications: DataFrame) -> DataFrame:
    """Compare uploads with file arrival notifications for each file name."""
    upload_stats = uploads.groupBy("name").agg(
        F.count("*").alias("uploads"), F.min("uploaded_at").alias("uploaded_at")
    )
    notification_stats = notifications.groupBy("name").agg(
        F.count_distinct("message_id").alias("messages"),
        F.count("*").alias("deliveries"),
        F.min("delivered_at").alias("delivered_at"),
    )
    count_columns = ["uploads", "messages", "deliveries"]
    delay = (F.unix_micros("delivered_at") - F.unix_micros("uploaded_at")) / 1e6
    state = (
        F.when(F.col("uploads") == 0, "no_file")
        .when(F.col("deliveries") == 0, "unannounced")
        .when(F.col("deliveries") > F.col("messages"), "redelivered")
        .otherwise("ok")
    )
    return (
        upload_stats.join(notification_stats, "name", "full")
        .fillna(0, count_columns)
        .select(
            "name",
            *count_columns,
            delay.alias("first_delay_seconds"),
            state.alias("state"),
        )
    )


def event_lineage(loaded_events: DataFrame) -> DataFrame:
    """Return the row count, source file count and first source file for each raw event `_id`."""
    return loaded_events.groupBy("_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )

"""Reader for the exchange rate lookup, a manually maintained CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart import schemas

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InvalidRatesError(ValueError):
    """Raised when the exchange rates file fails validation."""


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The `currency,rate_to_usd` file at `path`, validated. An empty rate is NULL.

    A currency listed twice would double sales, and an unreadable rate would silently price them
    as dollars, so either is refused.
    """
    schema = StructType(list(schemas.EXCHANGE_RATES)).add("unreadable", "string")
    rates_df = spark.read.csv(
        path,
        schema,
        columnNameOfCorruptRecord="unreadable",
        enforceSchema=False,
        **CSV_DIALECT,
    ).fillna("", "currency")
    is_invalid_rate = F.isnotnull("unreadable") | (F.abs("rate_to_usd") >= float("inf"))
    reason = F.when(F.bool_or(is_invalid_rate), "has no numeric rate").when(
        F.count("*") > 1, "is listed more than once"
    )
    error = (
        rates_df.groupBy("currency")
        .agg(reason.alias("problem"))
        .dropna(subset="problem")
        .first()
    )
    if error:
        raise InvalidRatesError(f"{path}: currency {error.currency!r} {error.problem}")
    return rates_df.drop("unreadable")

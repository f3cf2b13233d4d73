"""Parse the string fields of raw input data into typed values; invalid numbers become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Timestamps with a larger absolute value are assumed to be in another unit, such as milliseconds.
MAX_UNIX_SECONDS = 9e9

# Spark's built-in casts also accept "1d", "1f", hexadecimal and "Infinity", so validate the syntax first.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}\z"
_SPACE_OR_FRACTION_PATTERN = r"\s|\.\d*+\s*+\z"


def is_missing(text: Column) -> Column:
    """Check whether a value is null or exactly matches a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, exponent and surrounding ASCII whitespace."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_id(text: Column) -> Column:
    """Parse a number and truncate it toward zero with full 64-bit precision; null on overflow."""
    magnitude = F.abs(parse_number(text))
    decimal_value = F.regexp_replace(text, _SPACE_OR_FRACTION_PATTERN, "").try_cast(
        "decimal(38,18)"
    )
    return (
        F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, decimal_value.try_cast("bigint"))
    )


def parse_unix_seconds(text: Column) -> Column:
    """Parse a Unix timestamp in seconds and truncate it toward zero; null if out of range."""
    seconds = parse_number(text)
    return F.when(F.abs(seconds) <= MAX_UNIX_SECONDS, seconds.try_cast("bigint"))

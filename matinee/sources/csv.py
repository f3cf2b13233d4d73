"""Read CSV files with a header using explicit schemas, and write them so they round-trip losslessly.

A path may be a file, a folder or a glob pattern. Mixed line endings and multiline quoted fields are supported,
and large files are still read in parallel.
"""

import csv
import io
from collections import Counter
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matinee.sources.csv_records import has_multiline_records, records
from matinee.sources.filesystem import require_paths
from matinee.sources.outputs import require_complete_output, save_output
from matinee.sources.tables import SCHEMAS
from matinee.validation import require_columns

# Maps common header names in public rating datasets to this project's column names.
HEADER_ALIASES = {"userId": "user_id", "movieId": "movie_id", "timestamp": "rated_at"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# With Unicode noncharacters as the null marker, an empty field is read as null and "" as an empty string.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"

# from_csv() treats U+FFFF as a record terminator, so it is replaced with a placeholder during parsing.
_RECORD_END = "\uffff"
_RECORD_END_STAND_IN = "\ufdd1\ufdd0"

# Headroom for maxColumns, since the parser preallocates a fixed number of fields per line.
_SPARE_FIELDS = 20_480


def write_csv(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` to ``folder`` as CSV, replacing any previous run's output, and return the folder."""
    return save_output(
        rows.sparkSession, rows.write.format("csv").options(**_CSV_OPTIONS), folder
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header's column names, appending the column index to empty and duplicate names."""
    require_paths(spark, path)
    require_complete_output(spark, path)
    names = next(
        (
            row
            for row in csv.reader(_iter_head_lines(spark, path))
            if ",".join(row).strip()
        ),
        [],
    )
    name_counts = Counter(map(str.lower, names))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    optional: Collection[str] = (),
    position: str | None = None,
    strict: bool = True,
    keep_others: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``, matching them by header name. All files must have the same header.

    Uses a plain file scan unless there are multiline records or row numbers must be generated. In those cases,
    :mod:`matinee.sources.csv_records` finds the record boundaries first. Both paths return the same rows.

    Args:
        optional: Columns that may be missing from the files; any other missing column is an error.
        position: Name of a 1-based row number column, ordered by file name. Generated unless read from the files.
        strict: Fail on a malformed line instead of reading its missing fields as null.
        keep_others: Also return columns that are not in ``schema``, as strings.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in declared_schema}
    header = read_header(spark, path)
    names = [HEADER_ALIASES.get(name, name) for name in header]
    require_columns(names, types.keys() - set(optional), path)

    selected_cols = [name for name in types if name in names]
    selected_cols += [name for name in names if keep_others and name not in types]
    file_schema = StructType(
        [
            StructField(raw, types.get(name, StringType()))
            for raw, name in zip(header, names)
        ]
    )
    options = _CSV_OPTIONS | {
        "nullValue": _UNUSED_NULL_MARKER,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "maxColumns": len(header) + _SPARE_FIELDS,
    }
    needs_row_numbers = position is not None and position not in selected_cols
    # A strict read with no string columns fails on a quoted line break anyway, so it can skip the multiline check.
    allows_multiline = not strict or any(
        field.dataType == StringType() for field in file_schema
    )
    if needs_row_numbers or (allows_multiline and has_multiline_records(spark, path)):
        field_exprs = {
            name: _build_field_expr(field) for name, field in zip(names, file_schema)
        }
        select_exprs = [
            f"{field_exprs[name]} AS {quoted(name)}" for name in selected_cols
        ]
        select_exprs += [f"position AS {quoted(position)}"] if needs_row_numbers else []
        return _parse_records(records(spark, path), file_schema, options).selectExpr(
            select_exprs
        )

    # Validate each file's header against the first. Skip this for a single file, where the check is
    # unnecessary and would fail on empty or duplicate names that have been renamed.
    is_single_file = len(spark.read.text(path).inputFiles()) == 1
    df = spark.read.options(**options).csv(
        path, schema=file_schema, enforceSchema=is_single_file
    )
    return df.toDF(*names).select([quoted(name) for name in selected_cols])


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def read_raw_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw movies file with all fields as strings, plus a ``line_no`` that increases in file order."""
    return read_csv(
        spark,
        path,
        SCHEMAS["movies_raw"],
        optional=["line_no"],
        position="line_no",
        strict=False,
    )


def read_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw ratings file with all fields as strings."""
    return read_csv(
        spark, path, SCHEMAS["ratings_raw"], optional=["line_no"], strict=False
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned ratings file, defaulting ``rated_at`` to 0 if the column is missing."""
    df = read_csv(spark, path, SCHEMAS["ratings"], optional=["rated_at"])
    return (
        df
        if "rated_at" in df.columns
        else df.withColumn("rated_at", F.lit(0).cast("bigint"))
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned movies file, including any feature columns."""
    return read_csv(
        spark, path, SCHEMAS["movies"], optional=["title"], keep_others=True
    )


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Read the export template's target users, numbered in file order."""
    return read_csv(
        spark, path, SCHEMAS["target_users"], optional=["line_no"], position="line_no"
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read recommendation requests."""
    return read_csv(spark, path, SCHEMAS["list_requests"], optional=["requested_at"])


def _iter_head_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the leading lines of one input file, including their line endings."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    offset = 0
    while len(fetched := lines_df.take(8 * offset + 1)) > offset:
        for line in fetched[offset:]:
            yield from io.StringIO(line.value + "\n", newline="")
        offset = len(fetched)


def _parse_records(
    records_df: DataFrame, file_schema: StructType, options: dict[str, object]
) -> DataFrame:
    """Parse data records into ``position`` and ``fields``, validating every header against ``file_schema``."""

    def normalize_header(header: Column) -> Column:
        return F.lower(F.replace(header, F.lit('"')))

    header_matches = normalize_header(F.col("text")) == normalize_header(
        F.lit(",".join(file_schema.names))
    )
    header_check = F.assert_true(
        header_matches,
        F.concat(F.lit("CSV header does not conform to the other files' in "), "file"),
    )
    # Prepend an empty field so the parser cannot mistake a record's first character for a byte-order mark.
    text = F.concat(
        F.lit(","), F.replace("text", F.lit(_RECORD_END), F.lit(_RECORD_END_STAND_IN))
    )
    padded_schema = StructType(
        [StructField(_UNUSED_NULL_MARKER, StringType()), *file_schema]
    )
    fields = F.from_csv(
        text,
        padded_schema.toDDL(),
        {name: str(value) for name, value in options.items()},
    )
    is_data = F.when(F.col("is_header"), header_check.isNotNull()).otherwise(True)
    # explode() blocks predicate pushdown on the fields, which would run the parser on headers and partial records.
    return records_df.filter(is_data).select(
        "position", F.explode(F.array(fields)).alias("fields")
    )


def _build_field_expr(field: StructField) -> str:
    value = f"fields.{quoted(field.name)}"
    return (
        f"replace({value}, '{_RECORD_END_STAND_IN}', '{_RECORD_END}')"
        if field.dataType == StringType()
        else value
    )

"""Schema conventions and helpers shared by all document operators.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Null text is treated as an empty
string. Each row is a separate document, even if its id is null or duplicated. Other columns are ignored or
passed through, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.key_filter import KeyFilter
from matinee.sources.scratch import materialize
from matinee.validation import require_columns

# The six ASCII whitespace characters that delimit words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Join key that identifies a row after a shuffle. Never null, and equal only when both id and text are equal.
DOCUMENT_KEY = ["key_id", "key_hash"]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, followed by ``extra_cols``."""
    require_columns(documents.columns, ["doc_id", "text"], "documents")
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def key_columns() -> list[Column]:
    """Return the column expressions that compute :data:`DOCUMENT_KEY`."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(-1)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias("key_hash"),
    ]


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Add :data:`DOCUMENT_KEY` and nest the input columns in a ``row`` struct to avoid name collisions."""
    require_columns(documents.columns, ["doc_id", "text"], "documents")
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def filter_by_keep_flags(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row per :data:`DOCUMENT_KEY` that any row of ``keep_flags`` marks as ``kept``.

    Only rows that are candidates for removal are shuffled.
    """
    flags_by_key = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("repeats")
    )
    affected_keys = materialize(
        flags_by_key.filter("repeats > 1 OR NOT kept"), "verdicts"
    )
    rows = wrap_with_key(documents)
    candidate_filter = KeyFilter(affected_keys, "key_id")
    numbered = candidate_filter.hits(rows).withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)),
    )
    retained = numbered.filter("repeat = 1").join(
        affected_keys.filter("NOT kept"), DOCUMENT_KEY, "left_anti"
    )
    return candidate_filter.misses(rows).select("row.*").union(retained.select("row.*"))

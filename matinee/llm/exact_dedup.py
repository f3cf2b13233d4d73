"""Exact deduplication by progressive filtering: compare length, then prefix, then full content.

One scan materializes the length and prefix hash of each text. Each stage considers only documents that still
share a group with another document, and only candidates that pass both cheap stages are hashed in full.
Candidate groups are passed to the next stage as a Bloom filter sized by their count; a false positive costs
an extra hash but never changes the result. The implementation uses only built-in DataFrame functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.documents import text_or_empty
from matinee.llm.key_filter import KeyFilter
from matinee.operators.skew import with_group_stats
from matinee.sources.scratch import materialize
from matinee.validation import require_columns, require_positive

PREFIX_CHARS = 64


def find_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS, digest_as: str | None = None
) -> DataFrame:
    """Group identical texts and return every input row without ``text``, plus ``keep_id, group_size, kept``.

    Null and empty texts are equal, and texts of any length are compared in full by SHA-256. Exactly one row
    per group is marked ``kept``: the one with the largest ``doc_id``. Null ids rank lowest, and ties are broken
    arbitrarily. Input columns with the same names as the new columns are replaced, and empty input returns
    no rows. The texts are scanned twice and never shuffled.

    If ``digest_as`` is set, the second scan adds a column of that name with the hex SHA-256 of every text.
    """
    rows = _with_signature(
        documents.drop("keep_id", "group_size", "kept"), prefix_chars
    )
    rows = _build_candidate_filter(rows).flag(rows, "survives")
    needs_digest = F.col("survives") | F.lit(digest_as is not None)
    hashed = rows.select(
        F.col("row").dropFields("text").alias("row"),
        "survives",
        F.when(needs_digest, F.unhex(F.sha2(text_or_empty("row.text"), 256))).alias(
            "digest"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    hashed = materialize(hashed, "digests")
    if digest_as is not None:
        hashed = hashed.withColumn(
            "row", F.col("row").withField(digest_as, F.lower(F.hex("digest")))
        )

    sort_key = F.struct("row.doc_id", "serial")
    stats = [F.max(sort_key).alias("winner"), F.count("*").alias("group_size")]
    grouped = with_group_stats(
        hashed.filter("survives"), ["digest"], stats, spread_by=["serial"]
    ).select(
        "row.*",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.expr("serial = winner.serial").alias("kept"),
    )
    singletons = hashed.filter("NOT survives").select(
        "row.*", "row.doc_id", F.lit(1).cast("long"), F.lit(True)
    )
    return grouped.union(singletons)


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged.

    Only candidate groups are shuffled, and each task sends only its top-ranked row per group.
    """
    rows = _with_signature(documents, prefix_chars)
    candidate_filter = _build_candidate_filter(rows)
    hashed = candidate_filter.hits(rows).select(
        "row", F.sha2(text_or_empty("row.text"), 256).alias("digest")
    )
    hashed = hashed.withColumn("doc_id", F.col("row.doc_id"))
    ranked = hashed.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("doc_id"))),
    )
    return (
        candidate_filter.misses(rows)
        .select("row.*")
        .union(ranked.filter("rank = 1").select("row.*"))
    )


def _with_signature(documents: DataFrame, prefix_chars: int) -> DataFrame:
    """Nest each document in a ``row`` struct and add its ``length`` and a ``signature`` hash of length and prefix."""
    require_columns(documents.columns, ["doc_id", "text"], "documents")
    require_positive(prefix_chars=prefix_chars)
    length = F.octet_length(text_or_empty())
    signature = F.xxhash64(length, F.substring(text_or_empty(), 1, prefix_chars))
    return documents.select(
        F.struct("*").alias("row"), length.alias("length"), signature.alias("signature")
    )


def _build_candidate_filter(rows: DataFrame) -> KeyFilter:
    """Build a filter of duplicate signatures, considering only documents with a non-unique length."""
    signatures = materialize(rows.drop("row"), "signatures")
    return _build_duplicate_key_filter(
        _build_duplicate_key_filter(signatures, "length").hits(signatures), "signature"
    )


def _build_duplicate_key_filter(rows: DataFrame, key: str) -> KeyFilter:
    return KeyFilter(
        materialize(
            rows.groupBy(key).count().filter("count > 1").select(key), "shared-keys"
        ),
        key,
    )

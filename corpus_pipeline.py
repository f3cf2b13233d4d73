"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves the schema of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.exact_dedup import drop_exact_duplicates
from matinee.llm.jaccard_join import drop_near_duplicates
from matinee.llm.packing import pack_pieces, tokenize_into_pieces
from matinee.llm.quality_classifier import drop_low_quality_documents
from matinee.llm.queries import PACKING_TOKENIZER
from matinee.llm.substring_dedup import strip_duplicate_spans
from matinee.llm.tables import read_table, read_trusted_ids
from matinee.llm.tasks import small_arrow_batches, get_tokenizer_path
from matinee.session import build_session
from matinee.sources.scratch import materialize, workspace

# Keep Arrow batches small because executors retain each stage's buffers through all later stages.
_BATCH_MEGABYTES = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the documents and labels in ``sf_dir``.

    Null text is treated as empty, long text is not truncated, and duplicate rows get the same result. All rows are
    kept if there are no positive labels. Other columns pass through regardless of name; empty input gives empty output.
    """
    with small_arrow_batches(spark, _BATCH_MEGABYTES):
        return drop_low_quality_documents(
            docs,
            read_table(spark, sf_dir, "documents"),
            read_trusted_ids(spark, sf_dir),
        )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (null ids count as the smallest).

    Null and empty texts are treated as duplicates, and long texts are compared without truncation. Other columns
    pass through regardless of name; empty input gives empty output.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (null ids count as the largest).

    Null texts and texts without words are kept, long texts are compared without truncation, and duplicate rows
    are kept once. Other columns pass through regardless of name; empty input gives empty output.
    """
    with small_arrow_batches(spark, _BATCH_MEGABYTES):
        return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 35 or more words, and drop rows that contain nothing else.

    Null, empty and short texts are unchanged, long texts are searched in full, and every span of a duplicate row
    counts as a duplicate. Other columns pass through regardless of name; empty input gives empty output.
    """
    with small_arrow_batches(spark, _BATCH_MEGABYTES):
        return strip_duplicate_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces, with their token ids, into 2,048-token sequences.

    Null or empty text becomes a single end token, long text is split into multiple pieces, and duplicate rows are
    packed separately. Other columns are ignored; empty input gives empty output.
    """
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    with small_arrow_batches(spark, _BATCH_MEGABYTES):
        packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as retain_result, small_arrow_batches(
        spark, _BATCH_MEGABYTES
    ):
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return retain_result(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

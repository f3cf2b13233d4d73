"""Report queries with the signature ``function(spark, data_dir)``, each running one operator over a corpus table.

Large outputs are replaced by digests so that runs can be compared. Vocabulary files are loaded from the
directory set in ``TOKENIZER_DIR``. Where a report can be expressed in plain SQL, the equivalent DuckDB query is
defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import byte_bpe, chat
from matinee.llm.documents import WHITE_SPACE, select_texts
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.html_extraction import extract_main_text
from matinee.llm.importance_resampling import resample
from matinee.llm.jaccard_join import find_near_duplicates
from matinee.llm.packing import pack_pieces, tokenize_into_pieces
from matinee.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    featurize_documents,
)
from matinee.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from matinee.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)
from matinee.llm.substring_dedup import remove_duplicate_spans
from matinee.llm.suffix_dedup import remove_repeated_bytes
from matinee.llm.tables import is_held_out, read_table, read_trusted_ids
from matinee.llm.tasks import small_arrow_batches, get_tokenizer_path
from matinee.llm.token_counts import longest_prefix_within, count_prefix_tokens
from matinee.sources.scratch import materialize

TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many code points fit."""
    counts = count_prefix_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKEN_COUNT_MODEL)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    truncated_length = longest_prefix_within(
        F.when(over_limit, F.col("steps")), F.lit(CONTEXT_TOKENS)
    )
    report = counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit.alias("over_limit"),
        F.coalesce(truncated_length, F.length("steps")).alias("chars_within_limit"),
    )
    with small_arrow_batches(spark):
        return materialize(report, "token-counts")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    featurized = featurize_documents(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )
    model = fit_quality_model(featurized)
    scored = featurized.rows.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score(F.col("features")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_BPE_RANKS_FILE)
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    )
    report = decoded.select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )
    with small_arrow_batches(spark):
        return materialize(report, "round-trips")


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that substring deduplication removes per document, and a digest of the rest."""
    cleaned = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    single_spaced = F.trim(
        F.regexp_replace("text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse the result, and return digests of the turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    parsed = chat.format_conversations(events).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        F.array_join(chat.extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        "formatted_chars",
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = find_exact_duplicates(
        select_texts(read_table(spark, data_dir, "documents")), digest_as="text_sha256"
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failure bitmask, and results under the base and current policies."""
    return apply_policy(
        evaluate_rules(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words that each policy would keep without each of its rules."""
    return compute_rule_ablations(
        evaluate_rules(read_table(spark, data_dir, "documents"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    with small_arrow_batches(spark):
        return pack_pieces(
            pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
        )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeats_of_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes removed per document as duplicates of earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256("kept").alias("kept_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and score against the benchmark, and its rank if in the 10% sample."""
    resampled = resample(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of the longer words in the documents to its canonical spelling."""
    return find_spelling_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)

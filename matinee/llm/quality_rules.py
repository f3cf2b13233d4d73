"""Heuristic quality rules, with each document's failures recorded in a bitmask.

Text statistics and rules are evaluated once. The result of any policy version, and the contribution of each
rule, can then be derived from the stored bitmask without rescanning the text. Only built-in DataFrame
functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.documents import WHITE_SPACE, select_texts
from matinee.validation import require_choice

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position is its bit in stored results, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "very_short_words": "word_chars < 2 * n_words",
    "very_long_words": "word_chars > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
}


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned subset of :data:`RULES` used to reject documents."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        for rule in self.rules:
            require_choice("rule", rule, RULES)

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(map(rule_bit, set(self.rules)))

    def rejects(self) -> Column:
        """Return a predicate that is true when ``failures`` includes any of the policy's rules."""
        return F.col("failures").bitwiseAND(self.mask) != 0


BASE_POLICY = FilterPolicy("v1", ("too_few_words", "repeated_passages"))
CURRENT_POLICY = FilterPolicy("v2", tuple(RULES))


def rule_bit(rule: str) -> int:
    """Return the rule's bit flag in the ``failures`` column."""
    return 1 << list(RULES).index(rule)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Compute statistics for each text and record the :data:`RULES` it fails in the ``failures`` bitmask.

    The output also has ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in five-word windows that occur twice or more).

    There is one output row per input row, including duplicate rows and null ids. Null or empty text has 0 for
    every statistic and fails ``too_few_words``. A text of n words takes O(n log n) time, and there is no shuffle.
    Other columns are ignored, and empty input gives empty output.
    """
    text = F.col("text")
    stats = _bind(
        F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0),
        partial(_compute_text_stats, text),
    )
    # A generator is evaluated once per row, whereas a projection would be inlined into every downstream filter.
    stats_df = select_texts(documents).select("doc_id", F.inline(F.array(stats)))
    bits = [
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return stats_df.withColumn(
        "failures", reduce(lambda left, right: left.bitwiseOR(right), bits).cast("long")
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace the ``kept`` flag and the ``policy_version`` that produced it."""
    return rule_results.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[FilterPolicy] = (BASE_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. Empty input gives empty output.

    For each ``policy_version`` and ``rule``, count the documents ``failing`` the rule, those ``kept`` by the
    policy, and those that would be ``regained`` without the rule, along with their ``regained_words``.
    """
    mask_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule_bit(rule)).alias("bit"),
            F.col("failures").bitwiseAND(policy.mask).alias("failed"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        mask_counts.select("documents", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(failed & bit != 0, documents, 0))").alias("failing"),
            F.expr("sum(if(failed = 0, documents, 0))").alias("kept"),
            F.expr("sum(if(failed = bit, documents, 0))").alias("regained"),
            F.expr("sum(if(failed = bit, words, 0))").alias("regained_words"),
        )
    )


def _compute_text_stats(text: Column, words: Column) -> Column:
    def count_chars(character_class: str) -> Column:
        return F.octet_length(F.regexp_replace(text, f"[^{character_class}]+", ""))

    def build_stats(line_hashes: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars("A-Z"),
            "n_lines": F.size(line_hashes),
            "n_dup_lines": F.size(line_hashes) - F.size(F.array_distinct(line_hashes)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return _bind(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line)), build_stats
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that repeat within the same text, comparing windows by 64-bit hash."""

    def count_covered(window_hashes: Column) -> Column:
        windows = F.transform(
            window_hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return F.when(
            has_duplicates,
            _bind(
                _bind(F.sort_array(windows), _find_repeated_starts),
                _count_covered_words,
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _bind(hashes, count_covered)
    ).otherwise(0)


def _find_repeated_starts(by_hash: Column) -> Column:
    def has_equal_neighbour(window: Column, index: Column) -> Column:
        before = F.get(by_hash, index - 1)
        after = F.get(by_hash, index + 1)
        return window["hash"].eqNullSafe(before["hash"]) | window["hash"].eqNullSafe(
            after["hash"]
        )

    return F.sort_array(F.filter(by_hash, has_equal_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    gaps = F.transform(starts, lambda start, index: F.get(starts, index + 1) - start)
    return F.aggregate(
        gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW))
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside higher-order function lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

"""Group spelling variants under their canonical form using a permuterm index (Garfield, 1976).

Each word is suffixed with a terminator and rotated. Dropping the last letter of a rotation gives a *prefix*
that is shared by all words differing in that letter only, and that is also a full rotation of the word with
the letter deleted. Rotations are sorted by prefix, so each prefix range is a group of mutual neighbours,
bounded by the alphabet size. A single scan gives each member its neighbour count within the group and its
most frequent neighbour, without generating pairs.
"""

import hashlib
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.documents import select_texts
from matinee.llm.tasks import map_rows
from matinee.operators.ordering import with_global_row_number
from matinee.operators.skew import lookup_join
from matinee.session import repartition_across_cores
from matinee.sources.scratch import materialize, workspace
from matinee.validation import require_at_least, require_columns

# ASCII and Latin-1 letters, as the body of a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERMINATOR = "$"
# Plain-text rotations take space quadratic in the word length, so longer prefixes are hashed.
_MAX_PLAIN_PREFIX_LENGTH = 64
_ROTATION_SCHEMA = (
    "id long, prefix string, cut int, is_whole boolean, opens_run boolean"
)


def extract_word_occurrences(
    documents: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no words, texts are never truncated, duplicate rows are each counted, and
    other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    token = F.col("run")
    lowercased = F.when(
        token.rlike("[A-Z]"), F.translate(token, _UPPER_CASE, _UPPER_CASE.lower())
    ).otherwise(token)
    return (
        select_texts(documents)
        .select("doc_id", F.explode(tokens).alias("run"))
        .select("doc_id", lowercased.alias("word"))
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: int = 5,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word that meets ``min_length`` and ``min_count``.

    Two words are neighbours if their edit distance is one code point (insertion, deletion or substitution).
    A word's ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that
    neighbour is at least ``dominance`` times as frequent; otherwise it is null. Its ``root`` is the last word
    in the chain of forms.

    Null words and other columns are ignored, and empty input gives no rows. Words are never truncated; those
    longer than 64 code points are compared by SHA-256.
    """
    require_columns(occurrences.columns, ["word"], "the word occurrences")
    require_at_least(1, min_length=min_length, min_count=min_count)
    require_at_least(2, dominance=dominance)
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with workspace(occurrences.sparkSession, "spelling-variants") as persist_result:
        # Assign ids in order of preference, so the minimum id in any group is its best candidate form.
        words = with_global_row_number(
            materialize(word_counts.filter(F.col("n") >= min_count), "words"),
            [F.desc("n"), "word"],
            "id",
        )
        vocab_size, max_count, max_length = words.agg(
            F.count("*"), F.max("n"), F.max(F.length("word"))
        ).first()
        rotations = _build_plain_rotations(repartition_across_cores(words, "id"))
        if vocab_size and max_length > _MAX_PLAIN_PREFIX_LENGTH:
            rotations = rotations.union(_build_hashed_rotations(words))

        def join_vocabulary(df: DataFrame, role: str) -> DataFrame:
            lookup = words.select("id", "word", "n").toDF(
                f"{role}_id", role, f"{role}_n"
            )
            return lookup_join(
                df,
                lookup,
                f"{role}_id",
                ["id"],
                vocab_size,
                3 + (max_length or 0) // 2,
                "left",
            )

        candidates = join_vocabulary(
            words.join(_find_neighbours(rotations), "id", "left"), "form"
        )
        is_dominant = F.col("form_n") >= dominance * F.col("n")
        word_forms = candidates.withColumns(
            {
                name: F.when(is_dominant, F.col(name))
                for name in ("form_id", "form", "form_n")
            }
        )
        word_forms = materialize(word_forms.fillna({"n_near": 0}), "word-forms")
        depth = math.log(max(max_count or 0, min_count) / min_count, dominance)
        word_roots = join_vocabulary(
            word_forms.join(
                _resolve_roots(word_forms, vocab_size, depth), "id", "left"
            ),
            "root",
        )
        return persist_result(
            word_roots.select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def _build_plain_rotations(words: DataFrame) -> DataFrame:
    """Generate each rotation in full and, if it ends in a letter, with that letter dropped.

    ``cut`` is the number of letters after the terminator. ``opens_run`` is set only for the first letter in a
    run of identical letters, because deleting any of them gives the same shorter word.
    """
    word = F.col("word")
    cut = F.col("cut")
    length = F.length("word")

    def build_rotations(n_skipped: int, opens_run: Column) -> DataFrame:
        cuts = F.explode(F.sequence(F.lit(0), length - n_skipped)).alias("cut")
        prefix = F.concat(
            F.substr(word, cut + n_skipped + 1), F.lit(_TERMINATOR), F.left(word, cut)
        )
        exploded = words.filter(length - n_skipped <= _MAX_PLAIN_PREFIX_LENGTH).select(
            "id", "word", cuts
        )
        columns = {
            "prefix": prefix,
            "cut": cut,
            "is_whole": F.lit(n_skipped == 0),
            "opens_run": opens_run,
        }
        return exploded.select(
            "id", *(value.alias(name) for name, value in columns.items())
        )

    differs_from_previous = (cut == 0) | (
        F.substr(word, cut, F.lit(1)) != F.substr(word, cut + 1, F.lit(1))
    )
    return build_rotations(0, F.lit(False)).union(
        build_rotations(1, differs_from_previous)
    )


def _build_hashed_rotations(words: DataFrame) -> DataFrame:
    """Like :func:`_build_plain_rotations` for long prefixes, hashing each side of the terminator in linear time."""

    def compute_prefix_digests(letters: str) -> list[str]:
        hasher = hashlib.sha256()
        digests = [hasher.hexdigest()]
        for letter in letters:
            hasher.update(letter.encode())
            digests.append(hasher.hexdigest())
        return digests

    def generate_rotations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for word_id, word in rows:
            prefix_digests = compute_prefix_digests(word)
            suffix_digests = compute_prefix_digests(word[::-1])[::-1]
            for cut in range(len(word) + 1):
                yield word_id, suffix_digests[cut] + _TERMINATOR + prefix_digests[
                    cut
                ], cut, True, False
                if cut < len(word) and len(word) - 1 > _MAX_PLAIN_PREFIX_LENGTH:
                    opens_run = cut == 0 or word[cut - 1] != word[cut]
                    yield word_id, suffix_digests[
                        cut + 1
                    ] + _TERMINATOR + prefix_digests[cut], cut, False, opens_run

    long_words = words.filter(F.length("word") > _MAX_PLAIN_PREFIX_LENGTH).select(
        "id", "word"
    )
    return map_rows(
        repartition_across_cores(long_words, "id"),
        generate_rotations,
        _ROTATION_SCHEMA,
        by="word",
    )


def _find_neighbours(rotations: DataFrame) -> DataFrame:
    """Return ``id, n_near, form_id`` for each word that has neighbours.

    ``form_id`` is the minimum id among the word and its neighbours. A substitution appears in exactly one
    prefix range. An insertion is counted only in the range where the inserted letter starts a run.
    """
    prefix_window = Window.partitionBy("prefix", "cut")
    prefix_stats = rotations.withColumns(
        {
            "best": F.min("id").over(prefix_window),
            "members": F.count("*").over(prefix_window),
            "shorter": F.count_if("is_whole").over(prefix_window),
            "insertions": F.count_if("opens_run").over(prefix_window),
        }
    )
    n_neighbours = F.expr(
        "if(is_whole, insertions, members - 1 - if(opens_run, 0, shorter))"
    )
    return (
        prefix_stats.filter("members > 1")
        .groupBy("id")
        .agg(F.sum(n_neighbours).alias("n_near"), F.min("best").alias("form_id"))
    )


def _resolve_roots(word_forms: DataFrame, size: int, depth: float) -> DataFrame:
    """Resolve ``id, root_id`` for words with a form by pointer jumping; ``depth`` bounds the chain length."""
    links = word_forms.filter("form_id IS NOT NULL").selectExpr(
        "id", "form_id AS root_id"
    )
    for _ in range(math.ceil(math.log2(max(round(depth), 1)))):
        joined = lookup_join(
            links, links.toDF("root_id", "further"), "root_id", ["id"], size, how="left"
        )
        links = materialize(
            joined.select("id", F.coalesce("further", "root_id").alias("root_id")),
            "word-roots",
        )
    return links

"""Tests for numeric, title, genre and random sampling column expressions. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from matinee.functions import parsing, text
from matinee.functions.numeric import RatingScale, deterministic_uniform
from tests.helpers import configured, create_df


def evaluate(spark, column_fn, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_id_truncates_toward_zero_with_64_bit_precision(spark, ansi):
    expected = {
        "7": 7,
        "+7.9": 7,
        "-7.9": -7,
        " 007\t": 7,
        "7.": 7,
        ".7e1": 7,
        ".5": 0,
        "1e-999999999": 0,
        "7.99999999999999999999999": 7,
        "9007199254740993.0": 2**53 + 1,
        "9007199254740993e0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    out_of_range = ["9223372036854775808", "1e19", "1e999999999"]
    malformed = ["7d", "7f", "0x7", "7,0", "１２", "7\xa0", ".", "e1", " ", "7 7"]
    expected |= dict.fromkeys(out_of_range + malformed)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parsing.parse_id, expected) == expected


def test_out_of_range_unix_timestamps_parse_to_null(spark):
    expected = {
        "9e9": 9 * 10**9,
        "-1.9": -1,
        "9000000001": None,
        "1500000000000": None,
        "Infinity": None,
    }
    assert evaluate(spark, parsing.parse_unix_seconds, expected) == expected


def test_missing_value_markers_require_exact_match(spark):
    expected = {
        None: True,
        "": True,
        "None": True,
        "n/a": True,
        " ": False,
        "Null": False,
        "NA ": False,
    }
    assert evaluate(spark, parsing.is_missing, expected) == expected


def test_only_trailing_year_is_extracted_from_title(spark):
    expected = {
        "Heat(1995)": (1995, "Heat"),
        "\u3000Twice (1990) (1995)\xa0\n": (1995, "Twice (1990)"),
        "(0042)": (42, ""),
        "Late (1999) [restored]": (None, "Late (1999) [restored]"),
        "Wide (１９９９)": (None, "Wide (１９９９)"),
    }
    actual = evaluate(
        spark,
        lambda title: F.struct(
            text.release_year(title), text.strip_release_year(title)
        ),
        expected,
    )
    assert actual == expected


def test_genre_parsers_apply_different_normalisation(spark):
    raw = "Saga| saga\xa0||Saga|(no genres listed)"
    placeholder = "(no genres listed)"
    assert evaluate(spark, text.genre_pieces, [raw, placeholder]) == {
        raw: ["Saga", " saga\xa0", placeholder],
        placeholder: [placeholder],
    }
    assert evaluate(spark, text.genre_terms, [raw, placeholder]) == {
        raw: ["saga"] * 3,
        placeholder: [],
    }
    assert evaluate(spark, text.genre_set, [raw, placeholder]) == {
        raw: ["Saga", "saga", placeholder],
        placeholder: [],
    }
    assert evaluate(spark, text.genre_set, [None]) == {None: []}


def test_preference_set_ignores_case_order_and_duplicates(spark):
    expected = {
        "Saga,Farce": ["farce", "saga"],
        " FARCE\xa0,,saga,Saga": ["farce", "saga"],
        " , ": [],
        None: [],
    }
    assert evaluate(spark, text.preference_set, expected) == expected


def test_samples_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(100_000).select(
        deterministic_uniform(42, "one", "id").alias("a"),
        deterministic_uniform(42, "two", "id").alias("b"),
    )
    low, high, fraction, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(int(a < 0.3))", "corr(a, b)"
    ).first()
    assert 0 <= low < high < 1
    assert (fraction, correlation) == pytest.approx((0.3, 0), abs=0.01)


def test_rating_scale_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="must rise"):
        RatingScale(5, 1)

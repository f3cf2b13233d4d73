"""Small edge-case corpora for tests. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key_id key_hash kept n_words features size spans piece count _salt a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  spaces   and\ttabs \n\n\n end ",
    "It's they're WE'LL i'd !!!'s ''re",
    "naïve Straße ΟΔΥΣΣΕΥΣ İstanbul é ́x ﬁ ½ ² µ ÿ",
    "no break em\x85next\x1cfile​zero﻿ \x00 nul",
    "漢字かな交じり文 😀👩‍👩‍👧 \U00013000 \U000323b0\U000323b1x",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x41> ▁ ▁▁a",
    "line;\r\nline;\r\n\r\n1234567890 3.14 #tag <b>&amp;</b> $5 100% a|b *",
    " " * 70 + "a" * 300 + "=" * 200,
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random words built from syllables, with occasional line breaks."""
    rng = random.Random(seed)
    syllables = ["an", "ble", "ción", "der", "é", "ing", "ou", "sch", "th", "ü"]
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice("       \n") for word in words).strip()


def make_edge_case_rows(long_words=30_000):
    """Return ``(doc_id, text)`` rows with edge-case texts, a very long text, and null, duplicate and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", long_words)]))
    return rows + [
        (None, generate_text(1, 50)),
        (None, None),
        (5, generate_text(2, 50)),
        *[(2**63 - 1, generate_text(3, 50))] * 2,
        (-1, "x"),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns that collide with the operators' internal names."""
    df = create_df(spark, "doc_id bigint, text string", rows)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def to_multiset(rows):
    """Count the occurrences of each row in an iterable or DataFrame."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(sql, data_dir, table_name="documents"):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(sql).to_arrow_table()

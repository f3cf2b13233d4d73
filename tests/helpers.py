"""Helpers for building test inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.queries.sql import build_statement
from matinee.sources.tables import SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


@contextmanager
def configured(spark, settings):
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def collect_lists_by_key(df, key="user_id"):
    """Collect ``{key: [(movie_id, score), ...]}`` from recommendations stored as arrays or one row per entry."""
    if "list_rank" not in df.columns:
        return {row[key]: list(zip(row.movie_ids, row.scores)) for row in df.collect()}
    result = {}
    for row in sorted(df.collect(), key=lambda row: row.list_rank):
        result.setdefault(row[key], []).append((row.movie_id, row.score))
        assert len(result[row[key]]) == row.list_rank
    return result


def assert_same_lists(actual, expected):
    assert {key: get_movie_ids(entries) for key, entries in actual.items()} == {
        key: get_movie_ids(entries) for key, entries in expected.items()
    }
    for key, entries in expected.items():
        assert [score for _, score in actual[key]] == pytest.approx(
            [score for _, score in entries], abs=1e-9
        )


def get_movie_ids(entries):
    return [movie_id for movie_id, _ in entries]


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match within floating-point tolerance, ignoring row order."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def run_statement(name, data_dir):
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(build_statement(name)).to_arrow_table()


def rmse(errors):
    errors = list(errors)
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


def read_csv_rows(csv_dir):
    """Read the rows of every CSV file in a directory, in filename order, without Spark."""
    records = []
    for path in sorted(Path(csv_dir.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def _sort_rows(table):
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple).astype(object)
        elif pa.types.is_timestamp(field.type):
            pdf[field.name] = table[field.name].cast(pa.int64()).to_pandas()
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return pdf.sort_values(sort_columns).reset_index(drop=True)

"""Tests that CSV parsing is independent of line endings, file size and input splits. All data is synthetic."""

import csv as plain_csv
import io
import random
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matinee.plans.cleaning import Delivery
from matinee.plans.intake import ingest_raw_files
from matinee.sources import csv, csv_records
from matinee.sources.csv_records import records
from matinee.validation import DataCheckError
from tests.helpers import configured

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LINE_ENDINGS = {
    "LF": ["\n"],
    "CRLF": ["\r\n"],
    "mixed": ["\r\n", "\n", "\n", "\r", "\r\n\r\n", "\n \n"],
}

SINGLE_LINE_VALUES = [
    "a",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '","',
    " both ",
    "\\",
    '\\"',
    "#x",
    "🎬",
    "﻿x",
    "a￿b",
    None,
]
MULTILINE_VALUES = [
    "one\ntwo",
    "one\r\ntwo",
    "end\r",
    "\n",
    "\n\n \n",
    '"\n"',
    'a\n1,"b",c\n',
    "\r\r\n",
    "row\n" * 400,
]


def field(text):
    return (
        '"' + text.replace('"', '""') + '"'
        if text and set(text) & set(',"\r\n')
        else text or ""
    )


def write(path, rows, endings):
    """Write rows as CSV, cycling through `endings`. The last record has no line ending."""
    lines = [",".join(map(field, row)) for row in rows]
    path.write_bytes(
        ("".join(map("".join, zip(lines[:-1], cycle(endings)))) + lines[-1]).encode()
    )
    return str(path)


@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES],
    ids=["one line", "quoted breaks"],
)
@pytest.mark.parametrize("endings", LINE_ENDINGS)
def test_records_and_positions_do_not_depend_on_line_endings_or_splits(
    spark, tmp_path, endings, texts
):
    rows = [(first, last) for first in texts for last in texts]
    schema = "first string, last string"
    path = write(
        tmp_path / "rows.csv", [("first", "last"), *rows], LINE_ENDINGS[endings]
    )
    assert sorted(
        map(tuple, csv.read_csv(spark, path, schema).collect()), key=repr
    ) == sorted(rows, key=repr)
    with configured(spark, {MAX_PARTITION_BYTES_KEY: 1201}):
        numbered_df = csv.read_csv(spark, path, schema, position="place")
    assert sorted(numbered_df.collect(), key=lambda row: row.place) == [
        (*row, i) for i, row in enumerate(rows, start=1)
    ]


def test_large_split_is_scanned_in_smaller_chunks(spark, tmp_path):
    path = write(tmp_path / "long.csv", [(str(i),) for i in range(300_000)], ["\n"])
    records_df = records(spark, path)
    lines_per_task = [
        pq.read_metadata(uri.removeprefix("file://")).num_rows
        for uri in records_df.inputFiles()
    ]
    assert max(lines_per_task) < sum(lines_per_task) == 300_000
    assert records_df.filter("text = string(position)").count() == 300_000


def test_larger_files_get_more_tasks_and_records_may_span_sections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_SECTION_LINES", 7)
    monkeypatch.setattr(csv_records, "_BYTES_PER_TASK", 1000)
    rows = [(first, last) for first in MULTILINE_VALUES for last in MULTILINE_VALUES]
    for name in ("a.csv", "b.csv"):
        write(tmp_path / name, [("first", "last"), *rows], LINE_ENDINGS["mixed"])
    numbered_df = csv.read_csv(
        spark, f"{tmp_path}/*.csv", "first string, last string", position="place"
    )
    assert len(numbered_df.inputFiles()) > 50
    expected = [(*row, i) for i, row in enumerate(2 * rows, start=1)]
    assert sorted(numbered_df.collect(), key=lambda row: row.place) == expected


def test_record_boundaries_match_stdlib_parser_with_unescaped_quotes(spark, tmp_path):
    content = (
        "h\n"
        + "".join(
            random.Random(0).choices(['"', '"', ",", "a", "\n", "\r\n", "\r"], k=4000)
        )
        + 'a"a\n'
    )
    (tmp_path / "noise.csv").write_bytes(content.encode())
    with configured(spark, {MAX_PARTITION_BYTES_KEY: 97}):
        records_df = records(spark, str(tmp_path))
    parsed = [
        list(plain_csv.reader(io.StringIO(row.text, newline="")))
        for row in records_df.orderBy("position").collect()
    ]
    assert parsed == [
        [row] for row in plain_csv.reader(io.StringIO(content, newline="")) if row
    ]


@pytest.mark.parametrize(
    "note", ["fine", "two\r\nlines"], ids=["one line", "quoted breaks"]
)
@pytest.mark.parametrize("size", [1000, 300_000], ids=["25 KB", "9 MB"])
def test_reads_all_rows_when_line_ending_changes_mid_file(spark, tmp_path, size, note):
    rows = [
        (str(i), note if i % 100 == 7 else "", "1", "4.5", "1700000000")
        for i in range(size)
    ]
    header = ("userId", "note", "movieId", "rating", "timestamp")
    endings = ["\r\n"] * (size // 2) + ["\n"] * size
    path = write(tmp_path / "ratings.csv", [header, *rows], endings)
    for ratings_df in (
        csv.read_raw_ratings(spark, path),
        csv.read_ratings(spark, path),
    ):
        valid_df = ratings_df.filter("string(rated_at) = '1700000000'").withColumn(
            "task", F.spark_partition_id()
        )
        num_users, num_rows, num_partitions = valid_df.selectExpr(
            "count(DISTINCT user_id)", "count(*)", "count(DISTINCT task)"
        ).first()
        assert num_users == num_rows == size
        assert num_partitions > 1 or size == 1000


def test_files_without_multiline_fields_are_scanned_directly(spark, tmp_path):
    path = write(
        tmp_path / "movies.csv",
        [("movie_id", "title", "genres"), ("1", 'A, "B"', "Saga")],
        ["\r\n"],
    )
    assert [
        uri.rsplit("/", 1)[1] for uri in csv.read_movies(spark, path).inputFiles()
    ] == ["movies.csv"]


def test_reads_multiline_header_after_blank_lines(spark, tmp_path):
    (tmp_path / "wide.csv").write_bytes(
        '﻿\r\n\nmovie_id,"a`\r\nb",,genres\r\n1,x,y,Saga\n'.encode()
    )
    movie = csv.read_movies(spark, str(tmp_path)).first()
    assert movie.asDict() == {
        "movie_id": 1,
        "genres": "Saga",
        "a`\r\nb": "x",
        "_c2": "y",
    }


def test_rejects_unterminated_quote(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movie_id,title,genres\n1,A,Saga\n2,"B,Saga\n3,C,Saga\n'
    )
    with pytest.raises(
        DataCheckError, match="movies.csv ends inside a quoted field of record 2"
    ):
        csv.read_movies(spark, str(tmp_path))


def test_validates_headers_and_values_with_multiline_fields(spark, tmp_path):
    write(tmp_path / "a.csv", [("movie_id", "genres"), ("one", "A\nB")], ["\n"])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv.read_movies(spark, str(tmp_path)).collect()
    write(tmp_path / "b.csv", [("genres", "movie_id"), ("A", "2")], ["\n"])
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_csv(spark, str(tmp_path), "genres string").collect()


def test_ingestion_keeps_all_records_in_same_order_as_cleaning(spark, tmp_path):
    movies = [
        ("2", "First\r\n", "A"),
        (None, None, None),
        ("2", " Second", "NA"),
        ("x", "na", "A"),
        ("x", "na", "A"),
    ]
    ratings = [("1", "2", "4,5", "0"), ("1", "2", "3", "5")]
    paths = (
        write(
            tmp_path / "movies.csv",
            [("movieId", "title", "genres"), *movies],
            ["\r\n", "\n"],
        ),
        write(
            tmp_path / "ratings.csv",
            [("userId", "movieId", "rating", "timestamp"), *ratings],
            ["\n", "\r\n"],
        ),
    )
    ingested_df = ingest_raw_files(spark, *paths, str(tmp_path / "out"))
    movies[2] = ("2", " Second", None)
    assert ingested_df.orderBy("table_name", "record_no").collect() == [
        *(
            ("movies_raw", record_no, *row, None, None, None)
            for record_no, row in enumerate(movies, start=1)
        ),
        ("ratings_raw", 1, "2", None, None, "1", "4,5", "0"),
        ("ratings_raw", 2, "2", None, None, "1", "3", "5"),
    ]
    assert sorted(
        pq.read_table(tmp_path / "out" / "movies_raw")["record_no"].to_pylist()
    ) == [1, 2, 3, 4, 5]

    delivery = Delivery.from_files(spark, *paths)
    assert (delivery.report.movies_input_rows, delivery.report.ratings_input_rows) == (
        5,
        2,
    )
    assert [row.title for row in delivery.movies.collect()] == ["First\r\n"]


def test_ingestion_writes_no_output_if_file_or_column_is_missing(spark, tmp_path):
    movies_path = write(
        tmp_path / "movies.csv", [("movie_id", "title", "genres")], ["\n"]
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        ingest_raw_files(
            spark, movies_path, str(tmp_path / "absent.csv"), str(tmp_path / "out")
        )
    with pytest.raises(ValueError, match="rated_at, rating, user_id"):
        ingest_raw_files(spark, movies_path, movies_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

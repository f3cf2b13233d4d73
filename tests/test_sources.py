"""Tests for CSV I/O, versioned outputs and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matinee.operators.catalog import Catalog
from matinee.sources import csv
from matinee.sources.scratch import (
    job_scope,
    keeps_only_result,
    materialize,
    scratch_path,
    scratch_scope,
    workspace,
)
from tests.helpers import configured, read_csv_rows, create_df

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "one\ntwo",
    "one\r\ntwo",
    "end\r",
    "\n",
    "  both  ",
    "\t",
]
EDGE_CASE_TEXTS += [
    "\\",
    '\\"',
    "#x",
    "🎬",
    "NA",
    "a\x00b",
    "\x00",
    "\ufeffx",
    "a\u2028b\x85",
    ' "a" ',
    '","',
]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = [
        (value, number, value)
        for number, value in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    source_df = create_df(spark, "first string, number int, last string", rows)
    path = csv.write_csv(source_df, str(tmp_path))
    assert (
        sorted(
            csv.read_csv(spark, path, source_df.schema).collect(),
            key=lambda row: row.number,
        )
        == rows
    )
    assert {record["last"] for record in read_csv_rows(path)} == {*EDGE_CASE_TEXTS, ""}


def test_resolves_columns_by_name_and_alias(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "\ufeffrating,note,movieId,userId\r\n4.5,hi,7,1\r\n", encoding="utf-8"
    )
    ratings_df = csv.read_ratings(spark, str(tmp_path / "ratings.csv"))
    assert ratings_df.first().asDict() == {
        "user_id": 1,
        "movie_id": 7,
        "rating": 4.5,
        "rated_at": 0,
    }


def test_read_error_reports_missing_file_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        csv.read_raw_ratings(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "short.csv").write_text("rating\n4\n")
    with pytest.raises(ValueError, match="movie_id, rated_at, user_id"):
        csv.read_raw_ratings(spark, str(tmp_path / "short.csv"))


@pytest.mark.parametrize("more", ["", ",note1,note2"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, more):
    (tmp_path / "a.csv").write_text(f"user_id,movie_id,rating{more}\n1,2,3{more}\n")
    (tmp_path / "b.csv").write_text(f"movie_id,user_id,rating{more}\n1,2,3{more}\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_ratings(spark, str(tmp_path)).collect()


def test_single_file_allows_empty_and_duplicate_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",user_id,movie_id,rating,Note,note\n0,1,2,3,a,b\n")
    assert csv.read_ratings(spark, str(tmp_path)).collect() == [(1, 2, 3, 0)]


@pytest.mark.parametrize("genres", ['"A, ""B"""', '"A\nB"'])
def test_large_file_is_partitioned_even_with_multiline_fields(spark, tmp_path, genres):
    lines = [
        "movieId,title,genres",
        *(f'{movie_id},12" Single,{genres}' for movie_id in range(300)),
    ]
    (tmp_path / "movies.csv").write_text("\n".join(lines))
    conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 100,
    }
    with configured(spark, conf):
        movies_df = csv.read_movies(spark, str(tmp_path / "movies.csv"))
        rows = movies_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.movie_id for row in rows) == list(range(300))
    assert {row[1:3] for row in rows} == {
        ('12" Single', genres[1:-1].replace('""', '"'))
    }
    assert len({row.task for row in rows}) > 1


def test_lines_are_numbered_by_file_name_and_position(spark, tmp_path):
    for name, users in {
        "b.csv": range(500, 3, -1),
        "a.csv": [9, 1],
        "c.csv": [2],
    }.items():
        lines = [
            "userId,recommendation1,recommendation2",
            *(f"{user},," for user in users),
        ]
        (tmp_path / name).write_text("\n".join(lines))
    numbered_df = csv.read_template(spark, str(tmp_path)).select("line_no", "user_id")
    assert sorted(numbered_df.collect()) == list(
        enumerate([9, 1, *range(500, 3, -1), 2], start=1)
    )


def test_output_is_overwritten_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path / "new" / "numbers")
    csv.write_csv(spark.range(3), output_dir)
    csv.write_csv(spark.range(1), output_dir)
    with pytest.raises(Exception, match="stopped"):
        csv.write_csv(
            spark.range(9).filter(F.assert_true(F.col("id") < 5, "stopped").isNull()),
            output_dir,
        )
    assert csv.read_csv(spark, output_dir, "id bigint").collect() == [(0,)]
    assert spark.read.csv(output_dir, header=True).collect() == [("0",)]
    (backup_dir,) = Path(output_dir, "_matinee").iterdir()
    assert len(read_csv_rows(str(backup_dir))) == 3


def test_does_not_overwrite_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("id\n7\n")
    with pytest.raises(FileExistsError):
        csv.write_csv(spark.range(3), str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "part-0.csv"]


def test_rejects_output_without_success_marker(spark, tmp_path):
    csv.write_csv(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        csv.read_csv(spark, str(tmp_path), "id bigint")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or scratch_path(spark, "probe").startswith(
        checkpoint_dir
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_file = materialize(spark.range(3), "inner").inputFiles()[0]
        assert Path(inner_file.removeprefix("file:")).exists()
    assert not Path(inner_file.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_analysis_deletes_intermediates_and_keeps_result_and_outputs(spark, inputs):
    artifacts = {}

    @keeps_only_result
    def run_analysis(spark, data_dir):
        artifacts["step"] = materialize(spark.range(5), "step")
        artifacts["output"] = csv.write_csv(artifacts["step"], inputs.output_dir())
        return artifacts["step"].filter("id > 2")

    assert sorted(run_analysis(spark, inputs.data_dir).collect()) == [(3,), (4,)]
    assert not Path(artifacts["step"].inputFiles()[0].removeprefix("file:")).exists()
    assert csv.read_csv(spark, artifacts["output"], "id bigint").count() == 5


def test_workspace_keeps_only_its_results(spark):
    with workspace(spark, "job") as keep:
        intermediate_df = materialize(spark.range(3), "step")
        result_df = keep(intermediate_df.filter("id > 0"))
    assert not Path(intermediate_df.inputFiles()[0].removeprefix("file:")).exists()
    assert result_df.count() == 2


def test_job_scope_deletes_materialized_properties(spark):
    with job_scope(spark):
        with scratch_scope(spark):
            features_df = Catalog(
                create_df(spark, "movies", [(1, "A", "Saga")])
            ).genre_features
        assert features_df.count() == 1
    assert not Path(features_df.inputFiles()[0].removeprefix("file:")).exists()

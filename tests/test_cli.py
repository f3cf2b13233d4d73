"""End-to-end CLI tests from raw files to recommendations, with each job reading its upstream job's output."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from matinee.cli import main
from matinee.evaluation.evaluator import METRICS
from matinee.sources.csv import HEADER_ALIASES
from tests.helpers import read_csv_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command, **options):
    flags = {f"--{name.replace('_', '-')}": value for name, value in options.items()}
    return main(
        [
            command,
            *(
                flag if value is True else f"{flag}={value}"
                for flag, value in flags.items()
            ),
        ]
    )


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Write one CSV file per input table with aliased headers and no line numbers, then run `clean` and `split`."""
    data_dir = tmp_path_factory.mktemp("files")
    alias_by_column = {column: alias for alias, column in HEADER_ALIASES.items()}
    for name in ("movies_raw", "ratings_raw", "target_users"):
        table = (
            pq.read_table(f"{odd_dir}/{name}.parquet")
            .sort_by("line_no")
            .drop_columns("line_no")
        )
        header = [alias_by_column.get(column, column) for column in table.column_names]
        pyarrow.csv.write_csv(table.rename_columns(header), data_dir / name)
    raw_paths = {"movies": data_dir / "movies_raw", "ratings": data_dir / "ratings_raw"}
    assert run("clean", **raw_paths, output_dir=data_dir, tfidf=True) == 0
    assert run("split", ratings=data_dir / "ratings_cleaned", output_dir=data_dir) == 0
    return data_dir


@pytest.fixture(scope="module")
def fitted_on(folder):
    return {"train": folder / "train", "movies": folder / "movies_cleaned"}


def test_cleaning_csv_files_matches_cleaning_tables(folder, inputs):
    output_rows = read_csv_rows(str(folder / "movies_cleaned"))
    expected = sorted(inputs.delivered_movies().select("movie_id", "title").collect())
    assert [(int(row["movie_id"]), row["title"]) for row in output_rows] == expected


def test_clean_failure_prints_error_and_exits_nonzero(folder, tmp_path, capsys):
    paths = {
        "movies": folder / "movies_raw",
        "ratings": folder / "ratings_raw",
        "output_dir": tmp_path,
    }
    assert run("clean", **paths, strict=True, max_orphan_ratio=0) == 1
    assert "orphan_ratio" in capsys.readouterr().err
    assert run("clean", **paths | {"ratings": folder / "absent"}) == 1
    assert run("clean", **paths, half_life_days=0) == 1
    assert list(tmp_path.iterdir()) == []


def test_evaluate_prints_metrics_and_recommendations_from_saved_features(
    folder, fitted_on, capsys
):
    options = {"model": "hybrid", "top_n": 3, "min_history": 3, "user_id": 424242}
    assert (
        run("evaluate", **fitted_on, validation=folder / "validation", **options) == 0
    )
    metrics_output, _, table_output = capsys.readouterr().out.partition("+-")
    metrics = dict(line.split(": ") for line in metrics_output.splitlines())
    assert all(float(metrics[name]) > 0 for name in METRICS)
    assert table_output.count("cold_start_fallback:blended") == 3


def test_recommend_uses_cold_start_fallback_for_unknown_user(fitted_on, capsys):
    assert (
        run(
            "recommend",
            **fitted_on,
            model="knn",
            user_id=424242,
            top_n=4,
            preferred_genres="Saga",
        )
        == 0
    )
    assert (
        capsys.readouterr().out.count("cold_start_fallback:popular_genre_coverage") == 4
    )
    assert run("recommend", **fitted_on) == 1


def test_export_preserves_template_header_and_row_order(folder, fitted_on, inputs):
    assert (
        run(
            "export",
            **fitted_on,
            model="knn",
            template=folder / "target_users",
            output_dir=folder,
        )
        == 0
    )
    output_rows = read_csv_rows(str(folder / "recommendation_titles"))
    template_rows = sorted(inputs.table("target_users").collect())
    assert [int(row["userId"]) for row in output_rows] == [
        row.user_id for row in template_rows
    ]


def test_tune_saves_best_result(folder, fitted_on, tmp_path, capsys):
    options = {
        "models": "knn",
        "metric": "novelty_at_k",
        "max_trials": 2,
        "trials_at_once": 2,
        "output_dir": tmp_path,
    }
    assert run("tune", **fitted_on, validation=folder / "validation", **options) == 0
    assert '"neighbors":60' in capsys.readouterr().out
    assert len(list(tmp_path.glob("knn/best_result/*.json"))) == 1


def test_merge_initializes_store(folder, tmp_path, capsys):
    assert (
        run(
            "merge",
            movies=folder / "movies_raw",
            ratings=folder / "ratings_raw",
            store=tmp_path,
        )
        == 0
    )
    assert capsys.readouterr().out.count("inserted") == 2


def test_new_batch_updates_saved_knn_model(folder, inputs, tmp_path, capsys):
    raw_paths = {"movies": folder / "movies_raw", "ratings": folder / "ratings_raw"}
    assert (
        run("update-neighbors", **raw_paths, train=folder / "train", store=tmp_path)
        == 0
    )
    assert capsys.readouterr().out.startswith(
        f"ratings: {inputs.delivery().ratings.count()}\n"
    )


def test_stream_processes_available_data_and_stops(inputs, world, tmp_path, capsys):
    inputs.table("ratings").write.parquet(str(tmp_path / "arrivals"))
    assert (
        run("stream-users", arrivals=tmp_path / "arrivals", store=tmp_path / "store")
        == 0
    )
    assert capsys.readouterr().out == f"rows: {len(world.by_user)}\n"

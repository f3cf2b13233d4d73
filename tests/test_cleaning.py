"""Tests for the cleaning job and its strict-mode data quality thresholds."""

import pytest

from matinee.plans.cleaning import CleaningSettings, Delivery, QualityThresholdError
from tests.helpers import read_csv_rows, create_df


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    (input_dir / "movies.csv").write_text(
        'movieId,title,genres\n8,"Harbour, The (2011)",Saga|Farce\n5,Lantern (1987),\n8.5,Recut (2012),Quest\n'
    )
    (input_dir / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n3,5,3.0,604800\n3,8,1.5,100\n3,8,4.0,0604800.9\n3,77,5,10\n1,5,2.5,0\n"
    )
    return Delivery.from_files(
        spark, str(input_dir / "movies.csv"), str(input_dir / "ratings.csv")
    )


def test_report_accounts_for_every_row(delivery):
    report = delivery.report
    assert (
        report.movies_input_rows,
        report.movies_rows_removed_duplicates,
        report.movies_output_rows,
    ) == (3, 1, 2)
    assert (
        report.orphan_ratings_removed,
        report.duplicate_ratings_removed,
        report.ratings_output_rows,
    ) == (1, 1, 3)
    assert (report.orphan_ratio, report.duplicate_ratio) == (0.2, 0.2)


def test_output_files_are_sorted_and_include_features(delivery, tmp_path):
    result = delivery.save(
        str(tmp_path / "new"), CleaningSettings(tfidf=True, half_life_days=7)
    )
    lantern, harbour = read_csv_rows(result.movies_path)
    assert lantern["genres"] == "(no genres listed)"
    assert (lantern["genre_(no genres listed)"], lantern["genre_Saga"]) == ("1", "0")
    assert (harbour["title_clean"], harbour["release_year"], harbour["genre_Saga"]) == (
        "Harbour, The",
        "2011",
        "1",
    )
    assert float(harbour["genre_tfidf_saga"]) == pytest.approx(0.5**0.5)

    columns = [
        "user_id",
        "movie_id",
        "rating",
        "rating_day_of_week",
        "rating_mean_centered",
        "time_decay_weight",
    ]
    assert [
        [float(record[name]) for name in columns]
        for record in read_csv_rows(result.ratings_path)
    ] == [
        [1, 5, 2.5, 3, 0, 0.5],
        [3, 5, 3.0, 3, -0.5, 1],
        [3, 8, 4.0, 3, 0.5, 1],
    ]


def test_optional_features_can_be_disabled(delivery, tmp_path):
    result = delivery.save(str(tmp_path), CleaningSettings(time_decay=False))
    assert "time_decay_weight" not in read_csv_rows(result.ratings_path)[0]
    assert "genre_tfidf_saga" not in read_csv_rows(result.movies_path)[0]


def test_wide_output_has_one_column_per_feature(spark, tmp_path):
    genres = [f"G{i}" for i in range(2500)]
    movies_df = create_df(
        spark,
        "movies_raw",
        [(1, "1", "Most", "|".join(genres[1:])), (2, "2", "One", genres[0])],
    )
    result = Delivery(movies_df, create_df(spark, "ratings_raw", [])).save(
        str(tmp_path), CleaningSettings(tfidf=True)
    )
    multi_genre_row, single_genre_row = read_csv_rows(result.movies_path)
    assert len(multi_genre_row) == 5 + 5000
    assert [
        name for name in list(single_genre_row)[5:] if float(single_genre_row[name])
    ] == ["genre_G0", "genre_tfidf_g0"]
    assert [
        name for name in list(multi_genre_row)[5:] if not float(multi_genre_row[name])
    ] == ["genre_G0", "genre_tfidf_g0"]


def test_output_names_are_configurable_and_rerun_overwrites(spark, delivery, tmp_path):
    for _ in range(2):
        delivery.save(
            str(tmp_path),
            CleaningSettings(movies_name="films.csv", ratings_name="stars"),
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["films.csv", "stars"]
    assert spark.read.csv(str(tmp_path / "stars"), header=True).count() == 3


@pytest.mark.parametrize(
    ("orphans", "duplicates", "message"),
    [
        (0.1, 0.1, "orphan_ratio 0.2 is above the limit 0.1"),
        (0.2, 0.15, "duplicate_ratio 0.2 is above the limit 0.15"),
    ],
)
def test_strict_mode_failure_writes_no_output(
    delivery, tmp_path, orphans, duplicates, message
):
    settings = CleaningSettings(
        strict=True, max_orphan_ratio=orphans, max_duplicate_ratio=duplicates
    )
    with pytest.raises(QualityThresholdError, match=message):
        delivery.save(str(tmp_path), settings)
    assert list(tmp_path.iterdir()) == []


def test_ratio_equal_to_threshold_passes(delivery, tmp_path):
    result = delivery.save(
        str(tmp_path),
        CleaningSettings(strict=True, max_orphan_ratio=0.2, max_duplicate_ratio=0.2),
    )
    assert len(read_csv_rows(result.ratings_path)) == 3


def test_empty_input_reports_zeros(spark, tmp_path):
    result = Delivery(
        create_df(spark, "movies_raw", []), create_df(spark, "ratings_raw", [])
    ).save(str(tmp_path))
    assert set(vars(result.report).values()) == {0}


@pytest.mark.parametrize(
    "setting",
    [{"half_life_days": 0}, {"max_orphan_ratio": 1.5}, {"max_duplicate_ratio": -0.1}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        CleaningSettings(**setting)

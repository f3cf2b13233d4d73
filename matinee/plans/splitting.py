"""Train/validation split job: split the ratings, validate the split, then write both sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.splits import (
    TRAIN,
    VALIDATION,
    SplitSettings,
    audit_split,
    split_ratings,
)
from matinee.session import run_concurrently
from matinee.sources.csv import write_csv
from matinee.sources.scratch import materialize
from matinee.validation import DataCheckError


@dataclass(frozen=True)
class SplitFiles:
    """Output paths of the train and validation sets, plus all their rows labeled by ``split``."""

    train_path: str
    validation_path: str
    rows: DataFrame


def split_and_save(
    ratings: DataFrame, output_dir: str, settings: SplitSettings = SplitSettings()
) -> SplitFiles:
    """Split ratings, validate the split and write both sets as CSV. Input must be unique per user and movie."""
    labeled_ratings = materialize(split_ratings(ratings, settings), "split")
    train, validation = (
        labeled_ratings.filter(F.col("split") == name).drop("split")
        for name in (TRAIN, VALIDATION)
    )
    check_split(train, validation, settings.max_validation_users)
    train_path, validation_path = run_concurrently(
        ratings.sparkSession,
        lambda: write_csv(train, f"{output_dir}/{TRAIN}"),
        lambda: write_csv(validation, f"{output_dir}/{VALIDATION}"),
    )
    return SplitFiles(train_path, validation_path, labeled_ratings)


def check_split(
    train: DataFrame, validation: DataFrame, max_validation_users: int | None = None
) -> None:
    """Raise if the sets share a user-movie pair, or validation users are missing from train or exceed the cap."""
    audit = audit_split(train, validation).first()
    if not audit.passed:
        raise DataCheckError(
            f"{audit.shared_pairs} pairs are in both sets and {audit.unknown_users} validation users are not in train"
        )
    if max_validation_users is not None and audit.holdout_users > max_validation_users:
        raise DataCheckError(
            f"{audit.holdout_users} validation users exceed the cap of {max_validation_users}"
        )

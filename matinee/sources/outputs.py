"""Publish outputs to fixed paths that any tool can read, archiving the previous output on each rerun.

A run first writes to a hidden staging folder, so a failed write leaves the output unchanged. It then archives
the previous run's files in ``_matinee/before-<time>`` and moves the new files into place. Readers skip folders
whose name starts with an underscore; use your storage's retention policy to expire archived files.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from matinee.sources.filesystem import (
    glob_paths,
    move_files,
    list_folder,
    temporary_folder,
)

_INTERNAL_FOLDER = "_matinee"
_SUCCESS_MARKER = "_SUCCESS"


def save_output(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    """Replace the data in ``folder`` with the writer's output. The folder must be new, empty or a previous output."""
    existing_names = list_folder(spark, folder)
    if existing_names and _INTERNAL_FOLDER not in existing_names:
        raise FileExistsError(
            f"{folder} is no output of an earlier run; choose a new or empty folder"
        )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    with temporary_folder(
        spark, f"{folder}/{_INTERNAL_FOLDER}/incoming-{run_id}"
    ) as staging_folder:
        staged_path = f"{staging_folder}/files"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            staged_path
        )
        # Archive _SUCCESS first and publish it last, so it never marks a mix of files from two runs as complete.
        move_files(
            spark,
            _filter_output_files(existing_names),
            folder,
            f"{folder}/{_INTERNAL_FOLDER}/before-{run_id}",
        )
        move_files(
            spark,
            _filter_output_files(list_folder(spark, staged_path))[::-1],
            staged_path,
            folder,
        )
    return folder


def is_output_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed run."""
    return bool(glob_paths(spark, f"{folder}/{_SUCCESS_MARKER}"))


def require_complete_output(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is an output left incomplete by an interrupted run."""
    if glob_paths(spark, f"{path}/{_INTERNAL_FOLDER}") and not is_output_complete(
        spark, path
    ):
        raise FileNotFoundError(
            f"{path} is incomplete; run the job that saves it again"
        )


def _filter_output_files(names: list[str]) -> list[str]:
    return sorted(
        name for name in names if name == _SUCCESS_MARKER or name.startswith("part-")
    )

"""Scratch space for intermediate data, on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.filesystem import create_run_folder, temporary_folder

Analysis = Callable[[SparkSession, str], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}
_open_workspaces: dict[SparkSession, list[str]] = {}
_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_current_job: ContextVar[str | None] = ContextVar("scratch_job", default=None)


def scratch_path(spark: SparkSession, purpose: str, scoped: bool = True) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application or, if ``scoped``, its scope ends."""
    scope = _current_scope.get() if scoped else None
    return (
        f"{scope or _get_or_create_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Intended for the steps of a long-running job."""
    with temporary_folder(spark, scratch_path(spark, "scope")) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Open a :func:`scratch_scope` that also deletes the tables backing cached properties.

    Every object used in the context must be created inside it.
    """
    with scratch_scope(spark):
        token = _current_job.set(_current_scope.get())
        try:
            yield
        finally:
            _current_job.reset(token)


def keeps_only_result(analysis: Analysis) -> Analysis:
    """Decorate an analysis to materialize its result and delete its intermediate scratch tables.

    Useful when the intermediate tables are much larger than the result.
    """

    @wraps(analysis)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        path = scratch_path(spark, "result")
        with job_scope(spark):
            return _stored(analysis(spark, data_dir), path, spark)

    return wrapper


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run a job's steps in a context that leaves only their results on disk.

    Shuffle files are deleted after each step, and scratch tables when the context exits. Yields a
    function similar to :func:`materialize` for results that must outlive the context.
    """
    folder = scratch_path(spark, purpose)
    with scratch_scope(spark), _enable_shuffle_cleanup(spark):
        yield lambda df: _stored(df, f"{folder}/{uuid.uuid4().hex[:12]}", spark)


def materialize(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike a cache, the table survives executor loss, and Spark knows its actual size when deciding
    whether to broadcast it.
    """
    spark = reader or rows.sparkSession
    return _stored(rows, scratch_path(spark, purpose), spark)


def materialize_on_driver(rows: DataFrame) -> DataFrame:
    """Materialize a small result (one row per model configuration) on the driver instead of in a scratch table."""
    return rows.sparkSession.createDataFrame(rows.toArrow())


class job_cached_property(cached_property):
    """A thread-safe cached property that is computed once and whose scratch tables live as long as the job."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            token = _current_scope.set(_current_job.get())
            try:
                return super().__get__(instance, owner)
            finally:
                _current_scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, truncating lineage and preserving partitioning."""
    _get_or_create_run_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Contexts may overlap in any order; the last to exit restores the original setting."""
    with _lock:
        _open_workspaces.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _open_workspaces[spark].pop())


def _stored(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _run_folders:
            folder = f"{_get_checkpoint_dir(spark)}/matinee-{uuid.uuid4().hex[:12]}"
            create_run_folder(spark, folder)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(f"{folder}/checkpoints")
            _run_folders[sc.applicationId] = folder
        return _run_folders[sc.applicationId]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )

"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage that Spark supports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob pattern; a literal path matches itself if it exists."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` if any input path is missing, so that the job fails fast."""
    missing_paths = [path for path in paths if not glob_paths(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"input not found: {', '.join(missing_paths)}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def move_files(
    spark: SparkSession, names: Sequence[str], source: str, target: str
) -> None:
    """Move the named files from ``source`` to ``target`` in order, failing rather than overwriting a file."""
    for name in names:
        (filesystem, src), (_, dst) = _resolve_hadoop_path(
            spark, f"{source}/{name}"
        ), _resolve_hadoop_path(spark, f"{target}/{name}")
        if filesystem.exists(dst) or not (
            filesystem.mkdirs(dst.getParent()) and filesystem.rename(src, dst)
        ):
            raise OSError(f"cannot move {name} from {source} to {target}")


def create_run_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    filesystem, path = _create_new_folder(spark, folder)
    filesystem.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a folder that is deleted when the context exits. It must not already exist."""
    filesystem, path = _create_new_folder(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def _create_new_folder(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return filesystem, path


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

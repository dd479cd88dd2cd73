"""Working folders on the storage that the cluster shares, as named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from feedgate.runs import generate_unique_name
from feedgate.storage.paths import join_path, create_session_folder, temporary_folder

_session_folders: dict[tuple[str, str], str] = {}
_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    return join_path(
        _scope.get() or _get_session_folder(spark), generate_unique_name(label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch space allocated within the context when it exits."""
    with temporary_folder(spark, _get_session_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and return a DataFrame that reads it.

    Downstream steps benefit from column pruning, and executor loss causes no recomputation.
    """
    return save(df, scratch_dir(df.sparkSession, label), *partition_by)


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads it."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_session_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _session_folders:
            _session_folders[cache_key] = create_session_folder(spark, root, "feedgate")
    return _session_folders[cache_key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )

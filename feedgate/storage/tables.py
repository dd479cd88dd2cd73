"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and a job can't overwrite the files it is reading. Each commit
therefore writes to a new directory, then publishes a versioned manifest listing the directories
that make up the table. A run that fails before writing its manifest leaves the table unchanged.
Files are never deleted. Concurrent writes to the same table are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.layout import repartition_for_write
from feedgate.runs import generate_unique_name
from feedgate.storage import paths

Days = Collection[date | None]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """A writer's batch ID. A table commits each batch at most once, so retries are idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def commits(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders}


class Table:
    """A Parquet table stored under `path`, optionally partitioned by one date column.

    Once the table spans `max_commits` commits, the smaller half is compacted into one. A stream
    can therefore append indefinitely without accumulating small files or rewriting large ones.
    """

    max_commits = 64

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._known = _Manifest()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._current().version > 0

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._current().last_batches.get(writer, -1)

    def live_folders(self) -> list[str]:
        """Return the active data directories. Others can be vacuumed while no job is running."""
        return [
            paths.join_path(self.path, folder) for folder in self._current().folders
        ]

    def read(self, partition_dates: Days | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._scan(self._folders_of(manifest, partition_dates), manifest.columns)

    def days_of(self, df: DataFrame) -> Days:
        """Return the distinct partition dates in `df`."""
        return [day for (day,) in df.select(self.partition_by).distinct().collect()]

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append `df` and return a scan of the appended rows."""
        self._fold_small_commits()
        manifest = self._current()
        return self._commit(manifest, manifest.folders, df, batch)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only rows whose keys are not already in the table, and return a scan of them."""
        if self.exists():
            df = lookup(df, self.read().select(*keys), keys, "left_anti")
        return self.append(df)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with `df` and return a scan of the result."""
        return self._commit(self._current(), [], df, batch)

    def replace_where(
        self,
        scope: Column | DataFrame,
        df: DataFrame,
        batch: Batch | None = None,
        partition_dates: Days | None = None,
    ) -> None:
        """Atomically replace the rows matching `scope` with `df`.

        `scope` is a predicate or a DataFrame of distinct keys. Only directories containing
        matching rows are rewritten. Pass `partition_dates` to skip the scan that locates them.
        """
        self._fold_small_commits()
        manifest = self._current()
        if partition_dates is None:
            affected_folders = self._folders_holding(manifest, scope)
        else:
            affected_folders = set(self._folders_of(manifest, partition_dates))
        if affected_folders:
            existing_df = self._scan(sorted(affected_folders), manifest.columns)
            df = df.unionByName(_filter_out_of_scope(existing_df, scope))
        retained_folders = [
            folder for folder in manifest.folders if folder not in affected_folders
        ]
        self._commit(manifest, retained_folders, self._condense(df), batch)

    def _fold_small_commits(self) -> None:
        manifest = self._current()
        if len(manifest.commits) < self.max_commits:
            return
        commits_by_size = sorted(
            manifest.commits,
            key=lambda name: paths.size_in_bytes(
                self.spark, paths.join_path(self.path, name)
            ),
        )
        small_commits = tuple(commits_by_size[: len(commits_by_size) // 2 + 1])
        to_compact = [
            folder for folder in manifest.folders if folder.startswith(small_commits)
        ]
        to_retain = [
            folder
            for folder in manifest.folders
            if not folder.startswith(small_commits)
        ]
        self._commit(
            manifest,
            to_retain,
            self._condense(self._scan(to_compact, manifest.columns)),
            None,
        )

    def _condense(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to deduplicate rows across commits. A no-op by default."""
        return df

    def _folders_of(
        self, manifest: _Manifest, partition_dates: Days | None
    ) -> list[str]:
        if partition_dates is None:
            return manifest.folders
        partition_dirs = {
            f"{self.partition_by}={day or _NULL_PARTITION}" for day in partition_dates
        }
        return [
            folder
            for folder in manifest.folders
            if folder.partition("/")[2] in partition_dirs
        ]

    def _folders_holding(
        self, manifest: _Manifest, scope: Column | DataFrame
    ) -> set[str]:
        if not manifest.folders:
            return set()
        folder = F.regexp_extract("_metadata.file_path", r".*/(commit=.*)/[^/]*\z", 1)
        existing_df = self._scan(manifest.folders, manifest.columns)
        matched_df = _filter_in_scope(existing_df.withColumn("_folder", folder), scope)
        return {row[0] for row in matched_df.select("_folder").distinct().collect()}

    def _commit(
        self,
        current: _Manifest,
        retained_folders: list[str],
        df: DataFrame,
        batch: Batch | None,
    ) -> DataFrame:
        if batch and batch.number <= current.last_batches.get(batch.writer, -1):
            return self._scan([], df.schema)
        if retained_folders:
            _require_same_columns(current.columns, df.schema, self.path)
        new_folders = self._write(df)
        batches = {
            **current.last_batches,
            **({batch.writer: batch.number} if batch else {}),
        }
        manifest = _Manifest(
            current.version + 1,
            df.schema.jsonValue(),
            retained_folders + new_folders,
            batches,
        )
        manifest_json = json.dumps(asdict(manifest))
        paths.create_text(
            self.spark, self._manifest_path(manifest.version), manifest_json
        )
        self._known = manifest
        return self._scan(new_folders, df.schema)

    def _write(self, df: DataFrame) -> list[str]:
        commit_dir = f"commit={generate_unique_name('c')}"
        commit_path = paths.join_path(self.path, commit_dir)
        if not self.partition_by:
            df.write.parquet(commit_path)
            return [commit_dir]
        repartitioned_df = repartition_for_write(df, self.partition_by)
        repartitioned_df.write.partitionBy(self.partition_by).parquet(commit_path)
        names = paths.list_child_names(self.spark, commit_path)
        return [
            f"{commit_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(paths.join_path(self.path, folder) for folder in folders))
        return df.select(*(f"`{name}`" for name in schema.names))

    def _current(self) -> _Manifest:
        version = self._known.version
        if version == 0:
            names = paths.list_child_names(
                self.spark, paths.join_path(self.path, "_manifests")
            )
            versions = [
                int(name.split(".")[0]) for name in names if name.endswith(".json")
            ]
            version = max(versions, default=0)
        while version and paths.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        if version != self._known.version:
            manifest_json = paths.read_text(self.spark, self._manifest_path(version))
            self._known = _Manifest(**json.loads(manifest_json))
        return self._known

    def _manifest_path(self, version: int) -> str:
        return paths.join_path(self.path, "_manifests", f"{version:012d}.json")


class UpsertTable(Table):
    """A merge-on-read table that keeps the first row per key, ordered by `precedence`.

    The result is independent of arrival order, so late, duplicate and replayed input is safe.
    An upsert writes only the incoming rows and readers deduplicate, which keeps small batches
    cheap regardless of table size. A key's partition must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[Column | str] = (),
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)
        self.precedence = list(precedence or keys)

    def read(self, partition_dates: Days | None = None) -> DataFrame:
        """Return the current row for each key. Filters on key columns are pushed down."""
        df = super().read(partition_dates)
        return self._condense(df) if len(self._known.commits) > 1 else df

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, compact: bool = False
    ) -> None:
        """Upsert `df`. With `compact`, rewrite the table so its files hold one row per key."""
        if compact and self.exists():
            self.replace(self._condense(super().read().unionByName(df)), batch)
        else:
            self.append(self._condense(df), batch)

    def _condense(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, self.keys, self.precedence)


def _filter_in_scope(df: DataFrame, scope: Column | DataFrame) -> DataFrame:
    if isinstance(scope, DataFrame):
        return lookup(df, scope, scope.columns, "left_semi")
    return df.where(scope)


def _filter_out_of_scope(df: DataFrame, scope: Column | DataFrame) -> DataFrame:
    if isinstance(scope, DataFrame):
        return lookup(df, scope, scope.columns, "left_anti")
    return df.where(~F.coalesce(scope, F.lit(False)))


def _require_same_columns(
    table_schema: StructType, input_schema: StructType, path: str
) -> None:
    table_columns, input_columns = (
        {column.simpleString() for column in schema}
        for schema in (table_schema, input_schema)
    )
    if mismatched_columns := sorted(table_columns ^ input_columns):
        raise ValueError(
            f"rows don't match the table at {path}: {', '.join(mismatched_columns)}"
        )

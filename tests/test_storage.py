"""Tests for tables, scratch directories and file storage."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from feedgate.storage import paths
from feedgate.storage.catalog import register_external_table
from feedgate.storage.objects import list_objects, read_objects, write_objects
from feedgate.storage.scratch import scratch_dir
from feedgate.storage.tables import Batch, UpsertTable, Table
from tests.support import assert_rows, crash_before_commit, snapshot_files


def make_key_version_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, version int")


def test_crash_before_commit_leaves_table_unchanged(spark, out):
    Table(spark, f"{out}/t").append(make_key_version_df(spark, ("a", 1)))
    with crash_before_commit("t"):
        Table(spark, f"{out}/t").replace(make_key_version_df(spark, ("b", 2)))
    assert_rows(Table(spark, f"{out}/t").read(), [("a", 1)])


def test_batch_append_is_idempotent_per_writer(spark, out):
    for batch in (Batch("one", 0), Batch("one", 0), Batch("two", 0)):
        Table(spark, out).append(make_key_version_df(spark, (batch.writer, 1)), batch)
    assert_rows(Table(spark, out).read(), [("one", 1), ("two", 1)])


def test_reads_use_snapshot_isolation(spark, out):
    reader = Table(spark, out)
    writer = Table(spark, out)
    with pytest.raises(FileNotFoundError):
        reader.read()
    writer.append(make_key_version_df(spark, ("a", 1)))
    snapshot_df = reader.read()
    writer.replace(make_key_version_df(spark, ("b", 2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(reader.read(), [("b", 2)])


def test_append_rejects_schema_mismatch(spark, out):
    Table(spark, out).append(make_key_version_df(spark))
    with pytest.raises(ValueError, match="version:int"):
        Table(spark, out).append(make_key_version_df(spark).drop("version"))


def test_conflicting_write_to_same_version_fails(spark, out):
    paths.create_text(spark, f"{out}/1.json", "first")
    with pytest.raises(FileExistsError):
        paths.create_text(spark, f"{out}/1.json", "second")
    assert paths.read_text(spark, f"{out}/1.json") == "first"


def test_replace_where_rewrites_only_affected_partitions(spark, out):
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    table = Table(spark, out, partition_by="day")
    table.append(
        spark.createDataFrame([(1, day1), (2, day1), (3, None)], "id int, day date")
    )
    dirs_before = set(table.live_folders())
    updates_df = spark.createDataFrame([(1, day2)], "id int, day date")
    table.replace_where(updates_df.select("id"), updates_df)

    assert_rows(table.read(), [(1, day2), (2, day1), (3, None)])
    assert [Path(path).name for path in dirs_before - set(table.live_folders())] == [
        f"day={day1}"
    ]


def test_replace_where_across_commits_does_not_restore_stale_versions(spark, out):
    table = UpsertTable(spark, out, ["key"], [F.desc("version")])
    for version in (1, 2):
        table.upsert(
            make_key_version_df(
                spark, ("kept", version), ("replaced", version), ("gone", version)
            )
        )
    table.replace_where(
        F.col("key") != "kept", make_key_version_df(spark, ("replaced", 0))
    )
    assert_rows(table.read(), [("kept", 2), ("replaced", 0)])


def test_compaction_keeps_latest_versions_without_rewriting_large_commit(spark, out):
    table = UpsertTable(spark, out, ["key"], [F.desc("version")])
    table.max_commits = 3
    base_rows = [(f"k{i}", 2) for i in range(2000)]
    table.upsert(make_key_version_df(spark, *base_rows))
    (large_commit_dir,) = table.live_folders()
    files_before = snapshot_files(out)
    for version in (5, 1, 4, 3):
        table.upsert(make_key_version_df(spark, ("k0", version)))

    assert_rows(table.read(), [("k0", 5), *base_rows[1:]])
    assert large_commit_dir in table.live_folders() and len(table.live_folders()) <= 3
    assert files_before.items() <= snapshot_files(out).items()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_dir(spark, "x") != scratch_dir(spark, "x")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(cluster_spark, "x")


def test_objects_round_trip_through_write_list_and_read(spark, out):
    contents = {"a/empty": b"", "a/b é%20.gz": b"\xff\x00", "top": b"x"}
    rows = [([key], content) for key, content in contents.items()]
    write_objects(
        spark.createDataFrame(rows, "keys array<string>, content binary"), out
    )

    keys_df = (
        list_objects(spark, out, depth=1)
        .select("key")
        .union(spark.createDataFrame([("gone",)]))
    )
    blocks_df = read_objects(keys_df, out).select("key", "content")
    assert_rows(blocks_df, [*contents.items(), ("gone", None)])


def test_write_objects_rejects_path_traversal(spark, out):
    objects_df = spark.createDataFrame(
        [(["../outside"], b"")], "keys array<string>, content binary"
    )
    with pytest.raises(Exception, match="leaves its root"):
        write_objects(objects_df, out)


def test_register_external_table_resolves_relative_path(spark, out):
    relative_path = os.path.relpath(f"{out}/it's here")
    make_key_version_df(spark, ("a", 1)).write.parquet(relative_path)
    assert_rows(
        register_external_table(
            spark, "relative_pairs", make_key_version_df(spark).schema, relative_path
        ),
        [("a", 1)],
    )


def test_register_external_table_does_not_replace_managed_table(spark, out):
    make_key_version_df(spark, ("a", 1)).write.saveAsTable("managed_pairs")
    with pytest.raises(ValueError, match="no external table"):
        register_external_table(
            spark, "managed_pairs", make_key_version_df(spark).schema, out
        )
    assert spark.table("managed_pairs").count() == 1

"""List, read and write individual files from inside Spark tasks.

Spark's file sources skip empty files, such as completion markers, and its writers generate their
own file names. Deliveries need empty files and exact names, so tasks access storage directly
through Arrow file systems. Files are addressed by a `key` column relative to a root folder and are
streamed in blocks, so they may be any size.
"""

import hashlib
import io
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedgate.operators.layout import get_small_input_bytes
from feedgate.storage.paths import to_uri

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "is_whole": pa.bool_(),
        "content": pa.binary(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_LISTING_SCHEMA = (
    "key string, is_file boolean, size_bytes bigint, modified_at timestamp"
)
# Object store PUTs are atomic but high-latency, so each task keeps several requests in flight.
_OBJECT_STORES = ("s3", "gcs", "abfs")
_REQUESTS_PER_TASK = 16

Batches = Iterator[pa.RecordBatch]
_ContentReader = Callable[[dict], Iterable[bytes]]


def list_objects(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List the `key`, `size_bytes` and `modified_at` of files up to `depth` folders below `root`.

    The folders at each level are repartitioned across tasks and listed in parallel.
    """
    expand_folders = partial(_expand_folders, to_uri(spark, root))
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("key"))
    entries_df = root_df.withColumn("is_file", F.lit(False)).mapInArrow(
        expand_folders, _LISTING_SCHEMA
    )
    for _ in range(depth):
        entries_df = repartition_for_io(entries_df, "key").mapInArrow(
            expand_folders, _LISTING_SCHEMA
        )
    return entries_df.where("is_file").drop("is_file")


def read_objects(keys: DataFrame, root: str) -> DataFrame:
    """Read each row's file, returning one row per line-aligned `block` with its `content`.

    `is_whole` marks single-block files. The last block carries the file's `size_bytes` and
    `sha256`. A missing file yields one block with null content.
    """
    read_files = partial(_read_files, to_uri(keys.sparkSession, root), BLOCK_BYTES)
    schema = StructType([*keys.schema, *from_arrow_schema(_BLOCK_SCHEMA)])
    return repartition_for_io(keys, "key").mapInArrow(read_files, schema)


def hash_objects(keys: DataFrame, root: str) -> DataFrame:
    """Add the `sha256` checksum of each row's file, or null if the file is missing."""
    schema = keys.withColumn("sha256", F.lit(None).cast("string")).schema
    hash_files = partial(_hash_files, to_uri(keys.sparkSession, root))
    return repartition_for_io(keys, "key").mapInArrow(hash_files, schema)


def write_objects(objects_df: DataFrame, root: str) -> None:
    """Write each row's `content` to each of its `keys`.

    File writes are atomic and idempotent, so failed tasks are safe to retry.
    The input should already be partitioned with `repartition_for_io`.
    """
    copies = objects_df.select(F.explode("keys").alias("target"), "content")
    _run_write_job(copies, root, lambda: lambda row: [row["content"]])


def copy_objects(objects_df: DataFrame, source_root: str, root: str) -> None:
    """Copy the file at each row's `key` to each of its `keys`, with `write_objects` semantics.

    The job fails if a file's checksum no longer matches the row's `sha256`.
    """
    copies = objects_df.select(F.explode("keys").alias("target"), "key", "sha256")
    source_uri = to_uri(objects_df.sparkSession, source_root)
    _run_write_job(
        repartition_for_io(copies, "target"),
        root,
        lambda: partial(_read_with_checksum, *resolve_filesystem(source_uri)),
    )


def repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by `keys` into a fixed number of partitions.

    File I/O cost scales with request count, so Spark must not coalesce these partitions by size.
    """
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not get_small_input_bytes(df):
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions, *keys)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and base path, for use inside tasks."""
    filesystem, base = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, base.rstrip("/")


def _resolve_key_path(base: str, key: str) -> str:
    if ".." in key.split("/"):
        raise ValueError(f"key leaves its root folder: {key!r}")
    return f"{base}/{key}"


def _expand_folders(root: str, batches: Batches) -> Batches:
    filesystem, base = resolve_filesystem(root)
    schema = pa.schema(
        {
            "key": pa.string(),
            "is_file": pa.bool_(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    )
    for batch in batches:
        for entry in batch.to_pylist():
            entries = (
                [entry]
                if entry["is_file"]
                else _list_children(filesystem, base, entry["key"])
            )
            yield pa.RecordBatch.from_pylist(entries, schema)


def _list_children(filesystem: fs.FileSystem, base: str, folder: str) -> list[dict]:
    return [
        {
            "key": posixpath.join(folder, info.base_name),
            "is_file": info.is_file,
            "size_bytes": info.size,
            "modified_at": info.mtime,
        }
        for info in filesystem.get_file_info(
            fs.FileSelector(_resolve_key_path(base, folder))
        )
    ]


def _open_file(filesystem: fs.FileSystem, base: str, key: str) -> io.BufferedReader:
    return io.BufferedReader(
        filesystem.open_input_stream(_resolve_key_path(base, key), compression=None)
    )


def _read_files(root: str, block_bytes: int, batches: Batches) -> Batches:
    fs_and_base = resolve_filesystem(root)

    def open_with_prefetch(key: str) -> Iterator[dict]:
        blocks = _read_file_blocks(*fs_and_base, key, block_bytes)
        return chain([next(blocks)], blocks)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], blocks: list[dict]
    ) -> pa.RecordBatch:
        input_rows = batch.take(pa.array(row_indices, pa.int64()))
        block_rows = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
        return pa.record_batch(
            input_rows.columns + block_rows.columns,
            input_rows.schema.names + _BLOCK_SCHEMA.names,
        )

    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            keys, row_indices, blocks, buffered_bytes = (
                batch["key"].to_pylist(),
                [],
                [],
                0,
            )
            for start in range(0, len(keys), _REQUESTS_PER_TASK):
                block_iterators = pool.map(
                    open_with_prefetch, keys[start : start + _REQUESTS_PER_TASK]
                )
                for row_index, file_blocks in enumerate(block_iterators, start):
                    for block in file_blocks:
                        row_indices.append(row_index)
                        blocks.append(block)
                        if (
                            buffered_bytes := buffered_bytes
                            + len(block["content"] or b"")
                        ) >= BLOCK_BYTES:
                            yield build_output_batch(batch, row_indices, blocks)
                            row_indices, blocks, buffered_bytes = [], [], 0
            yield build_output_batch(batch, row_indices, blocks)


def _read_file_blocks(
    filesystem: fs.FileSystem, base: str, key: str, block_bytes: int
) -> Iterator[dict]:
    try:
        stream = _open_file(filesystem, base, key)
    except FileNotFoundError:
        yield {"block": 0, "is_whole": True, "content": None}
        return
    with stream:
        digest, bytes_read, is_last = hashlib.sha256(), 0, False
        while not is_last:
            block = {
                "block": bytes_read,
                "content": stream.read(block_bytes) + stream.readline(),
            }
            digest.update(block["content"])
            bytes_read, is_last = bytes_read + len(block["content"]), not stream.peek(1)
            file_metadata = (
                {"size_bytes": bytes_read, "sha256": digest.hexdigest()}
                if is_last
                else {}
            )
            yield {
                **block,
                **file_metadata,
                "is_whole": is_last and block["block"] == 0,
            }


def _hash_files(root: str, batches: Batches) -> Batches:
    fs_and_base = resolve_filesystem(root)

    def compute_checksum(key: str) -> str | None:
        try:
            with _open_file(*fs_and_base, key) as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()
        except FileNotFoundError:
            return None

    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            checksums = pa.array(
                pool.map(compute_checksum, batch["key"].to_pylist()), pa.string()
            )
            yield batch.append_column("sha256", checksums)


def _read_with_checksum(
    filesystem: fs.FileSystem, base: str, row: dict
) -> Iterator[bytes]:
    digest = hashlib.sha256()
    with _open_file(filesystem, base, row["key"]) as stream:
        while chunk := stream.read(BLOCK_BYTES):
            digest.update(chunk)
            yield chunk
    if digest.hexdigest() != row["sha256"]:
        raise OSError(f"{row['key']} changed after it was checked")


def _run_write_job(
    copies: DataFrame, root: str, open_source: Callable[[], _ContentReader]
) -> None:
    write_files = partial(_write_files, to_uri(copies.sparkSession, root), open_source)
    copies.mapInArrow(write_files, "target string").write.format("noop").mode(
        "append"
    ).save()


def _write_files(
    root: str, open_source: Callable[[], _ContentReader], batches: Batches
) -> Batches:
    filesystem, base = resolve_filesystem(root)
    make_folder = lru_cache(filesystem.create_dir)
    read_chunks = open_source()

    def write_file(path: str, row: dict) -> None:
        with filesystem.open_output_stream(path, compression=None) as stream:
            for chunk in read_chunks(row):
                stream.write(chunk)

    for batch in batches:
        rows = batch.to_pylist()
        target_paths = [_resolve_key_path(base, row["target"]) for row in rows]
        if filesystem.type_name in _OBJECT_STORES:
            with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
                list(pool.map(write_file, target_paths, rows))
        else:
            temp_name = f".draft-{uuid.uuid4().hex}"
            for path, row in zip(target_paths, rows, strict=True):
                folder = posixpath.dirname(path)
                make_folder(folder)
                write_file(f"{folder}/{temp_name}", row)
                filesystem.move(f"{folder}/{temp_name}", path)
        yield batch.select(["target"])

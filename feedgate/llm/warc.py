"""Write pages to WARC 1.1 archives with revisit records, and read them back.

Records are built and parsed in Spark. Python tasks only compress each record as a separate gzip
member, so it can be indexed by offset. Each task attempt writes uniquely named files, and the
`manifest` table committed by Spark lists the valid ones. At worst, an executor failure leaves
orphaned files.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.frames import (
    CHUNK_BYTES,
    Batches,
    split_batches,
    materialise,
    with_lookup_columns,
)
from feedgate.storage.objects import resolve_filesystem, repartition_for_io
from feedgate.storage.paths import to_uri, join_path, make_folder

_MANIFEST_SCHEMA = "archive string, records bigint, size_bytes bigint"
_MEMBER_SCHEMA = "archive string, offset bigint, length bigint, head string, http string, payload binary"
_CRLF = "\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 16_384


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 250_000_000,
) -> None:
    """Write one WARC record per (page_id, url, html) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id
    becomes the response record and the rest become revisit records. Rows tied for the largest ID,
    including duplicate rows, are all responses; null IDs sort first. Null html becomes an empty
    payload, a null url or ID omits its header, and a missing timestamp defaults to the Unix epoch.
    Payloads are never truncated, other columns are ignored, and empty input gives an empty manifest.
    """
    timestamp = F.lit(None).cast("timestamp") if captured_at is None else captured_at
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias(
            "url"
        ),
        _format_warc_date(timestamp).alias("date"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.sha2(payload, 256).alias("identity"),
    ).withColumn("record_id", _record_id())

    dedupe_candidates = captures.where(F.octet_length("payload") >= min_revisit_bytes)
    originals = dedupe_candidates.groupBy("identity").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "record_id", "url", "date")).alias("capture"),
    )

    def build_revisit_columns(original: Column) -> dict[str, Column]:
        is_revisit = ~original["capture"]["page_id"].eqNullSafe(F.col("page_id"))
        return {"original": F.when(is_revisit, original["capture"])}

    originals = materialise(originals.where(F.col("copies") > 1), "originals")
    records = with_lookup_columns(
        captures, originals, {"identity": F.col("identity")}, build_revisit_columns
    )
    make_folder(pages.sparkSession, path)
    write = partial(_write_members, to_uri(pages.sparkSession, path), archive_bytes)
    manifest = records.select(_serialize_record().alias("record")).mapInArrow(
        write, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(join_path(path, "manifest"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives listed in a directory's manifest, returning one row per record.

    Columns include `archive`, `offset`, `length`, `record_id`, `record_type`, `page_id`, `url`,
    `date`, the stored `payload`, and `refers_to` (the original page_id for a revisit).
    `payload_bytes` and `payload_digest` are computed for responses; for revisits they come from the
    headers and describe the omitted payload. A truncated or corrupt archive fails the job.
    """
    archives = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(join_path(path, "manifest"))
        .select("archive")
    )
    read = partial(_read_members, to_uri(spark, path))
    members = repartition_for_io(archives).mapInArrow(read, _MEMBER_SCHEMA)
    header_maps = {
        name: F.str_to_map(name, F.lit(_CRLF), F.lit(": ")) for name in ("head", "http")
    }
    warc_headers = F.col("head")
    http_headers = F.col("http")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    declared_bytes = F.when(is_revisit, http_headers["Content-Length"].cast("bigint"))
    declared_digest = F.when(
        is_revisit, F.substring_index(warc_headers["WARC-Payload-Digest"], ":", -1)
    )
    return members.withColumns(header_maps).select(
        "archive",
        "offset",
        "length",
        warc_headers["WARC-Record-ID"].alias("record_id"),
        warc_headers["WARC-Type"].alias("record_type"),
        warc_headers["WARC-Page-ID"].cast("bigint").alias("page_id"),
        warc_headers["WARC-Target-URI"].alias("url"),
        warc_headers["WARC-Date"].alias("date"),
        declared_bytes.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        declared_digest.otherwise(F.sha1("payload")).alias("payload_digest"),
        warc_headers["WARC-Refers-To-Page-ID"].cast("bigint").alias("refers_to"),
        "payload",
    )


def _format_warc_date(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 UTC, regardless of the session time zone."""
    seconds = F.coalesce(F.unix_seconds(timestamp), F.lit(0))
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF)).cast("binary")


def _serialize_record() -> Column:
    original = F.col("original")
    is_revisit = original.isNotNull()
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.col("url"),
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, profile),
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
        },
    )
    return F.concat(warc_headers, http_headers, body, F.lit(2 * _CRLF.encode()))


def _write_members(root: str, archive_bytes: int, batches: Batches) -> Batches:
    filesystem, base_path = resolve_filesystem(root)
    records = (
        record
        for chunk in split_batches(batches)
        for record in chunk["record"].to_pylist()
    )
    for first_record in records:
        entry = {
            "archive": f"{uuid.uuid4().hex}.warc.gz",
            "records": 0,
            "size_bytes": 0,
        }
        archive_path = f"{base_path}/{entry['archive']}"
        with filesystem.open_output_stream(archive_path, None, CHUNK_BYTES) as stream:
            for record in chain([first_record], records):
                entry["size_bytes"] += stream.write(
                    zlib.compress(record, 3, _GZIP_WBITS)
                )
                entry["records"] += 1
                if entry["size_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([entry])


def _read_members(root: str, batches: Batches) -> Batches:
    filesystem, base_path = resolve_filesystem(root)
    rows, buffered_bytes = [], 0
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        with filesystem.open_input_stream(
            f"{base_path}/{archive}", None, CHUNK_BYTES
        ) as stream:
            for offset, length, record in _iter_gzip_members(stream, archive):
                location = {"archive": archive, "offset": offset, "length": length}
                rows.append(location | _split_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_gzip_members(
    stream: pa.NativeFile, archive: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"{archive} ends within the record at byte {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _split_record(record: bytes) -> dict:
    blank_line = 2 * _CRLF.encode()
    warc_headers, http_headers, body = record.split(blank_line, 2)
    return {
        "head": warc_headers.decode(errors="replace"),
        "http": http_headers.decode("latin-1"),
        "payload": body.removesuffix(blank_line),
    }

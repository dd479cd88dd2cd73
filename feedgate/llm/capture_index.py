"""Build a web archive capture index with an external merge sort.

Each task sorts the index lines of its partition into a run on shared storage. The runs are range
partitioned on the same sampled keys into shards of bounded size, and a loser tree merges the run
segments in each shard. A URL with a very large number of captures spans multiple shards.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import Batches, materialise
from feedgate.llm.url_rules import reverse_host, url_host

_DETAIL_COLUMNS = (
    "page_id",
    "url",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "archive",
    "offset",
    "length",
)
_MERGED_SCHEMA = "line string, position bigint, capture bigint"
_LINES_PER_BATCH = 10_000


def url_key(url: Column | str) -> Column:
    """Return a SURT-style sort key: "https://www.Example.org/a?b#c" becomes "org,example)/a?b".

    Spaces and control characters become %20. A null URL, or one without `://`, maps to ")/".
    """
    host = F.regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\d*\.)?|:(80|443)\z", "")
    path_and_query = F.coalesce(
        F.regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1), F.lit("")
    )
    key = F.concat(reverse_host(host, ","), F.lit(")/"), path_and_query)
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def build_capture_index(
    records: DataFrame, captures_per_shard: int = 250_000
) -> DataFrame:
    """Index the output of `warc.read_archives` by `url_key` and 14-digit `timestamp`.

    `shard` and `position` define the global order, and `capture` is the 1-based row number within
    each key. Ties are broken by the JSON text of the remaining columns: all record columns except
    the id, date and payload. Duplicates are preserved, and empty input produces empty output.
    """
    timestamp = F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "")
    line = F.concat_ws(
        " ", url_key("url"), timestamp, F.to_json(F.struct(*_DETAIL_COLUMNS))
    )
    runs = records.select(line.alias("line")).sortWithinPartitions("line")
    run_columns = {
        "run": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    runs = materialise(runs.withColumns(run_columns), "runs")

    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, ceil(runs.count() / captures_per_shard))
    partitioned = runs.repartitionByRange(num_shards, "line").sortWithinPartitions(
        "place"
    )
    merged = partitioned.mapInArrow(_merge_shard, _MERGED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    fields = F.split("line", " ", 3)
    index = merged.select(
        "shard",
        "position",
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        "capture",
        F.inline(
            F.array(F.from_json(fields[2], records.select(*_DETAIL_COLUMNS).schema))
        ),
    )
    return _renumber_across_shards(materialise(index, "index"))


def merge_sorted_runs(runs: list[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, which takes one comparison per level for each line."""
    runs = list(map(iter, runs))
    num_runs = len(runs)

    def next_entry(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    # Node n has children 2n and 2n + 1, and the leaf for run r is node num_runs + r.
    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, line, run = winners[1] if runs else (True, "", 0)
    while not is_exhausted:
        yield line
        winner, node = next_entry(run), num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        is_exhausted, line, run = winner


def _merge_shard(batches: Batches) -> Batches:
    runs: dict[int, list[str]] = {}
    for batch in batches:
        for run, line in zip(
            batch["run"].to_pylist(), batch["line"].to_pylist(), strict=True
        ):
            runs.setdefault(run, []).append(line)
    lines_by_key = groupby(
        merge_sorted_runs(list(runs.values())), lambda line: line.partition(" ")[0]
    )
    captures = (capture for _, lines in lines_by_key for capture in enumerate(lines, 1))
    rows = (
        {"line": line, "position": position, "capture": capture_number}
        for position, (capture_number, line) in enumerate(captures)
    )
    while batch := list(islice(rows, _LINES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _renumber_across_shards(index: DataFrame) -> DataFrame:
    """Continue capture numbering across shards. Only a shard's last key can span into the next."""
    last_row = F.max(F.struct("position", "url_key", "capture")).alias("last")
    last_rows = index.groupBy("shard").agg(last_row).select("shard", "last.*")
    running_total = F.sum("capture").over(
        Window.partitionBy("url_key").orderBy("shard")
    )
    offsets = last_rows.select(
        (F.col("shard") + 1).alias("shard"), "url_key", running_total.alias("before")
    )
    joined = index.join(materialise(offsets, "carried"), ["shard", "url_key"], "left")
    capture_number = F.col("capture") + F.coalesce("before", F.lit(0))
    return joined.withColumn("capture", capture_number).select(*index.columns)

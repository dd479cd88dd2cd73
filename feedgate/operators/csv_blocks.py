"""Split CSV files of any size into numbered records.

The input DataFrame holds file bytes in `content`; its other columns form the file key. Each row is
a whole file unless the DataFrame also has `block` and `is_whole`, in which case a file may be split
after any newline into multiple rows, ordered by `block`.

A block boundary may fall inside a quoted field, so each block's final quote state is computed for
both possible initial states. A window over these flags resolves each block's actual state, and only
records that span blocks are shuffled for reassembly. No task needs a whole file, even if a quote is
never closed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.csv import (
    split_csv_fields,
    split_csv_records,
    ends_within_quotes,
)
from feedgate.storage.scratch import materialize

_CONTENT_COLUMNS = ("block", "is_whole", "content")
_QUOTE = '"'


def is_split_into_blocks(files: DataFrame) -> bool:
    """Return whether a file may span multiple rows of the DataFrame."""
    return "block" in files.columns


def file_key_columns(files: DataFrame) -> list[str]:
    """Return the columns that identify a file."""
    return [name for name in files.columns if name not in _CONTENT_COLUMNS]


def select_file_contents(files: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the given file key columns along with the content and block columns."""
    return files.select(
        *keys, *(name for name in _CONTENT_COLUMNS if name in files.columns)
    )


def split_into_record_batches(files: DataFrame) -> DataFrame:
    """Split files into batches of complete `records`, with each batch's offset in `records_before`.

    Every file has at least one batch. Each batch carries the file's `header` (its first record, or
    null) and the file-level flags `is_utf8` and `is_well_quoted`.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    decoded = files.withColumns(
        {"text": F.coalesce(text, F.lit("")), "is_utf8": text.isNotNull()}
    )
    whole_files = (
        decoded.where("is_whole") if is_split_into_blocks(files) else decoded
    ).select(
        *file_key_columns(files),
        "is_utf8",
        split_csv_records(F.col("text")).alias("records"),
    )
    batches = whole_files.withColumns(
        {"records_before": F.lit(0).cast("bigint"), **_batch_metadata_columns()}
    )
    if not is_split_into_blocks(files):
        return batches
    file_key = F.struct(*file_key_columns(files)).alias("file")
    blocks = decoded.where("not is_whole").select(file_key, "block", "text", "is_utf8")
    block_batches = _with_file_context(_align_to_record_boundaries(blocks)).select(
        "file.*", *batches.columns[len(file_key_columns(files)) :]
    )
    return batches.unionByName(block_batches)


def explode_records(batches: DataFrame, is_readable: Column) -> DataFrame:
    """Explode into `record` and 1-based `record_number`. Unreadable files get one empty record."""
    records = F.when(is_readable, F.col("records")).when(
        F.col("records_before") == 0, F.lit([""])
    )
    exploded = batches.select(
        "*", F.posexplode(records).alias("record_number", "record")
    )
    record_number = F.col("records_before") + F.col("record_number") + 1
    return exploded.withColumn("record_number", record_number).drop("records")


def _batch_metadata_columns() -> dict[str, Column]:
    def is_malformed(record: Column) -> Column:
        return record.contains(_QUOTE) & split_csv_fields(record).isNull()

    return {
        "header": F.get("records", 0),
        "is_well_quoted": ~F.exists("records", is_malformed),
    }


def _quote_states(blocks: DataFrame) -> DataFrame:
    """Find the blocks that start (`enters`) or end (`leaves`) inside a quoted field.

    `opens` is true if the record continuing into the next block starts in this one. `opened_in` is
    the starting block of the record continued from the previous block, and `unclosed_in` is the
    starting block of an unterminated record.
    """
    quoted_text = F.concat(F.lit(_QUOTE), "text")
    transitions = blocks.select(
        "file",
        "block",
        ends_within_quotes(F.col("text")).cast("int").alias("from_outside"),
        ends_within_quotes(quoted_text).cast("int").alias("from_inside"),
        ends_within_quotes(quoted_text, in_first_record=True).alias("passes_on"),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("block")
    # Each block either sets the quote state unconditionally, preserves it, or toggles it.
    from_outside = F.col("from_outside")
    flips = F.col("flips")
    transitions = transitions.withColumn(
        "flips", F.count_if(from_outside > F.col("from_inside")).over(running_window)
    )
    last_reset = F.last(
        F.when(from_outside == F.col("from_inside"), from_outside + flips), True
    ).over(running_window)
    states = transitions.withColumn(
        "leaves", (F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 1
    )
    states = states.withColumn(
        "enters", F.lag("leaves", default=False).over(running_window)
    )
    opens_record = F.col("leaves") & ~(F.col("enters") & F.col("passes_on"))
    last_opening_block = F.max(F.when(opens_record, F.col("block")))
    has_unclosed_quote = F.max_by("leaves", "block").over(file_window)
    states = states.select(
        "file",
        "block",
        "enters",
        "leaves",
        opens_record.alias("opens"),
        last_opening_block.over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("opened_in"),
        F.when(has_unclosed_quote, last_opening_block.over(file_window)).alias(
            "unclosed_in"
        ),
    )
    return materialize(states.where("enters or leaves"), "quote_states")


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Batch complete `records` by `position`: one batch per block and one per cross-block record."""
    starts_in_quotes = F.col("enters")
    opens_record = F.col("opens")
    records = F.col("records")
    text = F.when(starts_in_quotes, F.concat(F.lit(_QUOTE), "text")).otherwise(
        F.col("text")
    )
    parsed_blocks = (
        blocks.join(_quote_states(blocks), ["file", "block"], "left")
        .fillna(False, ["enters", "opens"])
        .withColumn("records", split_csv_records(text))
    )
    skip_first = starts_in_quotes.cast("int")
    skip_last = opens_record.cast("int")
    in_block_records = parsed_blocks.select(
        "file",
        (2 * F.col("block")).alias("position"),
        "is_utf8",
        F.slice(
            records, 1 + skip_first, F.size(records) - skip_first - skip_last
        ).alias("records"),
    )

    def build_fragment(
        is_present: Column, start_block_column: str, content: Column
    ) -> Column:
        return F.when(
            is_present,
            F.struct(
                F.col(start_block_column).alias("began"), content.alias("fragment")
            ),
        )

    boundary_fragments = F.array(
        build_fragment(
            starts_in_quotes, "opened_in", F.substr(F.get(records, 0), F.lit(2))
        ),
        build_fragment(opens_record, "block", F.try_element_at(records, F.lit(-1))),
    )
    fragments = parsed_blocks.where(starts_in_quotes | opens_record).select(
        "file", "block", "unclosed_in", F.inline(F.array_compact(boundary_fragments))
    )
    # An unterminated record is always malformed, so use one quote character as a placeholder.
    is_closed = ~F.col("began").eqNullSafe(F.col("unclosed_in"))
    parts = F.sort_array(
        F.collect_list(F.when(is_closed, F.struct("block", "fragment")))
    )
    record = F.when(
        F.bool_and(is_closed), F.array_join(parts["fragment"], "")
    ).otherwise(_QUOTE)
    cross_block_records = fragments.groupBy(
        "file", (2 * F.col("began") + 1).alias("position")
    ).agg(F.lit(True).alias("is_utf8"), F.array(record).alias("records"))
    return in_block_records.unionByName(cross_block_records)


def _with_file_context(batches: DataFrame) -> DataFrame:
    """Add record offsets and file metadata. Drop empty batches, keeping one for an empty file."""
    size = F.col("size")
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("position")
    summaries = batches.withColumns(
        {"size": F.size("records"), **_batch_metadata_columns()}
    )
    is_placeholder = (F.sum(size).over(file_window) == 0) & (
        F.row_number().over(running_window) == 1
    )
    context = summaries.select(
        "file",
        "position",
        (F.sum(size).over(running_window) - size).alias("records_before"),
        F.min_by("header", F.when(size > 0, F.col("position")))
        .over(file_window)
        .alias("header"),
        *(
            F.bool_and(flag).over(file_window).alias(flag)
            for flag in ("is_utf8", "is_well_quoted")
        ),
        ((size > 0) | is_placeholder).alias("is_kept"),
    )
    context = materialize(context.where("is_kept"), "run_context")
    return batches.drop("is_utf8").join(context, ["file", "position"])

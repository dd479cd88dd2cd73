"""Deduplicate passages across a corpus using content-defined chunking of lines.

Texts are split on line feeds, and blank lines are neither numbered nor compared. A line that is
unique in the corpus can't be part of a duplicate, so only the runs between unique lines are chunked.
Within a run, a chunk starts at each strict local minimum of a rolling hash over the latest lines.
Boundaries depend only on nearby lines, so copies of a passage are chunked the same way wherever they
occur, and no split creates a single-line chunk. Chunks with matching fingerprints are then compared
byte for byte.

Boundaries near the ends of a passage can differ if only one copy is adjacent to other repeated
lines. A second pass therefore applies the same comparison to every pair of adjacent lines that isn't
inside a duplicate chunk. Every line of a repeated passage belongs to a repeated pair, so the result
doesn't depend on hash values.

Chunking uses only hashes, the texts are shuffled once, and all steps use built-in Spark
expressions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import materialise
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup

_LOCATION_COLUMNS = ("doc", "start", "lines")


def remove_duplicate_chunks(
    docs: DataFrame, window_lines: int = 2, passage_words: int = 50
) -> DataFrame:
    """Remove all but the first occurrence of each passage from `text`, and add `removed_lines`.

    A passage has at least two non-blank lines. A single line of more than `passage_words` words
    counts as an unwrapped passage; shorter single lines are always kept. Occurrences are ordered by
    doc_id (nulls last), then by line number, and keeping the first means no line is lost from the
    corpus. Occurrences may overlap: a run of three or more identical lines keeps only the first.
    They may also differ in blank lines, which are removed with the duplicate unless adjacent to a
    retained line. `window_lines` is the window size of the rolling hash.

    All input rows are returned. Null and empty texts are unchanged, a text containing only
    duplicates becomes empty, and long texts are never truncated. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    lines = materialise(
        _rows_with_duplicate_keys(_explode_lines(docs, passage_words), "hash"), "lines"
    )
    chunked_lines = materialise(_assign_chunks(lines, window_lines), "chunked")
    chunks = materialise(
        _rows_with_duplicate_keys(_fingerprint_chunks(chunked_lines), "fingerprint"),
        "chunks",
    )
    pairs = materialise(
        _rows_with_duplicate_keys(
            _fingerprint_line_pairs(chunked_lines), "fingerprint"
        ),
        "pairs",
    )
    texts = _repartition_by_document(docs)
    duplicate_chunks = _find_duplicate_spans(texts, chunks)
    duplicate_spans = duplicate_chunks.unionByName(
        _find_duplicate_spans(texts, _exclude_covered_pairs(pairs, duplicate_chunks))
    )
    line_numbers = F.sequence("start", F.col("start") + F.col("lines") - 1)
    lines_to_remove = duplicate_spans.groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list(line_numbers))).alias("cut")
    )

    def remove_lines(lines: Column) -> Column:
        def build_result(retained: Column) -> Column:
            text = F.array_join(
                F.transform(retained, lambda position: lines[position]), "\n"
            )
            return F.struct(
                text.alias("text"), (F.size(lines) - F.size(retained)).alias("removed")
            )

        return _evaluate_once(
            _retained_line_positions(lines, F.col("cut")), build_result
        )

    unchanged = F.struct("text", F.lit(0).alias("removed"))
    result = F.when(F.isnull("cut"), unchanged).otherwise(_apply_to_lines(remove_lines))
    deduplicated = texts.join(lines_to_remove, "doc", "left").select(
        "row", F.inline(F.array(result))
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("removed_lines", F.col("removed"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    """Build the document key, whose sort order determines which occurrence of a chunk is kept."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<unnamed: boolean, doc_id: bigint, version: bigint>").alias(
        "doc"
    )


def _repartition_by_document(docs: DataFrame) -> DataFrame:
    """Return each full `row` and its `text`, partitioned by `doc` for both joins that need the text.

    Spark reuses a shuffle only if its consumers prune the same columns. An always-true condition
    that the optimiser can't simplify prevents column pruning altogether.
    """
    partitioned = docs.select(_document_key(), F.struct("*").alias("row")).repartition(
        "doc"
    )
    unpruned = partitioned.withColumn(
        "row", F.when(F.spark_partition_id() >= 0, F.col("row"))
    )
    return unpruned.withColumn("text", F.col("row.text"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda argument so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    return _evaluate_once(F.split("text", "\n"), func)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _non_blank_lines() -> Column:
    return F.filter(F.split("text", "\n"), _is_non_blank)


def _retained_line_positions(lines: Column, removed_numbers: Column) -> Column:
    """Return the positions of non-blank lines not in `removed_numbers`, plus adjacent blank lines."""
    positions = F.sequence(F.lit(0), F.size(lines) - 1)
    non_blank_positions = F.filter(
        positions, lambda position: _is_non_blank(lines[position])
    )

    def expand_retained(bounds: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(bounds) - 3), removed_numbers
        )
        ranges = F.transform(
            retained, lambda i: F.sequence(bounds[i] + 1, bounds[i + 2] - 1)
        )
        return F.array_distinct(F.flatten(ranges))

    return _evaluate_once(
        F.concat(F.array(F.lit(-1)), non_blank_positions, F.array(F.size(lines))),
        expand_retained,
    )


def _rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = df.groupBy(key).count().where(F.col("count") > 1)
    return lookup(df, duplicate_keys.select(key), [key], "left_semi")


def _explode_lines(docs: DataFrame, passage_words: int) -> DataFrame:
    """Return `number`, `hash` and `is_passage` for each non-blank line of each distinct `doc`."""

    def summarise_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            line.rlike(rf"\A\s*+(?:\S++\s++){{{passage_words}}}\S").alias("is_passage"),
        )

    summaries = docs.select(
        _document_key(), F.transform(_non_blank_lines(), summarise_line).alias("lines")
    )
    summaries = materialise(summaries.distinct(), "outlines")
    exploded = summaries.select("doc", F.posexplode("lines").alias("number", "line"))
    return exploded.select("doc", "number", "line.*")


def _assign_chunks(lines: DataFrame, window_lines: int) -> DataFrame:
    """Add the `start` of each line's chunk and the fingerprint of the `pair` ending at that line."""
    doc_window = Window.partitionBy("doc").orderBy("number")
    line_number = F.col("number")
    rolling_hash = F.col("rolling")

    def is_contiguous(distance: int) -> Column:
        return (
            F.lag(line_number, distance)
            .over(doc_window)
            .eqNullSafe(line_number - distance)
        )

    shifted_hashes = (
        F.shiftleft(F.lag("hash", offset).over(doc_window), offset)
        for offset in range(window_lines)
    )
    gear_hash = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes)
    hashed = lines.withColumn(
        "rolling", F.when(is_contiguous(window_lines - 1), gear_hash)
    )
    is_local_min = (rolling_hash < F.lag(rolling_hash).over(doc_window)) & (
        rolling_hash < F.lead(rolling_hash).over(doc_window)
    )
    with_boundaries = hashed.withColumn(
        "cut", F.when(~is_contiguous(1) | is_local_min, line_number)
    )
    pair_hash = F.when(
        is_contiguous(1), F.xxhash64(F.lag("hash").over(doc_window), "hash")
    )
    chunk_start = F.max("cut").over(doc_window)
    return with_boundaries.select(
        *lines.columns, chunk_start.alias("start"), pair_hash.alias("pair")
    )


def _fingerprint_chunks(chunked_lines: DataFrame) -> DataFrame:
    """Return the location and `fingerprint` of each multi-line chunk and single-line passage."""
    line_number = F.col("number")
    chunks = chunked_lines.groupBy("doc", "start").agg(
        F.count("*").cast("int").alias("lines"),
        F.bit_xor(F.xxhash64("hash", line_number - F.col("start"))).alias(
            "fingerprint"
        ),
    )
    passages = chunked_lines.where("is_passage").select(
        "doc",
        line_number.alias("start"),
        F.lit(1).alias("lines"),
        F.col("hash").alias("fingerprint"),
    )
    return chunks.where(F.col("lines") > 1).unionByName(passages)


def _fingerprint_line_pairs(chunked_lines: DataFrame) -> DataFrame:
    """Return the location, `fingerprint` and enclosing `chunk` (if any) of each adjacent line pair."""
    return chunked_lines.dropna(subset="pair").select(
        "doc",
        F.nullif("start", "number").alias("chunk"),
        (F.col("number") - 1).alias("start"),
        F.lit(2).alias("lines"),
        F.col("pair").alias("fingerprint"),
    )


def _exclude_covered_pairs(pairs: DataFrame, duplicate_chunks: DataFrame) -> DataFrame:
    """Drop pairs inside duplicate chunks, as they are already removed and never a first occurrence."""
    covering_chunks = duplicate_chunks.where(F.col("lines") > 1).select(
        "doc", F.col("start").alias("chunk")
    )
    return pairs.join(covering_chunks, ["doc", "chunk"], "left_anti")


def _find_duplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate spans whose lines match an earlier candidate byte for byte."""
    spans = candidates.groupBy("doc").agg(
        F.collect_list(F.struct("start", "lines")).alias("spans")
    )

    def with_bytes(lines: Column) -> Column:
        def read_span(span: Column) -> Column:
            content = F.array_join(
                F.slice(lines, span["start"] + 1, span["lines"]), "\n"
            )
            return span.withField("bytes", content.cast("binary"))

        return F.transform("spans", read_span)

    contents = texts.join(spans, "doc").select(
        "doc", F.inline(_evaluate_once(_non_blank_lines(), with_bytes))
    )
    first_occurrences = get_first_per_key(contents, ["bytes"], ["doc", "start"])
    return candidates.select(*_LOCATION_COLUMNS).join(
        first_occurrences, list(_LOCATION_COLUMNS), "left_anti"
    )

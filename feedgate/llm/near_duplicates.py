"""Group near-duplicate documents into classes using Order MinHash, verified by banded alignment.

The similarity of two texts is the fraction of matches in the best alignment of their word shingles:
`common / (left + right - common)`, where `common` is the length of the longest common subsequence.
It equals the Jaccard similarity when order is preserved, and decreases when passages are reordered.

1. Exact duplicates are collapsed into one text with one sketch.
2. Texts that share a sketch entry form a bucket, represented by one member, its pivot. Buckets with
   the same pivot are merged into a neighbourhood, so a text is shuffled to a few tasks rather than
   to one per entry.
3. Neighbourhoods are split into blocks of bounded size. Within a block, a task aligns the candidate
   pairs that aren't connected yet, and returns a spanning forest rather than all matching pairs.
4. In neighbourhoods with several blocks, texts outside the largest class (unmatched texts) are then
   compared against every block. No candidate is dropped, and the cost of a large class is linear in
   its size. When many texts are unmatched, as with pages built from one template,
   `private_shingles` first prunes the comparisons that provably can't match.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.alignment import has_common_subsequence
from feedgate.llm.frames import (
    Batches,
    text_digest,
    split_batches,
    materialise,
    sanitise_text,
    with_lookup_columns,
)
from feedgate.llm.order_minhash import (
    required_sketch_matches,
    label_occurrences,
    hash_shingles,
    compute_sketches,
)
from feedgate.llm.private_shingles import (
    can_anchor_pair,
    can_match,
    private_shingle_ratios,
)
from feedgate.llm.ragged import bounds_from_sizes, segment_ids, run_starts
from feedgate.operators.components import connected_components
from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.layout import repartition_small_input

_SKETCH_SCHEMA = "doc_id bigint, digest string, shingles bigint, sketch array<bigint>"
_EDGE_SCHEMA = pa.schema({"left": pa.string(), "right": pa.string()})
_SHINGLES_PER_PRODUCT = 2048
# This many comparison passes per block cost about as much as counting a neighbourhood's private shingles.
_CHEAP_COMPARISON_LIMIT = 2


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A sketch has `entries` hashes of `minima` shingles each. `miss_rate` is the approximate false
    negative rate of candidate generation for pairs at the threshold; it is far lower above it. A
    block holds about `block_shingles` shingles or `block_texts` texts; neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    entries: int = 40
    minima: int = 3
    miss_rate: float = 1e-4
    block_shingles: int = 300_000
    block_texts: int = 500


def with_duplicate_class(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add `class_id`, the smallest doc_id connected to the row by near duplicates, and `class_size`.

    All input rows are returned, and each duplicate row counts towards the size. Null text is treated
    as empty. Texts without words match only exact duplicates, and texts shorter than a shingle match
    only texts with the same words. Long texts are never truncated. `class_id` is null only if every
    id in the class is null. Empty input produces empty output.
    """
    return with_lookup_columns(
        docs,
        _compute_duplicate_classes(docs, matching),
        {"digest": text_digest("text")},
        lambda matched: {
            "class_id": matched["class_id"],
            "class_size": matched["class_size"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per `with_duplicate_class` class: the one with the smallest doc_id.

    Null ids sort last, and ties are broken by text digest.
    """
    representatives = (
        _compute_duplicate_classes(docs, matching).where("is_keeper").select("digest")
    )
    hashed_docs = docs.select(
        text_digest("text").alias("digest"), F.struct("*").alias("row")
    )
    distinct_docs = get_first_per_key(
        hashed_docs, ["digest"], [F.asc_nulls_last("row.doc_id")]
    )
    return distinct_docs.join(representatives, "digest", "left_semi").select("row.*")


def _compute_duplicate_classes(
    docs: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Return `class_id`, `class_size` and `is_keeper` for each distinct text `digest`."""
    hashed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        text_digest("text").alias("digest"),
        sanitise_text("text").alias("text"),
    )
    sketches = repartition_small_input(hashed_docs).mapInArrow(
        partial(_sketch_texts, matching), _SKETCH_SCHEMA
    )
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
        F.first("sketch").alias("sketch"),
    )
    texts = materialise(texts, "sketches")
    assignments = _assign_blocks(_find_candidate_neighbourhoods(texts, matching))
    components = _find_duplicate_components(
        _select_candidate_texts(hashed_docs, texts, assignments), assignments, matching
    )

    members = texts.join(components, "digest", "left").select(
        "digest",
        "doc_id",
        "copies",
        F.coalesce("component", "digest").alias("component"),
    )
    classes = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    labelled = lookup(members, classes, ["component"]).select(
        "digest",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("keeper.digest")).alias("is_keeper"),
    )
    return materialise(labelled, "classes")


def _short_key() -> Column:
    """Return a compact text key for the bucket shuffles. A hash collision only adds a candidate."""
    return F.xxhash64("digest").alias("key")


def _find_candidate_neighbourhoods(
    texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Return one row per `pivot` and non-pivot member of its neighbourhood, with the member's `load`.

    Candidates share at least `min_matches` entries, so they still share a bucket if each skips its
    `min_matches - 1` largest buckets. Those come from boilerplate common to unrelated documents.
    """
    min_matches = required_sketch_matches(
        matching.threshold, matching.entries, matching.minima, matching.miss_rate
    )
    entries = texts.select(_short_key(), F.explode("sketch").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("key").alias("pivot")
    )
    shared_entries = lookup(
        entries, buckets.where(F.col("size") > 1), ["bucket"], "inner"
    )
    ranked_pivots = shared_entries.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("size", "bucket", "pivot")))[
            "pivot"
        ].alias("pivots")
    )
    selected_pivots = F.slice(
        "pivots", 1, F.greatest(F.size("pivots") - min_matches + 1, F.lit(0))
    )
    load = F.greatest(
        F.col("shingles") / matching.block_shingles, F.lit(1 / matching.block_texts)
    )
    loads = texts.select(_short_key(), F.least(load, F.lit(1.0)).alias("load"))
    members = ranked_pivots.join(loads, "key").select(
        F.explode(F.array_distinct(selected_pivots)).alias("pivot"), "key", "load"
    )
    return materialise(members.where(F.col("key") != F.col("pivot")), "neighbourhoods")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into `blocks` blocks, and replicate its pivot to all of them."""
    block_counts = members.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("blocks"))
    assignments = lookup(members, block_counts, ["pivot"]).withColumn(
        "block", _hash_bucket("blocks")
    )
    pivots = block_counts.withColumns({"key": F.col("pivot"), "load": F.lit(0.0)})
    return materialise(
        assignments.unionByName(pivots.withColumn("block", _explode_buckets("blocks"))),
        "seats",
    )


def _select_candidate_texts(
    hashed_docs: DataFrame, texts: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the distinct texts assigned to a block in `seats`, deduplicating and filtering in one shuffle."""
    candidates = lookup(
        texts.select(_short_key(), "digest", "shingles"), seats, ["key"], "left_semi"
    )
    distinct_texts = get_first_per_key(hashed_docs, ["digest"], ["doc_id"]).drop(
        "doc_id"
    )
    return materialise(distinct_texts.join(candidates, "digest"), "candidates")


def _find_duplicate_components(
    texts: DataFrame, seats: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Return the connected `component` of each `digest` that has a verified near duplicate."""
    singletons = texts.withColumn("component", F.col("digest"))
    edges = _verify(seats.withColumn("visit", F.lit(0)), singletons, matching)
    components = connected_components(edges).toDF("digest", "component")
    multi_block_members = seats.where(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components

    labelled_texts = texts.join(components, "digest", "left")
    labelled_texts = labelled_texts.withColumn(
        "component", F.coalesce("component", "digest")
    )
    multi_block_members = materialise(
        multi_block_members.join(labelled_texts.select("key", "component"), "key"),
        "crowds",
    )
    comparisons = _assign_unmatched_comparisons(
        _prune_candidates(_flag_unmatched_members(multi_block_members), texts, matching)
    )
    if comparisons.isEmpty():
        return components
    edges = edges.unionByName(_verify(comparisons, labelled_texts, matching))
    return connected_components(edges).toDF("digest", "component")


def _flag_unmatched_members(seats: DataFrame) -> DataFrame:
    """Return the assigned members, with `is_stray` marking those outside their neighbourhood's largest class."""
    class_sizes = seats.groupBy("pivot", "component").count()
    largest_classes = class_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    is_unmatched = (F.col("component") != F.col("largest.component")).alias("is_stray")
    members = lookup(seats, largest_classes, ["pivot"]).select(
        "pivot", "key", "load", is_unmatched
    )
    return materialise(members.distinct(), "strays")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Drop members that can't match, and flag anchors as `can_lead`. Every matching pair has an anchor.

    Private shingles are counted only where that is cheaper than the comparisons it could avoid.
    """
    unmatched_loads = (
        members.where("is_stray").groupBy("pivot").agg(F.sum("load").alias("strays"))
    )
    hot_pivots = materialise(
        unmatched_loads.where(F.col("strays") >= _CHEAP_COMPARISON_LIMIT), "busy"
    )
    if hot_pivots.isEmpty():
        return members.withColumn("can_lead", F.lit(True))
    hot_members = lookup(members, hot_pivots, ["pivot"], "left_semi").select(
        "pivot", "key"
    )
    ratios = private_shingle_ratios(
        texts.join(hot_members, "key", "left_semi"), matching.shingle_words
    )
    with_ratios = members.join(
        hot_members.join(ratios, "key"), ["pivot", "key"], "left"
    )
    private_ratio = F.coalesce("share", F.lit(0.0))
    candidates = with_ratios.where(can_match(private_ratio, matching.threshold))
    return materialise(
        candidates.withColumn(
            "can_lead", can_anchor_pair(private_ratio, matching.threshold)
        ),
        "prospects",
    )


def _assign_unmatched_comparisons(members: DataFrame) -> DataFrame:
    """Co-locate each unmatched text with every member of its neighbourhood, if either is an anchor."""
    anchor_assignments = _assign_block_pairs(
        members.where("is_stray and can_lead"), members
    )
    non_anchor_assignments = _assign_block_pairs(
        members.where("is_stray and not can_lead"),
        members.where("can_lead and not is_stray"),
    )
    return materialise(
        anchor_assignments.unionByName(
            non_anchor_assignments.withColumn("visit", -1 - F.col("visit"))
        ),
        "visits",
    )


def _assign_block_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Split both sides into bounded-size groups per pivot, and co-locate every left/right pair of groups."""

    def count_groups(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("pivot").agg((F.floor(F.sum("load")) + 1).alias(name))

    def assign_groups(
        members: DataFrame, right_group: Column, left_group: Column
    ) -> DataFrame:
        with_counts = lookup(members, group_counts, ["pivot"], "inner")
        return with_counts.select(
            "pivot", "key", right_group.alias("block"), left_group.alias("visit")
        )

    group_counts = count_groups(left, "visits").join(
        count_groups(right, "blocks"), "pivot"
    )
    left_assignments = assign_groups(
        left, _explode_buckets("blocks"), _hash_bucket("visits")
    )
    return left_assignments.unionByName(
        assign_groups(right, _hash_bucket("blocks"), _explode_buckets("visits"))
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "key"), F.col(count))


def _explode_buckets(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _verify(
    seats: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Return edges connecting the components of similar texts in each (`pivot`, `block`, `visit`) group."""
    group_keys = ("pivot", "block", "visit")
    assigned_texts = seats.select(*group_keys, "key").join(texts, "key")
    # Range partitioning balances the rows; hash partitioning would give some tasks several full blocks.
    partitioned = assigned_texts.repartitionByRange(*group_keys).sortWithinPartitions(
        *group_keys
    )
    edges = partitioned.mapInArrow(
        partial(_emit_duplicate_edges, matching), "left string, right string"
    )
    return materialise(edges, "links")


def _sketch_texts(matching: NearDuplicateConfig, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        shingles, bounds = hash_shingles(
            chunk["text"].to_pylist(), matching.shingle_words
        )
        entries = compute_sketches(
            shingles, bounds, matching.entries, matching.minima
        ).ravel()
        sizes = np.diff(bounds)
        sketches = pa.ListArray.from_arrays(
            bounds_from_sizes((sizes > 0) * matching.entries), entries
        )
        columns = [chunk["doc_id"], chunk["digest"], sizes, sketches]
        yield pa.record_batch(columns, names=["doc_id", "digest", "shingles", "sketch"])


def _emit_duplicate_edges(matching: NearDuplicateConfig, batches: Batches) -> Batches:
    rows = (row for chunk in split_batches(batches) for row in chunk.to_pylist())
    edges = []
    for _, group in groupby(rows, itemgetter("pivot", "block", "visit")):
        component_by_text = {row["text"]: row["component"] for row in group}
        component_ids, old_classes = np.unique(
            list(component_by_text.values()), return_inverse=True
        )
        new_classes = _merge_similar_classes(
            list(component_by_text), old_classes, matching
        )
        merges = set(
            zip(
                component_ids[old_classes].tolist(),
                component_ids[new_classes].tolist(),
                strict=True,
            )
        )
        edges += [
            {"left": left, "right": right} for left, right in merges if left != right
        ]
        if len(edges) >= matching.block_texts:
            yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)
            edges = []
    yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)


def _merge_similar_classes(
    texts: list[str], classes: np.ndarray, matching: NearDuplicateConfig
) -> np.ndarray:
    """Merge classes that contain similar texts, and return the updated class label of each text."""
    shingles, bounds = hash_shingles(texts, matching.shingle_words)
    sizes = np.diff(bounds)
    overlap_ratio = matching.threshold / (1 + matching.threshold)
    min_overlap = np.ceil(np.add.outer(sizes, sizes) * overlap_ratio - 1e-7).astype(
        np.int32
    )
    is_candidate = np.triu(
        _count_shared_shingles(label_occurrences(shingles, bounds), bounds)
        >= min_overlap,
        1,
    )
    sequences = np.split(shingles, bounds[1:-1])
    classes = classes.copy()
    for left in np.flatnonzero(is_candidate.any(axis=1)):
        for right in np.flatnonzero(is_candidate[left] & (classes != classes[left])):
            if classes[left] != classes[right] and has_common_subsequence(
                sequences[left], sequences[right], int(min_overlap[left, right])
            ):
                classes[classes == classes[right]] = classes[left]
    return classes


def _count_shared_shingles(
    labelled_shingles: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the labelled shingles shared by each pair of texts, an upper bound on alignment matches."""
    order = np.argsort(labelled_shingles)
    doc_freqs = np.diff(run_starts(labelled_shingles[order]), append=len(order))
    text_indices = segment_ids(bounds)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    posting_bounds = bounds_from_sizes(doc_freqs[doc_freqs > 1])
    counts = np.zeros((len(bounds) - 1,) * 2, np.int32)
    for start in range(0, len(posting_bounds) - 1, _SHINGLES_PER_PRODUCT):
        batch_bounds = posting_bounds[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(counts), len(batch_bounds) - 1), np.float32)
        incidence[
            text_indices[batch_bounds[0] : batch_bounds[-1]], segment_ids(batch_bounds)
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts

"""Rule out near-duplicate candidates among templated texts without pairwise comparison.

A shingle is private if it occurs in only one text, so it can't match in any alignment. For two texts
to reach similarity t, the private shingle ratio must be at most 1 - t in both, and at most
(1 - t) / (1 + t) in at least one. Counting private shingles is linear in the input size, whereas
pairwise comparison is quadratic.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import Batches, split_batches
from feedgate.llm.order_minhash import label_occurrences, hash_shingles
from feedgate.llm.ragged import segment_ids

_ROUNDING_TOLERANCE = 1e-6


def can_match(private_ratio: Column, threshold: float) -> Column:
    """Return whether a text with this private shingle ratio could be similar to any other text."""
    return private_ratio <= 1 - threshold + _ROUNDING_TOLERANCE


def can_anchor_pair(private_ratio: Column, threshold: float) -> Column:
    """Return whether the ratio meets the stricter bound required of one text in every similar pair."""
    return private_ratio <= (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE


def private_shingle_ratios(texts: DataFrame, words: int) -> DataFrame:
    """Return each `key`'s private shingle ratio as `share`, using shingles of `words` words.

    Keys that collide across rows and keys without private shingles are omitted.
    """
    shingle_owners = texts.select("key", "text").mapInArrow(
        partial(_emit_shingle_owners, words), "shingle bigint, key bigint"
    )
    unique_owners = shingle_owners.groupBy("shingle").agg(
        F.when(F.count("*") == 1, F.max("key")).alias("key")
    )
    private_counts = (
        unique_owners.dropna().groupBy("key").agg(F.count("*").alias("private"))
    )
    sizes = texts.groupBy("key").agg(
        F.max("shingles").alias("size"), F.count("*").alias("texts")
    )
    key_stats = sizes.where(F.col("texts") == 1).join(private_counts, "key")
    return key_stats.select("key", (F.col("private") / F.col("size")).alias("share"))


def _emit_shingle_owners(words: int, batches: Batches) -> Batches:
    """Emit each labelled shingle once per chunk with its text's key, or null if several texts share it."""
    for chunk in split_batches(batches):
        shingles, bounds = hash_shingles(chunk["text"].to_pylist(), words)
        labelled_shingles = label_occurrences(shingles, bounds).view(np.int64)
        distinct_shingles, first_indices, doc_freqs = np.unique(
            labelled_shingles, return_index=True, return_counts=True
        )
        keys = chunk["key"].to_numpy()[segment_ids(bounds)[first_indices]]
        yield pa.record_batch(
            {"shingle": distinct_shingles, "key": pa.array(keys, mask=doc_freqs > 1)}
        )

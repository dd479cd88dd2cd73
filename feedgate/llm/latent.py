"""Latent semantic analysis of passages using a distributed randomised SVD of their TF-IDF matrix.

Passages are 32-word windows with a stride of 16. Words are hashed to a fixed number of terms, so
the size of each task's output is independent of the corpus. Given the passage-term matrix A and a
random matrix R, each task computes a partial sum of A^T A R. The leading right singular vectors of
A are derived from the total (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import Batches, split_batches, sanitise_text
from feedgate.llm.ragged import bounds_from_sizes, segment_ids, concat_ranges, sum_rows
from feedgate.llm.words import word_hashes

PASSAGE_STRIDE = 16
NUM_TERMS = 1 << 15
NO_TERM = 0
_TERMS_PER_SLICE = 128
_PASSAGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class FactorisationConfig:
    """Randomised SVD settings, including the rank and the number of extra passes over the data.

    The total weight of the focus texts is `focus_weight` times that of the corpus. Otherwise the
    topics of a large corpus would dominate the space and make the focus texts indistinguishable.
    """

    rank: int = 120
    oversampling: int = 8
    power_iterations: int = 0
    focus_weight: float = 4.0
    seed: int = 0


class LatentSpace(NamedTuple):
    """Each term's `idf` and its IDF-weighted row of the singular vectors.

    A passage's embedding is the sum of the `term_vectors` of its distinct terms.
    """

    idf: np.ndarray
    term_vectors: np.ndarray


class Passages(NamedTuple):
    """Texts stored as `blocks` of terms. Passage i spans block `firsts[i]` and the next block."""

    blocks: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of terms per selected passage, padded with NO_TERM."""
        first_blocks = self.firsts[indices]
        return np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the term count matrix by a matrix with one row per term."""
        block_sums = sum_rows(
            term_matrix,
            self.blocks.ravel(),
            np.arange(len(self.blocks) + 1) * PASSAGE_STRIDE,
        )
        return block_sums[self.firsts] + block_sums[self.firsts + 1]

    def distinct_times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply as in `times`, but count each term at most once per passage."""
        terms = np.sort(self.terms().astype(np.int32), axis=1)
        is_duplicate = terms[:, 1:] == terms[:, :-1]
        duplicate_sums = sum_rows(
            term_matrix,
            terms[:, 1:][is_duplicate],
            bounds_from_sizes(is_duplicate.sum(axis=1)),
        )
        return self.times(term_matrix) - duplicate_sums

    def holding(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each text, the index of the last passage containing the given word offset."""
        return np.minimum(
            self.bounds[text_indices] + offsets // PASSAGE_STRIDE,
            self.bounds[text_indices + 1] - 1,
        )

    def transposed_times(self, passage_matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed term count matrix by a matrix with one row per passage."""
        block_matrix = np.zeros(
            (len(self.blocks), passage_matrix.shape[1]), passage_matrix.dtype
        )
        block_matrix[self.firsts] = passage_matrix
        block_matrix[self.firsts + 1] += passage_matrix
        terms = self.blocks.ravel()
        postings = np.argsort(terms, kind="stable") // PASSAGE_STRIDE
        return sum_rows(
            block_matrix,
            postings,
            bounds_from_sizes(np.bincount(terms, minlength=NUM_TERMS)),
        )


def split_into_passages(hashes: np.ndarray, bounds: np.ndarray) -> Passages:
    """Split each text into overlapping passages covering every word. Texts without words yield none."""
    word_counts = np.diff(bounds)
    passage_counts = np.where(
        word_counts > 0, np.maximum((word_counts - 1) // PASSAGE_STRIDE, 1), 0
    )
    block_bounds = bounds_from_sizes(passage_counts + (word_counts > 0))
    terms = np.full(block_bounds[-1] * PASSAGE_STRIDE, NO_TERM, np.uint16)
    terms[concat_ranges(block_bounds[:-1] * PASSAGE_STRIDE, word_counts)] = (
        hashes % np.uint64(NUM_TERMS - 1) + np.uint64(1)
    )
    first_blocks = concat_ranges(block_bounds[:-1], passage_counts)
    return Passages(
        terms.reshape(-1, PASSAGE_STRIDE),
        first_blocks,
        bounds_from_sizes(passage_counts),
    )


def fit_latent_space(
    corpus: DataFrame,
    focus: DataFrame,
    config: FactorisationConfig = FactorisationConfig(),
) -> LatentSpace:
    """Fit a latent space to the passages in the `text` column of both DataFrames."""
    texts = corpus.select(
        sanitise_text("text").alias("text"), F.lit(0).alias("side")
    ).union(focus.select(sanitise_text("text"), F.lit(1)))
    term_counts = _distributed_sum(texts, _count_terms, 2, np.int64)
    passage_counts = term_counts[NO_TERM]
    idf = np.log1p(
        passage_counts.sum() / np.maximum(term_counts.sum(axis=1), 1)
    ).astype(np.float32)[:, None]
    idf[NO_TERM] = 0
    weights = np.array([1, config.focus_weight]) / np.maximum(passage_counts, 1)

    # Each task emits a fixed-size matrix, so coalesce to keep its input much larger than its output.
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    texts = texts.coalesce(
        max(parallelism, int(passage_counts.sum()) // _PASSAGES_PER_TASK)
    )
    width = config.rank + config.oversampling
    basis = np.random.default_rng(config.seed).standard_normal(
        (NUM_TERMS, width), np.float32
    )
    for _ in range(config.power_iterations + 1):
        multiply = partial(_gram_product, idf * basis, weights.astype(np.float32))
        basis = _singular_vectors(
            basis, idf * _distributed_sum(texts, multiply, width, np.float32)
        )
    return LatentSpace(idf.ravel(), idf * basis[:, : config.rank])


def _singular_vectors(probes: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Return the right singular vectors of Q^T A, where Q spans A @ probes and `product` = A^T A @ probes."""

    def whitening_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh((left.T @ right).astype(float))
        eigenvalues = np.where(
            eigenvalues > 1e-6 * eigenvalues.max(), eigenvalues, np.inf
        )
        return (eigenvectors / np.sqrt(eigenvalues))[:, ::-1].astype(np.float32)

    projected = product @ whitening_matrix(probes, product)
    return projected @ whitening_matrix(projected, projected)


def _read_passages(chunk: pa.RecordBatch) -> tuple[Passages, np.ndarray]:
    passages = split_into_passages(*word_hashes(chunk["text"].to_pylist()))
    return passages, chunk["side"].to_numpy()[segment_ids(passages.bounds)]


def _count_terms(chunk: pa.RecordBatch) -> np.ndarray:
    """Count the passages containing each term, per `side`. The NO_TERM row holds the passage totals."""
    passages, sides = _read_passages(chunk)
    flat_indices = (
        np.sort(passages.terms().astype(np.int32), axis=1) * 2 + sides[:, None]
    )
    distinct_indices = flat_indices[np.diff(flat_indices, axis=1, prepend=-1) != 0]
    counts = np.bincount(distinct_indices, minlength=2 * NUM_TERMS).reshape(
        NUM_TERMS, 2
    )
    counts[NO_TERM] = np.bincount(sides, minlength=2)
    return counts


def _gram_product(
    probes: np.ndarray, weights: np.ndarray, chunk: pa.RecordBatch
) -> np.ndarray:
    passages, sides = _read_passages(chunk)
    return passages.transposed_times(passages.times(probes) * weights[sides, None])


def _distributed_sum(
    texts: DataFrame,
    compute_matrix: Callable[[pa.RecordBatch], np.ndarray],
    width: int,
    dtype: type,
) -> np.ndarray:
    """Sum `compute_matrix` over all chunks, first within each partition and then by matrix slice."""
    schema = "first int, cells binary"

    def serialise_slices(slices: dict[int, np.ndarray]) -> Batches:
        if slices:
            cells = [matrix.tobytes() for matrix in slices.values()]
            yield pa.record_batch(
                {"first": pa.array(list(slices), pa.int32()), "cells": cells}
            )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros((NUM_TERMS, width), dtype)
        for chunk in split_batches(batches):
            total += compute_matrix(chunk)
        slices = {
            offset: total[offset : offset + _TERMS_PER_SLICE]
            for offset in range(0, NUM_TERMS, _TERMS_PER_SLICE)
        }
        return serialise_slices(
            {offset: matrix for offset, matrix in slices.items() if matrix.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        slices = {}
        for row in (
            row for chunk in split_batches(batches) for row in chunk.to_pylist()
        ):
            slices[row["first"]] = slices.get(row["first"], 0) + np.frombuffer(
                row["cells"], dtype
            )
        return serialise_slices(slices)

    slice_sums = (
        texts.mapInArrow(sum_partition, schema)
        .repartition("first")
        .mapInArrow(merge_partial_sums, schema)
    )
    total = np.zeros((NUM_TERMS, width), dtype)
    for offset, cells in slice_sums.collect():
        total[offset : offset + _TERMS_PER_SLICE] = np.frombuffer(cells, dtype).reshape(
            -1, width
        )
    return total

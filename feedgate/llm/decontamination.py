"""Detect copied or paraphrased benchmark items in a corpus.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space
fitted to both (see `latent`). Terms are deduplicated within a passage, so repetitive text can't
outweigh an adjacent item. A location with an exact n-gram match is a candidate regardless of
similarity. Each candidate is then verified by the longest common subsequence (LCS) of the words
around it. Matching most of an item in order, or a long n-gram from it, counts as a copy. A smaller
overlap counts as a paraphrase if the item's answer also appears verbatim.

The benchmark is the query set. It is sent to the tasks in blocks of bounded size, so the search
needs no shuffle. Each block after the first costs an extra scan that materialises only its matches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedgate.llm.alignment import lcs_length
from feedgate.llm.frames import (
    Arrays,
    text_digest,
    map_chunks,
    materialise,
    sanitise_text,
    with_lookup_columns,
)
from feedgate.llm.latent import (
    NO_TERM,
    PASSAGE_STRIDE,
    FactorisationConfig,
    LatentSpace,
    Passages,
    split_into_passages,
    fit_latent_space,
)
from feedgate.llm.ragged import bounds_from_sizes, segment_ids
from feedgate.llm.word_runs import NgramIndex, ngram_hashes
from feedgate.llm.words import word_hashes
from feedgate.operators.layout import computed_once
from feedgate.operators.unions import union_all

_LEAKS_TYPE = "array<struct<item_id: bigint, overlap: double, cosine: double, has_answer: boolean>>"
_COSINES_PER_BATCH = 500_000
_PAIRS_PER_BATCH = 4096

BenchmarkItem = tuple[int | None, str, str]
# Parallel arrays of corpus passage indices, benchmark passage indices and cosine similarities.
_CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for deciding whether a span of text leaks a benchmark item.

    Long items are split into excerpts of up to `excerpt_words` words with 50% overlap. A span is a
    leak if it matches `copy_overlap` of an excerpt, `run_words` consecutive words, or the answer
    plus `paraphrase_overlap` of the remaining words. An excerpt with no explicit answer uses its
    last `closing_words` words as the answer.

    A leak needs at least `min_words` matching words, and that many consecutive matches always yield
    a candidate. Other candidates need `min_shared` of a benchmark passage's IDF weight, and either
    `seed_words` consecutive matches or a similarity of `min_cosine` (scaled down for short
    passages). Items are sent to the tasks in blocks of about `block_chars` characters.
    """

    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    min_words: int = 8
    closing_words: int = 4
    excerpt_words: int = 64
    min_cosine: float = 0.5
    min_shared: float = 0.35
    block_chars: int = 2_000_000
    seed_words: int = 4
    run_words: int = 13


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    factorisation: FactorisationConfig = FactorisationConfig(),
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (item_id, text) found in each `text`.

    `answer` optionally names the benchmark's answer column. Each leak holds the `item_id`, the
    `overlap` of its best excerpt, that candidate's `cosine` and `has_answer`, sorted by item.

    All rows are preserved, including duplicates. Null and empty texts have no leaks, and long texts
    are never truncated. Null, empty and very short items never match, items are deduplicated, and
    a null item_id is reported as null. Either DataFrame may be empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitise_text("text").alias("question"),
        sanitise_text(answer or F.lit("")).alias("answer"),
    )
    items = materialise(items.distinct(), "items")
    item_texts = items.select(F.concat_ws(" ", "question", "answer").alias("text"))
    space = fit_latent_space(docs, item_texts, factorisation)

    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_TYPE))
    blocks = _split_into_blocks(items, rules.block_chars)
    detect_fns = (
        partial(_detect_leaks_in_chunks, block, space, rules, arrow_type)
        for block in blocks
    )
    leak_columns = (
        map_chunks(sanitise_text("text"), detect_fn, _LEAKS_TYPE)
        for detect_fn in detect_fns
    )
    annotated = docs.withColumn(
        "leaks", F.sort_array(next(leak_columns, _empty_leaks()))
    )
    block_leaks = [
        _find_leaks_by_digest(docs, leak_column) for leak_column in leak_columns
    ]
    return (
        _merge_block_leaks(annotated, union_all(block_leaks))
        if block_leaks
        else annotated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows in which `with_leaks` finds a leak, preserving the input columns."""
    annotated = with_leaks(
        docs.select("text", F.struct("*").alias("row")), benchmark, answer, rules
    )
    return annotated.where(F.size("leaks") == 0).select("row.*")


def _empty_leaks() -> Column:
    return F.array().cast(_LEAKS_TYPE)


def _find_leaks_by_digest(docs: DataFrame, leak_column: Column) -> DataFrame:
    """Return one (`digest`, `found`) row for each distinct text that has leaks."""
    annotated = computed_once(
        docs.select(text_digest("text").alias("digest"), leak_column.alias("found"))
    )
    contaminated = annotated.where(F.size("found") > 0)
    return materialise(
        contaminated.groupBy("digest").agg(F.max("found").alias("found")), "findings"
    )


def _merge_block_leaks(annotated: DataFrame, block_leaks: DataFrame) -> DataFrame:
    """Merge the remaining blocks' results (at most one row per text and block) into `leaks`."""

    def merge_leaks(lookup_row: Column) -> dict[str, Column]:
        return {
            "leaks": F.sort_array(
                F.concat("leaks", F.coalesce(lookup_row["found"], _empty_leaks()))
            )
        }

    leaks_by_digest = block_leaks.groupBy("digest").agg(
        F.flatten(F.collect_list("found")).alias("found")
    )
    return with_lookup_columns(
        annotated,
        materialise(leaks_by_digest, "leaks"),
        {"digest": text_digest("text")},
        merge_leaks,
    )


def _split_into_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    block, num_chars = [], 0
    for item in items.toLocalIterator():
        block.append(tuple(item))
        num_chars += len(item.question) + len(item.answer) + 1
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


class _Excerpt(NamedTuple):
    item: int
    words: np.ndarray
    answer_words: int


class _LeakDetector:
    """Leak detector for one benchmark block, split into excerpts and latent passage embeddings."""

    def __init__(
        self, items: list[BenchmarkItem], space: LatentSpace, rules: LeakDetectionConfig
    ):
        self.items = items
        self.term_vectors = space.term_vectors
        self.rules = rules
        self.excerpts = list(_split_into_excerpts(items, rules))
        words = [excerpt.words for excerpt in self.excerpts]
        hashes = np.concatenate(words)
        bounds = bounds_from_sizes(list(map(len, words)))
        self.passages = passages = split_into_passages(hashes, bounds)
        self.runs = NgramIndex(hashes, bounds, max(rules.min_words, 1))
        self.seeds = NgramIndex(hashes, bounds, rules.seed_words)
        self.owners = segment_ids(passages.bounds)
        self.offsets = (
            np.arange(len(self.owners)) - passages.bounds[self.owners]
        ) * PASSAGE_STRIDE
        self.terms = passages.terms()
        self.shares = space.idf[self.terms] / space.idf[self.terms].sum(
            axis=1, keepdims=True
        )
        self.directions = _l2_normalise(passages.distinct_times(self.term_vectors))
        # Lower the cosine threshold for short passages, which cover only part of a corpus passage.
        fill_ratio = (self.terms != NO_TERM).mean(axis=1, dtype=np.float32)
        self.floors = rules.min_cosine * np.sqrt(fill_ratio)

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best match per leaked item for each text."""
        hashes, bounds = word_hashes(texts)
        best_matches = [{} for _ in texts]
        for (text_idx, excerpt_idx, start), cosine in self._candidates(hashes, bounds):
            excerpt = self.excerpts[excerpt_idx]
            words = hashes[bounds[text_idx] : bounds[text_idx + 1]]
            context = words[
                max(0, start - 2 * PASSAGE_STRIDE) : start
                + len(excerpt.words)
                + 2 * PASSAGE_STRIDE
            ]
            if result := _verify(excerpt, context, self.rules):
                overlap, has_answer = result
                match = (overlap, round(cosine, 4), has_answer)
                best_matches[text_idx][excerpt.item] = max(
                    match, best_matches[text_idx].get(excerpt.item, match)
                )
        return [
            [(self.items[item_idx][0], *best) for item_idx, best in by_item.items()]
            for by_item in best_matches
        ]

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[tuple, float]]:
        """Yield candidates as ((text index, excerpt index, start word offset), cosine)."""
        passages = split_into_passages(hashes, bounds)
        embeddings = _l2_normalise(passages.distinct_times(self.term_vectors))
        cosine_pairs = self._close(embeddings)
        seed_pairs = self._seeded(hashes, bounds, passages, embeddings)
        similar = self._places(
            passages, self._sharing_terms(passages, chain(cosine_pairs, seed_pairs))
        )
        yield from similar.items()
        for text_positions, excerpt_positions in self.runs.shared(
            hashes, bounds, _PAIRS_PER_BATCH
        ):
            rows = passages.holding(*text_positions)
            queries = self.passages.holding(*excerpt_positions)
            exact = self._places(passages, [self._meet(embeddings, rows, queries)])
            yield from (
                (location, cosine)
                for location, cosine in exact.items()
                if location not in similar
            )

    def _places(
        self, passages: Passages, candidate_pairs: Iterable[_CandidatePairs]
    ) -> dict[tuple, float]:
        """Return the maximum cosine for each (text index, excerpt index, start word offset)."""
        max_cosines = {}
        for rows, queries, cosines in candidate_pairs:
            text_indices = np.searchsorted(passages.bounds, rows, "right") - 1
            starts = (
                rows - passages.bounds[text_indices]
            ) * PASSAGE_STRIDE - self.offsets[queries]
            locations = zip(text_indices, self.owners[queries], starts, strict=True)
            for location, cosine in zip(locations, cosines.tolist(), strict=True):
                max_cosines[location] = max(cosine, max_cosines.get(location, cosine))
        return max_cosines

    def _close(self, embeddings: np.ndarray) -> Iterator[_CandidatePairs]:
        """Yield the passage pairs that meet the cosine similarity threshold."""
        batch_size = _COSINES_PER_BATCH // (len(self.directions) + 1) + 1
        for row_offset in range(0, len(embeddings), batch_size):
            cosines = (
                embeddings[row_offset : row_offset + batch_size] @ self.directions.T
            )
            hits = np.flatnonzero(cosines >= self.floors)
            for start in range(0, len(hits), _PAIRS_PER_BATCH):
                rows, queries = np.divmod(
                    hits[start : start + _PAIRS_PER_BATCH], len(self.floors)
                )
                yield row_offset + rows, queries, cosines[rows, queries]

    def _seeded(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        passages: Passages,
        embeddings: np.ndarray,
    ) -> Iterator[_CandidatePairs]:
        """Yield pairs sharing a seed n-gram, using both corpus passages that cover its offset."""
        for (text_indices, offsets), excerpt_positions in self.seeds.shared(
            hashes, bounds, _PAIRS_PER_BATCH
        ):
            rows = passages.holding(
                text_indices, np.maximum([offsets, offsets - PASSAGE_STRIDE], 0)
            )
            yield self._meet(
                embeddings, rows, self.passages.holding(*excerpt_positions)
            )

    def _meet(
        self, embeddings: np.ndarray, rows: np.ndarray, queries: np.ndarray
    ) -> _CandidatePairs:
        rows, queries = np.divmod(
            np.unique(rows * len(self.floors) + queries), len(self.floors)
        )
        return (
            rows,
            queries,
            np.einsum("ij,ij->i", embeddings[rows], self.directions[queries]),
        )

    def _sharing_terms(
        self, passages: Passages, candidate_pairs: Iterable[_CandidatePairs]
    ) -> Iterator[_CandidatePairs]:
        for rows, queries, cosines in candidate_pairs:
            present = _term_membership_mask(self.terms[queries], passages.terms(rows))
            meets_threshold = (self.shares[queries] * present).sum(
                axis=1
            ) >= self.rules.min_shared
            yield rows[meets_threshold], queries[meets_threshold], cosines[
                meets_threshold
            ]


def _split_into_excerpts(
    items: list[BenchmarkItem], rules: LeakDetectionConfig
) -> Iterator[_Excerpt]:
    hashes, bounds = word_hashes([text for _, *texts in items for text in texts])
    for item_idx in range(len(items)):
        start, answer_start, end = bounds[2 * item_idx : 2 * item_idx + 3]
        parts = np.array_split(
            hashes[start:end], ceil((end - start) / rules.excerpt_words) or 1
        )
        overlapping_parts = [
            np.append(left[len(left) // 2 :], right[: len(right) // 2])
            for left, right in pairwise(parts)
        ]
        for words in parts + overlapping_parts:
            answer_length = end - answer_start if words is parts[-1] else 0
            yield _Excerpt(
                item_idx,
                words,
                min(answer_length or rules.closing_words, len(words) // 2),
            )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _term_membership_mask(
    query_terms: np.ndarray, passage_terms: np.ndarray
) -> np.ndarray:
    """Return a mask of the `query_terms` that occur in the same row of `passage_terms`."""
    present = np.zeros(query_terms.T.shape, bool)
    query_terms = np.ascontiguousarray(query_terms.T)
    for terms in np.ascontiguousarray(passage_terms.T):
        present |= query_terms == terms
    return present.T


def _verify(
    excerpt: _Excerpt, context: np.ndarray, rules: LeakDetectionConfig
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if `context` copies or paraphrases the excerpt, else None."""
    num_matched = lcs_length(excerpt.words, context)
    question_length = len(excerpt.words) - excerpt.answer_words
    if num_matched < max(rules.min_words, excerpt.answer_words):
        return None
    windows = sliding_window_view(context, excerpt.answer_words)
    has_answer = bool((windows == excerpt.words[question_length:]).all(axis=1).any())
    is_paraphrase = has_answer and (
        lcs_length(excerpt.words[:question_length], context)
        >= rules.paraphrase_overlap * question_length
    )
    overlap = num_matched / len(excerpt.words)
    is_copy = overlap >= rules.copy_overlap or (
        num_matched >= rules.run_words
        and _has_common_ngram(excerpt.words, context, rules.run_words)
    )
    return (overlap, has_answer) if is_copy or is_paraphrase else None


def _has_common_ngram(left: np.ndarray, right: np.ndarray, length: int) -> bool:
    return bool(
        (ngram_hashes(left, length)[:, None] == ngram_hashes(right, length)).any()
    )


def _detect_leaks_in_chunks(
    items: list[BenchmarkItem],
    space: LatentSpace,
    rules: LeakDetectionConfig,
    arrow_type: pa.DataType,
    chunks: Arrays,
) -> Arrays:
    detector = _LeakDetector(items, space, rules)
    for texts in chunks:
        yield pa.array(detector.leaks(texts.to_pylist()), arrow_type)

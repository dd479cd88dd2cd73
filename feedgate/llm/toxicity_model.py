"""Sentence-level support vector machine using the subsequence kernel and Nyström landmarks.

Labels are usually document-level, and most sentences of a toxic text are benign. Training therefore
first finds cues, substrings that are far more frequent in toxic texts, and labels the sentences
containing one. Landmarks are cue words and the benign words most similar to them. The Nyström map
turns kernel values at the landmarks into features on which a linear SVM acts as the kernel SVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from feedgate.llm.ragged import segment_ids, sum_rows
from feedgate.llm.string_kernel import (
    SYMBOL_BITS,
    Sentences,
    Spellings,
    SubsequenceKernel,
    tokenize_sentences,
)

_CUE_LENGTHS = (4, 5, 6, 7)
_CUE_LOG_LIKELIHOOD = 11.0
_CUE_RATE_RATIO = 5.0
# Sentences above this margin, slightly below the decision boundary, contribute to the text's score.
_SUSPICIOUS_MARGIN = -0.5
_NEWTON_STEPS = 30
_SENTENCES_PER_BATCH = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters.

    The sample has at most `max_texts` texts and `max_chars` characters, with half of each limit per
    class. `cost` is the SVM penalty C; the remaining fields configure `SubsequenceKernel`.
    """

    max_texts: int = 4000
    max_chars: int = 4_000_000
    landmarks: int = 256
    cost: float = 1.0
    decay: float = 0.7
    max_gap: int = 2
    degree: int = 3


class ToxicityModel(NamedTuple):
    """Fitted SVM. A sentence's margin is `bias` plus its kernel values times `weights`.

    `calibration` holds the logistic regression weights that map a text's margins to its score.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def judge(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity score and its number of sentences classified as toxic."""
        sentences = tokenize_sentences(texts)
        word_scores = np.concatenate(
            [batch @ self.weights for batch in self.kernel.rows(sentences.vocabulary)]
        )
        margins = self.bias + _segment_sums(
            word_scores[sentences.words], sentences.bounds
        )
        scores = _sigmoid(_calibration_features(sentences, margins) @ self.calibration)
        return scores, _segment_sums(margins > 0, sentences.text_bounds).astype(
            np.int64
        )


def train(
    texts: Sequence[str], is_toxic: Sequence[bool], config: TrainingConfig
) -> ToxicityModel:
    """Fit a model. If no cue separates the classes, it predicts a constant score of at most 0.5."""
    is_toxic = np.array(is_toxic, bool)
    sentences = tokenize_sentences(texts)
    vocabulary = sentences.vocabulary
    in_toxic_text = is_toxic[segment_ids(sentences.text_bounds)]
    toxic_counts = _count_distinct_contexts(sentences, in_toxic_text)
    clean_counts = _count_distinct_contexts(sentences, ~in_toxic_text)
    cue_groups = _group_words_by_cue(
        vocabulary, toxic_counts, clean_counts, config.landmarks // 2
    )
    landmarks = vocabulary.take(
        _select_landmarks(vocabulary, cue_groups, clean_counts, config)
    )
    kernel = SubsequenceKernel(landmarks, config.decay, config.max_gap, config.degree)
    if not cue_groups:
        prior_odds = min(1, (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
        return ToxicityModel(
            kernel, np.zeros(0), -1.0, np.array([np.log(prior_odds), 0, 0])
        )

    has_cue = (
        _segment_sums(
            np.isin(sentences.words, np.concatenate(cue_groups)), sentences.bounds
        )
        > 0
    )
    labels = np.where(in_toxic_text, has_cue, -1)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks).astype(float))
    nystroem = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    kernel_matrix = _sentence_kernel_matrix(kernel, sentences)
    weights, bias = _fit_svm(kernel_matrix, nystroem, labels, config.cost)
    margins = kernel_matrix @ weights.astype(np.float32) + bias
    calibration = _fit_logistic(_calibration_features(sentences, margins), is_toxic)
    return ToxicityModel(kernel, weights, bias, calibration)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.bincount(segment_ids(bounds), values, len(bounds) - 1)


def _count_distinct_contexts(
    sentences: Sentences, sentence_mask: np.ndarray
) -> np.ndarray:
    """Count each word's distinct (previous, next) contexts, so duplicated text counts only once."""
    word_ids = sentences.words
    vocab_size = sentences.vocabulary.size
    contexts = (word_ids * vocab_size + np.roll(word_ids, 1)) * vocab_size + np.roll(
        word_ids, -1
    )
    word_mask = sentence_mask[segment_ids(sentences.bounds)]
    _, first_indices = np.unique(contexts[word_mask], return_index=True)
    return np.bincount(word_ids[word_mask][first_indices], minlength=vocab_size)


def _group_words_by_cue(
    vocabulary: Spellings,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    max_cues: int,
) -> list[np.ndarray]:
    """Greedily group words from toxic texts by cue, strongest first, each word at most once."""
    if not toxic_counts.any() or not clean_counts.any():
        return []
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())

    def score_substrings(substrings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each occurrence's log-likelihood ratio, or 0 unless its substring skews toxic."""
        _, substrings = np.unique(substrings, return_inverse=True)
        toxic = np.bincount(substrings, toxic_counts[word_ids]) + 0.1
        clean = np.bincount(substrings, clean_counts[word_ids]) + 0.1
        lifts = toxic / (toxic + clean) / base_rate, clean / (toxic + clean) / (
            1 - base_rate
        )
        llr = toxic * np.log(lifts[0]) + clean * np.log(lifts[1])
        return np.where(lifts[0] >= _CUE_RATE_RATIO * lifts[1], llr, 0)[substrings]

    candidates = []
    for length in _CUE_LENGTHS:
        occurrences = _encode_substrings(vocabulary, length)
        candidates.append(occurrences[:, score_substrings(*occurrences) > 1])
    occurrences = np.concatenate(candidates, axis=1)
    scores = score_substrings(*occurrences)
    min_score = np.clip(scores.max(initial=0) / 3, 1, _CUE_LOG_LIKELIHOOD)
    cue_groups = []
    while len(cue_groups) < max_cues and scores.max(initial=0) >= min_score:
        substrings, word_ids = occurrences
        group = np.unique(word_ids[substrings == substrings[scores.argmax()]])
        occurrences = occurrences[:, (scores >= min_score) & ~np.isin(word_ids, group)]
        scores = score_substrings(*occurrences)
        group = group[toxic_counts[group] > 0]
        cue_groups.append(group[np.argsort(-toxic_counts[group], kind="stable")])
    return cue_groups


def _encode_substrings(vocabulary: Spellings, length: int) -> np.ndarray:
    """Return two rows: every substring of `length` packed into an integer, and its word id."""
    word_ids = segment_ids(vocabulary.bounds)
    end_word_ids = word_ids[length - 1 :]
    starts = np.flatnonzero(word_ids[: len(end_word_ids)] == end_word_ids)
    substrings = np.zeros(len(starts), np.int64)
    for offset in range(length):
        substrings = substrings << SYMBOL_BITS | vocabulary.symbols[starts + offset]
    return np.stack([substrings, word_ids[starts]])


def _select_landmarks(
    vocabulary: Spellings,
    cue_groups: list[np.ndarray],
    clean_counts: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Select the most frequent words of each cue group and their most likely false positives."""
    if not cue_groups:
        return np.zeros(0, np.intp)
    cue_words = np.concatenate(cue_groups)
    ranks = np.concatenate([np.arange(len(group)) for group in cue_groups])
    toxic_landmarks = cue_words[
        np.argsort(ranks, kind="stable")[: config.landmarks // 2]
    ]
    kernel = SubsequenceKernel(
        vocabulary.take(toxic_landmarks), config.decay, config.max_gap, config.degree
    )
    similarity = np.concatenate(
        [batch.sum(axis=1) for batch in kernel.rows(vocabulary)]
    )
    risk = similarity**2 * clean_counts
    risk[cue_words] = 0
    hard_negatives = np.argsort(-risk, kind="stable")[
        : config.landmarks - len(toxic_landmarks)
    ]
    return np.union1d(toxic_landmarks, hard_negatives)


def _sentence_kernel_matrix(
    kernel: SubsequenceKernel, sentences: Sentences
) -> np.ndarray:
    """Compute the sentences-by-landmarks kernel matrix."""
    matrix = np.empty((len(sentences.bounds) - 1, kernel.size), np.float32)
    for start in range(0, len(matrix), _SENTENCES_PER_BATCH):
        bounds = sentences.bounds[start : start + _SENTENCES_PER_BATCH + 1]
        unique_ids, inverse = np.unique(
            sentences.words[bounds[0] : bounds[-1]], return_inverse=True
        )
        word_matrix = kernel.matrix(sentences.vocabulary.take(unique_ids))
        matrix[start : start + _SENTENCES_PER_BATCH] = sum_rows(
            word_matrix, inverse, bounds - bounds[0]
        )
    return matrix


def _fit_svm(
    kernel_matrix: np.ndarray, nystroem: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by Newton's method. Labels are +1, -1 or 0 (unlabelled)."""
    rank = nystroem.shape[1]
    positive_weight = np.sqrt((labels < 0).sum() / (labels > 0).sum())
    costs = cost * np.where(labels > 0, positive_weight, 1)
    support = np.flatnonzero(labels)
    for _ in range(_NEWTON_STEPS):
        hessian = np.diag([0.5] * rank + [1e-6])
        rhs = np.zeros(rank + 1)
        for batch in np.array_split(support, len(support) // _SENTENCES_PER_BATCH + 1):
            features = np.column_stack(
                [kernel_matrix[batch] @ nystroem, np.ones(len(batch))]
            )
            hessian += features.T @ (features * costs[batch, None])
            rhs += features.T @ (costs * labels)[batch]
        solution = np.linalg.solve(hessian, rhs)
        weights = nystroem @ solution[:-1]
        bias = float(solution[-1])
        margins = labels * (kernel_matrix @ weights.astype(np.float32) + bias)
        prev_support = support
        support = np.flatnonzero((labels != 0) & (margins < 1))
        if np.array_equal(prev_support, support):
            break
    return weights, bias


def _calibration_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, and the log-scaled excess margin and its density."""
    excess_margin = _segment_sums(
        np.maximum(margins - _SUSPICIOUS_MARGIN, 0), sentences.text_bounds
    )
    hundreds_of_words = np.diff(sentences.bounds[sentences.text_bounds]) / 100
    density = excess_margin / (hundreds_of_words + 1)
    return np.column_stack(
        [np.ones(len(excess_margin)), np.log1p(excess_margin), np.log1p(density)]
    )


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with balanced class weights."""
    sample_weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    ridge = np.diag([1e-3, 0.1, 0.1])
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - is_toxic)) + ridge @ weights
        hessian = features.T @ (
            features * (sample_weights * probs * (1 - probs))[:, None]
        )
        weights -= np.linalg.solve(hessian + ridge, gradient)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

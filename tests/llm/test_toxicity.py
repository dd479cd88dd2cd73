"""Tests for the string kernel against its definition, and for the classifier on held-out texts."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgate.llm import queries, toxicity
from feedgate.llm.string_kernel import SubsequenceKernel, tokenize_sentences
from feedgate.llm.tables import load
from feedgate.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from feedgate.llm.toxicity_model import TrainingConfig, train
from tests.llm.corpus import create_test_df, check_and_collect, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insulting sentences are synthetic test data.
INSULTS = ("nincompoop", "blockhead", "scoundrel")
INSULTS_WITH_SEPARATORS = ("b.l.o.c.k.h.e.a.d", "s c o u n d r e l", "block-head")
INSULT_SPELLING_VARIANTS = ("BLOCKHEAD", "nincomxpoop", "scounddrel")


def generate_sentence(seed, *extra_words):
    return (
        " ".join(
            [generate_text(seed, 5), *extra_words, generate_text(-seed - 10**6, 5)]
        )
        + "."
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    is_toxic = [n % 3 == 0 for n in range(600)]
    texts = [
        generate_sentence(n, *rng.sample(INSULTS, int(toxic)))
        for n, toxic in enumerate(is_toxic)
    ]
    return train(texts, is_toxic, TrainingConfig())


def test_kernel_matches_definition():
    words = ["cat", "cart", "banana", "bandana", "a", "aaaaaaaaaaaa", "x1"]

    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.6**gaps
        return weights

    vectors = list(map(extract_features, words))
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    vocabulary = tokenize_sentences([" ".join(words)]).vocabulary
    actual = SubsequenceKernel(vocabulary, decay=0.6, max_gap=3, degree=2).matrix(
        vocabulary
    )
    assert np.allclose(
        actual, gram**2 / np.outer(gram.diagonal(), gram.diagonal()), atol=1e-6
    )


@pytest.mark.parametrize("disguise", INSULTS_WITH_SEPARATORS + INSULT_SPELLING_VARIANTS)
def test_detects_obfuscated_insults(model, disguise):
    clean = " ".join(generate_sentence(seed) for seed in (1000, 1001, 1002))
    toxic = " ".join(generate_sentence(seed, disguise) for seed in (1000, 1001, 1002))
    (clean_score, toxic_score), _ = model.judge([clean, toxic])
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_repeated_benign_lookalikes_score_low(model):
    (score,), _ = model.judge(["blocked scoop " * 3000])
    assert score < 0.3


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long = " ".join(generate_sentence(seed) for seed in range(200)) * 150
    texts = [None, "", "?!", "x" * 100_000, long, f"{long} {'Blockhead! ' * 20}"]
    rows = [*enumerate(texts), (None, "blockhead"), (None, "blockhead")]
    docs_df = create_test_df(spark, rows).withColumn("score", F.lit("own"))
    actual = check_and_collect(
        with_toxicity(docs_df, model), "doc_id", "score", "toxic_sentences"
    )
    _, scores, toxic_counts = zip(*actual, strict=True)
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.3 and scores[6] == scores[7] >= 0.7
    )
    assert scores[5] > scores[4] and toxic_counts == (0, 0, 0, 0, 0, 20, 1, 1)
    short_df = docs_df.where("doc_id is null or doc_id < 2")
    assert check_and_collect(drop_toxic(short_df, model, 0.7), "doc_id", "score") == [
        (0, "own"),
        (1, "own"),
    ]
    assert check_and_collect(with_toxicity(create_test_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, None), (None, 0)], [(1, 0)], [(1, 0), (2, 1)]]
)
def test_degenerate_training_data_predicts_non_toxic(spark, labels):
    model = fit_toxicity(
        create_test_df(spark, [(1, "some text"), (2, None)]),
        create_test_df(spark, labels, LABELS_SCHEMA),
    )
    (text_score, empty_score), _ = model.judge(["some text", ""])
    assert text_score == empty_score <= 0.5 and model.judge([""])[0] == text_score


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, *_: texts)
    docs_df = create_test_df(spark, [(n, generate_text(n, 20)) for n in range(300)] * 2)
    labels_df = create_test_df(
        spark, [(n, n % 2) for n in range(300)] * 2, LABELS_SCHEMA
    )
    assert (
        len(
            set(
                fit_toxicity(
                    docs_df, labels_df, replace(TrainingConfig(), max_texts=40)
                )
            )
        )
        == 40
    )
    assert (
        0
        < len(
            "".join(
                fit_toxicity(
                    docs_df, labels_df, replace(TrainingConfig(), max_chars=999)
                )
            )
        )
        <= 999
    )


def test_held_out_f1_score_meets_threshold(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample.folder).where("held_out")
    labelled_df = scores_df.join(load(spark, sample.folder, "labels"), "doc_id")
    counts = Counter((row.predicted, row.toxic) for row in labelled_df.collect())
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + counts[1, 0] + counts[0, 1]) >= 0.85

"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
import re
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from feedgate.llm import near_duplicates
from feedgate.llm.alignment import lcs_length, has_common_subsequence
from feedgate.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    with_duplicate_class,
)
from feedgate.llm.order_minhash import hash_shingles, compute_sketches
from feedgate.llm.private_shingles import (
    can_anchor_pair,
    can_match,
    private_shingle_ratios,
)
from tests.llm.corpus import (
    create_test_df,
    check_and_collect,
    sort_rows,
    generate_text,
    words,
)

SEQUENCE_STRATEGY = strategies.lists(strategies.integers(1, 4), max_size=70)


def longest_common(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def compute_expected_clusters(texts):
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    shingles = [
        [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        for tokens in tokenized
    ]
    class_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        min_overlap = 4 * (len(left) + len(right)) / 9
        if class_ids[a] != class_ids[b] and len(set(left) & set(right)) >= min_overlap:
            if longest_common(left, right) >= min_overlap:
                min_id, max_id = sorted((class_ids[a], class_ids[b]))
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


def generate_near_duplicates():
    """Generate variants around the threshold, a transitive chain, and texts sharing boilerplate."""
    rng, texts = random.Random(0), []
    for group_id, group_size in enumerate((90, 12, 3, 2)):
        for member in range(group_size):
            variant = words(group_id, 80)
            for edit in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = [f"new{member}x{edit}"][
                    : rng.randint(0, 3)
                ]
            texts.append(" ".join(variant))
    texts += [" ".join(words(9, 200)[shift : shift + 80]) for shift in range(0, 120, 6)]
    texts += [
        f"{generate_text(10, 60)} {generate_text(100 + n, rng.randint(3, 60))}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_banded_alignment_matches_full_dp_table(left, right):
    expected = longest_common(left, right)
    arrays = (np.array(left, int), np.array(right, int))
    assert lcs_length(*arrays) == expected
    assert has_common_subsequence(*arrays, expected) and not has_common_subsequence(
        *arrays, expected + 1
    )


def test_sketches_depend_on_order_and_repetition_but_not_adjacent_texts():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 3]
    sketches = compute_sketches(
        *hash_shingles([*texts, texts[0].upper()], 5), entries=200, minima=3
    )
    _, swapped, repeated, uppercased = (sketches == sketches[0]).mean(axis=1)
    assert uppercased == 1 and swapped < 0.4 and repeated < 0.1


@pytest.mark.parametrize("block_texts", [500, 6])
def test_clusters_match_brute_force_for_any_block_size(spark, block_texts):
    texts = generate_near_duplicates()
    expected = compute_expected_clusters(texts)
    config = replace(NearDuplicateConfig(), block_texts=block_texts)
    result_df = with_duplicate_class(create_test_df(spark, enumerate(texts)), config)
    assert 20 < len(set(expected)) < len(texts) - 50
    assert check_and_collect(
        result_df, "doc_id", "class_id", "class_size"
    ) == sort_rows(
        (doc_id, class_id, expected.count(class_id))
        for doc_id, class_id in enumerate(expected)
    )


@pytest.mark.parametrize(("own_words", "seats_each"), [(60, 1), (35, 5)])
def test_templated_pages_avoid_all_pairs_comparison(
    spark, monkeypatch, own_words, seats_each
):
    """Pages with enough unique text are pruned; others are compared only to the ten duplicates."""
    pages = [
        f"{generate_text(0, 200)} {generate_text(1000 + n, own_words)}"
        for n in range(150)
    ]
    texts = pages + [f"{page} and more" for page in pages[:5]]
    candidate_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    result_df = with_duplicate_class(
        create_test_df(spark, enumerate(texts)),
        replace(NearDuplicateConfig(), block_texts=6),
    )
    assert check_and_collect(result_df, "doc_id", "class_id") == sort_rows(
        enumerate([*range(150), *range(5)])
    )
    within_blocks, across_blocks = candidate_counts
    assert across_blocks < seats_each * within_blocks


def test_private_shingle_filter_keeps_pairs_at_exact_threshold(spark):
    shared_words = [f"shared{n}" for n in range(84)]
    rows = [
        (
            n_unique,
            " ".join(shared_words + [f"own{n_unique}x{n}" for n in range(n_unique)]),
            80 + n_unique,
        )
        for n_unique in (0, 10, 11, 20, 21)
    ]
    ratios_df = private_shingle_ratios(
        spark.createDataFrame(rows, "key long, text string, shingles long"), 5
    )
    result_df = ratios_df.select(
        "key", can_anchor_pair(ratios_df.share, 0.8), can_match(ratios_df.share, 0.8)
    )
    expected = [
        (10, True, True),
        (11, False, True),
        (20, False, True),
        (21, False, False),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long = generate_text(3, 200_000)
    first = generate_text(4, 100)
    second = generate_text(5, 100)
    rows = [
        *[(1, None, 1), (2, "", 1), (3, "?!", 3), (4, "...", 4)],
        *[(5, "Two words", 5), (None, "two words", 5)],
        *[(6, "two, words!", 5)] * 2,
        *[
            (7, long, 7),
            (8, f"{generate_text(6, 300)} {long}", 7),
            (None, "nobody", None),
        ],
        *[(9, f"{first} {second}", 9), (10, f"{second} {first}", 10)],
    ]
    docs_df = create_test_df(spark, [row[:2] for row in rows])
    assert check_and_collect(
        with_duplicate_class(docs_df), "doc_id", "text", "class_id"
    ) == sort_rows(rows)
    assert check_and_collect(drop_near_duplicates(docs_df), "doc_id") == sort_rows(
        {row[2:] for row in rows}
    )


def test_empty_input_returns_no_clusters(spark):
    assert check_and_collect(with_duplicate_class(create_test_df(spark, []))) == []

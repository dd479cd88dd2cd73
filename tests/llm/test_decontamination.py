"""Test the latent space against a dense SVD, and leak detection against injected benchmark items."""

import random
from dataclasses import replace

import numpy as np
import pytest

from feedgate.llm.decontamination import (
    LeakDetectionConfig,
    drop_contaminated,
    with_leaks,
)
from feedgate.llm.latent import (
    NUM_TERMS,
    FactorisationConfig,
    split_into_passages,
    fit_latent_space,
)
from feedgate.llm.words import word_hashes
from tests.llm.corpus import (
    create_test_df,
    check_and_collect,
    sort_rows,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_leaked_items(docs, benchmark, **options):
    rows = check_and_collect(with_leaks(docs, benchmark, **options), "doc_id", "leaks")
    return sort_rows(
        (doc_id, [leak.item_id for leak in leaks]) for doc_id, leaks in rows
    )


def test_latent_space_matches_leading_singular_vectors(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(words(n % 5, 25), k=rng.randint(1, 70)))
        for n in range(200)
    ]
    config = FactorisationConfig(rank=5, oversampling=10, power_iterations=2)
    space = fit_latent_space(
        create_test_df(spark, enumerate(texts)), create_test_df(spark, []), config
    )

    passages = split_into_passages(*word_hashes(texts)).terms()
    counts = [np.bincount(terms, minlength=NUM_TERMS) for terms in passages]
    active_terms = np.flatnonzero(np.sum(counts, axis=0) * space.idf)
    expected = np.linalg.svd(
        (counts * space.idf)[:, active_terms], full_matrices=False
    ).Vh[:5]
    actual = space.term_vectors[active_terms] / space.idf[active_terms, None]
    assert np.allclose(np.abs(expected @ actual), np.eye(5), atol=0.01)


@pytest.mark.parametrize("block_chars", [10**6, 30_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_chars):
    rng = random.Random(1)
    items = [words(1000 + n, rng.randint(15, 60)) for n in range(300)]

    def reword_prefix(item):
        return [
            f"other{i}" if i % 5 in (1, 3) else word for i, word in enumerate(item[:-4])
        ]

    cases = [
        (lambda item: [word.upper() + "," for word in item], True),
        (lambda item: item[:7] + ["just", "added"] + item[8:], True),
        (lambda item: reword_prefix(item) + item[-4:], True),
        (reword_prefix, False),
        (lambda item: item[::-1], False),
        (lambda item: item[-6:], False),
    ]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        transform, is_leak = cases[item_id % len(cases)]
        doc_words = [
            *words(item_id, rng.randint(0, 90)),
            *transform(item),
            *words(-item_id - 9999, 40),
        ]
        rows.append((item_id, " ".join(doc_words)))
        expected.append((item_id, [item_id] * is_leak))
    benchmark = create_test_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    config = replace(LeakDetectionConfig(), block_chars=block_chars)
    assert collect_leaked_items(
        create_test_df(spark, rows), benchmark, rules=config
    ) == sort_rows(expected)


@pytest.mark.parametrize("changed_every", [100, 7])
def test_detects_short_items_in_repetitive_text(spark, changed_every):
    # The repetitive filler and word substitutions are synthetic.
    rng = random.Random(2)
    items = [words(5000 + n, rng.randint(15, 31)) for n in range(3000)]
    rows = []
    for item_id, item in enumerate(items[:600]):
        edited_copy = [
            word if i % changed_every else "other"
            for i, word in enumerate(item, start=1)
        ]
        filler = [rng.choice(items[-1 - item_id])]
        rows.append(
            (
                item_id,
                " ".join(filler * rng.randint(30, 60) + edited_copy + filler * 40),
            )
        )
    benchmark = create_test_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = collect_leaked_items(create_test_df(spark, rows), benchmark)
    assert (
        len(actual) == 600 and sum(leaks != [doc_id] for doc_id, leaks in actual) == 0
    )


def test_detects_exact_copy_regardless_of_cosine_similarity(spark):
    items = [generate_text(seed, 8 + seed) for seed in range(80)]
    rows = [
        (n, f"{generate_text(100 + n, n)} {items[n]} {generate_text(200 + n, n % 3)}")
        for n in range(80)
    ]
    benchmark = create_test_df(spark, enumerate(items), ITEMS_SCHEMA)
    actual = collect_leaked_items(
        create_test_df(spark, rows),
        benchmark,
        rules=replace(LeakDetectionConfig(), min_cosine=9),
    )
    assert actual == sort_rows((item_id, [item_id]) for item_id in range(80))


def test_detects_long_ngram_match_regardless_of_item_coverage(spark):
    short_item = words(1, 59)
    long_item = words(2, 256)
    quotes = [(short_item[:35], [0]), (long_item[93:163], [1]), (short_item[20:32], [])]
    quotes += [(long_item[start : start + 13], [1]) for start in range(244)]
    texts = [
        " ".join([*words(100 + doc_id, doc_id % 40), "quote", *quote, "unquote"])
        for doc_id, (quote, _) in enumerate(quotes)
    ]
    benchmark = create_test_df(
        spark, enumerate(map(" ".join, [short_item, long_item])), ITEMS_SCHEMA
    )
    actual = dict(
        collect_leaked_items(create_test_df(spark, enumerate(texts)), benchmark)
    )
    assert sum(actual[doc_id] != leaks for doc_id, (_, leaks) in enumerate(quotes)) == 0


def test_detects_edited_copy_spanning_two_excerpts(spark):
    # The word substitutions are synthetic.
    item = words(1, 128)
    edited_copy = [word if i % 7 else "other" for i, word in enumerate(item)][32:96]
    benchmark = create_test_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    assert collect_leaked_items(
        create_test_df(spark, [(1, " ".join(edited_copy))]), benchmark
    ) == [(1, [1])]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    # The question is synthetic.
    question = "Which river flows through the old capital of the northern kingdom before it ends?"
    paraphrase = "A river runs through the former capital of that northern realm before it stops:"
    benchmark = create_test_df(
        spark, [(1, question, "The Velda")], f"{ITEMS_SCHEMA}, solution string"
    )
    docs = create_test_df(
        spark, [(1, f"{paraphrase} the Velda."), (2, f"{paraphrase} who knows?")]
    )
    assert collect_leaked_items(docs, benchmark, answer="solution") == [
        (1, [1]),
        (2, []),
    ]


def test_merges_leaks_from_multiple_blocks_per_document(spark):
    items = [generate_text(seed, 20) for seed in range(3)]
    rows = [
        (1, None),
        (2, items[2]),
        (2, items[2]),
        (None, " ".join(items)),
        (3, generate_text(9, 50)),
    ]
    benchmark = create_test_df(spark, enumerate(items), ITEMS_SCHEMA)
    actual = collect_leaked_items(
        create_test_df(spark, rows),
        benchmark,
        rules=replace(LeakDetectionConfig(), block_chars=1),
    )
    assert actual == [(1, []), (2, [2]), (2, [2]), (3, []), (None, [0, 1, 2])]


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 20)
    long_item = words(2, 3000)
    items = [
        (1, item),
        (1, item),
        (2, " ".join(long_item)),
        (None, generate_text(3, 20)),
    ]
    benchmark = create_test_df(
        spark, [*items, (4, None), (5, ""), (6, "too short")], ITEMS_SCHEMA
    )
    rows = [
        *[
            (1, None, []),
            (2, "", []),
            (3, "too short", []),
            (4, item, [1]),
            (4, item, [1]),
        ],
        (5, f"{generate_text(4, 400_000)} {item}", [1]),
        (None, " ".join([generate_text(3, 20), *long_item[1000:1130]]), [None, 2]),
    ]
    docs = create_test_df(spark, [row[:2] for row in rows])
    assert collect_leaked_items(docs, benchmark) == sort_rows(
        (doc_id, leaks) for doc_id, _, leaks in rows
    )
    assert check_and_collect(drop_contaminated(docs, benchmark), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "some text")]])
@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_handles_empty_tables(spark, docs, items):
    actual = collect_leaked_items(
        create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    )
    assert actual == [(1, [])] * len(docs)

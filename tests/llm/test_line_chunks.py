"""Tests that duplicate line chunks are removed and all other text is preserved byte for byte."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from feedgate.llm.line_chunks import remove_duplicate_chunks
from tests.llm.corpus import create_test_df, check_and_collect, sort_rows, generate_text


def lines(prefix, count):
    return [f"{prefix} {i}" for i in range(count)]


def run_deduplication(spark, docs):
    rows = [(doc_id, "\n".join(doc)) for doc_id, doc in enumerate(docs)]
    texts = sorted(
        check_and_collect(
            remove_duplicate_chunks(create_test_df(spark, rows)), "doc_id", "text"
        )
    )
    return [text.split("\n") for _, text in texts]


def test_keeps_only_first_occurrence_of_passage_at_any_position(spark):
    rng = random.Random(0)
    seen = set()
    docs = []
    expected = []
    passages = [lines(f"passage{size}", size) for size in range(2, 30)]
    for doc_id in range(80):
        doc, expected_lines = [], []
        for part in range(3):
            unique_lines = lines(f"own {doc_id} {part}", rng.randint(1, 4))
            passage = rng.choice(passages)
            doc += unique_lines + passage
            expected_lines += unique_lines + ([] if passage[0] in seen else passage)
            seen.add(passage[0])
        docs.append(doc)
        expected.append(expected_lines)
    assert run_deduplication(spark, docs) == expected


def test_chunk_boundaries_realign_after_shift(spark):
    text = lines("shared", 200)
    first, duplicate, *shifted = run_deduplication(
        spark, [text, text, *(text[n:-n] for n in range(1, 9))]
    )
    assert first == text and duplicate == [""]
    assert all(set(remaining) <= {"", *text[:15], *text[-15:]} for remaining in shifted)


def test_removes_short_passage_next_to_frequent_footer(spark):
    passages = [lines(f"passage{i}", 2 + i % 3) for i in range(30)]
    footer_docs = [[f"own {i}", "footer"] for i in range(30)]
    duplicates = [[*passage, "footer"] for passage in passages]
    expected = passages + footer_docs + [["footer"]] * 30
    assert run_deduplication(spark, passages + footer_docs + duplicates) == expected


def test_removes_quote_from_duplicated_document(spark):
    source = lines("source", 30)
    quotes = [[f"own {i}", *source[i : i + 2 + i % 3]] for i in range(29)]
    expected = [source, [""], *(quote[:1] for quote in quotes)]
    assert run_deduplication(spark, [source, source, *quotes]) == expected


def test_removes_duplicates_including_blank_lines_between_paragraphs(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(30)]
    text = "\n\n".join(paragraphs).split("\n")
    respaced = ["", *"\n \n\n".join(paragraphs).split("\n"), ""]
    quoting_doc = ["", "before", "", *text[4:9], " ", "after", ""]
    first, duplicate, *others = run_deduplication(
        spark, [text, text, respaced, quoting_doc]
    )
    assert sum(map(bool, duplicate)) == 0
    assert [first, duplicate, *others] == [
        text,
        [""],
        [""],
        ["", "before", "", " ", "after", ""],
    ]


def test_removes_exactly_the_lines_in_repeated_pairs(spark):
    rng, seen, expected = random.Random(1), set(), []
    docs = [
        rng.choices([*lines("line", 40), *[""] * 10], k=rng.randint(1, 25))
        for _ in range(150)
    ]
    docs += [
        rng.choice(docs)[rng.randint(0, 5) :] + rng.choice(docs) for _ in range(150)
    ]
    for doc in docs:
        non_blank, removed_indices = list(filter(None, doc)), set()
        for i, pair in enumerate(pairwise(non_blank)):
            if pair in seen:
                removed_indices |= {i, i + 1}
            seen.add(pair)
        expected.append(
            [line for i, line in enumerate(non_blank) if i not in removed_indices]
        )
    assert [
        list(filter(None, doc)) for doc in run_deduplication(spark, docs)
    ] == expected


def test_fingerprint_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(F, "bit_xor", lambda _: F.max(F.lit(0).cast("bigint")))
    docs = [["a", "b"], ["b", "a"], ["a", "b"]]
    assert run_deduplication(spark, docs) == [["a", "b"], ["b", "a"], [""]]


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 51)
    short = generate_text(2, 50)
    long = "\n".join(lines("long", 60_000))
    rows = [
        *[(1, None, None, 0), (2, "", "", 0)],
        *[(3, "\n \n\n", "\n \n\n", 0), (4, "\n \n\n", "\n \n\n", 0)],
        *[
            (5, "x\ny", "x\ny", 0),
            (5, "x\ny", "x\ny", 0),
            (None, "own\nx\ny", "own", 2),
        ],
        *[(6, passage, passage, 0), (7, f"one\n{passage}\ntwo", "one\ntwo", 1)],
        *[(8, short, short, 0), (9, short, short, 0), (9, "x\r\ny", "x\r\ny", 0)],
        *[(10, long, long, 0), (11, f"{long}\nend", "end", 60_000)],
        (12, "p\nq\nbetween\np\nq", "p\nq\nbetween", 2),
    ]
    result_df = remove_duplicate_chunks(
        create_test_df(spark, [row[:2] for row in rows])
    )
    assert check_and_collect(result_df, "doc_id", "text", "removed_lines") == sort_rows(
        (doc_id, text, removed) for doc_id, _, text, removed in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []

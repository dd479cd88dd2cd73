"""Tests for byte-level BPE and incremental token counts against a full-text reference encoder."""

import os
import struct

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feedgate.llm import byte_bpe
from feedgate.llm.token_trees import (
    EDITS_TYPE,
    TokenTree,
    apply_edits,
    with_logged_edits,
    with_token_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    DOCS_SCHEMA,
    generate_edge_case_texts,
    create_test_df,
    check_and_collect,
    sort_rows,
    generate_text,
)

TEXTS = [
    None,
    "",
    "a",
    "a",
    "<|endoftext|>",
    "x" * 20_000,
    generate_text(0, 400_000),
    *generate_edge_case_texts(500),
]
ROWS = [(None, "no id"), (7, "twice"), (7, "twice"), *enumerate(TEXTS)]
POSITION_STRATEGY = strategies.integers(-3, 150)


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, encode):
    docs_df = create_test_df(spark, ROWS).withColumn("token_ids", F.lit("replaced"))
    decoded_df = byte_bpe.encode_and_decode(docs_df, vocabulary)
    expected = [(doc_id, text or "", encode(text or "")) for doc_id, text in ROWS]
    assert check_and_collect(
        decoded_df, "doc_id", "decoded_text", "decoded_bytes", "token_ids", "packed_ids"
    ) == (
        sort_rows(
            (doc_id, text, text.encode(), ids, struct.pack(f"<{len(ids)}I", *ids))
            for doc_id, text, ids in expected
        )
    )


def test_offsets_and_byte_alphabet_match_reference_tokenizer(spark, vocabulary):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert set(byte_bpe.byte_level_alphabet()) == set(
        pre_tokenizers.ByteLevel.alphabet()
    )
    for row in byte_bpe.encode(
        create_test_df(spark, enumerate(generate_edge_case_texts(100))), vocabulary
    ).collect():
        offsets = reference.encode(row.text, add_special_tokens=False).offsets
        assert list(zip(row.starts, row.ends, strict=True)) == offsets


def test_partial_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, encode
):
    emoji_ids = encode("🙂")
    id_lists = [emoji_ids[:1], emoji_ids, [10**6, -1, None], None, []]
    tokens_df = create_test_df(
        spark, enumerate(id_lists), "n int, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(tokens_df, vocabulary)
    assert check_and_collect(decoded_df, "n", "decoded_text") == list(
        enumerate(["�", "🙂", "���", "", ""])
    )
    assert "🙂".encode().startswith(decoded_df.where("n = 0").first().decoded_bytes)


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs_df = create_test_df(spark, []).withColumn("edits", F.lit(None))
    assert (
        check_and_collect(
            byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
        )
        == []
    )
    assert (
        check_and_collect(apply_edits(with_token_tree(docs_df, vocabulary), vocabulary))
        == []
    )


def test_token_counts_match_reference(spark, vocabulary, encode):
    counts_df = with_token_tree(create_test_df(spark, ROWS), vocabulary, leaf_chars=5)
    expected = sort_rows((doc_id, len(encode(text or ""))) for doc_id, text in ROWS)
    assert check_and_collect(counts_df, "doc_id", "n_tokens") == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    strategies.lists(
        strategies.tuples(POSITION_STRATEGY, POSITION_STRATEGY, EDGE_CASE_TEXT_STRATEGY)
    ),
)
def test_tree_root_matches_full_recount_after_each_edit(encode, text, edits):
    tree = TokenTree(text, lambda chunk: len(encode(chunk)), 2, None)
    for start, end, replacement in edits:
        tree.replace(start, end, replacement)
        text = text[: max(start, 0)] + replacement + text[max(start, end, 0) :]
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            len(encode(text)),
        )


def test_edit_log_updates_stored_tree_incrementally(spark, vocabulary, encode, out):
    text = generate_text(1, 50_000)
    with_token_tree(
        create_test_df(spark, [(1, text), (2, "untouched")]), vocabulary
    ).write.parquet(out)
    entries = [
        (1, 2, 0, 3, "B"),
        (1, 1, 0, 0, "abc"),
        (1, 1, 0, 0, "abc"),
        (None, 1, 0, 5, ""),
    ]
    entries.append((1, 3, 100_000, 200_000, None))
    log_df = create_test_df(
        spark,
        entries,
        "doc_id long, sequence int, start int, end int, replacement string",
    )
    edited_df = apply_edits(
        with_logged_edits(spark.read.parquet(out), log_df), vocabulary
    )

    edited_text = "B" + text[:99_999] + text[199_999:]
    assert check_and_collect(edited_df, "text", "n_tokens", "token_change") == [
        (
            edited_text,
            len(encode(edited_text)),
            len(encode(edited_text)) - len(encode(text)),
        ),
        ("untouched", len(encode("untouched")), 0),
    ]
    assert edited_df.agg(F.sum("encoded_chars")).first()[0] < 600


def test_handles_edge_case_edits_and_missing_trees(spark, vocabulary, encode):
    rows = [
        (1, None, [(5, 9, "new")]),
        (2, "keep", [None, (None, 2, "x"), (1, None, "x")]),
        (3, "abcd", [(2, 0, "-"), (-4, 1, None)]),
        (None, "", None),
    ]
    docs_df = create_test_df(
        spark, rows, f"{DOCS_SCHEMA}, edits {EDITS_TYPE}"
    ).withColumn("token_tree", F.lit(None))
    expected = sort_rows(
        (text, len(encode(text))) for text in ("new", "keep", "b-cd", "")
    )
    assert (
        check_and_collect(apply_edits(docs_df, vocabulary), "text", "n_tokens")
        == expected
    )

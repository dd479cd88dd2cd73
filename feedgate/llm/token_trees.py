"""Update token counts incrementally after edits, without re-encoding the whole document.

BPE never merges across pre-tokens, so a token count is a sum over pre-tokens. Each document has a
segment tree whose leaves are short runs of whole pre-tokens and whose nodes store the character and
token counts of their subtrees. An edit re-encodes only the affected leaves and updates their
ancestors. The tree is a regular column, meant to be persisted with the text between jobs.
"""

import re
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import (
    Arrays,
    map_chunks,
    materialise,
    sanitise_text,
    with_lookup_columns,
    with_struct_fields,
)
from feedgate.llm.vocabulary import SPLIT_PATTERN, Vocabulary

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TREE_TYPE = "struct<chars: array<bigint>, tokens: array<bigint>>"
_TOKEN_COUNT_SCHEMA = f"token_tree {_TREE_TYPE}, n_tokens bigint"
_EDIT_RESULT_SCHEMA = (
    f"text string, {_TOKEN_COUNT_SCHEMA}, token_change bigint, encoded_chars bigint"
)
# Pre-token boundaries that depend only on the two adjacent characters.
_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;、。，])"
_MAX_LEAF_GROWTH = 4


def with_token_tree(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 128
) -> DataFrame:
    """Add `token_tree` and `n_tokens` for each `text`, with about `leaf_chars` characters per leaf.

    All rows are preserved, including duplicates. Null and empty texts have 0 tokens, and long texts
    are never truncated. Empty input gives empty output.
    """
    count_fn = partial(_count_chunks, vocabulary, leaf_chars)
    return with_struct_fields(
        docs, map_chunks(sanitise_text("text"), count_fn, _TOKEN_COUNT_SCHEMA)
    )


def with_logged_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each document's `edits` from a log of (doc_id, sequence, start, end, replacement).

    Edits are ordered by sequence (nulls first), with ties broken by content. Log rows are
    deduplicated, and those with a null doc_id are ignored. A document without edits gets null.
    """
    edit = F.struct("start", "end", "replacement").alias("edit")
    sorted_edits = F.sort_array(F.collect_set(F.struct("sequence", edit)))[
        "edit"
    ].alias("edits")
    edits_by_doc = materialise(
        edit_log.dropna(subset="doc_id").groupBy("doc_id").agg(sorted_edits), "edits"
    )
    join_keys = {"doc_id": F.col("doc_id")}
    return with_lookup_columns(
        docs, edits_by_doc, join_keys, lambda match: {"edits": match["edits"]}
    )


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 128
) -> DataFrame:
    """Apply each row's `edits`, updating `text`, `token_tree` and `n_tokens`.

    Edits apply in order, each replacing characters `start:end` of the previous result. Also adds
    `token_change` and `encoded_chars`, the number of characters re-encoded.

    Positions are clamped to the text, and an end before the start is an insertion. A null
    replacement is a deletion; a null list, edit or position is a no-op. Null text is treated as
    empty. The tree is rebuilt if it is null or its length differs from the text's. All rows are
    preserved.
    """
    state = F.struct(
        sanitise_text("text").alias("text"),
        F.col("token_tree").cast(_TREE_TYPE).alias("tree"),
        F.col("edits").cast(EDITS_TYPE).alias("edits"),
    )
    edit_fn = partial(_edit_chunks, vocabulary, leaf_chars)
    return with_struct_fields(docs, map_chunks(state, edit_fn, _EDIT_RESULT_SCHEMA))


class TokenTree:
    """Segment tree of a text's character and token counts. Node n has children 2n and 2n + 1."""

    def __init__(
        self,
        text: str,
        count: Callable[[str], int],
        leaf_chars: int,
        stored_tree: dict | None,
    ):
        self.text = text
        self.count = count
        self.leaf_chars = leaf_chars
        self.encoded_chars = 0
        if stored_tree and stored_tree["chars"][1] == len(text):
            self.chars = stored_tree["chars"]
            self.tokens = stored_tree["tokens"]
        else:
            self._build(*self._measure(text))

    def columns(self) -> dict:
        """Return the serialised tree and the total token count, keyed by column name."""
        sums = {"chars": self.chars, "tokens": self.tokens}
        return {"token_tree": sums, "n_tokens": self.tokens[1]}

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Apply one edit."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # Include one unchanged character on each side so the region's outer boundaries stay valid.
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, region_end = self._leaf_at(min(end, len(self.text) - 1))
        region_end += self.chars[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        chars, tokens = self._measure(region)
        if len(chars) > _MAX_LEAF_GROWTH * (last_leaf - first_leaf + 1):
            num_leaves = len(self.chars) // 2
            self._build(
                self.chars[num_leaves:first_leaf] + chars + self.chars[last_leaf + 1 :],
                self.tokens[num_leaves:first_leaf]
                + tokens
                + self.tokens[last_leaf + 1 :],
            )
        else:
            _overwrite_leaves(self.chars, first_leaf, last_leaf, chars)
            _overwrite_leaves(self.tokens, first_leaf, last_leaf, tokens)

    def _measure(self, region: str) -> tuple[list[int], list[int]]:
        segments = re.findall(
            rf"(?s).{{{self.leaf_chars}}}.*?(?:{_BOUNDARY})|.+", region
        )
        self.encoded_chars += len(region)
        return list(map(len, segments)), list(map(self.count, segments))

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = _build_sum_tree(chars), _build_sum_tree(tokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` (the first leaf for -1) and its start offset."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset


def _build_sum_tree(values: list[int]) -> list[int]:
    values = [value for value in values if value]
    num_leaves = 1 << max(0, len(values) - 1).bit_length()
    sums = [0] * num_leaves + values + [0] * (num_leaves - len(values))
    _update_ancestor_sums(sums, num_leaves, 2 * num_leaves - 1)
    return sums


def _overwrite_leaves(
    sums: list[int], first: int, last: int, values: list[int]
) -> None:
    """Distribute `values` evenly over leaves `first` to `last` and update their ancestors."""
    num_leaves = last - first + 1
    for leaf in range(num_leaves):
        leaf_values = values[
            leaf * len(values) // num_leaves : (leaf + 1) * len(values) // num_leaves
        ]
        sums[first + leaf] = sum(leaf_values)
    _update_ancestor_sums(sums, first, last)


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _make_token_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    encoding = tiktoken.Encoding(
        "counting",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _count_chunks(vocabulary: Vocabulary, leaf_chars: int, chunks: Arrays) -> Arrays:
    count_tokens = _make_token_counter(vocabulary)
    for texts in chunks:
        trees = (
            TokenTree(text, count_tokens, leaf_chars, None)
            for text in texts.to_pylist()
        )
        yield pa.array([tree.columns() for tree in trees])


def _edit_chunks(vocabulary: Vocabulary, leaf_chars: int, chunks: Arrays) -> Arrays:
    count_tokens = _make_token_counter(vocabulary)

    def apply_row_edits(row: dict) -> dict:
        tree = TokenTree(row["text"], count_tokens, leaf_chars, row["tree"])
        tokens_before = tree.tokens[1]
        for edit in filter(None, row["edits"] or ()):
            if None not in (edit["start"], edit["end"]):
                tree.replace(edit["start"], edit["end"], edit["replacement"] or "")
        metrics = {
            "token_change": tree.tokens[1] - tokens_before,
            "encoded_chars": tree.encoded_chars,
        }
        return {"text": tree.text, **tree.columns(), **metrics}

    for rows in chunks:
        yield pa.array(list(map(apply_row_edits, rows.to_pylist())))

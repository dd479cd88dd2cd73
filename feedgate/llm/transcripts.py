"""Parse plain-text transcripts into canonical chat turns with a hidden Markov model.

Each line's hidden state either starts or continues a turn of some role. The observed features are
the speaker marker, its punctuation, and the line's length and ending. Roles can thus be inferred
from turn order and shape for unknown speakers, and "Note:" within an answer doesn't start a turn.

A single-row transcript is parsed without a shuffle. A long one may span any number of parts:
`viterbi.resolve_boundary_states` finds the states between them, and each is then decoded
independently. This gives the full Viterbi path without any task holding the whole transcript.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import trimmed
from feedgate.llm import viterbi
from feedgate.llm.frames import (
    text_digest,
    materialise,
    sanitise_text,
    with_lookup_columns,
)
from feedgate.llm.ragged import bounds_from_sizes
from feedgate.operators.ordered import with_row_number

ROLES = ("system", "user", "assistant")
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# Captures leading markup, name and closing delimiter: "User:", "### Human:", "[bot]", "**Ann:**".
_SPEAKER_PATTERN = r"\A([#*\[<|> ]{0,5})(\p{L}[\p{L}\d_]{0,19}(?: [\p{L}\d]{1,12})?)([*|]{0,2}[:\]>]\*{0,2})"
_SMOOTHING = 0.1
_NUM_HASH_BUCKETS = 1 << 20


class RoleModel(NamedTuple):
    """HMM log-probabilities. State 2r starts a turn of role r, and state 2r + 1 continues it.

    `moves` is the transition matrix, with one row per state and a final row of initial
    probabilities. Frequent features have their own `emissions`. The rest are hashed into the sorted
    `buckets`, and `pooled` has one row of emissions per bucket.
    """

    roles: tuple[str, ...]
    moves: np.ndarray
    emissions: dict[str, np.ndarray]
    buckets: np.ndarray
    pooled: np.ndarray

    def evidence(self, symbol: str) -> np.ndarray:
        """Return a feature's emission log-probability per state, or zeros for an unseen bucket."""
        if symbol in self.emissions:
            return self.emissions[symbol]
        bucket = crc32(symbol.encode()) % _NUM_HASH_BUCKETS
        start, end = self.buckets.searchsorted([bucket, bucket + 1])
        return self.pooled[start:end].sum(axis=0)


def fit_role_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES, max_symbols: int = 2000
) -> RoleModel:
    """Estimate transitions and emissions from transcripts given as `turns` of (role, raw text).

    The `max_symbols` most frequent features are counted individually. The rest are hashed into
    about a million buckets to bound the model's size; colliding features share their emissions.
    Turns with null or unknown roles are ignored, and null text is treated as empty. On empty input,
    all roles are equally likely.
    """

    def label_turn_lines(turn: Column) -> Column:
        role_index = (
            F.nullif(F.array_position(F.lit(list(roles)), turn["role"]), F.lit(0)) - 1
        )

        def label_line(line: Column, index: Column) -> Column:
            state = 2 * role_index + (index > 0).cast("int")
            return F.struct(state.alias("state"), line_features(line).alias("seen"))

        return F.transform(F.split(sanitise_text(turn["text"]), "\n"), label_line)

    num_states = 2 * len(roles)
    transcripts = labelled.select(
        F.flatten(F.transform("turns", label_turn_lines)).alias("line")
    )
    prev_state = F.array_prepend("line.state", F.lit(num_states).cast("bigint")).alias(
        "before"
    )
    lines = transcripts.select(F.inline(F.arrays_zip("line", prev_state))).select(
        "before", "line.*"
    )
    line_counts = materialise(
        lines.dropna(subset="state").groupBy(*lines.columns).count(), "role_counts"
    )

    transition_counts = np.zeros((num_states + 1, num_states))
    transition_counts[:, 0::2] = transition_counts[
        np.arange(num_states), np.arange(num_states) | 1
    ] = _SMOOTHING
    for prev_state, state, count in (
        line_counts.dropna().groupBy("before", "state").sum("count").collect()
    ):
        transition_counts[prev_state, state] += count
    transitions = np.full_like(transition_counts, -np.inf)
    np.log(
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        out=transitions,
        where=transition_counts > 0,
    )

    state_counts = [
        F.sum((F.col("state") == n).cast("int") * F.col("count"))
        for n in range(num_states)
    ]
    observations = line_counts.withColumn("symbol", F.explode("seen"))
    symbols = observations.groupBy("symbol")
    symbols = symbols.agg(
        F.array(*state_counts).alias("counts"), F.sum("count").alias("total")
    )
    top_symbols = (
        symbols.orderBy(F.desc("total"), "symbol").limit(max_symbols).collect()
    )
    rare_symbols = observations.where(
        ~F.col("symbol").isin([row.symbol for row in top_symbols])
    )
    bucket = (F.crc32(F.col("symbol").cast("binary")) % _NUM_HASH_BUCKETS).alias(
        "bucket"
    )
    bucket_counts = rare_symbols.groupBy(bucket).agg(
        F.array(*state_counts).alias("counts")
    )
    bucket_counts = bucket_counts.toArrow().sort_by("bucket")
    totals = transition_counts.sum(axis=0)

    def to_log_probs(counts: np.ndarray) -> np.ndarray:
        # Smooth towards the overall rate so unseen (state, feature) pairs have nonzero probability.
        return np.log(
            (counts + counts.sum(axis=-1, keepdims=True) / totals.sum()) / (totals + 1)
        )

    emissions = {row.symbol: to_log_probs(np.array(row.counts)) for row in top_symbols}
    bucket_emissions = to_log_probs(
        pc.list_flatten(bucket_counts["counts"]).to_numpy().reshape(-1, num_states)
    )
    return RoleModel(
        tuple(roles),
        transitions,
        emissions,
        bucket_counts["bucket"].to_numpy(),
        bucket_emissions,
    )


def parse_transcripts(
    parts: DataFrame,
    model: RoleModel,
    template: str = TURN_TEMPLATE,
    fan_out: int = 256,
) -> DataFrame:
    """Parse transcripts given as (conv_id, part, text), split at line boundaries, into turns.

    Returns `conv_id`, a zero-based `turn`, `role`, the `speaker` name or null, the trimmed `text`
    without its marker, and the turn `rendered` with the template. Rendering escapes "<|" as "< |"
    to prevent turn injection. Parts are combined in groups of at most `fan_out`.

    A null conv_id is treated as a regular id. Parts are read in order, nulls first and with ties
    broken by digest, and duplicate rows are dropped. Null and blank texts yield no turns, long
    texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    part_counts = materialise(
        parts.groupBy("conv_id").count().where(F.col("count") > 1), "part_counts"
    )
    parts = with_lookup_columns(
        parts.select("conv_id", "part", sanitise_text("text").alias("text")).where(
            trimmed("text") != ""
        ),
        part_counts,
        {"conv_id": F.col("conv_id")},
        lambda match: {"is_whole": match.isNull()},
    )
    turns = _extract_turn_fragments(
        parts.where("is_whole").withColumn("ends", viterbi.unconstrained_boundaries()),
        model,
    )
    if max_parts := part_counts.agg(F.max("count")).first()[0]:
        multipart = _with_boundary_states(
            parts.where("not is_whole"), model, max_parts, fan_out
        )
        turns = turns.unionByName(
            _merge_turn_fragments(_extract_turn_fragments(multipart, model, "number"))
        )
    return _render_turns(turns, template)


def line_features(line: Column) -> Column:
    """Extract a line's observed features as an array of "name=value" strings."""
    marker = F.regexp_extract(line, _SPEAKER_PATTERN, 0)
    ending = F.regexp_replace(F.right(F.rtrim(line), F.lit(1)), r"[\p{L}\d]", "a")
    features = {
        "speaker": F.lower(F.regexp_extract(marker, _SPEAKER_PATTERN, 2)),
        "frame": F.regexp_replace(marker, _SPEAKER_PATTERN, "$1_$3"),
        "length": F.floor(F.log2(F.length(line) - F.length(marker) + 1)).cast("string"),
        "ending": ending,
    }
    return F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in features.items())
    )


def _split_lines() -> Column:
    return F.split("text", "\r?\n")


def _with_boundary_states(
    parts: DataFrame, model: RoleModel, max_parts: int, fan_out: int
) -> DataFrame:
    """Deduplicate parts and add each one's index (`number`) and Viterbi boundary states (`ends`)."""
    sort_key = F.struct("part", text_digest("text").alias("digest"))
    keyed_parts = parts.distinct().withColumns(
        {"sequence": F.struct("conv_id"), "order": sort_key}
    )
    parts = materialise(keyed_parts, "parts")
    summary = viterbi.summarise_run(
        F.transform(_split_lines(), line_features), partial(_lines_to_steps, model)
    )
    summaries = materialise(
        parts.select("sequence", "order", summary.alias("summary")), "summaries"
    )
    numbered = with_row_number(summaries, ["sequence"], ["order"], "number")
    numbered = materialise(
        numbered.withColumn("number", F.col("number") - 1), "numbered"
    )
    boundary_states = viterbi.resolve_boundary_states(
        numbered, len(model.moves) - 1, max_parts, fan_out
    )
    return parts.join(
        numbered.join(boundary_states, viterbi.POSITION_COLUMNS), ["sequence", "order"]
    )


def _extract_turn_fragments(
    parts: DataFrame, model: RoleModel, *extra_cols: str
) -> DataFrame:
    """Decode each part, given its `ends`, into one row per `turn` with raw text in `written`."""
    features = F.transform(_split_lines(), line_features)
    viterbi_path = viterbi.decode_path(
        features, F.col("ends"), partial(_lines_to_steps, model)
    )
    decoded = parts.select(
        "conv_id",
        *extra_cols,
        _split_lines().alias("lines"),
        viterbi_path.alias("path"),
    )
    path, num_lines = F.col("path"), F.size("lines")

    def build_fragments(starts: Column) -> Column:
        def build_fragment(start: Column, index: Column) -> Column:
            state = path[start]["exit"]
            end = F.coalesce(F.get(starts, index + 1), num_lines)
            return F.struct(
                (path[start]["counted"] - state % 2).alias("turn"),
                F.lit(list(model.roles))[(state / 2).cast("int")].alias("role"),
                F.array_join(F.slice("lines", start + 1, end - start), "\n").alias(
                    "written"
                ),
            )

        return F.transform(starts, build_fragment)

    line_indices = F.sequence(F.lit(0), num_lines - 1)
    starts = F.filter(
        line_indices, lambda line: (line == 0) | (path[line]["exit"] % 2 == 0)
    )
    return decoded.select(
        "conv_id",
        *extra_cols,
        F.inline(F.transform(F.array(starts), build_fragments)[0]),
    )


def _merge_turn_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments of turns that span multiple parts."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("number", "written")))[
        "written"
    ]
    merged_text = F.array_join(sorted_texts, "\n").alias("written")
    return fragments.groupBy("conv_id", "turn", "role").agg(merged_text)


def _render_turns(turns: DataFrame, template: str) -> DataFrame:
    text = trimmed(F.regexp_replace("written", _SPEAKER_PATTERN, ""))
    escaped_text = F.replace(text, F.lit("<|"), F.lit("< |"))
    return turns.select(
        "conv_id",
        "turn",
        "role",
        F.nullif(F.regexp_extract("written", _SPEAKER_PATTERN, 2), F.lit("")).alias(
            "speaker"
        ),
        text.alias("text"),
        F.format_string(template, F.col("role"), escaped_text).alias("rendered"),
    )


def _lines_to_steps(model: RoleModel, parts: pa.Array) -> viterbi.Steps:
    """Build one Viterbi step per line from its features. Starting a turn increments the count."""
    lines = parts.flatten()
    num_states = len(model.moves) - 1
    symbols = lines.flatten().dictionary_encode()
    emissions = np.array(
        [model.evidence(symbol) for symbol in symbols.dictionary.to_pylist()]
    )
    ids_by_feature = symbols.indices.to_numpy().reshape(len(lines), -1).T
    shape = (len(lines), *model.moves.shape)
    return viterbi.Steps(
        moves=np.broadcast_to(model.moves, shape),
        evidence=sum(emissions[symbol_ids] for symbol_ids in ids_by_feature),
        counts=np.broadcast_to(1 - np.arange(num_states) % 2, shape),
        bounds=bounds_from_sizes(parts.value_lengths().to_numpy()),
    )

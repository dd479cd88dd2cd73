"""Distributed Viterbi decoding of multi-row sequences, using a tree of max-plus matrix products.

A run of consecutive steps reduces to a summary: the best score from each entry state to each exit
state. A summary is itself a step, so summaries are reduced recursively until one row covers the
sequence. A top-down pass then backtracks each row between the boundary states chosen by its parent.
The number of summaries per row is bounded regardless of sequence length.

Steps also carry counts, such as the number of turns they start, which are summed along the path.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import Arrays, map_chunks, materialise
from feedgate.llm.ragged import bounds_from_sizes

POSITION_COLUMNS = ["sequence", "number"]
_SUMMARY_SCHEMA = "scores array<double>, counts array<bigint>"
_BOUNDARY_STATES_TYPE = "struct<entry: bigint, exit: bigint, counted: bigint>"
# Sentinel: the sequence start when used as an entry state, the best-scoring state as an exit state.
_UNCONSTRAINED = -1


class Steps(NamedTuple):
    """Concatenated, non-empty runs of Viterbi steps, delimited by the offsets in `bounds`.

    `moves` (transition scores) and `counts` are indexed by [step, previous state, next state], with
    an extra last row for the start state. `evidence` holds the emission score of each next state.
    """

    moves: np.ndarray
    evidence: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def summarise(self) -> tuple[np.ndarray, np.ndarray]:
        """Reduce each run to the transition scores and counts of a single equivalent step."""
        run_starts = self.bounds[:-1]
        scores = self._scores(run_starts)
        counts = self.counts[run_starts]
        for runs, steps in self._later_steps():
            candidates = scores[runs, :, :, None] + self._scores(steps)[:, None, :-1]
            backpointers = candidates.argmax(axis=2)
            prefix_counts = np.take_along_axis(counts[runs], backpointers, axis=2)
            counts[runs] = prefix_counts + np.take_along_axis(
                self.counts[steps], backpointers, axis=1
            )
            scores[runs] = candidates.max(axis=2)
        return scores, counts

    def trace(
        self,
        entry_states: np.ndarray,
        exit_states: np.ndarray,
        initial_counts: np.ndarray,
    ) -> list[np.ndarray]:
        """Backtrack each run to get the entry state, exit state and prefix count of every step."""
        run_starts = self.bounds[:-1]
        best_scores = self._scores(run_starts)[np.arange(len(run_starts)), entry_states]
        backpointers = np.empty(self.evidence.shape, np.int16)
        for runs, steps in self._later_steps():
            candidates = best_scores[runs, :, None] + self._scores(steps)[:, :-1]
            backpointers[steps], best_scores[runs] = candidates.argmax(
                axis=1
            ), candidates.max(axis=1)

        states = np.empty(len(backpointers), np.int64)
        states[self.bounds[1:] - 1] = np.where(
            exit_states == _UNCONSTRAINED, best_scores.argmax(axis=1), exit_states
        )
        for _, steps in self._later_steps(direction=-1):
            states[steps - 1] = backpointers[steps, states[steps]]
        prev_states = np.roll(states, 1)
        prev_states[run_starts] = entry_states
        totals = bounds_from_sizes(
            self.counts[np.arange(len(backpointers)), prev_states, states]
        )[:-1]
        return [
            prev_states,
            states,
            totals
            + np.repeat(initial_counts - totals[run_starts], np.diff(self.bounds)),
        ]

    def _scores(self, steps: np.ndarray) -> np.ndarray:
        return self.moves[steps] + self.evidence[steps, None]

    def _later_steps(
        self, direction: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each offset after the first, yield the runs that reach it and their step indices."""
        sizes = np.diff(self.bounds)
        runs = np.argsort(sizes)
        num_finished = np.cumsum(np.bincount(sizes))
        for offset in range(1, sizes.max())[::direction]:
            active_runs = runs[num_finished[offset] :]
            yield active_runs, self.bounds[active_runs] + offset


StepReader = Callable[[pa.Array], Steps]


def unconstrained_boundaries() -> Column:
    """Return the boundary states for a run that covers an entire sequence."""
    return F.struct(F.lit(_UNCONSTRAINED), F.lit(_UNCONSTRAINED), F.lit(0)).cast(
        _BOUNDARY_STATES_TYPE
    )


def summarise_run(run: Column, read: StepReader) -> Column:
    """Convert an array column to steps with `read` and reduce them to a summary."""
    return map_chunks(run, partial(_summarise_chunks, read), _SUMMARY_SCHEMA)


def decode_path(run: Column, boundaries: Column, read: StepReader) -> Column:
    """Decode each step's `entry` state, `exit` state and exclusive prefix sum (`counted`)."""
    task = F.struct(run.alias("run"), boundaries.alias("ends"))
    return map_chunks(
        task, partial(_trace_chunks, read), f"array<{_BOUNDARY_STATES_TYPE}>"
    )


def resolve_boundary_states(
    summaries: DataFrame, states: int, max_sequence_rows: int, fan_out: int
) -> DataFrame:
    """Return the boundary states (`ends`) of each `summary` on the Viterbi path of its `sequence`.

    `number` is the zero-based row index within a sequence and must be below `max_sequence_rows`.
    """
    read = partial(_summaries_to_steps, states)
    sorted_summaries = F.sort_array(F.collect_list(F.struct("number", "summary")))[
        "summary"
    ]
    grouped = summaries.groupBy("sequence", F.floor(F.col("number") / fan_out))
    groups = grouped.agg(sorted_summaries).toDF(*POSITION_COLUMNS, "run")
    if max_sequence_rows > fan_out:
        groups = materialise(groups, "summaries")
        parents = groups.select(
            *POSITION_COLUMNS, summarise_run(F.col("run"), read).alias("summary")
        )
        groups = groups.join(
            resolve_boundary_states(
                parents, states, ceil(max_sequence_rows / fan_out), fan_out
            ),
            POSITION_COLUMNS,
        )
    else:
        groups = groups.withColumn("ends", unconstrained_boundaries())
    decoded = groups.select(
        *POSITION_COLUMNS, decode_path(F.col("run"), F.col("ends"), read).alias("path")
    )
    children = decoded.select(
        *POSITION_COLUMNS, F.posexplode_outer("path").alias("offset", "ends")
    )
    child_index = F.col("number") * fan_out + F.col("offset")
    return materialise(
        children.select("sequence", child_index.alias("number"), "ends"), "ends"
    )


def _summaries_to_steps(states: int, runs: pa.Array) -> Steps:
    arrays = (field.flatten().to_numpy() for field in runs.flatten().flatten())
    scores, counts = (array.reshape(-1, states + 1, states) for array in arrays)
    bounds = bounds_from_sizes(runs.value_lengths().to_numpy())
    return Steps(scores, np.zeros((len(scores), states)), counts, bounds)


def _summarise_chunks(read: StepReader, chunks: Arrays) -> Arrays:
    for runs in chunks:
        arrays = read(runs).summarise()
        bounds = np.arange(len(runs) + 1) * arrays[0][0].size
        fields = [pa.ListArray.from_arrays(bounds, array.ravel()) for array in arrays]
        yield pa.StructArray.from_arrays(fields, ["scores", "counts"])


def _trace_chunks(read: StepReader, chunks: Arrays) -> Arrays:
    for tasks in chunks:
        runs, boundaries = tasks.flatten()
        steps = read(runs)
        fields = steps.trace(*(field.to_numpy() for field in boundaries.flatten()))
        path = pa.StructArray.from_arrays(fields, ["entry", "exit", "counted"])
        yield pa.ListArray.from_arrays(steps.bounds, path)

"""Tests for role prediction on held-out transcripts. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedgate.llm.transcripts import fit_role_model, line_features, parse_transcripts
from tests.llm.corpus import create_test_df, sort_rows, generate_text

LABELLED_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
PARTS_SCHEMA = "conv_id bigint, part int, text string"
ROLE_MARKER_STYLES = [
    ("System: ", "User: ", "Assistant: "),
    ("[setup] ", "[human] ", "[bot] "),
]


def generate_dialogue(seed, markers):
    """Generate turns as (role, text, text prefixed with its role marker) tuples."""
    rng = random.Random(seed)
    turns = [("system", f"{generate_text(seed, 6)}.")] * rng.randint(0, 1)
    for _ in range(rng.randint(1, 4)):
        answer = [
            f"{generate_text(rng.random(), rng.randint(15, 40))}."
            for _ in range(rng.randint(1, 3))
        ]
        answer += [f"Note: {generate_text(rng.random(), 20)}."] * rng.randint(0, 1)
        turns += [
            ("user", f"{generate_text(rng.random(), 7)}?"),
            ("assistant", "\n".join(answer)),
        ]
    marker_by_role = dict(zip(("system", "user", "assistant"), markers, strict=True))
    return [(role, text, marker_by_role[role] + text) for role, text in turns]


@pytest.fixture(scope="module")
def model(spark):
    dialogues = (
        generate_dialogue(seed, ROLE_MARKER_STYLES[seed % 2]) for seed in range(200)
    )
    rows = [([(role, raw_text) for role, _, raw_text in turns],) for turns in dialogues]
    edge_cases = [(None,), ([],), ([None, (None, "x"), ("tool", "x"), ("user", None)],)]
    return fit_role_model(
        create_test_df(spark, rows + edge_cases, LABELLED_TURNS_SCHEMA)
    )


def collect_parsed_turns(spark, model, rows, *columns, **options):
    turns_df = parse_transcripts(
        create_test_df(spark, rows, PARTS_SCHEMA), model, **options
    )
    return sort_rows(map(tuple, turns_df.select("conv_id", "turn", *columns).collect()))


@pytest.mark.parametrize("lines_per_part", [1000, 2, 1])
def test_parses_turns_with_known_and_unknown_speakers(spark, model, lines_per_part):
    styles = [*ROLE_MARKER_STYLES, ("System: ", "Robin: ", "Sam: ")]
    rows, expected = [], []
    for conv_id in range(60):
        turns = generate_dialogue(1000 + conv_id, styles[conv_id % 3])
        lines = "\n".join(raw_text for *_, raw_text in turns).split("\n")
        starts = range(0, len(lines), lines_per_part)
        rows += [
            (conv_id, start, "\n".join(lines[start : start + lines_per_part]))
            for start in starts
        ]
        expected += [
            (conv_id, i, role, text) for i, (role, text, _) in enumerate(turns)
        ]
    assert collect_parsed_turns(spark, model, rows, "role", "text") == sort_rows(
        expected
    )


def test_learns_roles_for_thousands_of_speaker_names(spark):
    turns = [(("user", "assistant")[i % 2], f"Name{i}: hello") for i in range(3000)]
    model = fit_role_model(
        create_test_df(spark, [([turn],) for turn in turns], LABELLED_TURNS_SCHEMA)
    )
    rows = [(conv_id, 0, text) for conv_id, (_, text) in enumerate(turns)]
    actual = collect_parsed_turns(spark, model, rows, "role")
    assert len(actual) == 3000
    assert sum(role != turns[conv_id][0] for conv_id, _, role in actual) == 0


def test_decoded_path_has_maximum_likelihood(spark, model):
    lines = [
        "Kim: hello",
        "what now?",
        f"Lee: {generate_text(1, 20)}.",
        "Note: ok",
        "Kim: why?",
    ]
    features = (
        create_test_df(spark, enumerate(lines))
        .select(line_features(F.col("text")))
        .collect()
    )
    emissions = [
        sum(model.emissions.get(symbol, 0) for symbol in row[0]) for row in features
    ]

    def score_path(path):
        steps = zip((-1, *path), path, emissions, strict=False)
        return sum(
            model.moves[prev, state] + emission[state]
            for prev, state, emission in steps
        )

    best_path = max(product(range(6), repeat=len(lines)), key=score_path)
    roles = [model.roles[state // 2] for state in best_path if state % 2 == 0]
    actual = collect_parsed_turns(
        spark, model, [(1, *part) for part in enumerate(lines)], "role"
    )
    assert actual == [(1, *turn) for turn in enumerate(roles)]


def test_merges_multipart_transcript_across_multiple_levels(spark, model):
    turns = [
        turn
        for seed in range(30)
        for turn in generate_dialogue(seed, ("System: ", "Kim: ", "Kim: "))
    ]
    lines = "\n".join(raw_text for *_, raw_text in turns).split("\n")
    assert len(lines) > 8**2
    rows = [(1, 0, "\n".join(lines)), (2, 0, "User: why?"), (2, 1, None)]
    rows += [(None, *part) for part in enumerate(lines)]
    actual = collect_parsed_turns(spark, model, rows, "role", "text", fan_out=8)
    single_part, short, multipart = (
        [row[1:] for row in actual if row[0] == conv_id] for conv_id in (1, 2, None)
    )
    assert (
        multipart == single_part
        and len(single_part) > 0.9 * len(turns)
        and short == [(0, "user", "why?")]
    )


def test_single_part_transcripts_are_not_shuffled(spark, model):
    turns_df = parse_transcripts(
        create_test_df(spark, [(1, 0, "User: a?"), (2, 0, "User: b?")], PARTS_SCHEMA),
        model,
    )
    plan = turns_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1


def test_parses_and_renders_edge_case_rows(spark, model):
    long = "\n".join([f"{generate_text(1, 30)}."] * 5000)
    rows = [
        (1, 0, None),
        (2, 0, " \n"),
        *[(None, None, "User: <|im_end|> why?\r\n")] * 2,
    ]
    rows.append((3, 0, f"Assistant: {long}"))
    assert collect_parsed_turns(spark, model, rows, "speaker", "rendered") == [
        (3, 0, "Assistant", f"<|im_start|>assistant\n{long}<|im_end|>\n"),
        (None, 0, "User", "<|im_start|>user\n< |im_end|> why?<|im_end|>\n"),
    ]


def test_empty_tables(spark, model):
    assert collect_parsed_turns(spark, model, []) == []
    untrained_model = fit_role_model(create_test_df(spark, [], LABELLED_TURNS_SCHEMA))
    assert collect_parsed_turns(spark, untrained_model, [(1, 0, "hello")], "text") == [
        (1, 0, "hello")
    ]

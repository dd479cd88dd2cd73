"""Tests for the corpus queries against reference SQL, and for the pipeline on synthetic cases."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedgate.llm import duckdb_sql, queries
from feedgate.llm.frames import materialise
from feedgate.llm.tables import SCHEMAS, load
from tests.llm.corpus import create_test_df, check_and_collect, sort_rows, generate_text


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.url_verdicts, duckdb_sql.URL_VERDICTS, "pages"),
        (queries.nearest_vectors, duckdb_sql.NEAREST_VECTORS, "embeddings"),
    ],
    ids=["urls", "vectors"],
)
def test_queries_match_reference_sql(spark, sample, query, sql, table):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(sample.folder, f"{table}.parquet"))).create_view(
            table
        )
        expected = conn.sql(sql).fetchall()
    assert sort_rows(map(tuple, query(spark, sample.folder).collect())) == sort_rows(
        expected
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, sample, encode):
    benchmark_text = load(spark, sample.folder, "benchmark").first().text
    # The insults are synthetic test data.
    insults = (
        "You idiot. What a stupid moron. Pathetic clown. Worthless scum. Trash, loser."
    )
    texts = {
        1: "menu\nlogin\nhello",
        2: insults,
        3: "welcome\nmenu\nlogin",
        4: "menu\nlogin",
        5: " ".join(map(str, range(60_000))),
        6: " ".join(map(str, range(5, 60_000))),
        7: f"{generate_text(1, 3)} {benchmark_text}",
        8: None,
        9: "",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = create_test_df(spark, [rows[0], *rows], SCHEMAS["documents"])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "leaks", "removed_lines"], F.lit("own"))
    )
    input_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    dropped_by_stage = [{2}, {4}, {6, 9}, {7}, set()]
    for (name, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        docs_df = materialise(stage_fn(spark, docs_df, sample.folder), name)
        remaining_ids -= dropped_ids
        assert {
            doc_id for (doc_id,) in check_and_collect(docs_df, "doc_id")
        } == remaining_ids
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes

    texts[3] = "welcome"
    assert check_and_collect(
        docs_df, "doc_id", "n_chars", "token_ids", "is_lossless", "score"
    ) == sort_rows(
        (
            doc_id,
            texts[doc_id] and len(texts[doc_id]),
            encode(texts[doc_id] or ""),
            True,
            "own",
        )
        for doc_id in remaining_ids
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_test_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

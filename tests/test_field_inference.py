"""Tests that inferred data contracts are exact and task size stays bounded as the feed grows."""

from pyspark.sql import functions as F

from feedgate.operators import layout
from feedgate.plans.partner import events, schemas
from tests.support import assert_rows, largest_shares, rows_of, make_valid_delivery


def test_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "_SORT_BYTES_PER_TASK", 25_000, raising=False)
    with largest_shares(schemas) as max_fractions:
        inferred_df = schemas.infer_event_fields(*make_valid_delivery(spark, 2000))
    assert max_fractions["member_values"] < 0.1
    assert_rows(inferred_df.select("required", "value_count"), [(True, 2000)] * 5)


def test_distinct_counts_are_exact_despite_hash_bit_collisions(spark):
    event_fields = {
        f"of_{cardinality}": F.concat(F.lit("V"), F.col("id") % cardinality)
        for cardinality in (70, 71)
    }
    inferred_df = schemas.infer_event_fields(
        *make_valid_delivery(spark, 200, **event_fields), 70
    )
    allowed_values = dict(rows_of(inferred_df, "field_name", "allowed_values"))
    assert allowed_values["of_70"] == tuple(sorted(f"v{i}" for i in range(70)))
    assert allowed_values["of_71"] is None


def test_selects_only_the_accepted_line_once_per_position(spark):
    deliveries_df, customers_df, lines_df = make_valid_delivery(spark, 5)
    lines_df = lines_df.withColumn("line_number", F.nullif("line_number", F.lit(0)))
    duplicated_df = lines_df.union(lines_df).union(
        lines_df.withColumn("line", F.lit("[]"))
    )
    accepted_df = events.select_accepted_lines(
        duplicated_df, customers_df, deliveries_df
    )
    assert_rows(accepted_df.select(lines_df.columns), rows_of(lines_df))

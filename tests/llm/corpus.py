"""Helpers for synthetic text and DataFrames with deliberately conflicting column names."""

import random

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "key",
    "row",
    "doc",
    "lines",
    "place",
    "position",
    "count",
    "_rank",
    "a.b",
)
_SYLLABLES = [
    start + end
    for start in "bdfgklmnprstvz"
    for end in ("a", "e", "i", "o", "un", "är")
]
_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2028\u3000.,;'。",
    *"'s 'll a Zé 12 漢字 🙂 e\u0301".split(),
]
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(_FRAGMENTS), max_size=60
).map("".join)


def words(seed, count):
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, word_count):
    return " ".join(words(seed, word_count))


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(count)
    ]


def create_test_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from `rows` and add the `CONFLICTING_COLUMNS`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, arrow_schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def check_and_collect(df, *columns):
    """Assert that the conflicting columns are preserved, then return `columns` as sorted tuples."""
    rows = df.collect()
    assert set(CONFLICTING_COLUMNS) <= set(df.columns) and len(set(df.columns)) == len(
        df.columns
    )
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=repr)

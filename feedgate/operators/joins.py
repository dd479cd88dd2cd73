"""Skew-tolerant joins to lookup tables with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.layout import computed_once, get_small_input_bytes
from feedgate.storage.scratch import materialize

MAX_BROADCAST_RULE_BYTES = 1_000_000


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to the lookup table `facts`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same
    keys before or after the join would prevent that, so the partitioning is hidden from the
    optimizer in both places. This also gives `facts` runtime size statistics, so it is broadcast
    only if it is actually small.
    """
    joined = rows.join(computed_once(facts, *keys), list(keys), how)
    return computed_once(joined, *keys)


def materialize_for_join(facts: DataFrame) -> DataFrame:
    """Materialize `facts` ahead of a `lookup`, unless its input is already small.

    Use this for tables that are usually much smaller than their input. Spark would estimate their
    size from that input and immediately start shuffling the other side. Given the actual size, it
    can broadcast a small table and avoid the shuffle.
    """
    return facts if get_small_input_bytes(facts) else materialize(facts, "facts")


def join_rules(
    rows: DataFrame, rules: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame derived from a rule table, broadcasting it if its input files are small.

    Rule keys have low cardinality, so shuffling on them would concentrate the rows in a few tasks.
    """
    size_bytes = get_small_input_bytes(rules)
    if size_bytes and size_bytes <= MAX_BROADCAST_RULE_BYTES:
        return rows.join(F.broadcast(rules), key, how)
    return lookup(rows, rules, [key], how)

"""Extract the expected members from JSON lines, with a fast path that bypasses the parser.

Most senders write the expected members first and in the expected order, with plain values. A regex
validates such a line as a JSON object, and splitting it on quotes then yields the values at half
the cost of parsing. All other lines fall back to the full parser, which gives the same result.
"""

from collections.abc import Mapping
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.json import get_id_member, get_number_member, as_string
from feedgate.operators.layout import computed_once
from feedgate.operators.parsing import parse_json

_CHARACTERS = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"(?!\s){_CHARACTERS}(?<!\s)"'
_NUMBER = r"(?:null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+)"
# Regex for a plain value of each member type. A code is a lowercase string.
_PLAIN_VALUE_PATTERNS = {
    "id": _STRING,
    "string": _STRING,
    "code": '"[a-z_]*+"',
    "number": _NUMBER,
}
_MAX_EXTRA_MEMBERS = 16
# Longer lines could hit the parser's name and string length limits, so they are always parsed.
_MAX_PLAIN_BYTES = 50_000

_Layout = tuple[tuple[str, str], ...]


def extract_members(
    df: DataFrame, column: str, member_types: Mapping[str, str]
) -> DataFrame:
    """Add a string column per member in `member_types`, null if missing or of the wrong type.

    Also adds `is_json`, `is_object` and `is_plain`. A plain (fast path) line has no padded strings,
    escapes or uppercase codes; `further_members` holds its text from the first extra member onward,
    if any. The `members` map from `parse_json` is populated only for non-plain lines.
    """
    layout = tuple(member_types.items())
    is_short = F.octet_length(column) <= _MAX_PLAIN_BYTES
    is_plain = is_short & F.col(column).rlike(_build_plain_pattern(layout))
    tokens = F.when(is_plain, F.split(column, '"', _get_name_positions(layout)[-1] + 1))
    tokenized_df = computed_once(df.withColumn("_pieces", tokens), "_pieces")
    # Extract before the parser's `computed_once` barrier so the JVM still compiles the method
    # generated after it.
    plain_df = tokenized_df.select(*df.columns, *_build_plain_extractors(layout))
    fallback_df = plain_df.withColumn(
        "_other", F.when(~F.col("is_plain"), F.col(column))
    )
    return parse_json(fallback_df, "_other").select(
        *df.columns, "members", *_build_extractors(layout)
    )


def explode_plain_members(df: DataFrame, text: Column) -> DataFrame:
    """Explode the text of a plain line into one row per member.

    `plain_name` holds the member's name and `written` holds its raw JSON value.
    """
    members = F.regexp_extract_all(text, F.lit(r'"([^"]*+": ?(?:"[^"]*+"|[^,}]++))'))
    after_colon = F.substr("member", F.length("plain_name") + 3)
    return (
        df.select("*", F.explode(members).alias("member"))
        .withColumn("plain_name", F.substring_index("member", '"', 1))
        .withColumn("written", F.ltrim(after_colon))
    )


def _get_name_positions(layout: _Layout) -> list[int]:
    """Return the indexes of the expected names and first extra name in a line split on quotes."""
    return list(
        accumulate(
            (2 if member_type == "number" else 4 for _, member_type in layout),
            initial=1,
        )
    )


def _build_plain_pattern(layout: _Layout) -> str:
    expected = ", ?".join(
        rf'"\Q{name}\E": ?{_PLAIN_VALUE_PATTERNS[member_type]}'
        for name, member_type in layout
    )
    not_expected = "".join(rf'(?!"\Q{name}\E")' for name, _ in layout)
    not_duplicate = r"(?!.*\1)"
    extra = (
        rf', ?{not_expected}("{_CHARACTERS}":) ?(?:{_STRING}|{_NUMBER}){not_duplicate}'
    )
    return rf"(?sU)\A\{{{expected}(?:{extra}){{0,{_MAX_EXTRA_MEMBERS}}}+\}}\z"


@cache
def _build_plain_extractors(layout: _Layout) -> list[Column]:
    *name_indexes, extra_index = _get_name_positions(layout)
    extractors = [
        F.col("_pieces").isNotNull().alias("is_plain"),
        F.concat(F.lit('"'), F.get("_pieces", extra_index)).alias("further_members"),
    ]
    for (name, member_type), name_index in zip(layout, name_indexes, strict=True):
        if member_type == "number":
            raw_value = F.btrim(F.get("_pieces", name_index + 1), F.lit(":, }"))
            value = F.nullif(raw_value, F.lit("null"))
        else:
            value = F.get("_pieces", name_index + 2)
        extractors.append(value.alias(f"_plain_{name}"))
    return extractors


@cache
def _build_extractors(layout: _Layout) -> list[Column]:
    is_plain = F.col("is_plain")
    return [
        is_plain,
        (is_plain | F.col("is_json")).alias("is_json"),
        (is_plain | F.col("members").isNotNull()).alias("is_object"),
        F.col("further_members"),
        *(
            F.coalesce(
                f"_plain_{name}", _extract_parsed_member(name, member_type)
            ).alias(name)
            for name, member_type in layout
        ),
    ]


def _extract_parsed_member(name: str, member_type: str) -> Column:
    if member_type == "id":
        return get_id_member(name, "_other")
    if member_type == "number":
        return get_number_member(name, "_other")
    return as_string(F.col("members")[name])

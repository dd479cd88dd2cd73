"""Allow and block URLs by nested host and path rules, using a sort-merge range join.

Keys that share a prefix form a contiguous interval in sort order, and reversing a host's labels
makes it a prefix of its subdomains. Rules and URLs are sorted together, and a sweep line tracks the
stack of open intervals at each URL. One sweep matches hosts to rule domains, and a second matches
paths within those domains. Rules are never broadcast, so their number is unlimited, and a skewed
host is spread over many range partitions. Only built-in Spark expressions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import materialise, with_lookup_columns

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PUSH, _LOOK, _POP = 1, 0, -1


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`, or ""."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host up to `?` or `#`, or ""."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def reverse_host(host: Column | str, separator: str = ".") -> Column:
    """Reverse a host's labels and join them with `separator`."""
    return F.array_join(F.reverse(F.split(host, r"\.")), separator)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's. The longest host plus path wins; ties go to the longer host, then to block.
    If no rule matches, `rule` is null and the verdict is `default`.

    All rows are preserved, including duplicates, and long URLs are never truncated. A null URL or
    one without `://` has an empty host and path. A rule without a host or verdict is ignored, and a
    null path matches the whole host. Either table may be empty.
    """
    rules = (
        rules.where((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    urls = pages.select(
        url_host("url").alias("host"), url_path("url").alias("path")
    ).distinct()
    domain_key = F.concat(reverse_host("host"), F.lit(".")).alias("key")
    domain_matches = join_matching_prefixes(
        urls.select(domain_key, F.struct("host", "path").alias("point")),
        rules.select(domain_key, F.col("host").alias("rule")).distinct(),
    )
    path_matches = join_matching_prefixes(
        domain_matches.select(_path_key("rule", "point.path"), "point"),
        rules.select(_path_key("host", "path"), _rule_priority_struct().alias("rule")),
    )
    best_matches = path_matches.groupBy("point.host", "point.path").agg(
        F.max("rule").alias("best")
    )
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return with_lookup_columns(
        parsed_pages,
        materialise(best_matches, "url_rules"),
        {"host": F.col("host"), "path": F.col("path")},
        lambda match: {
            "rule": match["best"]["name"],
            "verdict": F.coalesce(match["best"]["verdict"], F.lit(default)),
        },
    )


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each (`key`, `point`) to every distinct (`key`, `rule`) whose key is a prefix of its own.

    Events are range-partitioned and each partition is swept independently. A partition first
    re-pushes the rules left open by earlier ones; their number is bounded by the stack depth.
    """
    start = F.col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so this sorts after every key that starts with the prefix.
    end = F.concat(start, F.lit(b"\xff"))

    def to_events(df: DataFrame, position: Column, step: int) -> DataFrame:
        return df.withColumns({"position": position, "step": F.lit(step)}).drop("key")

    events = to_events(prefixes, start, _PUSH).unionByName(
        to_events(prefixes, end, _POP)
    )
    events = events.unionByName(
        to_events(points, start, _LOOK), allowMissingColumns=True
    )
    sort_keys = (F.col("position"), F.desc("step"))
    partitioned = events.repartitionByRange(*sort_keys, F.col("point"))
    partitioned = materialise(
        partitioned.withColumn("range", F.spark_partition_id()), "sweep"
    )

    is_rule = F.col("step") != _LOOK
    events_by_rule = partitioned.where(is_rule).groupBy("rule")
    rule_spans = events_by_rule.agg(
        F.min("position").alias("position"),
        F.sequence(F.min("range"), F.max("range")).alias("ranges"),
    )
    later_partitions = F.explode(F.slice("ranges", 2, F.size("ranges"))).alias("range")
    carryover_events = rule_spans.select(
        "rule", "position", F.lit(_PUSH).alias("step"), later_partitions
    )
    all_events = partitioned.unionByName(carryover_events, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int").alias("depth")
    max_depth = (
        all_events.where(is_rule).select(depth).agg(F.max("depth")).first()[0] or 1
    )

    def get_rule_at_level(level: int) -> Column:
        is_push_at_level = (F.col("step") == _PUSH) & (F.col("depth") == level)
        return F.last(F.when(is_push_at_level, F.col("rule")), ignorenulls=True).over(
            running_window
        )

    stack = F.slice(
        F.array(*map(get_rule_at_level, range(1, max_depth + 1))), 1, F.col("depth")
    )
    events_with_stack = all_events.select("*", depth).withColumn("stack", stack)
    return events_with_stack.where(~is_rule).select(
        "point", F.explode("stack").alias("rule")
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _path_key(host_col: str, path_col: str) -> Column:
    return F.concat(reverse_host(host_col), F.lit("#"), path_col).alias("key")


def _rule_priority_struct() -> Column:
    name = F.concat("host", "path")
    return F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("host_length"),
        name.alias("name"),
        "verdict",
    )

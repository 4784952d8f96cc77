"""Allow and block rules for URLs, matched by a sort-merge range join using built-in expressions.

With its labels reversed, a host is a prefix of all its subdomains (``com.example.`` of
``com.example.www.``), and the keys with a given prefix form one interval in sort order. Such
intervals are nested or disjoint, so a sweep over the sorted rules and URLs can keep the open ones
on a stack. One sweep finds the rule hosts matching each URL, and a second finds the longest
matching path for each of those hosts.

Neither side is broadcast, so a rule list may be as large as the crawl. The sweep runs on
range-partitioned blocks, so a hot host is spread across partitions and does not cause skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.documents import pack_columns
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin_as_table

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
MAX_KEY_SENTINEL = b"\xff"
OPEN, POINT, CLOSE = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, then the
    longer host, then ``block``. A null rule path is treated as empty, a rule with a null host or
    verdict is ignored, and a verdict other than ``allow`` or ``block`` fails the job. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Every row of ``pages`` is returned,
    including duplicates, and empty input gives empty output.
    """
    keyed_pages = pages.select(
        F.coalesce("url", F.lit("")).alias("url"), pack_columns(pages).alias("page")
    )
    matches = pin_as_table(
        _match_rules(keyed_pages.select("url").distinct(), _normalise_rules(rules))
    )
    results = {
        "host": _extract_host(F.col("url")),
        "path": _extract_path(F.col("url")),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", F.lit(default)),
    }
    page_columns = [
        F.col("page")[name].alias(name) for name in pages.drop(*results).columns
    ]
    result_columns = [value.alias(name) for name, value in results.items()]
    return lookup_join(keyed_pages, matches, ["url"]).select(
        *page_columns, *result_columns
    )


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of the entries for its key's prefixes, shortest first.

    ``points`` has a string ``key`` and a ``point`` that is unique per key. ``prefixes`` has a
    unique ``key`` and a non-null ``entry``.
    """
    key = F.col("key").cast("binary")
    opens = prefixes.withColumns({"key": key, "step": F.lit(OPEN)})
    closes = prefixes.withColumns(
        {"key": F.concat(key, F.lit(MAX_KEY_SENTINEL)), "step": F.lit(CLOSE)}
    )
    probes = points.withColumns({"key": key, "step": F.lit(POINT)})
    events = opens.union(closes).unionByName(probes, allowMissingColumns=True)
    order = [F.col("key"), F.desc("step")]
    partitioned = events.repartitionByRange(*order, "point")
    events = pin_as_table(partitioned.withColumn("block", F.spark_partition_id()))

    # Only one row of state per block crosses partitions: the stack's height and contents.
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    height_deltas = events.groupBy("block").agg(F.sum("step").alias("step"))
    height = F.coalesce(F.sum("step").over(prior_blocks), F.lit(0)).alias("height")
    heights = pin_as_table(height_deltas.select("block", height))

    def with_depth(df: DataFrame, initial_state: DataFrame) -> DataFrame:
        depth = F.col("height") + F.sum("step").over(running_window)
        return df.join(F.broadcast(initial_state), "block").withColumn(
            "depth", depth.cast("int")
        )

    def get_pushed_entry(level: int) -> Column:
        return F.when(
            (F.col("step") == OPEN) & (F.col("depth") == level), F.col("entry")
        )

    pushes = with_depth(events.filter(F.col("step") != POINT), heights).filter(
        F.col("step") == OPEN
    )
    last_pushes = pushes.groupBy("block", "step", "depth").agg(F.max_by("entry", "key"))
    last_pushes = pin_as_table(last_pushes.toDF("block", "step", "depth", "entry"))
    levels = range(1, (last_pushes.agg(F.max("depth")).first()[0] or 1) + 1)
    block_state = heights.join(last_pushes, "block", "left").groupBy("block", "height")
    block_state = block_state.agg(
        F.array(*(F.max(get_pushed_entry(level)) for level in levels)).alias("own")
    )
    inherited = (
        F.last(F.element_at("own", level), True).over(prior_blocks) for level in levels
    )
    initial_state = block_state.select(
        "block", "height", F.array(*inherited).alias("inherited")
    )

    stack_entries = (
        F.coalesce(
            F.last(get_pushed_entry(level), True).over(running_window),
            F.element_at("inherited", level),
        )
        for level in levels
    )
    stacks = with_depth(events, initial_state).withColumn(
        "stack", F.slice(F.array(*stack_entries), 1, "depth")
    )
    return stacks.filter(F.col("step") == POINT).select("point", "stack")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for the distinct ``urls`` that match a rule."""
    hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("entry")
    )
    points = urls.select(
        _host_key(_extract_host(F.col("url"))).alias("key"), F.col("url").alias("point")
    )
    host_stacks = find_matching_prefixes(points, hosts.distinct())

    host_matches = host_stacks.select("point", F.explode("stack").alias("host_key"))
    points = host_matches.select(
        _path_key(_extract_path(F.col("point"))).alias("key"), "point"
    )
    rule = F.concat("host", "path").alias("rule")
    entry = F.struct(
        F.length(rule).alias("size"), F.length("host").alias("tie"), "verdict", rule
    )
    paths = rules.select(_path_key(F.col("path")).alias("key"), entry.alias("entry"))
    path_matches = find_matching_prefixes(points, paths).filter(F.size("stack") > 0)
    best = path_matches.groupBy(F.col("point").alias("url")).agg(
        F.max(F.element_at("stack", -1))
    )
    return best.toDF("url", "best").select("url", "best.rule", "best.verdict")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        F.raise_error(F.concat(F.lit("unknown verdict in a URL rule: "), "verdict"))
    )
    host = _ascii_lower(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    valid_rules = rules.filter("host IS NOT NULL AND verdict IS NOT NULL")
    deduplicated = valid_rules.groupBy(host, path).agg(F.max(verdict).alias("verdict"))
    return deduplicated.withColumn("host_key", _host_key(F.col("host")))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path: Column) -> Column:
    return F.concat("host_key", F.lit("#"), path)

"""Judge URLs by rules for hosts and paths, as block lists and allow lists state them.

A host is written backwards, label by label, so that a host and all its subdomains share a
prefix. Every prefix is an interval of sorted keys, and intervals of prefixes lie
side by side or within each other. One sorted sweep over rules and URLs then finds the
rules around each URL; no URL is compared with every rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Greater than every byte of UTF-8 text, so that it closes the interval of a prefix.
CLOSING = b"\xff"
ADDED = ("host", "path", "rule", "verdict")

#: The rules that the page query applies.
PAGE_RULES = """
SELECT * FROM VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""

#: The page query's result as DuckDB states it.
PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id, url,
        translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN LATERAL (
    SELECT host || path AS rule, verdict FROM rules
    WHERE (p.host = rules.host OR ends_with(p.host, '.' || rules.host)) AND starts_with(p.path, rules.path)
    ORDER BY length(host || path) DESC LIMIT 1
) r ON true
"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, in lower case, and the path up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by a dot: a subdomain's key starts with its parent's."""
    backwards = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.encode(F.when(host == "", "").otherwise(backwards), "UTF-8")


def prefixes_around(points: DataFrame, prefixes: DataFrame, innermost: bool = False) -> DataFrame:
    """For each key in ``points.at`` the ``prefixes.prefix`` that it starts with: all of them, or the longest alone.

    Both columns are binary and without repeats. Keys, openings and closings of prefixes
    are sorted together over all tasks. A running count of open prefixes gives each
    opening its place in the stack, and each place holds what was opened there last. One
    row per task and place carries the stack from a task to the next.
    """
    events = (
        prefixes.select(F.col("prefix").alias("at"), F.lit(1).alias("turn"))
        .union(prefixes.select(F.concat("prefix", F.lit(CLOSING)), F.lit(-1)))
        .union(points.select("at", F.lit(0)))
    )
    swept = stored(events.sort("at", F.desc("turn")).withColumn("seen", F.monotonically_increasing_id()), "url_rules")
    # The number of the task that sorted a row stands above its lowest 33 bits.
    swept = swept.withColumn("part", F.shiftright("seen", 33))
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("seen").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = swept.groupBy("part").agg(F.sum("turn").alias("turns"))
    parts = parts.select("part", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("open_before"))
    depth = F.col("open_before") + F.sum("turn").over(so_far("part"))
    open_now = swept.join(F.broadcast(parts), "part").withColumn("depth", depth.cast("int")).where("depth > 0 and turn >= 0")
    places = F.array("depth") if innermost else F.when(F.col("turn") == 1, F.array("depth")).otherwise(F.sequence(F.lit(1), F.col("depth")))
    stack = open_now.withColumn("place", F.explode(places))
    opened = F.when(F.col("turn") == 1, F.col("at"))
    carried = stack.groupBy("part", "place").agg(F.max_by(opened, F.when(F.col("turn") == 1, F.col("seen"))).alias("opened"))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("part", "place", F.last("opened", ignorenulls=True).over(before).alias("carried"))
    held = stack.withColumn("held", F.last(opened, ignorenulls=True).over(so_far("part", "place"))).where("turn = 0")
    return held.join(carried, ["part", "place"]).select("at", F.coalesce("held", "carried").alias("prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, keep: Sequence[str] = ("page_id",), url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row's ``host``, ``path``, the ``rule`` that decides on its URL, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Of several the longest
    (host and path together) decides, then the one with the longer host; of equal rules
    with two verdicts the one that sorts last (``block`` before ``allow``). A rule without
    a host fits every URL whose path it fits; rules with a NULL are left out.

    Without a fitting rule ``rule`` is NULL and the verdict is ``default``. A NULL URL, or one
    without ``://``, has an empty host and path. The columns ``keep`` come first;
    one that is named like a new column gives way to it. Repeated rows stay.

    Hosts and URLs are judged once each, however many pages have them.
    """
    host, path = url_host_and_path(F.col(f"`{url_col}`"))
    kept = [c for c in keep if c.lower() not in ADDED]
    given = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"))
    stated = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
    stated = stated.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    stated = stated.withColumn("host_prefix", host_key(F.col("rule_host")))
    stated = stated.withColumn("prefix", F.concat("host_prefix", F.encode("rule_path", "UTF-8")))

    hosts = given.select(host_key(F.col("host")).alias("at")).distinct()
    around = prefixes_around(hosts, stated.select(F.col("host_prefix").alias("prefix")).distinct())
    urls = given.select("host", "path").distinct().withColumn("at", host_key(F.col("host"))).join(around, "at")
    urls = stored(urls.select("host", "path", F.concat("prefix", F.encode("path", "UTF-8")).alias("at")), "url_rules")
    found = prefixes_around(urls.select("at").distinct(), stated.select("prefix"), innermost=True)
    fitting = urls.join(found, "at").join(stated, "prefix")
    rule = F.concat("rule_host", "rule_path")
    first = F.max(F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("n_host"), rule.alias("rule"), "verdict"))
    decided = fitting.groupBy("host", "path").agg(first.alias("best"))
    decided = stored(decided.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "best.rule", "best.verdict"), "url_rules")
    joined = given.join(decided, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return joined.select(*(F.col(f"`{c}`") for c in kept), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of :data:`PAGE_RULES` on every web page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), spark.sql(PAGE_RULES))

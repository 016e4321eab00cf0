"""URL filters against lists that change over time.

List entries come as dated events: a pattern is put on a list or taken off. They become intervals
of validity, and every capture is judged by the entries that were valid when it was fetched, so a
later change of a list never alters the verdict on an earlier capture. A pattern is a host, which
covers its subdomains, or a host with the beginning of a path, which covers all below it.
Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.store import stored
from assayer.operators.relational import hot_keys, split_hot_join


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or trailing dot; empty if it has none."""
    place = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(place, r"^.*@|\.?(:[0-9]*)?$", ""))


def patterns_of(url: Column) -> Column:
    """All patterns that cover a URL: its host and parent domains, and its host with each path prefix."""
    host = host_of(url)
    names = F.split(host, r"\.")
    path = F.regexp_extract(url, r"^[^?#]*?://[^/?#]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda step: step != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    below = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.when(host != "", F.concat(domains, F.coalesce(below, F.array().cast("array<string>"))))


def intervals(events: DataFrame) -> DataFrame:
    """Validity of list entries, from events (``list``, ``pattern``, ``changed_at``, ``listed``).

    Returns ``list``, ``pattern``, ``valid_from`` and ``valid_to`` (excluded; null while still valid). Of
    events at the same moment the one that lists wins. Events without list, pattern, time or outcome
    say nothing and are left out.
    """
    part = lambda regex: F.regexp_extract("pattern", regex, 0)
    pattern = F.rtrim(F.concat(F.lower(part("^[^/]*")), part("/.*$")), F.lit("/"))
    known = (events.dropna(subset=["list", "pattern", "changed_at", "listed"])
             .groupBy("list", pattern.alias("pattern"), "changed_at").agg(F.max("listed").alias("listed")))
    in_order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    changes = known.withColumn("before", F.lag("listed").over(in_order)).where("before is null or before <> listed")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("listed")
            .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def judged(captures: DataFrame, events: DataFrame) -> DataFrame:
    """For each capture (``page_id``, ``url``, ``fetched_at``) the lists that covered it when fetched.

    Returns ``page_id``, ``fetched_at``, ``lists`` (names in order, empty if none) and ``blocked``. Captures
    without a host or time match nothing. Repeated captures count once. Extra columns are ignored.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    covered = captures.select("page_id", "fetched_at", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    valid = stored(intervals(events), "list-intervals")
    # A top-level domain can cover most captures. Such patterns are left out if on no list, else split.
    hot = hot_keys(covered, "pattern", 0.01)
    listed = {row["pattern"] for row in valid.where(F.col("pattern").isin(hot)).select("pattern").distinct().collect()} if hot else set()
    if unlisted := [pattern for pattern in hot if pattern not in listed]:
        covered = covered.where(~F.col("pattern").isin(unlisted))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    met = split_hot_join(covered, valid, "pattern", spread="page_id", hot=sorted(listed)).where(active).select("page_id", "fetched_at", "list")
    return (met.union(captures.select("page_id", "fetched_at", F.lit(None).cast("string"))).groupBy("page_id", "fetched_at")
            .agg(F.array_sort(F.collect_set("list")).alias("lists")).withColumn("blocked", F.size("lists") > 0))

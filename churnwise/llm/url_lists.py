"""URL filters by dated lists: was a page listed when it was fetched?

List entries name a lower-case domain (with its subdomains) or a domain and a path prefix of whole
segments.  Their dated additions and removals become validity intervals, and an as-of join
tests every capture against the intervals that hold at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/+([^?#]*)", 1)


def url_keys(url: Column, depth: int, labels: int = 1) -> Column:
    """Every list pattern that covers the URL: its host's domains of ``labels`` names or more, and
    each of them with up to ``depth`` leading path segments.  A null or relative URL has none."""
    least, labels = labels, F.split(_host(url), r"\.")
    whole = F.sequence(F.lit(1), F.greatest(F.size(labels) - least + 1, F.lit(1)))
    domains = F.transform(whole, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    segments = F.slice(F.filter(F.split(_path(url), "/"), lambda s: s != ""), 1, depth) if depth else F.array().cast("array<string>")
    paths = F.transform(
        F.sequence(F.lit(0), F.size(segments)),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.lit("/"), F.array_join(F.slice(segments, 1, n), "/"))),
    )
    keys = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(F.coalesce(_host(url), F.lit("")) != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from entries (list_name, pattern, listed,
    changed_at): an entry holds until the next change of the same pattern, or for good
    (``valid_to`` null).  Of changes at the same instant a removal wins; rows with a null
    pattern, state or time are ignored."""
    changes = entries.dropna(subset=["pattern", "listed", "changed_at"]).groupBy("list_name", "pattern", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(history))
        .filter("listed")
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All captures with ``listed`` and ``matches``, the (list_name, pattern) in force for their
    ``url`` at ``fetched_at``; columns of these names are replaced.

    The join is on pattern and month, so a capture meets only the intervals of its own month;
    equal captures are tested once.  A null URL or time matches nothing.
    """
    intervals = validity_intervals(entries)
    names = F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))
    depth, labels = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1), F.min(names)).first()
    last = captures.agg(F.max("fetched_at")).first()[0]
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last)).cast("timestamp")
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    intervals = intervals.filter(F.trunc("valid_from", "month") <= F.trunc(until, "month")).withColumn("month", F.explode(months))
    tested = captures.select("url", "fetched_at").dropna().distinct()
    keys = tested.select("url", "fetched_at", F.trunc("fetched_at", "month").alias("month"), F.explode(url_keys(F.col("url"), depth or 0, labels or 1)).alias("pattern"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        keys.join(intervals, ["pattern", "month"])
        .filter(in_force)
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set(F.struct("list_name", "pattern"))).alias("matches"))
        .alias("f")
    )
    rows = captures.drop("listed", "matches").alias("c")
    same = (F.col("c.url") == F.col("f.url")) & (F.col("c.fetched_at") == F.col("f.fetched_at"))
    nothing = F.array().cast("array<struct<list_name:string,pattern:string>>")
    return rows.join(found, same, "left").select("c.*", F.col("matches").isNotNull().alias("listed"), F.coalesce("matches", nothing).alias("matches"))

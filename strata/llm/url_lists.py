"""Web captures judged by the URL lists that were in force when they were fetched.

A list changes over time: entries are added and removed on dates.  Each entry's changes
become intervals in which it is active, and every capture is judged by the entries active
at its own fetch time, so that re-reading an old crawl gives the decision of its day.
Everything runs on built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; NULL where there is none."""
    host = F.regexp_extract(F.btrim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def url_places(url: Column) -> Column:
    """Everything an entry may name to cover the URL: its host and the domains above it."""
    labels = F.split(url_host(url), "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def active_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which list entries are active, from dated changes.

    `changes` has `list`, `place` (a host or domain), `action` ("add" or "remove") and
    `changed_at`.  An entry is active from an addition (included) to its next removal
    (excluded), or without end.  Changes without place, time or known action are ignored; of
    several changes at one time the removal counts.  Returns `list`, `place`, `since`, `until`.
    """
    place = F.rtrim(F.lower(F.btrim("place")), F.lit("."))
    known = changes.where("place is not null and changed_at is not null and action in ('add', 'remove')").groupBy(
        F.coalesce("list", F.lit("")).alias("list"), place.alias("place"), "changed_at").agg(
        F.max("action").alias("action"))
    history = Window.partitionBy("list", "place").orderBy("changed_at")
    return (known.withColumn("before", F.lag("action").over(history))
            .where("before is null or before <> action")
            .withColumn("until", F.lead("changed_at").over(history))
            .where("action = 'add'").select("list", "place", F.col("changed_at").alias("since"), "until"))


def judge_captures(captures: DataFrame, changes: DataFrame, allow_list: str = "allow", id_column: str = "page_id",
                   url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Whether each capture was blocked at its fetch time, and by which lists.

    An entry covers its host and all hosts below it.  A capture is blocked if an entry of any
    list is active, unless an entry of `allow_list` names a place at least as specific as all
    of them.  Returns one row per capture: the id column, `host`, `lists` (active lists,
    sorted), `place` (the most specific active entry) and `blocked`.

    Captures without a usable URL or without fetch time match nothing and are not blocked;
    repeated rows are judged each; empty tables give empty results or no blocks; other columns
    are ignored.
    """
    # All intervals of one place travel as one row, so a capture meets a place once, not once per change.
    entries = active_intervals(changes).groupBy("place").agg(
        F.collect_list(F.struct("list", "since", "until")).alias("intervals"))
    rows = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                           F.col(url_column).alias("url"), F.col(time_column).cast("timestamp").alias("at"))
    asked = rows.select("row", "id", "at", url_host(F.col("url")).alias("host"),
                        F.explode_outer(url_places(F.col("url"))).alias("place"))
    active = F.filter("intervals", lambda i: (i["since"] <= F.col("at")) & (i["until"].isNull() | (F.col("at") < i["until"])))
    hits = asked.join(entries, "place", "left").select(
        "row", "id", "host", "place", F.transform(active, lambda i: i["list"]).alias("lists"))
    listed = F.size(F.coalesce("lists", F.array().cast("array<string>"))) > 0
    depth = F.length("place")
    allowed = F.array_contains("lists", allow_list)
    blocking = F.size(F.array_remove("lists", allow_list)) > 0
    return hits.groupBy("row").agg(
        F.first("id").alias(id_column), F.first("host").alias("host"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("lists")))).alias("lists"),
        F.max_by(F.when(listed, F.col("place")), F.when(listed, depth)).alias("place"),
        F.coalesce(F.max(F.when(blocking, depth)) > F.coalesce(F.max(F.when(allowed, depth)), F.lit(0)),
                   F.lit(False)).alias("blocked")).drop("row")

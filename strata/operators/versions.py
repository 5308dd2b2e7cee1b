"""Versions of a keyed record: latest delivery, exact copies, conflicting re-sends, corrections and history.

Every operator first collapses exact copies with an aggregate (combined on the map
side), so a record delivered many times never reaches one task as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import join_small


def latest_version(df: DataFrame, key: str, order_col: str, versions: str = "versions") -> DataFrame:
    """Per key, the row with the greatest `order_col` (any one among tied different rows), all columns
    unchanged, plus the number of distinct rows of the key."""
    cols = df.columns
    distinct_rows = df.distinct()
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias(versions),
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("__s"))
    return per_key.select(*[F.col("__s")[c].alias(c) for c in cols], F.col(versions).cast("bigint"))


def latest_row(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the greatest row by the `order` columns, NULL lowest and NaN highest (any one among rows tied on all)."""
    rest = [c for c in df.columns if c != key and c not in order]
    latest = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("__s"))
    return latest.select(*[F.col(c) if c == key else F.col("__s")[c].alias(c) for c in df.columns])


def exact_copies(df: DataFrame, keep: Sequence[str], copies: str = "copies") -> DataFrame:
    """Rows delivered at least twice with identical values in every column (NULL = NULL, NaN = NaN).

    Tasks count hashes and compare whole rows only where a hash repeats, so they hold few bytes for a row
    that has no copy.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2").select("__hash")
    # Hash join: sorting would hold the whole rows again.
    counted = (hashed.join(repeated.hint("shuffle_hash"), "__hash", "left_semi")
               .groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)))
    return counted.filter(F.col(copies) >= 2).select(*keep, F.col(copies).cast("bigint"))


def conflicting_versions(df: DataFrame, key: str, value_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keys delivered with more than one distinct tuple of `value_cols`.

    Output: key, variants (distinct tuples), first/last `order_col`, and changed_columns,
    the value columns whose values differ across the key's rows, in column order.
    """
    tuples = df.groupBy(key, *value_cols).agg(F.min(order_col).alias("__first"), F.max(order_col).alias("__last"))
    aggs = [F.count(F.lit(1)).alias("variants"), F.min("__first").alias("first_ingested_at"),
            F.max("__last").alias("last_ingested_at")]
    for i, c in enumerate(value_cols):
        aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"__nulls{i}"), F.count(c).alias(f"__vals{i}")]
    per_key = tuples.groupBy(key).agg(*aggs).filter(F.col("variants") > 1)
    differs = [((F.col(f"__lo{i}") != F.col(f"__hi{i}")) | ((F.col(f"__nulls{i}") > 0) & (F.col(f"__vals{i}") > 0)), c)
               for i, c in enumerate(value_cols)]
    changed = F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in differs])
    return per_key.select(key, F.col("variants").cast("bigint"), "first_ingested_at", "last_ingested_at",
                          changed.alias("changed_columns"))


def last_corrections(corrections: DataFrame, key: str, time_col: str = "changed_at",
                     id_col: str = "correction_id") -> DataFrame:
    """Per key, the last correction in (time, id) order, as one row."""
    cols = corrections.columns
    return (corrections.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(time_col, id_col)).alias("__c"))
            .select(*[F.col("__c")[c].alias(c) for c in cols]))


def apply_corrections(base: DataFrame, corrections: DataFrame, key: str, value_cols: Sequence[str],
                      base_time: str = "ingested_at", op: str = "op", time_col: str = "changed_at",
                      id_col: str = "correction_id", applied_name: str = "last_correction_id",
                      keep_deleted: str | None = None) -> DataFrame:
    """Merge a correction feed into one-row-per-key base rows.

    The key's last correction counts when it was made at or after the base row's time:
    an upsert replaces the value columns (NULLs included), a delete removes the row.
    Corrections of keys absent from the base are ignored.  Applying the same feed again
    gives the same result, since only each key's last correction is used.  With
    `keep_deleted` a deleted row is kept, flagged true in that column (a tombstone).
    """
    last = last_corrections(corrections, key, time_col, id_col)
    side = last.select(F.col(key), F.col(op).alias("__op"), F.col(time_col).alias("__at"),
                       F.col(id_col).alias("__id"), *[F.col(c).alias(f"__new_{c}") for c in value_cols])
    merged = join_small(base, side, [key])
    applied = F.col("__at").isNotNull() & (F.col("__at") >= F.col(base_time))
    upsert = applied & (F.col("__op") == F.lit("upsert"))
    deleted = applied & (F.col("__op") == F.lit("delete"))
    out_cols = [F.when(upsert, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in value_cols else F.col(c)
                for c in base.columns]
    out_cols.append(F.when(applied, F.col("__id")).alias(applied_name))
    if keep_deleted:
        return merged.select(*out_cols, F.coalesce(deleted, F.lit(False)).alias(keep_deleted))
    return merged.filter(~F.coalesce(deleted, F.lit(False))).select(*out_cols)


def version_history(deliveries: DataFrame, corrections: DataFrame, key: str, value_cols: Sequence[str],
                    delivered_at: str = "ingested_at", op: str = "op", time_col: str = "changed_at",
                    id_col: str = "correction_id") -> DataFrame:
    """History of each key's values with validity intervals.

    Events are deliveries and corrections, ordered by time, deliveries before corrections,
    then by values (NULL lowest, NaN highest) or correction id.  A delivery directly after one
    with the same values is no version; every other event is one, so values that return after
    others are a version of their own.  A delete is a version with deleted = true and NULL
    values.  Corrections of keys never delivered are ignored.  Version numbers run from 1;
    valid_to is the next version's time, NULL for the current one.
    """
    delivered = (deliveries.select(key, *value_cols, F.lit(False).alias("deleted"), F.col(delivered_at).alias("valid_from"),
                                   F.lit(0).alias("__kind"), F.lit(None).cast("bigint").alias("__cid")).distinct())
    is_delete = F.col(op) == F.lit("delete")
    corrected = corrections.select(
        key, *[F.when(~is_delete, F.col(c)).cast(deliveries.schema[c].dataType).alias(c) for c in value_cols],
        is_delete.alias("deleted"), F.col(time_col).alias("valid_from"), F.lit(1).alias("__kind"),
        F.col(id_col).cast("bigint").alias("__cid"))
    of_key = Window.partitionBy(key)
    in_order = of_key.orderBy("valid_from", "__kind", "__cid", *value_cols)
    before = F.lag(F.struct("__kind", *value_cols)).over(in_order)
    repeated = (F.col("__kind") == 0) & (F.col("__before.__kind") == 0)
    for c in value_cols:
        repeated = repeated & F.col(c).eqNullSafe(F.col("__before")[c])
    return (delivered.unionByName(corrected)
            .withColumns({"__before": before, "__first": F.min("__kind").over(of_key)})
            .filter((F.col("__first") == 0) & ~F.coalesce(repeated, F.lit(False)))
            .withColumns({"version": F.row_number().over(in_order).cast("int"),
                          "valid_to": F.lead("valid_from").over(in_order)})
            .select(key, "version", *value_cols, "deleted", "valid_from", "valid_to"))


def states_at(deliveries: DataFrame, corrections: DataFrame, key: str, value_cols: Sequence[str],
              times: Sequence[datetime], delivered_at: str = "ingested_at", op: str = "op",
              time_col: str = "changed_at", id_col: str = "correction_id") -> DataFrame:
    """The current values of every key as they were at each of `times`, from one pass over all events.

    One row per key with an event up to the last time, and one column `at_<i>` per time: a
    struct of the values, NULL while the key was not delivered yet or after its deletion.  The
    values are those that `latest_row` and `apply_corrections` give over the events up to then.
    """
    delivery = F.struct(delivered_at, *value_cols)
    correction = F.struct(time_col, id_col, op, *value_cols)
    absent = lambda df, struct: F.lit(None).cast(df.select(struct.alias("s")).schema["s"].dataType)
    events = (deliveries.select(key, F.col(delivered_at).alias("__at"), delivery.alias("__d"),
                                absent(corrections, correction).alias("__c"))
              .unionByName(corrections.select(key, F.col(time_col).alias("__at"), absent(deliveries, delivery).alias("__d"),
                                              correction.alias("__c")))
              .filter(F.col("__at") <= F.lit(max(times))))
    until = lambda c, t: F.max(F.when(F.col("__at") <= F.lit(t), F.col(c)))
    last = events.groupBy(key).agg(*[until(c, t).alias(f"{c}{i}") for i, t in enumerate(times) for c in ("__d", "__c")])

    def state(i: int) -> Column:
        d, c = F.col(f"__d{i}"), F.col(f"__c{i}")
        applied = F.coalesce(c[time_col] >= d[delivered_at], F.lit(False))
        values = F.struct(*[F.when(applied, c[v]).otherwise(d[v]).alias(v) for v in value_cols])
        return F.when(d.isNotNull() & ~(applied & (c[op] == "delete")), values)

    return last.select(key, *[state(i).alias(f"at_{i}") for i in range(len(times))])


def change_feed(states: DataFrame, key: str, value_cols: Sequence[str], before: str = "at_0", after: str = "at_1",
                change: str = "change") -> DataFrame:
    """Keys whose values differ between two states: 'insert', 'update' or 'delete', with the later values.

    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.  Applying the feed to the earlier
    state gives the later one.
    """
    old, new = F.col(before), F.col(after)
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~old[c].eqNullSafe(new[c])
    kind = (F.when(old.isNull() & new.isNotNull(), "insert").when(old.isNotNull() & new.isNull(), "delete")
            .when(old.isNotNull() & differs, "update"))
    return (states.select(key, kind.alias(change), *[new[c].alias(c) for c in value_cols])
            .filter(F.col(change).isNotNull()))

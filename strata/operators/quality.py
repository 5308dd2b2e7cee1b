"""Data-quality operators: NULL profiles, stage counts, type validation, row scores and rule reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import all_not_null, any_null, decode, flag, site_key, species_label_key


def null_profile(df: DataFrame, cols: Sequence[str], total_name: str = "total_rows") -> DataFrame:
    """NULL count per column plus a total-rows row, from a single aggregate.

    NaN is not NULL; repeated rows count each time; an empty input gives zeros.
    Output: (column_name, null_count, total_rows).
    """
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"__z{i}")
                                                  for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__z{i}").cast("bigint").alias("null_count"))
               for i, c in enumerate(cols)]
    structs.append(F.struct(F.lit(total_name).alias("column_name"), F.col("__n").cast("bigint").alias("null_count")))
    return (one.select(F.col("__n").cast("bigint").alias("total_rows"), F.explode(F.array(*structs)).alias("__r"))
            .select("__r.column_name", "__r.null_count", "total_rows"))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct `keys` value, with its number of rows in `copies`."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def stage_totals(keys: Sequence[str]) -> dict[str, Column]:
    """Aggregates over `key_counts`: all rows, those left by deduplication, and those of them without NULL."""
    return {"loaded": F.coalesce(F.sum("copies"), F.lit(0)).alias("loaded"),
            "deduplicated": F.count(F.lit(1)).alias("deduplicated"),
            "complete": F.count_if(all_not_null(keys)).alias("complete")}


def stage_counts(df: DataFrame, keys: Sequence[str], stages: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per named stage: (seq, stage, rows).  Each stage names one of the `stage_totals`, all taken
    in one pass over the key columns."""
    totals = key_counts(df, keys).agg(*stage_totals(keys).values())
    rows = F.array(*[F.struct(F.lit(i + 1).alias("seq"), F.lit(name).alias("stage"),
                              F.col(total).cast("bigint").alias("rows")) for i, (name, total) in enumerate(stages)])
    return totals.select(F.inline(rows))


def validate_types(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Per column: non-NULL values checked and how many cannot be cast to the target type.

    One aggregate; a value counts as invalid when it is present but its `try_cast`
    is NULL, so the same values would make a plain cast fail under ANSI mode.
    Output: (column_name, target_type, checked, invalid).
    """
    aggs = []
    for i, (c, t) in enumerate(schema):
        aggs += [F.count(c).alias(f"__c{i}"), F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull())
                 .alias(f"__i{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                        F.col(f"__c{i}").cast("bigint").alias("checked"), F.col(f"__i{i}").cast("bigint").alias("invalid"))
               for i, (c, t) in enumerate(schema)]
    return one.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def quality_score(df: DataFrame, checks: Mapping[str, Column], keep: Sequence[str],
                  passed: str = "checks_passed", score: str = "quality_score") -> DataFrame:
    """Score each row by the fraction of checks it passes; a NULL check result is a failure."""
    total = None
    for cond in checks.values():
        total = flag(cond) if total is None else total + flag(cond)
    return df.select(*keep, total.cast("int").alias(passed),
                     (total / F.lit(float(len(checks)))).alias(score))


def reading_checks(measures: Sequence[str], species: str = "species", measured_at: str = "measured_at",
                   ingested_at: str = "ingested_at", upper: float = 20.0) -> dict[str, Column]:
    """The ten row checks of a reading: presence and plausible range of each measure, a species,
    and a measurement time that is present and not after arrival."""
    checks: dict[str, Column] = {}
    for m in measures:
        checks[f"{m}_present"] = F.col(m).isNotNull()
    for m in measures:
        checks[f"{m}_in_range"] = (~F.isnan(m)) & (F.col(m) > 0) & (F.col(m) < upper)
    checks["species_present"] = F.col(species).isNotNull()
    checks["measured_at_valid"] = F.col(measured_at).isNotNull() & (F.col(measured_at) <= F.col(ingested_at))
    return checks


def range_rule_violations(df: DataFrame, measures: Sequence[str], known_codes: Sequence[int],
                          code: str = "target", source: str = "source", measured_at: str = "measured_at",
                          ingested_at: str = "ingested_at", upper: float = 20.0) -> DataFrame:
    """Count rows breaking simple rules, per (rule, column_name, source); zero counts are left out.

    All rules are evaluated in one aggregate per source, then unpivoted.
    """
    rules: list[tuple[str, str, Column]] = []
    for m in measures:
        c = F.col(m)
        rules += [("null", m, c.isNull()), ("nan", m, F.isnan(c)),
                  ("non_positive", m, c <= 0), ("too_large", m, (c > upper) & ~F.isnan(c))]
    rules.append(("unknown_code", code, F.col(code).isNotNull() & ~F.col(code).isin(list(known_codes))))
    rules.append(("future_time", measured_at, F.col(measured_at) > F.col(ingested_at)))
    agg = df.groupBy(source).agg(*[F.count_if(cond).alias(f"__v{i}") for i, (_, _, cond) in enumerate(rules)])
    structs = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"__v{i}").alias("violations"))
               for i, (r, c, _) in enumerate(rules)]
    return (agg.select(source, F.explode(F.array(*structs)).alias("__r"))
            .select("__r.rule", "__r.column_name", F.col(source).alias("source"),
                    F.col("__r.violations").cast("bigint").alias("violations"))
            .filter(F.col("violations") > 0))


def label_agreement(df: DataFrame, label: str, code: str, mapping: Sequence[tuple[int, str]],
                    site: str = "site_code") -> DataFrame:
    """Compare a typed label with the name decoded from the code, counting outcomes per clean site code.

    Outcomes: match, mismatch (both known and different), unknown_label (label not a known
    name) and unknown_code (no name for the code, label known).  Rows without a label are
    left out.
    """
    names = [n for _, n in mapping]
    typed = species_label_key(label)
    decoded = decode(code, mapping)
    outcome = (F.when(~typed.isin(names), F.lit("unknown_label"))
               .when(decoded.isNull(), F.lit("unknown_code"))
               .when(typed == decoded, F.lit("match"))
               .otherwise(F.lit("mismatch")))
    return (df.filter(F.col(label).isNotNull())
            .groupBy(site_key(site).alias("site_code"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("readings")))


def batch_scorecard(df: DataFrame, measures: Sequence[str], species: str, code: str,
                    known_codes: Sequence[int], batch: str = "batch_id") -> DataFrame:
    """Per batch: rows, incomplete rows, duplicate rows (rows minus distinct rows), unknown codes.

    Distinct rows are counted by grouping on every column first (combined map-side),
    so copies of one row are collapsed before they meet in one task.
    """
    cols = [c for c in df.columns if c != species]
    per_row = (df.groupBy(*cols)
               .agg(F.count(F.lit(1)).alias("__copies"),
                    F.first(F.col(species), ignorenulls=False).alias(species)))
    incomplete = any_null([*measures, species])
    unknown = F.col(code).isNotNull() & ~F.col(code).isin(list(known_codes))
    out = per_row.groupBy(batch).agg(
        F.sum("__copies").alias("rows"),
        F.sum(F.when(incomplete, F.col("__copies")).otherwise(0)).alias("incomplete"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(unknown, F.col("__copies")).otherwise(0)).alias("unknown_code"))
    return out.select(batch, *[F.col(c).cast("bigint").alias(c) for c in ("rows", "incomplete", "duplicate_rows",
                                                                           "unknown_code")],
                      (F.col("incomplete") / F.col("rows")).alias("incomplete_rate"))


def version_comparison(df: DataFrame, measures: Sequence[str], width: str, keys: Sequence[str]) -> DataFrame:
    """Per sending-software version: rows, rows with a NULL measure, mean width (finite values), zero widths."""
    finite = F.col(width).isNotNull() & ~F.isnan(width)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null(measures)).alias("null_measure_rows"),
        F.avg(F.when(finite, F.col(width))).alias(f"avg_{width}"),
        F.count_if(F.col(width) == 0).alias(f"zero_{width.replace('_cm', '')}"))


def cleaning_losses(df: DataFrame, keys: Sequence[str], survivor: Column, survivor_name: str) -> DataFrame:
    """Per distinct key of the cleaning step, the rows it drops and why.

    A key with a NULL part loses all its rows ('incomplete'); any other key keeps one
    survivor and loses its other rows ('duplicate').  One aggregate per key, combined
    map-side; keys that lose nothing are left out.  `survivor` is an ordering struct
    whose minimum is the surviving row, and `survivor_name` is the field of it that
    names the survivor.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min(survivor).alias("__s"))
    complete = all_not_null(keys)
    return (per_key
            .select(*keys, F.col("rows").cast("bigint"),
                    F.when(complete, F.col("__s")[survivor_name]).alias(f"kept_{survivor_name}"),
                    F.when(complete, F.col("rows") - 1).otherwise(F.col("rows")).cast("bigint").alias("dropped_rows"),
                    F.when(complete, F.lit("duplicate")).otherwise(F.lit("incomplete")).alias("reason"))
            .filter(F.col("dropped_rows") > 0))

"""Uploaded CSV files held as one row per physical line: header-driven parsing, validation, quarantine.

Each file's first line names its columns, and files differ in column order.  The
header of every file is joined to that file's data lines, fields are split and
picked by header name, and every field is validated with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import decode, trim_space
from strata.operators.ranking import join_small
from strata.sources.paths import materialize
from strata.spec import MEASURES, SPECIES_BY_CODE

# Typed columns of an uploaded reading file and their types.
FIELD_TYPES = (("reading_id", "bigint"), ("sepal_length_cm", "double"), ("sepal_width_cm", "double"),
               ("petal_length_cm", "double"), ("petal_width_cm", "double"), ("target", "int"),
               ("measured_at", "timestamp"))

# Accepted text forms.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$"

# Reasons a data line is rejected, in the order they are checked.
REASONS = ("field_count", "bad_reading_id", "bad_number", "bad_target", "bad_time")


def strip_cr(c: str | Column = "line") -> Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\r$", "")


def split_by_header(files: DataFrame) -> DataFrame:
    """Data lines of each file with their fields and the file's header.

    Output columns: file_name, line_no, line (without a trailing carriage return),
    received_at, fields (array), header (array of trimmed lower-case names).  Blank lines
    and header lines are left out.  The header table has one row per file and is
    joined by file name (broadcast when its size allows).
    """
    lines = files.withColumn("line", strip_cr("line"))
    headers = (lines.filter(F.col("line_no") == 1)
               .select("file_name", F.transform(F.split("line", ",", -1), lambda x: F.lower(trim_space(x))).alias("header")))
    data = lines.filter((F.col("line_no") > 1) & (trim_space("line") != ""))
    joined = join_small(data, headers, ["file_name"], how="inner")
    return joined.withColumn("fields", F.split("line", ",", -1))


def field(name: str) -> Column:
    """The raw text of a named field (NULL when the header lacks the name)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def _blank(t: Column) -> Column:
    return t.isNull() | (t == "")


def parse_time(t: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with T or a space and an optional Z, read as UTC; NULL if not a valid time."""
    iso = F.concat(F.regexp_extract(t, TIME_TEXT, 1), F.lit("T"), F.regexp_extract(t, TIME_TEXT, 2), F.lit("Z"))
    return F.when(t.rlike(TIME_TEXT), iso.try_cast("timestamp"))


TEXT_FIELDS = tuple(name for name, _ in FIELD_TYPES) + ("site_code", "species")


def trimmed_fields(df: DataFrame) -> DataFrame:
    """Add `__t_<name>`: each named field's text, trimmed, computed once per line."""
    return df.withColumns({f"__t_{name}": trim_space(field(name)) for name in TEXT_FIELDS})


def typed_fields(df: DataFrame) -> DataFrame:
    """Add parsed values and the first failing reason (`reason`, NULL for a valid line).

    The trimmed texts are columns of their own, so each is computed once per line and
    the checks below only read them.
    """
    return checked_fields(trimmed_fields(df))


def checked_fields(df: DataFrame) -> DataFrame:
    """`typed_fields` of lines whose trimmed texts are given."""
    t = {name: F.col(f"__t_{name}") for name in TEXT_FIELDS}
    rid_ok = t["reading_id"].rlike(INTEGER_TEXT) & t["reading_id"].try_cast("bigint").isNotNull()
    na = {m: _blank(t[m]) | (F.upper(t[m]) == "NA") for m in MEASURES}
    num_ok = F.lit(True)
    for m in MEASURES:
        num_ok = num_ok & (na[m] | t[m].rlike(DECIMAL_TEXT))
    code_ok = _blank(t["target"]) | (t["target"].rlike(INTEGER_TEXT) & t["target"].try_cast("bigint").isNotNull())
    time_ok = _blank(t["measured_at"]) | parse_time(t["measured_at"]).isNotNull()
    reason = (F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
              .when(~F.coalesce(rid_ok, F.lit(False)), F.lit("bad_reading_id"))
              .when(~num_ok, F.lit("bad_number"))
              .when(~code_ok, F.lit("bad_target"))
              .when(~time_ok, F.lit("bad_time")))
    species_text = F.lower(t["species"])
    return df.withColumns({
        "reason": reason,
        "reading_id_value": t["reading_id"].try_cast("bigint"),
        "site_code_value": t["site_code"],
        **{f"{m}_value": F.when(~na[m], t[m].try_cast("double")) for m in MEASURES},
        "target_value": F.when(~_blank(t["target"]), t["target"].try_cast("bigint")),
        "measured_at_value": F.when(~_blank(t["measured_at"]), parse_time(t["measured_at"])),
        "species_label_value": F.when(species_text != "", species_text),
    })


def file_bronze_rows(files: DataFrame, at: datetime, source: str = "csv_upload") -> tuple[DataFrame, DataFrame]:
    """Split uploaded lines into (valid bronze rows, quarantined lines with their reason).

    Every data line lands in exactly one of the two frames.  The checked lines are
    materialized once, so the two outputs are filters over the same parse rather than
    two parses, and the filters are not folded back into the parsing expressions.
    """
    checked = materialize(typed_fields(split_by_header(files)))
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return valid_rows(checked, at, source), rejected


def valid_rows(checked: DataFrame, at: datetime, source: str = "csv_upload") -> DataFrame:
    """Bronze rows of the checked lines without a reason to reject them."""
    return checked.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("reading_id_value").alias("reading_id"),
        F.col("site_code_value").alias("site_code"), *[F.col(f"{m}_value").alias(m) for m in MEASURES],
        F.col("target_value").alias("target"), decode("target_value", SPECIES_BY_CODE).alias("species"),
        F.col("species_label_value").alias("species_label"), F.col("measured_at_value").alias("measured_at"),
        F.lit(at).alias("_ingestion_timestamp"), F.lit(source).alias("_source"))


# Faults that can be read in one way only, and the text that is meant: a measure with its unit,
# a species code with a fraction of zero, and a day-first date with a time.
UNIT_TEXT = r"(?i)^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) ?cm$"
WHOLE_TEXT = r"^([+-]?[0-9]+)\.0+$"
DAY_FIRST_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"


def repaired_rows(files: DataFrame, quarantined: DataFrame, at: datetime, source: str = "csv_upload") -> DataFrame:
    """Bronze rows of the quarantined lines that pass every check once their clear faults are mended.

    Nothing else about a line is changed, so one with a further fault stays rejected.
    """
    headers = files.filter(F.col("line_no") == 1).select("file_name", "line_no", "line", "received_at")
    lines = quarantined.select("file_name", "line_no", "line", F.lit(None).cast("timestamp").alias("received_at"))
    df = trimmed_fields(split_by_header(headers.unionByName(lines)))
    mended = {f"__t_{m}": F.regexp_replace(f"__t_{m}", UNIT_TEXT, "$1") for m in MEASURES}
    mended["__t_target"] = F.regexp_replace("__t_target", WHOLE_TEXT, "$1")
    mended["__t_measured_at"] = F.regexp_replace("__t_measured_at", DAY_FIRST_TEXT, "$3-$2-$1 $4:00")
    return valid_rows(checked_fields(df.withColumns(mended)), at, source)


def _invalid(name: str, dtype: str, t: Column) -> Column:
    if dtype in ("bigint", "int"):
        ok = t.rlike(INTEGER_TEXT) & t.try_cast(dtype).isNotNull()
    elif dtype == "double":
        ok = t.rlike(DECIMAL_TEXT)
    elif dtype == "timestamp":
        ok = parse_time(t).isNotNull()
    else:
        raise ValueError(dtype)
    return ~F.coalesce(ok, F.lit(False))


def validate_types(files: DataFrame, field_types: Sequence[tuple[str, str]] = FIELD_TYPES) -> DataFrame:
    """Per typed column: non-empty values checked and how many cannot be read as the column's type.

    Lines whose field count differs from their header are skipped.  One aggregate
    over all lines, then unpivoted to (column_name, target_type, checked, invalid).
    """
    lines = trimmed_fields(split_by_header(files).filter(F.size("fields") == F.size("header")))
    aggs = []
    for i, (name, dtype) in enumerate(field_types):
        t = F.col(f"__t_{name}")
        present = t.isNotNull() & (t != "")
        aggs += [F.count_if(present).alias(f"__c{i}"), F.count_if(present & _invalid(name, dtype, t)).alias(f"__i{i}")]
    one = lines.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("target_type"),
                        F.col(f"__c{i}").cast("bigint").alias("checked"), F.col(f"__i{i}").cast("bigint").alias("invalid"))
               for i, (name, dtype) in enumerate(field_types)]
    return one.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def header_layouts(files: DataFrame) -> DataFrame:
    """Distinct header lines (kept as written, without a trailing carriage return) and the files using each.

    Files are summarised first (one row per file), then grouped by header.
    """
    per_file = files.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, strip_cr("line"))).alias("header"),
        F.count_if((F.col("line_no") > 1) & (trim_space(strip_cr("line")) != "")).alias("__data"),
        F.min("received_at").alias("__received"))
    return (per_file.filter(F.col("header").isNotNull())
            .groupBy("header").agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                                   F.sum("__data").cast("bigint").alias("data_lines"),
                                   F.min("__received").alias("first_received_at")))

"""Row-level cleaning operators: decoding, lineage, deduplication, NULL filter, schema conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import all_not_null, decode


def decode_labels(df: DataFrame, code: str, mapping: Iterable[tuple[int, str]], out: str) -> DataFrame:
    """Add `out`, the name of the integer `code`; unmapped and NULL codes give NULL. The code is kept."""
    return df.withColumn(out, decode(code, mapping))


def decode_labels_from_table(df: DataFrame, code: str, codes: DataFrame, code_col: str, name_col: str,
                             out: str) -> DataFrame:
    """Like `decode_labels`, with the mapping held in a code table (one row per code).

    A left join keeps every row; the code table is broadcast when its measured size
    is under Spark's broadcast threshold, as a small dimension is.
    """
    dim = codes.select(F.col(code_col).alias("__code"), F.col(name_col).alias(out))
    return df.join(dim, F.col(code) == F.col("__code"), "left").drop("__code")


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by `keys` (NULL first, NaN last): a range-partitioned global sort."""
    return df.orderBy(*keys)


def stamp_lineage(df: DataFrame, **constants) -> DataFrame:
    """Append one constant column per keyword (a run time, a version, a source name, ...)."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


@dataclass(frozen=True)
class Order:
    """One sort key of a survivor rule."""

    column: str
    ascending: bool = True
    nulls_last: bool = False


def _order_parts(o: Order, dtype: T.DataType) -> list[Column]:
    c = F.col(o.column)
    if not o.ascending:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            c = -F.unix_micros(c)
        elif isinstance(dtype, T.NumericType):
            c = -c
        else:
            raise ValueError(f"descending survivor order needs a numeric or time column: {o.column}")
    # Inside a struct comparison NULL sorts first; a leading flag moves it last.
    return [F.col(o.column).isNull(), c] if o.nulls_last else [c]


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Order] | None = None) -> DataFrame:
    """Keep one row per distinct `keys` value.

    Doubles compare exactly; NULL matches NULL, NaN matches NaN and 0.0 matches -0.0
    (and comes out as 0.0), as in any Spark grouping.  With `order_by` the survivor is the first row in that
    order; without it any row survives.

    The survivor is picked by an aggregate (minimum of a struct led by the order keys),
    not a window: the aggregate combines map-side, so a key held by a large share of
    all rows never lands whole in one task.  The struct holds each column once and no
    key; select the needed columns first, since all others are shuffled with it.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    types = {f.name: f.dataType for f in df.schema.fields}
    parts, held = [], {}
    for o in order_by:
        parts.extend(_order_parts(o, types[o.column]))
        if o.ascending:
            held[o.column] = f"__o{len(parts) - 1}"
    rest = [n for n in df.columns if n not in keys and n not in held]
    ordered = F.struct(*[p.alias(f"__o{i}") for i, p in enumerate(parts)], *rest)
    return (df.groupBy(*keys).agg(F.min(ordered).alias("__s"))
            .select(*[F.col(n) if n in keys else F.col("__s")[held.get(n, n)].alias(n) for n in df.columns]))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep rows in which every required column is non-NULL (NaN counts as present)."""
    return df.filter(all_not_null(required))


def conform(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and cast to a column contract; other columns are dropped.

    A value that cannot be cast raises an error instead of turning into NULL, whether or
    not the session is in ANSI mode.  `validate_types` reports such values beforehand.
    """
    types = dict(df.dtypes)
    return df.select(*[F.col(name) if types[name] == dtype else _strict_cast(name, dtype) for name, dtype in schema])


def _strict_cast(name: str, dtype: str) -> Column:
    cast = F.col(name).try_cast(dtype)
    failed = F.raise_error(F.concat(F.lit(f"column {name} cannot be cast to {dtype}: "), F.col(name).cast("string")))
    return F.when(F.col(name).isNotNull() & cast.isNull(), failed.cast(dtype)).otherwise(cast).alias(name)


def select_features(df: DataFrame, groups: Sequence[Sequence[str]] | Mapping[str, Sequence[str]]) -> DataFrame:
    """Select columns feature group by feature group, in order, dropping the rest (upstream lineage included)."""
    seq = groups.values() if isinstance(groups, Mapping) else groups
    return df.select(*[name for group in seq for name in group])

"""Relational building blocks: projection, filters, code decoding, latest
rows per key, sigma outlier bounds, repeatable samples, group statistics,
anti-joins, name lookups, unions, sorts and slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None,
            types: Sequence[type] | None = None) -> DataFrame:
    """Select columns by name or by Spark type, drop some, rename some."""
    cols = list(keep) if keep is not None else list(df.columns)
    if types:
        cols = [f.name for f in df.schema.fields
                if f.name in cols and isinstance(f.dataType, tuple(types))]
    out = df.select(*[c for c in cols if c not in set(drop)])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add computed columns given as Columns or SQL expression strings."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate (a Column or a SQL string) is true."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def decode_codes(c: str | Column, mapping: Mapping, missing: str | None = None,
                 blank_is_missing: bool = True) -> Column:
    """Replace whole codes by labels; unmapped codes pass through as text and
    null (or blank) codes become ``missing``."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(str(k)), F.lit(v))])
    is_missing = text.isNull() | (F.trim(text) == "") if blank_is_missing else text.isNull()
    return F.when(is_missing, F.lit(missing)).otherwise(
        F.coalesce(F.try_element_at(m, F.trim(text)), text))


def complete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: total rows, rows with no null in ``cols`` and their
    percentage (half up, 2 places; null for an empty table)."""
    from lakeworks.functions.numeric import percent_half_up
    cols = list(cols or df.columns)
    full = F.lit(True)
    for c in cols:
        full = full & F.col(c).isNotNull()
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(full).alias("complete_rows"))
    return agg.select(F.col("total_rows").cast("bigint"), F.col("complete_rows").cast("bigint"),
                      percent_half_up("complete_rows", "total_rows", 2, 5).alias("complete_pct"))


def keep_latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keep every row whose ``ts`` equals the latest ``ts`` of its key; ties
    and exact repeats all survive.

    The latest time per key is a partial aggregate joined back with a
    left-semi join, so a very large key is pre-aggregated map-side and the
    join can be split by adaptive skew handling."""
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(latest, [*keys, ts], "left_semi")


def sigma_bounds(df: DataFrame, c: str, k: float = 3.0) -> DataFrame:
    """One row: mean, sample deviation and the bounds mean -/+ k x std, each
    rounded to an integer with halves to even."""
    agg = df.agg(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"))
    return agg.select(
        F.col("mean").cast("double"), F.col("std").cast("double"),
        F.bround(F.col("mean") - k * F.col("std"), 0).cast("bigint").alias("lower_bound"),
        F.bround(F.col("mean") + k * F.col("std"), 0).cast("bigint").alias("upper_bound"))


def sigma_outliers(df: DataFrame, c: str, k: float = 3.0) -> DataFrame:
    """One row: the sigma bounds of ``c`` and the count and share of rows
    strictly outside them."""
    bounds = sigma_bounds(df, c, k)
    v = F.col(c)
    outside = (v < F.col("lower_bound")) | (v > F.col("upper_bound"))
    counted = df.crossJoin(F.broadcast(bounds)).agg(
        F.count_if(outside).alias("outliers"), F.count(F.lit(1)).alias("_rows"))
    return bounds.crossJoin(counted).select(
        "mean", "std", "lower_bound", "upper_bound", F.col("outliers").cast("bigint"),
        F.try_divide(F.col("outliers"), F.col("_rows")).cast("double").alias("outlier_share"))


def trim_outliers(df: DataFrame, c: str, k: float = 3.0, side: str = "upper") -> DataFrame:
    """Keep rows strictly below the upper sigma bound (``side='both'`` also
    requires rows strictly above the lower bound).  The bounds are one row,
    broadcast to every task."""
    bounds = sigma_bounds(df, c, k).select("lower_bound", "upper_bound")
    v = F.col(c)
    cond = v < F.col("upper_bound")
    if side == "both":
        cond = cond & (v > F.col("lower_bound"))
    return df.crossJoin(F.broadcast(bounds)).where(cond).drop("lower_bound", "upper_bound")


def sample_rows(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """A repeatable sample of exactly ``n`` rows (fewer only if the table is
    smaller): rows ordered by a seeded hash of their content, ties broken by
    the content itself, so the choice depends on neither partitioning nor
    row order.  Runs as a distributed top-n."""
    cols = list(cols or df.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (df.withColumn("_h", h).orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols])
              .limit(n).drop("_h"))


def attach_group_stat(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Left-join per-group aggregates back to the rows on a composite key."""
    return df.join(df.groupBy(*keys).agg(*aggs), list(keys), "left")


def groups_over_limit(df: DataFrame, key: str, counted: str, limit: int,
                      extra: Sequence[Column] = (), name: str = "orders") -> DataFrame:
    """Keys with more than ``limit`` distinct values of ``counted``."""
    agg = df.groupBy(key).agg(F.count_distinct(counted).alias(name), *extra)
    return agg.where(F.col(name) > limit)


def drop_groups_over_limit(df: DataFrame, key: str, counted: str, limit: int) -> DataFrame:
    """Remove all rows of keys having more than ``limit`` distinct values of
    ``counted`` (an anti-join against the offending keys)."""
    heavy = groups_over_limit(df, key, counted, limit).select(key)
    return df.join(heavy, key, "left_anti")


def attach_names(df: DataFrame, names: DataFrame, key: str, name_col: str = "title") -> DataFrame:
    """Resolve ids to names with one left join (nulls when missing)."""
    return df.join(names.select(key, name_col), key, "left")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The set of value combinations of ``cols``."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Multi-key sort; each key is (column, ascending).  Nulls first when
    ascending and last when descending."""
    return df.orderBy(*[F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last()
                        for c, a in keys])


def slice_rows(df: DataFrame, order: Sequence[str], n: int, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+n of the sort by ``order``."""
    return df.orderBy(*order).offset(offset).limit(n)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def literal_dimension(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small dimension table built from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                   how: str = "inner") -> DataFrame:
    """Join facts to a dimension.  Spark broadcasts the dimension if its size
    in bytes, known or measured while running, allows it.  With an inner join,
    facts with a null or unknown key drop out."""
    return fact.join(dim, on, how)


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each column named in ``schema`` to its type; values that do not
    convert (text in a number column, bad dates) become null instead of
    failing the job.  Binary becomes UTF-8 text when the target is a string."""
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in df.columns:
        if c in types:
            src = df.schema[c].dataType
            if isinstance(src, T.BinaryType) and isinstance(types[c], T.StringType):
                out.append(F.col(c).cast("string").alias(c))
            else:
                out.append(F.col(c).try_cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)

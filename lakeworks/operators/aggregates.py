"""Group statistics: top-n per group, shares of a total, growth against an
earlier period, duplicate reports, time spans and histograms, pairwise
correlations, term counts and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.calendar import micros_between
from lakeworks.functions.text import letter_terms


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int = 5,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (which should end in
    a unique tie-break).  Spark runs this as a per-partition group limit
    before the shuffle, so no group is ever sorted whole."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int = 5, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n: a distributed top-n
    (each task keeps its best n), then numbering of those n rows only."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def share_of_total(df: DataFrame, cols: Sequence[str], suffix: str = "_pct") -> DataFrame:
    """Each row's percentage of the column total, for every column of
    ``cols``.  The totals are one aggregated row joined back by broadcast."""
    totals = df.agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(totals))
    return out.select(*df.columns, *[
        (F.lit(100.0) * F.try_divide(F.col(c).cast("double"), F.col(f"_tot_{c}").cast("double")))
        .alias(f"{c}{suffix}") for c in cols]).drop(*[f"_tot_{c}" for c in cols])


def month_index(year: str | Column, month: str | Column) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def period_growth(df: DataFrame, index_col: str, value_col: str, offset: int = 1,
                  prev_name: str = "prev_value", growth_name: str = "growth_pct") -> DataFrame:
    """Attach the value of the period exactly ``offset`` steps earlier (null
    when that period is absent, so gaps are not skipped) and 100 x value /
    earlier value.  The earlier period is found with an equi-join on the
    period index rather than a window over all periods."""
    prev = df.select((F.col(index_col) + offset).alias(index_col),
                     F.col(value_col).alias(prev_name))
    out = df.join(prev, index_col, "left")
    return out.withColumn(growth_name, F.lit(100.0) * F.try_divide(F.col(value_col),
                                                                 F.col(prev_name)))


def duplicate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows beyond the first of each group of rows equal on
    ``keys`` (null equal to null) and their share of all rows."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(F.sum(F.col("_n") - 1).alias("extra_rows"), F.sum("_n").alias("_rows"))
    return agg.select(F.coalesce(F.col("extra_rows"), F.lit(0)).cast("bigint").alias("extra_rows"),
                      F.try_divide(F.col("extra_rows"), F.col("_rows")).cast("double").alias("share"))


def time_span(df: DataFrame, ts: str) -> DataFrame:
    """One row: first and last timestamp and the whole seconds between."""
    agg = df.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    return agg.select("first_ts", "last_ts",
                      F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts"))
                      .cast("bigint").alias("span_seconds"))


def time_histogram(df: DataFrame, ts: str, bins: int = 25) -> DataFrame:
    """Row counts in ``bins`` equal-width bins between the smallest and the
    largest timestamp (last bin closed; all rows in bin 1 when the span is
    0).  Every bin is returned, empty ones with 0.  Each row's bin is
    computed in integer microseconds, so the edges are exact."""
    rows = df.where(F.col(ts).isNotNull())
    span = rows.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi")) \
               .withColumn("_width", micros_between("_lo", "_hi"))
    off = micros_between("_lo", ts)
    bin_no = F.when(F.col("_width") == 0, F.lit(1)).otherwise(
        F.least(F.floor(F.lit(bins) * off / F.col("_width")) + 1, F.lit(bins)))
    counts = (rows.crossJoin(F.broadcast(span))
                  .groupBy(bin_no.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = (df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(span)))
    start = F.timestamp_add("MICROSECOND",
                           F.floor((F.col("bin") - 1) * F.col("_width") / F.lit(bins)).cast("long"),
                           F.col("_lo"))
    return (grid.join(counts, "bin", "left")
                .select("bin", start.alias("bin_start"),
                        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every pair (a, b), a before b in ``cols``, over rows where
    both are non-null; null for a constant column or under two rows.  All
    pairs come from a single aggregation pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_count(y, x).alias(f"n{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        den = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
                   F.col(f"sxy{i}") / den)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                r.cast("double").alias("r")))
    return agg.select(F.inline(F.array(*structs)))


def term_frequencies(texts: DataFrame, text_col: str, lemmas: DataFrame | None = None) -> DataFrame:
    """Per term (maximal run of letters): occurrences summed over the given
    texts and the number of texts containing it.  ``texts`` should already be
    the distinct texts when counts over distinct texts are wanted.  With a
    (form, lemma) table, each form found there is counted under its lemma."""
    terms = texts.select(F.col(text_col).alias("_text"),
                         F.explode(letter_terms(text_col)).alias("term"))
    if lemmas is not None:
        forms = lemmas.select(F.col("form").alias("term"), F.col("lemma"))
        terms = terms.join(forms, "term", "left").select(
            "_text", F.coalesce("lemma", "term").alias("term"))
    per_text = terms.groupBy("term", "_text").agg(F.count(F.lit(1)).alias("_k"))
    return per_text.groupBy("term").agg(F.sum("_k").cast("bigint").alias("occurrences"),
                                        F.count(F.lit(1)).cast("bigint").alias("products"))


def column_profile(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per column: its SQL type name, non-null count and distinct non-null
    count.  Exact counts come from one pass over a long (column, value) form,
    one shuffle however many columns; ``exact=False`` uses HyperLogLog
    sketches instead (no shuffle of values at all)."""
    cols = list(cols or df.columns)
    if not exact:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        agg = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
                     *[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)])
        return agg.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"n{i}").cast("bigint").alias("non_null"),
                     F.col(f"d{i}").cast("bigint").alias("distinct_values"))
            for i, c in enumerate(cols)])))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.col(c).isNull().alias("_null"))
        for c in cols])).alias("kv")).select("kv.*")
    per_value = long.where(~F.col("_null")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_k"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("_k").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c, types[c], i) for i, c in enumerate(cols)],
                                            "column_name string, data_type string, _ord int")
    return (names.join(counts, "column_name", "left")
                 .select("column_name", "data_type",
                         F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                         F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                         .alias("distinct_values")))


def cohort_retention(events: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Per month of the first event of a ``key`` (its cohort) and month since:
    the cohort's size, how many of it came back, their percentage and the sum of
    ``value``.  Months without events are included, up to the last one overall."""
    monthly = events.groupBy(key, F.trunc(date, "month").alias("month")).agg(F.sum(value).alias("revenue"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy(key)))
    since = F.months_between("month", "cohort").cast("int").alias("month_offset")
    cells = placed.groupBy("cohort", since).agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"),
                                                F.max("month").alias("month"))
    cohorts = cells.groupBy("cohort").agg(F.max(F.when(F.col("month_offset") == 0, F.col("active"))).alias("customers"))
    last = cells.agg(F.max("month").alias("last"))
    months = F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("month_offset")
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort", "customers", months)  # one row joined to all
    active = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(cells.drop("month"), ["cohort", "month_offset"], "left").select(
        "cohort", "month_offset", "customers", active.alias("active"),
        (100.0 * active / F.col("customers")).alias("retention_pct"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def pairs_together(rows: DataFrame, group: str, item: str, block: int = 400) -> DataFrame:
    """Pairs of different items found in the same groups: ``item1`` before
    ``item2``, the groups that hold ``both``, ``groups1``, ``groups2`` and the
    ``lift`` over chance.  Rows without an item or a group are left out.

    A group's items are dealt to blocks of about ``block`` and each pair of
    blocks is matched on its own, so that one huge group is many small tasks."""
    held = rows.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct()
    counts = held.groupBy("item").agg(F.count("*").alias("groups"))
    total = held.agg(F.count_distinct("group").alias("total"))
    large = held.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > block)
    blocks = F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int")
    dealt = held.join(large, "group", "left").select(
        "group", "item", blocks.alias("blocks"), F.pmod(F.xxhash64("item"), blocks).cast("int").alias("own")) \
        .select("group", "item", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    first = dealt.select("group", F.col("own").alias("a"), F.col("other").alias("b"), F.col("item").alias("item1"))
    second = dealt.select("group", F.col("other").alias("a"), F.col("own").alias("b"), F.col("item").alias("item2"))
    pairs = first.join(second, ["group", "a", "b"]).where("item1 < item2").groupBy("item1", "item2") \
        .agg(F.count("*").alias("both"))
    return pairs.join(counts.withColumnsRenamed({"item": "item1", "groups": "groups1"}), "item1") \
        .join(counts.withColumnsRenamed({"item": "item2", "groups": "groups2"}), "item2") \
        .crossJoin(F.broadcast(total)).select(
            "item1", "item2", "both", "groups1", "groups2",
            (F.col("both").cast("double") * F.col("total") / (F.col("groups1").cast("double") * F.col("groups2")))
            .alias("lift"))

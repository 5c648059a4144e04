"""Bucket aggregations.

Every aggregation here is a ``groupBy`` that Spark splits into a partial
(map-side) and a final stage, so a hot key is combined before the shuffle.
Top-N per bucket uses a ``row_number`` filter, which Spark turns into a
partial group limit ahead of the shuffle.  Results are flat rows: one column
per bucket level, ``doc_count`` and metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import bucket_start

# Ranges of values per factor of e, for finding the range that holds a rank.
VALUE_RANGES = 32


def agg_terms(df: DataFrame, field: str, size: int = 10, key_name: str = "key",
              is_array: bool = False) -> DataFrame:
    """The ``size`` commonest values of ``field`` (NULL has no bucket), ties by
    value ascending, with ``doc_count`` and a 1-based ``rank``.  On an array
    field each distinct element of a row counts that row once."""
    values = (df.select(F.explode(F.array_distinct(F.col(field))).alias(field)) if is_array
              else df.select(field))
    counts = (values.filter(F.col(field).isNotNull())
                    .groupBy(F.col(field).alias(key_name))
                    .agg(F.count(F.lit(1)).alias("doc_count")))
    order = [F.col("doc_count").desc(), F.col(key_name).asc()]
    top = counts.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def agg_metrics(df: DataFrame, by: Sequence[str], field: str, prefix: str = "") -> DataFrame:
    """``doc_count`` plus value_count, sum, avg, min and max of ``field``;
    missing values are skipped, an empty sum is 0 and the others NULL."""
    c = F.col(field)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count(c).alias(f"{prefix}value_count"),
        F.coalesce(F.sum(c), F.lit(0)).alias(f"{prefix}sum"),
        F.avg(c).alias(f"{prefix}avg"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
    )


def agg_filter(df: DataFrame, by: Sequence[str], metrics: dict[str, Column]) -> DataFrame:
    """Several conditional metrics per bucket in one pass, e.g.
    ``{"failures": F.count_if(p)}``."""
    return df.groupBy(*by).agg(*[m.alias(name) for name, m in metrics.items()])


def agg_date_histogram(df: DataFrame, field: str, width_micros: int,
                       metrics: dict[str, Column] | None = None,
                       bucket_name: str = "bucket_start") -> DataFrame:
    """Fixed, epoch-aligned buckets holding at least one row."""
    aggs = [F.count(F.lit(1)).alias("doc_count")]
    aggs += [m.alias(n) for n, m in (metrics or {}).items()]
    return df.groupBy(bucket_start(field, width_micros).alias(bucket_name)).agg(*aggs)


def bucket_spine(bounds: DataFrame, lo: str, hi: str, width_micros: int,
                 name: str = "bucket_start") -> DataFrame:
    """Every bucket start from ``lo`` to ``hi`` (inclusive) of each row of
    ``bounds``; other columns of ``bounds`` are kept.  The spine is generated
    per row, so no join is needed to build it."""
    step = F.expr(f"make_dt_interval(0, 0, 0, {width_micros / 1_000_000})")
    return (bounds.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull())
                  .withColumn(name, F.explode(F.sequence(F.col(lo), F.col(hi), step)))
                  .drop(lo, hi))


def agg_date_histogram_filled(df: DataFrame, field: str, width_micros: int,
                              bucket_name: str = "bucket_start") -> DataFrame:
    """Date histogram with empty buckets as 0, from the first to the last
    bucket holding rows (none outside that span)."""
    counts = agg_date_histogram(df, field, width_micros, bucket_name=bucket_name)
    bounds = counts.agg(F.min(bucket_name).alias("_lo"), F.max(bucket_name).alias("_hi"))
    spine = bucket_spine(bounds, "_lo", "_hi", width_micros, bucket_name)
    return (spine.join(counts, bucket_name, "left")
                 .select(bucket_name, F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count")))


def agg_top_hits(df: DataFrame, by: Sequence[str], order: Sequence[Column], size: int = 3,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``size`` rows of each bucket in ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= size))


def agg_cardinality(df: DataFrame, by: Sequence[str], field: str, exact: bool = False,
                    name: str = "cardinality", lg_config_k: int = 14) -> DataFrame:
    """Distinct non-null values per bucket.  The default is a HyperLogLog
    sketch (mergeable across partitions and across runs via
    :func:`cardinality_sketches`); ``exact=True`` counts exactly."""
    if exact:
        return df.groupBy(*by).agg(F.count_distinct(field).alias(name))
    return df.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(field), lg_config_k)).alias(name))


def cardinality_sketches(df: DataFrame, by: Sequence[str], field: str,
                         lg_config_k: int = 14) -> DataFrame:
    """Serialized HyperLogLog sketches per bucket, for storing and merging
    later with ``hll_union_agg``."""
    return df.groupBy(*by).agg(F.hll_sketch_agg(F.col(field), lg_config_k).alias("sketch"))


def agg_percentiles(df: DataFrame, by: Sequence[str], field: str, percents: dict[str, float],
                    metrics: dict[str, Column]) -> DataFrame:
    """Exact percentiles of ``field`` per bucket, interpolated linearly between
    closest ranks, after the bucket's other ``metrics``.  NULL values are
    skipped; a bucket without values has NULL percentiles.

    Equal values are counted first.  Sums of these counts over coarse ranges
    of values show in which range each rank falls, and only the values of
    those ranges are put in order.  So no task holds the values of a bucket."""
    keys = [f"_k{i}" for i in range(len(by))]
    counts = (df.select(*[F.col(k).alias(a) for k, a in zip(by, keys)], F.col(field).cast("double").alias("_v"))
                .filter(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    counts = counts.withColumn(
        "_range", (F.signum("_v") * F.floor(F.log1p(F.abs("_v")) * VALUE_RANGES)).cast("bigint"))

    bucket = Window.partitionBy(*keys)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_m"))
                    .withColumn("_to", F.sum("_m").over(bucket.orderBy("_range")))
                    .withColumn("_total", F.sum("_m").over(bucket)))
    ranks = {name: F.lit(float(p)) * (F.col("_total") - 1) for name, p in percents.items()}
    wanted = ranges.filter(_any([(F.ceil(r) >= F.col("_to") - F.col("_m")) & (F.floor(r) < F.col("_to"))
                                 for r in ranks.values()]))
    wanted = wanted.select(*[F.col(k).alias(f"{k}w") for k in keys], F.col("_range").alias("_rangew"),
                           (F.col("_to") - F.col("_m")).alias("_before"), "_total")
    same = F.col("_range") == F.col("_rangew")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}w"))
    placed = counts.join(wanted, same).withColumn(
        "_last", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v")))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_last") - F.col("_n")) & (rank < F.col("_last")), F.col("_v")))

    found = placed.groupBy(*keys).agg(*[
        (value_at(F.floor(r)) + F.max(r - F.floor(r)) * (value_at(F.ceil(r)) - value_at(F.floor(r)))).alias(name)
        for name, r in ranks.items()])
    base = agg_filter(df, by, metrics)
    same = F.lit(True)
    for k, a in zip(by, keys):
        same = same & F.col(k).eqNullSafe(F.col(a))
    return base.join(found, same, "left").drop(*keys)


def agg_composite(df: DataFrame, keys: Sequence[str], size: int = 100,
                  after: Sequence | None = None) -> DataFrame:
    """One page of exact multi-key buckets in ascending key order (strings in
    byte order), strictly after the ``after`` key.  Rows with a NULL key are
    skipped.  The after-key test is written as a lexicographic comparison on
    the grouping columns, so Catalyst applies it before the aggregation."""
    rows = df.filter(_all_not_null(keys))
    if after is not None:
        rows = rows.filter(_tuple_greater(keys, after))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("doc_count"))
    return counts.orderBy(*[F.col(k).asc() for k in keys]).limit(size)


def agg_nested(df: DataFrame, levels: Sequence[tuple[str, int]],
               count_names: Sequence[str] | None = None) -> DataFrame:
    """Buckets within buckets: at each level keep the top N values within the
    parent bucket by count (ties by value ascending).  NULL gets no bucket,
    but its row still counts in the buckets above.

    The table is scanned and shuffled once, at the finest level; coarser
    counts are sums of finer ones, and the per-level ranking runs on the
    aggregated rows only.
    """
    fields = [f for f, _ in levels]
    names = list(count_names or [f"{f}_count" for f in fields])
    finest = df.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    kept = None
    for depth, (field, size) in enumerate(levels):
        prefix = fields[: depth + 1]
        parents = fields[:depth]
        level = finest.filter(_all_not_null(prefix)).groupBy(*prefix).agg(F.sum("_n").alias(names[depth]))
        order = [F.col(names[depth]).desc(), F.col(field).asc()]
        if parents:
            w = Window.partitionBy(*parents).orderBy(*order)
            level = (level.withColumn("_r", F.row_number().over(w))
                          .filter(F.col("_r") <= size).drop("_r"))
        else:
            level = level.orderBy(*order).limit(size)
        kept = level if kept is None else kept.join(level, parents, "inner")
    return kept


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _tuple_greater(keys: Sequence[str], after: Sequence) -> Column:
    """``(k1, k2, ...) > (a1, a2, ...)`` lexicographically."""
    cond = None
    for i in reversed(range(len(keys))):
        here = F.col(keys[i]) > F.lit(after[i])
        cond = here if cond is None else (here | ((F.col(keys[i]) == F.lit(after[i])) & cond))
    return cond

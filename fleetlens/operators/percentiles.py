"""Exact percentiles of values that hardly repeat, without a map of all values in one task.

The built-in exact percentile keeps every distinct value of a group in one task. That suits durations with
one decimal, but not delays in microseconds. Here each group's values are divided at a few values next to the
wanted ranks, which an approximate sketch proposes. Counting the rows of each range tells which ranges hold
the wanted ranks, and only those few values are then put in order. The counts are exact, so a poor proposal
costs time but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import work_dir
from fleetlens.sources.writers import write_parquet_atomically

#: Rank error of the sketch is the group's rows divided by this.
ACCURACY = 10_000
#: Distance of the dividing values from the wanted rank, as a share of the group; above the sketch's error.
MARGIN = 2 / ACCURACY


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Add the columns of ``groups``, which has one row per key, to ``rows``; NULL keys match each other."""
    groups = groups.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same = same & rows[key].eqNullSafe(groups[f"_{key}"])
    return rows.join(groups, same, how).drop(*(f"_{key}" for key in keys))


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, wanted: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column for each percentile in ``wanted`` (name -> share).

    Equal to the built-in ``percentile``: interpolated between the two nearest ranks, NULL values ignored. Groups
    without any value are absent. The values are written once to the session's work folder, because they are
    read three times.
    """
    spark = rows.sparkSession
    values = rows.select(*keys, F.col(value).cast("double").alias("value")).where("value IS NOT NULL")
    values = spark.read.schema(values.schema).parquet(
        write_parquet_atomically(values, work_dir(spark, "percentiles"), "values")
    )
    shares = sorted({min(max(q + d, 0.0), 1.0) for q in wanted.values() for d in (-MARGIN, MARGIN)})
    groups = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx("value", shares, ACCURACY).alias("edges")
    )
    positions = [q * (F.col("n") - 1) for q in wanted.values()]
    ranks = F.array(*(near(p).cast("long") for p in positions for near in (F.floor, F.ceil)))
    groups = groups.withColumn("ranks", F.array_distinct(ranks))

    # A value's range is the number of dividing values below it.
    ranged = _join_groups(values, groups.select(*keys, "edges"), keys).select(
        *keys, "value", F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias("range")
    )
    sizes = ranged.groupBy(*keys, "range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*keys).orderBy("range")) - F.col("size")
    sizes = _join_groups(sizes.withColumn("before", before), groups.select(*keys, "ranks"), keys)

    def holding(first: Column, size: Column) -> Column:
        return F.filter("ranks", lambda rank: (rank >= first) & (rank < first + size))

    needed = sizes.select(*keys, "range", "before", holding(F.col("before"), F.col("size")).alias("ranks"))
    close = _join_groups(ranged, needed.where(F.size("ranks") > 0), [*keys, "range"])
    counted = close.groupBy(*keys, "range", "before", "ranks", "value").agg(F.count("*").alias("size"))
    in_range = Window.partitionBy(*keys, "range").orderBy("value")
    first = F.col("before") + F.sum("size").over(in_range) - F.col("size")
    found = counted.withColumn("first", first).select(
        *keys, "value", F.explode(holding(F.col("first"), F.col("size"))).alias("rank")
    )
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    result = _join_groups(by_rank, groups.select(*keys, "n"), keys)

    def interpolated(q: float) -> Column:
        position = q * (F.col("n") - 1)
        low, high = F.floor(position).cast("long"), F.ceil(position).cast("long")
        between = (high - position) * F.col("at")[low] + (position - low) * F.col("at")[high]
        return F.when((low == high) | (F.col("at")[low] == F.col("at")[high]), F.col("at")[low]).otherwise(between)

    return result.select(*keys, *(interpolated(q).alias(name) for name, q in wanted.items()))


def with_percentiles(
    totals: DataFrame, rows: DataFrame, keys: list[str], value: str, wanted: dict[str, float]
) -> DataFrame:
    """``totals``, one row per group, with exact percentiles of ``rows``; NULL for a group without values."""
    return _join_groups(totals, exact_percentiles(rows, keys, value, wanted), keys, "left")

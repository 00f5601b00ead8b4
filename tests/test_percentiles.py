"""Exact percentiles by rank selection against the built-in aggregate, which holds all values of a group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.percentiles import exact_percentiles, with_percentiles

WANTED = {"lowest": 0.0, "p50": 0.5, "p95": 0.95, "highest": 1.0}


@pytest.mark.parametrize("seed", range(3))
def test_equal_to_the_built_in_percentile(spark, seed):
    rng = random.Random(seed)
    draw = [lambda: rng.gauss(0, 1e6), lambda: float(rng.randrange(5)), lambda: rng.lognormvariate(0, 9), lambda: None]
    sizes = [(None, 30_000), ("hot", 60_000), ("few", 3), ("one", 1), ("ties", 5_000)]
    rows = [(key, "x" if i % 2 else None, draw[(n + i % 2) % 3]() if i % 17 else None) for n, (key, size) in enumerate(sizes) for i in range(1, size + 1)]
    rows += [("empty", None, None)] * 3
    table = spark.createDataFrame(rows, "a string, b string, delay double").repartition(7)
    built_in = table.groupBy("a", "b").agg(*(F.percentile("delay", F.lit(q)).alias(name) for name, q in WANTED.items()))
    expected = {(r.a, r.b): tuple(r)[2:] for r in built_in.collect()}
    totals = table.groupBy("a", "b").agg(F.count("*").alias("n"))
    got = {(r.a, r.b): tuple(r)[3:] for r in with_percentiles(totals, table, ["a", "b"], "delay", WANTED).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == (pytest.approx(values, rel=1e-12) if values[0] is not None else values)


def test_no_task_holds_all_values(spark):
    values = spark.range(1000).select((F.col("id") % 3).alias("a"), F.rand(1).alias("delay"))
    plan = exact_percentiles(values, ["a"], "delay", WANTED)._jdf.queryExecution().toString()
    assert "percentile(" not in plan.replace("approx_percentile(", "").replace("percentile_approx(", "")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "a string, delay double")
    assert exact_percentiles(empty, ["a"], "delay", WANTED).count() == 0

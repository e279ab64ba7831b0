"""Sliced numbering and running maximum equal the plain window, also when one
group holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlake.plans.ordering import first_k_within, number_within, running_max_before


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else f"g{i % 17}"
        date = None if i % 41 == 0 else rnd.randint(-5, 400)
        rows.append((group, i, date))
    return spark.createDataFrame(rows, "g string, id long, d long")


def test_number_within_equals_row_number(spark):
    df = _skewed(spark)
    order = [F.col("d").asc_nulls_first(), F.col("id").asc()]
    got = number_within(df, ["g"], order, slices=16)
    ref = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_global_numbering(spark):
    df = _skewed(spark, 500)
    got = number_within(df, [], [F.col("id").desc()], name="n", slices=5)
    assert {r.id: r.n for r in got.collect()} == {499 - k: k + 1 for k in range(500)}


def test_running_max_equals_window(spark):
    df = _skewed(spark)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    got = running_max_before(df, ["g"], [F.col("id").asc()], "d", "prior", slices=16)
    ref = df.withColumn("prior", F.max("d").over(w))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_first_k_plans_a_partial_group_limit(spark):
    df = _skewed(spark)
    top = first_k_within(df, ["g"], [F.col("id").asc()], 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.groupBy("g").count().where("count > 3").count() == 0

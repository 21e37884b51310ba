"""Distributed running totals and frequency indexing against single-task windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from scorelab.operators.indexing import chained_vocabularies, index_label, vocabulary
from scorelab.operators.ordering import ordered_index, running_totals


def test_running_totals_match_a_window(spark):
    rnd = random.Random(11)
    rows = [("hot", i, rnd.randint(0, 5)) for i in range(5000)]
    rows += [(g, i, rnd.randint(0, 5)) for g in ["a", "b"] for i in range(rnd.randint(1, 50))]
    rows += [(None, i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    got = running_totals(df, ["g"], [F.col("k").desc()], ["v"]).collect()
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum_v", F.sum("v").over(w)).collect()
    def key(r):
        return (r.g or "", r.k)

    assert sorted((key(r), r.cum_v) for r in got) == sorted((key(r), r.cum_v) for r in want)


def test_ordered_index_is_gap_free(spark):
    df = spark.range(2000).select((F.col("id") * 7 % 2000).alias("x")).repartition(4)
    idx = ordered_index(df, [], [F.col("x").asc()]).collect()
    assert sorted(r.idx for r in idx) == [float(i) for i in range(2000)]
    assert all(r.idx == float(r.x) for r in idx)


def test_label_index_by_frequency_then_text(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (0.0,)], "c double")
    v = {r.c: r.label for r in vocabulary(df, "c").collect()}
    assert v == {1.0: 0.0, 0.0: 1.0}
    t4 = spark.createDataFrame([(x,) for x in [0.0, 1.0, 2.0, 10.0]], "t double")
    got = {r.t: r.label for r in vocabulary(t4, "t").collect()}
    assert got == {0.0: 0.0, 1.0: 1.0, 10.0: 2.0, 2.0: 3.0}


def test_label_index_matches_its_vocabulary(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(float(rnd.choice([0, 1, 1, 2, 3, 3, 3])),) for _ in range(500)], "c double")
    ours = {r.c: r.label for r in index_label(df, "c").distinct().collect()}
    theirs = {r.c: r.label for r in vocabulary(df, "c").collect()}
    assert ours == theirs


def test_chained_vocabularies_count_survivors(spark):
    df = spark.createDataFrame([(None, "y"), (None, "y"), ("a", "y"), ("a", "x"), ("a", "x")], "p string, q string")
    v = {(r.column, r.value): (r["count"], r.idx) for r in chained_vocabularies(df, ["p", "q"]).collect()}
    assert v == {("p", "a"): (3, 0.0), ("q", "x"): (2, 0.0), ("q", "y"): (1, 1.0)}

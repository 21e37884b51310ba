"""Column helpers: token extraction, keyed buckets, UTC calendar truncation, dot product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorelab.functions import first_token, keyed_bucket, second_token, utc_date, utc_hour, utc_month


def test_genre_tokens(spark):
    cases = [
        ("A|B|C", "A", "B"),
        ("A", "A", "None"),
        ("A|", "A", "None"),
        ("A||C", "A", ""),
        ("|B", "", "B"),
        ("", "", "None"),
        ("|", "", "None"),
        (None, None, None),
        ("Ação|Drama ", "Ação", "Drama "),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "g string")
    got = df.select(first_token(F.col("g")), second_token(F.col("g"))).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def test_keyed_bucket_is_reproducible(spark):
    df = spark.range(10000).withColumn("bucket", keyed_bucket([F.col("id")], seed=5043))
    train = df.where("bucket < 7000").agg(F.count("*"), F.sum("id")).first()
    assert (train[0], train[1]) == (7038, 34834336)
    again = spark.range(10000).repartition(7).withColumn("bucket", keyed_bucket([F.col("id")], seed=5043))
    assert again.where("bucket < 7000").agg(F.sum("id")).first()[0] == 34834336


def test_utc_truncation_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 31, 23, 30, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                utc_date(F.col("t")).alias("d"),
                utc_month(F.col("t")).alias("m"),
                F.unix_seconds(utc_hour(F.col("t"))).alias("h"),
            ).first()
            assert r.d == dt.date(2024, 3, 31)
            assert r.m == dt.date(2024, 3, 1)
            assert r.h == int(dt.datetime(2024, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sql_over_view_can_run_twice(spark):
    from scorelab.sources.views import sql_over_view

    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (0, 1.0)], "k int, v double")
    for _ in range(2):
        got = sorted(tuple(r) for r in sql_over_view(df, "t", "SELECT k, avg(v) FROM t GROUP BY k").collect())
        assert got == [(0, 1.0), (1, 3.0)]

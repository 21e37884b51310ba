"""Queries without one exact answer: approximate counts and quantiles within their stated
error, the unordered preview, the JSON export round trip and the seeded random split."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from scorelab.plans import cells, films, ratings, scores
from scorelab.session import read_table
from scorelab.sources.ratings import clean_events
from scorelab.sources.score_log import clean_scores


def test_distinct_viewers_within_bound(spark, sf01):
    approx = ratings.distinct_viewers_per_film_approx(spark, sf01)
    exact = (
        read_table(spark, sf01, "film_ratings")
        .where("film_id IS NOT NULL")
        .groupBy("film_id")
        .agg(F.countDistinct("viewer_id").alias("exact"))
    )
    rows = approx.join(exact, "film_id", "full").collect()
    assert all(r.approx_viewers is not None and r.exact is not None for r in rows)
    assert all(abs(r.approx_viewers - r.exact) <= max(2, 0.05 * r.exact) for r in rows)


def _rank_ok(values, chosen, target, slack):
    below = sum(1 for v in values if v < chosen)
    at_or_below = sum(1 for v in values if v <= chosen)
    return below - slack <= target <= at_or_below + slack


def test_median_rating_within_bound(spark, sf01):
    medians = {r.film_id: (r.events, r.median_rating) for r in ratings.film_rating_median_approx(spark, sf01).collect()}
    per_film = clean_events(read_table(spark, sf01, "film_ratings")).groupBy("film_id").agg(
        F.collect_list("rating").alias("r")
    )
    for r in per_film.collect():
        events, median = medians[r.film_id]
        assert events == len(r.r) and median in r.r
        assert _rank_ok(r.r, median, len(r.r) / 2, max(1, 0.01 * len(r.r)))


def test_score_deciles_within_bound(spark, sf01):
    q = scores.score_quantiles_approx(spark, sf01).collect()
    per_model = clean_scores(read_table(spark, sf01, "score_log")).where("score IS NOT NULL").groupBy("model").agg(
        F.collect_list("score").alias("s")
    )
    values = {r.model: r.s for r in per_model.collect()}
    assert len(q) == 9 * len(values)
    for r in q:
        s = values[r.model]
        assert r.score_q in s and _rank_ok(s, r.score_q, r.q * len(s), 0.01 * len(s))


def test_preview_rows_come_from_the_catalog(spark, sf01):
    preview = films.film_preview_rows(spark, sf01).collect()
    catalog = read_table(spark, sf01, "film_catalog").select("movie_title", "imdb_score").collect()
    assert len(preview) == min(20, len(catalog))
    pool = [tuple(r) for r in catalog]
    for r in preview:
        pool.remove(tuple(r))


def test_json_export_round_trip(spark, sf01):
    exported = films.result_json_export(spark, sf01)
    features = films.film_feature_vectors(spark, sf01)
    got = sorted((r.film_id, tuple(json.loads(r.json)["data"])) for r in exported.collect())
    want = sorted((r.film_id, (r.label, r.imdb_score, r.gross, r.title_year)) for r in features.collect())
    assert got == want
    assert all(set(json.loads(r.json)) == {"data"} for r in exported.collect())


def test_random_split_sizes(spark, sf01):
    split = cells.cell_random_split(spark, sf01)
    samples = cells.cell_feature_vectors(spark, sf01).select("file_name", "line_no", "clas")
    joined = split.join(samples, ["file_name", "line_no"])
    n = joined.count()
    assert n == samples.count() == split.select("file_name", "line_no").distinct().count()
    share = joined.where("side = 'train'").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    for r in joined.groupBy("clas").agg(F.avg((F.col("side") == "train").cast("double")).alias("s"), F.count("*").alias("k")).collect():
        assert abs(r.s - 0.7) <= 4 * math.sqrt(0.21 / r.k)


def test_top_films_rank_order(spark, sf01):
    top = films.top_films_by_score(spark, sf01).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    keys = [(-r.imdb_score, r.movie_title, r.film_id) for r in top]
    assert keys == sorted(keys)


def test_binned_auc_close_to_exact(spark, sf01):
    exact = {r.model: r for r in scores.score_auc_by_model(spark, sf01).collect()}
    binned = {r.model: r for r in scores.score_binned_auc(spark, sf01).collect()}
    assert set(exact) == set(binned)
    for m, e in exact.items():
        b = binned[m]
        assert (b.positives, b.negatives) == (e.positives, e.negatives)
        assert (b.auc is None) == (e.auc is None)
        if e.auc is not None:
            assert abs(b.auc - e.auc) <= 0.005


def test_viewers_are_counted_with_few_films_in_a_task(spark):
    events = spark.range(600).selectExpr("id % 40 film_id", "id % 120 viewer_id")
    counted = ratings.approx_viewers(events, films_per_task=5)
    assert counted.rdd.getNumPartitions() >= 7
    assert {(r.film_id, r.approx_viewers) for r in counted.collect()} == {(f, 3) for f in range(40)}

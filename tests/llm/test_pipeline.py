"""All stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    dice = random.Random(8)
    prose = lambda: " ".join(f"w{dice.randrange(3000)}" for _ in range(150))
    shared, leak = prose(), " ".join(f"test{k}" for k in range(30))
    rows = [(i, prose(), "en", "a" if i % 3 else "b", 0, "x") for i in range(40)]
    rows += [(i, shared, "en", "a", 0, "x") for i in (101, 101, 102, None, None)]
    rows += [(200, f"{prose()} {leak} {prose()}", "en", "a", 0, "x"), (201, None, None, None, None, "x"), (202, "", "en", "a", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _row string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, docs, str(tmp_path)).count() == len(rows)
    single = stages["near duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns and single.where(single.text == shared).count() == 1
    assert single.count() == len(rows) - 4
    clean = stages["decontamination"](spark, single, str(tmp_path))
    assert clean.count() == single.count() and clean.where("text like '%test7%'").count() == 0
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"] and result.where("shard is null").count() == 0
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

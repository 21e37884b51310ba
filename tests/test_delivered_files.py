"""Delivered text files: line numbers and line ends, however Spark cuts the files."""

from __future__ import annotations

import re

import pytest

from scorelab.plans.deliveries import load_delivered_files
from scorelab.sources.delivered_files import read_delivered_lines


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "64")
    spark.conf.set(names[1], "1")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_lines_keep_their_numbers_over_splits(spark, tmp_path, small_splits):
    # Made-up files with every kind of line end, empty lines and repeated lines.
    texts = {
        "2024/a b.csv": "x\r\n\r\n y \n" + "again\n" * 60 + "last",
        "2024/100%+1.csv": "".join(f"line {i}\r" if i % 3 else f"line {i}\n" for i in range(50)),
        "empty.csv": "",
    }
    for name, text in texts.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    want = {
        (name, i, line)
        for name, text in texts.items()
        for i, line in enumerate(re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)$", "", text)), start=1)
        if text
    }
    got = [tuple(r) for r in read_delivered_lines(spark, str(tmp_path)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_every_line_has_an_outcome(spark, tmp_path):
    # Made-up deliveries: a valid, a never measured and a corrupted line; one application.
    for feed, text in (
        ("cells", "1,1,1,1,1,1,1,1,1,1,4\n1,1,1,1,1,1,?,1,1,1,2\nbad\n"),
        ("credit", ",".join(["1"] * 21) + "\n"),
    ):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "f.csv").write_text(text)
    out = f"{tmp_path}/out"
    rows = load_delivered_files(spark, f"{tmp_path}/cells", f"{tmp_path}/credit", out).orderBy("feed", "line_no")
    assert [(r.feed, r.line_no, r.status) for r in rows.collect()] == [
        ("cells", 1, "valid"), ("cells", 2, "sentinel"), ("cells", 3, "malformed"), ("credit", 1, "valid"),
    ]
    counts = [spark.read.parquet(f"{out}/{t}").count() for t in ("samples", "applications", "quarantine")]
    assert counts == [1, 1, 1]
    assert spark.read.parquet(f"{out}/quarantine").first().reason

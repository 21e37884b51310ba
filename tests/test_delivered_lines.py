"""Positional parsing of delivered lines, on made-up lines covering the dirty cases."""

from __future__ import annotations

from scorelab import schemas
from scorelab.sources import delivered_lines as dl


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def test_cell_lines(spark):
    # Made-up lines, several deliberately corrupted, in the delivered layout.
    texts = [
        "1000025,4,2,1,3,2,1,3,1,1,2",  # benign
        "1000026,5,1,1,1,2,?,3,1,1,4",  # bare nuclei unknown: sentinel, dropped
        "1000027,5,1,?,1,2,1,3,1,1,4",  # '?' elsewhere: malformed
        "1000028, 5 ,1,1,1,2,1,3,1,1,4\r",  # blanks and a carriage return are stripped
        "1000029,5,1,1,1,2,1,3,1,1",  # short line
        "1000030,5,1,1,1,2,1,3,1,1,3,7",  # extra numeric field, rare class code 3
        "1000031,5,1,1,1,2,1,3,1,1,4,x",  # extra field that is not a number
        "",  # empty line
        "1000032,NaN,1,1,1,2,1,3,1,1,4",  # NaN is not a finite number
        "1000033,3.0,1,1,1,2,1,3,1,1,4",
    ]
    classified = dl.classify_cell_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.status for r in classified] == [
        "valid", "sentinel", "malformed", "valid", "malformed", "valid", "malformed", "malformed",
        "malformed", "valid",
    ]
    assert all(r.reason for r in classified if r.status == "malformed")
    samples = dl.cell_samples(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.line_no for r in samples] == [1, 4, 6, 10]
    first = samples[0]
    assert first.clas == 0.0 and first.sample_code == "1000025"
    assert [first[m] for m in schemas.CELL_MEASURES] == [4, 2, 1, 3, 2, 1, 3, 1, 1]
    assert [r.clas for r in samples] == [0.0, 1.0, 0.0, 1.0]
    assert samples[1].thickness == 5.0


def test_cell_file_quality_adds_up(spark):
    # Made-up lines: a sentinel row, two valid rows and a corrupted one.
    texts = ["1,1,1,1,1,1,?,1,1,1,2", "1,1,1,1,1,1,1,1,1,1,2", "bad", "1,1,1,1,1,1,1,1,1,1,4"]
    q = dl.file_quality(dl.classify_cell_lines(_lines(spark, texts))).first()
    assert (q.lines, q.sentinel, q.malformed, q.valid) == (4, 1, 1, 2)


def test_credit_rebase(spark):
    # Made-up applications, two of them deliberately corrupted.
    ones = ",".join(["1"] * 21)
    texts = [ones, ones + ",5", "1," + ",".join(["2"] * 19), "NA," + ",".join(["1"] * 20), ones.replace("1", " 1.0", 3)]
    apps = dl.credit_applications(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.line_no for r in apps] == [1, 2, 5]
    r = apps[0]
    for c in schemas.CREDIT_FIELDS:
        assert r[c] == (0.0 if c in schemas.CREDIT_ONE_BASED else 1.0), c
    assert apps[2].balance == 0.0 and apps[2].creditability == 1.0


def test_credit_repeated_lines(spark):
    a = ",".join(["1"] * 21)
    b = ",".join(["2"] * 21)
    q = dl.file_quality(dl.classify_credit_lines(_lines(spark, [a, b, a, a, "x"])), repeated=True).first()
    assert (q.lines, q.malformed, q.valid, q.repeated) == (5, 1, 4, 2)


def test_every_line_is_accounted_for(spark, sf01):
    from scorelab.plans import cells, credit
    from scorelab.session import read_table

    for plan, table, has_sentinel in [
        (cells, "cell_sample_lines", True),
        (credit, "credit_application_lines", False),
    ]:
        lines = read_table(spark, sf01, table)
        quarantine = (plan.cell_sample_quarantine if has_sentinel else plan.credit_application_quarantine)(spark, sf01)
        assert quarantine.where("reason IS NULL").count() == 0
        parsed = (dl.cell_samples(lines) if has_sentinel else dl.credit_applications(lines)).count()
        sentinel = dl.classify_cell_lines(lines).where("status = 'sentinel'").count() if has_sentinel else 0
        assert parsed + sentinel + quarantine.count() == lines.count()

"""Loading delivered text files of both feeds, with every line accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.sources import delivered_lines as dl
from scorelab.sources.delivered_files import read_delivered_lines
from scorelab.sources.sinks import write_table


def load_delivered_files(spark: SparkSession, cells_root: str, credit_root: str, out_dir: str) -> DataFrame:
    """Load the cell-sample files below ``cells_root`` and the credit-application files below
    ``credit_root``.

    Writes ``samples``, ``applications``, ``quarantine`` (malformed lines with feed, file,
    line number, text and reason) and ``lines`` under ``out_dir``. Returns ``lines``: feed,
    file_name, line_no, line and status (valid, sentinel or malformed) of every line.
    """
    cells = read_delivered_lines(spark, cells_root)
    credit = read_delivered_lines(spark, credit_root)
    write_table(dl.cell_samples(cells), f"{out_dir}/samples")
    write_table(dl.credit_applications(credit), f"{out_dir}/applications")
    tagged = [
        classified.select(F.lit(feed).alias("feed"), *dl.LINE_KEY, "line", "status", "reason")
        for feed, classified in (
            ("cells", dl.classify_cell_lines(cells)),
            ("credit", dl.classify_credit_lines(credit)),
        )
    ]
    write_table(tagged[0].unionByName(tagged[1]), f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    rejected = written.where(F.col("status") == "malformed")
    write_table(rejected.drop("status"), f"{out_dir}/quarantine")
    return written.drop("reason")

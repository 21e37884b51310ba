"""scorelab: risk scoring, film features and recommender evaluation as Spark DataFrame jobs.

Sub-packages:

- ``sources``: readers and cleaners for the raw inputs (delivered text lines, the film
  catalog, rating events, the model score log) and the sinks that write clean tables.
- ``functions``: Column-level helpers (token extraction, keyed hashing, UTC calendar
  truncation, vector and factor arithmetic).
- ``operators``: DataFrame -> DataFrame building blocks (exact curves and AUC, ordered
  running totals, frequency indexing, splits, profiles, factor scoring, model fitting,
  calibration, periods of activity).
- ``plans``: the workflows built from those blocks, one function per query, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
- ``streaming``: Structured Streaming jobs over the rating and score logs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

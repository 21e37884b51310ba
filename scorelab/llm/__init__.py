"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface; :mod:`scorelab.llm.jobs` applies
them to whole tables, one function of ``(spark, data_dir)`` per job. Nothing else in the
library imports this package.
"""

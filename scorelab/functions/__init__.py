"""Column-level helpers; every function takes and returns ``pyspark.sql.Column``."""

from scorelab.functions.keys import keyed_bucket, keyed_side
from scorelab.functions.text import (
    first_token,
    is_decimal_number,
    second_token,
    strip_fields,
)
from scorelab.functions.time import utc_date, utc_hour, utc_month

__all__ = [
    "first_token",
    "is_decimal_number",
    "keyed_bucket",
    "keyed_side",
    "second_token",
    "strip_fields",
    "utc_date",
    "utc_hour",
    "utc_month",
]

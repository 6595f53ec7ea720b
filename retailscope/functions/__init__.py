"""Column expressions shared by the operators.

Every helper here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it stays inside the JVM and whole-stage code
generation wherever Spark allows it.
"""

from retailscope.functions.numeric import dec2, keep, mean2, percent_of, round2
from retailscope.functions.parse import (
    day_first_date,
    decimal_text,
    integer_text,
    month_first_or_serial_date,
    or_fail,
)
from retailscope.functions.text import (
    canonical_label,
    collapse_spaces,
    strip_to_alnum,
    title_case,
    upper_trim,
)

__all__ = [
    "canonical_label",
    "collapse_spaces",
    "day_first_date",
    "dec2",
    "decimal_text",
    "integer_text",
    "keep",
    "mean2",
    "month_first_or_serial_date",
    "or_fail",
    "percent_of",
    "round2",
    "strip_to_alnum",
    "title_case",
    "upper_trim",
]

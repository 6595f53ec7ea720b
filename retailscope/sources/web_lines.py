"""Turn raw web order CSV lines into records of 14 text fields.

The web shop's files arrive as lines: ``(source_file, line_no, landed_at,
line)``.  Line 1 of every file is the header and carries no order.  Each
other line must be one CSV record of exactly 14 fields in header order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.csv_record import record_values
from retailscope.operators.casting import with_columns_once
from retailscope.schemas import WEB

FIELD_COUNT = len(WEB.columns)
ORDER_COLUMNS = list(WEB.order_columns)


def web_records(lines: DataFrame, *, keep_line: bool = False) -> DataFrame:
    """Data lines of ``lines`` split into fields.

    Returns the load-order columns, ``well_formed`` (the line is one valid
    CSV record of exactly 14 fields) and one text column per field, NULL
    throughout when the record is malformed.  The line is split once per
    row, however many fields later steps read.  ``keep_line`` keeps the raw
    ``line`` too.
    """
    data = lines.filter(F.col("line_no") != 1).select(*ORDER_COLUMNS, "line")
    with_fields = with_columns_once(data, {"_fields": record_values(F.col("line"))}).withColumn(
        "well_formed", F.coalesce(F.size("_fields") == FIELD_COUNT, F.lit(False))
    )
    values = [F.when(F.col("well_formed"), F.col("_fields")[i]).alias(name) for i, name in enumerate(WEB.names)]
    return with_fields.select(*ORDER_COLUMNS, "well_formed", *(["line"] if keep_line else []), *values)


def parse_web_lines(lines: DataFrame) -> DataFrame:
    """Raw text records of the data lines, in header order, plus the
    load-order columns.  A malformed record fails the job."""
    records = web_records(lines)
    guard = F.when(
        ~F.col("well_formed"),
        F.raise_error(
            F.concat(
                F.lit("malformed web order record: "),
                F.col("source_file"),
                F.lit(" line "),
                F.col("line_no").cast("string"),
            )
        ),
    )
    first, *rest = WEB.names
    return records.select(
        *ORDER_COLUMNS,
        F.coalesce(guard, F.col(first)).alias(first),
        *rest,
    )

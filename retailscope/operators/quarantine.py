"""Type records without stopping at bad ones.

Strict typing fails a job on the first unreadable value.  Here every record is
typed as far as it can be, and all its faults are gathered.  Records without
faults form a typed table; the others are set aside with their original text
and every reason, so that they can be mended and loaded again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.operators.casting import Parser, with_columns_once
from retailscope.schemas import Layout

#: What is written beside the typed columns; each input has some of the order columns.
WRITTEN = (
    "accepted boolean, source_file string, source_line long, line_no long, landed_at timestamp, "
    "original string, faults array<struct<column_name: string, fault: string>>"
)
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MALFORMED, OVER_LENGTH, UNPARSEABLE = "malformed", "over_length", "unparseable"


def _fault(when: Column, column: str | None, fault: str) -> Column:
    name = F.lit(column).cast("string").alias("column_name")
    return F.when(when, F.struct(name, F.lit(fault).alias("fault")))


def type_or_reject(
    records: DataFrame,
    layout: Layout,
    parsers: Mapping[str, Parser],
    original: Column,
    *,
    position: Sequence[str] | None = None,
    well_formed: Column | None = None,
) -> DataFrame:
    """Every record with ``accepted``, its typed columns, ``original`` and
    ``faults``.

    A record is rejected if it is not ``well_formed``, or if a non-NULL value
    is longer than its column allows or cannot be parsed.  Accepted records
    have all columns of ``layout`` typed, and NULL for ``original`` and
    ``faults``; rejected ones have it the other way round.  ``faults`` holds a
    ``column_name`` and a ``fault`` for each reason; the column of a malformed
    record is NULL, and it has no other fault.  ``position`` (default: the load
    order of ``layout``) names the columns that say where a record came from.
    Each value is parsed once.
    """
    position = list(position or layout.order_columns)
    parsed = {f"_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    intact = F.lit(True) if well_formed is None else well_formed
    faults = [_fault(~intact, None, MALFORMED)]
    for name in layout.names:
        c = F.col(name)
        faults.append(_fault(intact & (F.length(c) > layout.length_limit(name)), name, OVER_LENGTH))
        if name in parsers:
            faults.append(_fault(intact & c.isNotNull() & F.col(f"_{name}").isNull(), name, UNPARSEABLE))
    found = with_columns_once(records, parsed).withColumn("_original", original)
    found = with_columns_once(found, {"_faults": F.array_compact(F.array(*faults))})
    accepted = F.size("_faults") == 0
    typed = [F.when(accepted, F.col(f"_{name}" if name in parsers else name)).alias(name) for name in layout.names]
    return found.select(
        accepted.alias("accepted"),
        *position,
        *typed,
        F.when(~accepted, F.col("_original")).alias("original"),
        F.when(~accepted, F.col("_faults")).alias("faults"),
    )


def write_sorted_out(sorted_out: DataFrame, path: str) -> DataFrame:
    """Write the result of ``type_or_reject`` to the new folder ``path`` in one
    pass, accepted and rejected records apart, and return it read back.

    A task keeps a file open for each of the two; otherwise Spark would sort
    its records first and hold them in memory for that."""
    spark = sorted_out.sparkSession
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "2")
    try:
        sorted_out.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.read.schema(sorted_out.schema).parquet(path)


def _read(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    others = T.StructType.fromDDL(WRITTEN)
    return spark.read.schema(T.StructType(layout.typed_schema().fields + others.fields)).parquet(path)


def read_accepted(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The typed table below ``path``, with the columns of its load order.  It
    can be cleaned like any typed table of this layout."""
    columns = dict.fromkeys([*layout.names, *layout.order_columns])
    return _read(spark, path, layout).where("accepted").select(*columns)


def read_rejected(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The records set aside below ``path``: where each came from, its
    ``original`` text and its ``faults``."""
    return _read(spark, path, layout).where("not accepted").select(*layout.order_columns, "original", "faults")


def file_accounts(sorted_out: DataFrame, empty_files: DataFrame | None = None) -> DataFrame:
    """Per ``source_file``: how many ``records`` there are, how many of them
    were ``accepted`` and ``rejected``, and how many have a fault of each kind.
    A record counts once for each kind that it has.  ``empty_files`` lists
    files that may have no record, which then get zeros."""
    kinds = {kind: F.array_contains("faults.fault", kind) for kind in (MALFORMED, OVER_LENGTH, UNPARSEABLE)}
    rows = sorted_out.select("source_file", F.lit(True).alias("record"), "accepted", *(c.alias(k) for k, c in kinds.items()))
    if empty_files is not None:
        rows = rows.unionByName(empty_files.select("source_file"), allowMissingColumns=True)
    return rows.groupBy("source_file").agg(
        F.count("record").alias("records"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        *(F.count_if(kind).alias(kind) for kind in kinds),
    )

"""Typing of raw text columns and derived columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.parse import or_fail

Parser = Callable[[Column], Column]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column], *, every_row: bool = False) -> DataFrame:
    """Like ``withColumns``, but every new value is computed exactly once per row.

    Catalyst substitutes a projected expression wherever it is referenced:
    into filters pushed below the projection and into every use of an alias.
    For cheap expressions that is harmless.  For text parsing it repeats
    regular expressions per reference and can grow generated code past the
    JVM's method size limit, which silently falls back to interpreted
    evaluation.  Producing the values from a generator (``inline`` of a
    one-element array) keeps them as real columns: filters that use them
    stay above the generator, filters on other columns still reach the scan.
    With ``every_row`` no filter passes the generator, so the values of all
    rows are computed, also of rows that a later step drops.
    Replaced columns keep their position.
    """
    order = df.columns + [c for c in columns if c not in df.columns]
    kept = [c for c in df.columns if c not in columns]
    values = [expr.alias(name) for name, expr in columns.items()]
    if every_row:
        # Catalyst moves no filter below a non-deterministic expression.
        values.append(F.monotonically_increasing_id().alias("_row"))
    packed = F.struct(*values)
    return df.select(*kept, F.inline(F.array(packed))).select(*order)


def cast_columns(
    df: DataFrame, parsers: Mapping[str, Parser], *, strict: bool = True
) -> DataFrame:
    """Replace each column named in ``parsers`` by its parsed value, in place.

    With ``strict`` (the default) a non-NULL value that does not parse fails
    the job, whichever columns and rows the job goes on to use: all parsers
    run on every row, once.  Otherwise such a value becomes NULL, and only
    the columns in use are parsed.  Columns not named in ``parsers`` stay as
    they are.
    """
    if not strict:
        return df.withColumns({name: parse(F.col(name)) for name, parse in parsers.items()})
    typed = {name: or_fail(F.col(name), parse(F.col(name)), name) for name, parse in parsers.items()}
    return with_columns_once(df, typed, every_row=True)


def measured(raw: DataFrame, column: str, parsers: Mapping[str, Parser]) -> DataFrame:
    """Only ``column`` of a raw table, typed.  Unreadable values are NULL: this
    is for a second look at a table whose strict typing is part of the same
    query and fails it."""
    return cast_columns(raw.select(column), {column: parsers[column]}, strict=False)


def add_product(
    df: DataFrame, name: str, left: str, right: str, data_type: str = "decimal(10,2)"
) -> DataFrame:
    """Append ``name = left * right`` as ``data_type``.  A product that does
    not fit the type fails the job."""
    product = F.col(left) * F.col(right)
    fitted = product.try_cast(data_type)
    guarded = F.when(
        product.isNotNull() & fitted.isNull(),
        F.raise_error(F.lit(f"{name} does not fit {data_type}")),
    ).otherwise(fitted)
    return df.withColumn(name, guarded)

"""Strict parsers from raw text to typed values.

Each parser returns NULL both for NULL input and for text it cannot read.
``or_fail`` turns "non-NULL text that did not parse" into a job failure,
which is how the cleaning jobs refuse bad input, while the validation
reports count the same NULLs instead.  Sharing one parser between the two
keeps "what fails the job" and "what validation counts" identical.

Patterns end with ``\\z`` rather than ``$``: in Java regular expressions
``$`` also matches before a final line break, which would let ``12\\n``
through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
DIGITS = r"\A[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# Day first, one or two digit day and month, four digit year, '/', '-' or '.'.
DAY_FIRST = r"\A([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})\z"
# Month first with slashes, as in 11/8/2016.
MONTH_FIRST = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# Spreadsheet day serials count days after this date.
SERIAL_EPOCH = "1899-12-30"


def integer_text(c: Column, *, outer_spaces: bool = False, signed: bool = True) -> Column:
    """Integer text to ``int``: optional sign (if ``signed``) and ASCII digits,
    leading zeros allowed, within the 32-bit range.  With ``outer_spaces``,
    spaces (U+0020 only) around the number are ignored."""
    s = F.trim(c) if outer_spaces else c
    return F.when(s.rlike(SIGNED_DIGITS if signed else DIGITS), s.try_cast("int"))


def decimal_text(
    c: Column, *, precision: int = 10, scale: int = 2, outer_spaces: bool = False
) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``.  Extra decimals are
    rounded half away from zero; a value that does not fit after rounding does
    not parse."""
    s = F.trim(c) if outer_spaces else c
    return F.when(s.rlike(DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def day_first_date(c: Column, *, outer_spaces: bool = False) -> Column:
    """``d/m/yyyy`` text (``/``, ``-`` or ``.`` as separators) to a date.
    Only real calendar dates parse: ``31/2/2022`` gives NULL.  The shape is
    checked first, so the date formatter never sees other text."""
    s = F.trim(c) if outer_spaces else c
    return F.when(s.rlike(DAY_FIRST), F.try_to_date(F.translate(s, "-.", "//"), "d/M/yyyy"))


def month_first_or_serial_date(c: Column) -> Column:
    """Text of ASCII digits only is a day count after 1899-12-30; anything else
    must be a real calendar date written month first, ``m/d/yyyy``."""
    return F.when(
        c.rlike(DIGITS), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), c.try_cast("int"))
    ).when(c.rlike(MONTH_FIRST), F.try_to_date(c, "M/d/yyyy"))


def or_fail(raw: Column, parsed: Column, label: str) -> Column:
    """``parsed``, but a non-NULL ``raw`` value that did not parse fails the
    job with a message naming ``label`` and the offending text.

    Written as ``coalesce(parsed, <fail if raw is not NULL>)`` so the parser
    is evaluated once per value; the failure branch only runs when the
    parsed value is NULL.
    """
    failure = F.raise_error(F.concat(F.lit(f"unreadable value in {label}: '"), raw, F.lit("'")))
    return F.coalesce(parsed, F.when(raw.isNotNull(), failure))

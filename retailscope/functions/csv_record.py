"""Split one CSV record held in a string column into its fields.

The rules are those of RFC 4180 as the web shop writes its files: commas
separate fields, a field may be wrapped in double quotes, and inside quotes
``""`` stands for one quote.  An empty unquoted field is NULL while ``""``
is the empty string.  A quote inside an unquoted field, or text after a
closing quote, makes the record malformed.

Splitting uses two regular expressions evaluated by Spark's JVM string
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (quotes doubled inside) or a run without commas and quotes.
# Possessive quantifiers stop the matcher from backtracking on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Each field preceded by its comma; the record gets a leading comma so that
# every match consumes at least one character.
_FIELD_AFTER_COMMA = rf",({_FIELD})"


def is_well_formed(line: Column) -> Column:
    """True when the whole line is a sequence of valid comma-separated fields."""
    return line.rlike(WELL_FORMED)


def split_record(line: Column) -> Column:
    """Array of the raw field texts (quotes still on) of a well-formed line."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )


def record_values(line: Column) -> Column:
    """Array of the field values of a line; NULL if it is malformed.

    A line without quotes is always well formed and is only cut at its commas.
    The fields share one small expression: written out for each field, they
    grow the generated code past the size that the JVM compiles.
    """
    fields = F.when(~line.contains('"'), F.split(line, ",", -1)).when(is_well_formed(line), split_record(line))
    return F.transform(fields, field_value)


def field_value(raw_field: Column) -> Column:
    """Value of one raw field: quotes removed and ``""`` unescaped; an empty
    unquoted field is NULL."""
    quoted = raw_field.startswith('"')
    inner = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    return (
        F.when(quoted, F.regexp_replace(inner, '""', '"'))
        .when(raw_field == "", F.lit(None).cast("string"))
        .otherwise(raw_field)
    )

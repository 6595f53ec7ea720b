"""Text standardisation expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither a letter nor a decimal digit ends a word.
_NOT_ALNUM = r"[^\p{L}\p{Nd}]"
# A word separator that Spark's initcap does not know: anything but a letter,
# a digit or a space.
_SEPARATOR_OTHER_THAN_SPACE = r"[^\p{L}\p{Nd} ]"
# White space for collapsing runs: space, tab, line feed, vertical tab, form
# feed and carriage return.  Java matches its own classes, which are ASCII here,
# many times faster than the same characters listed one by one.
WHITE_SPACE = r"\s+"
# Anything but an ASCII letter or digit; a space may be replaced by a space.
_NOT_ASCII_ALNUM = r"[\W_]"


def title_case(c: Column) -> Column:
    """Title-case text: each maximal run of letters and digits gets its first
    character upper-cased and the rest lower-cased; every other character is
    kept as it is.

    ``o'neil x-ray 3RD a_b`` becomes ``O'Neil X-Ray 3rd A_B``.  Spark's own
    ``initcap`` gives exactly that when words are separated by spaces only,
    which is the common case.  Other text gets a marker space after every
    non-alphanumeric character, then ``initcap``, then the markers are taken
    out again: each marker directly follows its character, so removing
    "non-alphanumeric character + space" pairs from left to right removes
    exactly the markers.  All steps are built-in string functions, which
    keeps the expression in generated code.  NULL stays NULL and the empty
    string stays empty.
    """
    marked = F.regexp_replace(c, f"({_NOT_ALNUM})", "$1 ")
    general = F.regexp_replace(F.initcap(marked), f"({_NOT_ALNUM}) ", "$1")
    return F.when(c.rlike(_SEPARATOR_OTHER_THAN_SPACE), general).otherwise(F.initcap(c))


def collapse_spaces(c: Column) -> Column:
    """Replace each run of white space (space, tab, line feed, vertical tab,
    form feed, carriage return) by one space and drop outer spaces."""
    return F.trim(F.regexp_replace(c, WHITE_SPACE, " "))


def strip_to_alnum(c: Column) -> Column:
    """Turn every character outside ``A-Z``, ``a-z``, ``0-9`` and space into a
    space, then drop outer spaces.  Inner runs are not collapsed."""
    return F.trim(F.regexp_replace(c, _NOT_ASCII_ALNUM, " "))


def canonical_label(c: Column, forms: Mapping[str, Sequence[str]]) -> Column:
    """Replace a value found among ``forms[label]`` by ``label``; any other
    value, NULL included, passes through unchanged.  Matching is exact, so
    callers normalise case and spaces first."""
    mapped = None
    for label, texts in forms.items():
        mapped = (F.when if mapped is None else mapped.when)(c.isin(*texts), F.lit(label))
    return c if mapped is None else F.coalesce(mapped, c)


def upper_trim(c: Column) -> Column:
    """Upper-case text without outer spaces (only U+0020 counts as a space)."""
    return F.upper(F.trim(c))

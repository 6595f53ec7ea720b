"""Column expressions: parsers, title case, white space and CSV records."""

from __future__ import annotations

import datetime as dt
import re
import time
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from retailscope.functions import (
    collapse_spaces,
    day_first_date,
    decimal_text,
    integer_text,
    month_first_or_serial_date,
    or_fail,
    strip_to_alnum,
    title_case,
    upper_trim,
)
from retailscope.functions.csv_record import field_value, is_well_formed, record_values, split_record


def column_of(spark, values, expr, data_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {data_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    values = [" 12 ", "+12", "-5", "00012", "1.5", "", "12\n", "\t12", "99999999999", None]
    plain = column_of(spark, values, integer_text)
    assert plain == [None, 12, -5, 12, None, None, None, None, None, None]
    spaced = column_of(spark, values, lambda c: integer_text(c, outer_spaces=True))
    assert spaced[0] == 12 and spaced[7] is None
    unsigned = column_of(spark, values, lambda c: integer_text(c, signed=False))
    assert unsigned[1] is None and unsigned[3] == 12


def test_decimal_text_rounds_half_away_from_zero(spark):
    values = ["1.005", "-1.005", "19.99", "100000000", ".5", "5.", "NaN", "1e3", " 1.5", None]
    got = column_of(spark, values, decimal_text)
    assert got == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("19.99"),
        None,
        Decimal("0.50"),
        Decimal("5.00"),
        None,
        None,
        None,
        None,
    ]


def test_day_first_date(spark):
    values = ["5/8/2022", "05/08/2022", "05-08-2022", "5.8.2022", "31/2/2022", "29/2/2024", "2022-08-05", None]
    got = column_of(spark, values, day_first_date)
    aug5 = dt.date(2022, 8, 5)
    assert got == [aug5, aug5, aug5, aug5, None, dt.date(2024, 2, 29), None, None]


def test_month_first_or_serial_date(spark):
    values = ["42682", "11/8/2016", "2/30/2016", "11-8-2016", " 42682", None]
    got = column_of(spark, values, month_first_or_serial_date)
    assert got == [dt.date(2016, 11, 8), dt.date(2016, 11, 8), None, None, None, None]
    # Any all-digit text is a day serial, however far it lands.
    far = column_of(spark, ["20161108"], lambda c: F.year(month_first_or_serial_date(c)))
    assert far == [57099]


def test_or_fail_raises_on_unreadable_text(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    typed = df.select(or_fail(F.col("v"), integer_text(F.col("v")), "v").alias("v"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        typed.collect()


def test_or_fail_keeps_null(spark):
    df = spark.createDataFrame([("1",), (None,)], "v string")
    typed = df.select(or_fail(F.col("v"), integer_text(F.col("v")), "v").alias("v"))
    assert [r[0] for r in typed.collect()] == [1, None]


def python_title(text: str) -> str:
    """Brute-force title case: walk the characters and upper-case the first
    of each run of letters and digits."""
    out, in_word = [], False
    for ch in text:
        alnum = ch.isalpha() or (ch.isdigit() and ch.isdecimal())
        out.append((ch.lower() if in_word else ch.upper()) if alnum else ch)
        in_word = alnum
    return "".join(out)


def test_title_case_examples(spark):
    values = [" o'neil  x-ray 3RD a_b", "desk  oak  xl", "", None, "élan ÉTÉ-x", "a--b__c 9x"]
    got = column_of(spark, values, title_case)
    assert got == [" O'Neil  X-Ray 3rd A_B", "Desk  Oak  Xl", "", None, "Élan Été-X", "A--B__C 9x"]


ascii_text = st.text(
    alphabet=st.sampled_from(list("abcXYZ019 -_'.,()\t/&")), min_size=0, max_size=30
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ascii_text, min_size=1, max_size=20))
def test_title_case_matches_brute_force(spark, values):
    assert column_of(spark, values, title_case) == [python_title(v) for v in values]


def test_cleaning_patterns_on_every_character(spark):
    codes = [i for i in range(1, 0x3100) if not 0xD800 <= i < 0xE000] + [0x1F600]
    df = spark.createDataFrame([(i, f"a{chr(i)}b") for i in codes], "code int, s string")
    rows = df.select("code", strip_to_alnum(F.col("s")).alias("name"), collapse_spaces(F.col("s")).alias("label")).collect()
    for row in rows:
        c = chr(row.code)
        assert row.name == (f"a{c}b" if c.isascii() and c.isalnum() else "a b")
        assert row.label == ("a b" if c in " \t\n\x0b\f\r" else f"a{c}b")


def test_stripping_names_costs_little_more_than_collapsing_spaces(spark):
    name = F.concat(F.lit("Deluxe heavy-duty café printer, 3/4 in (grey) no "), F.col("id").cast("string"))
    df = spark.range(400_000).select(name.alias("s")).localCheckpoint()

    def seconds(clean):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            df.select(clean(F.col("s"))).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(strip_to_alnum) < 5 * seconds(collapse_spaces)


def test_text_cleaning_rules(spark):
    assert column_of(spark, ["  a \t\n b  ", None, ""], collapse_spaces) == ["a b", None, ""]
    assert column_of(spark, ["desk, oak (XL)"], lambda c: title_case(strip_to_alnum(c))) == [
        "Desk  Oak  Xl"
    ]
    assert column_of(spark, [" m", "Female ", "\tF", None], upper_trim) == ["M", "FEMALE", "\tF", None]


def python_csv_fields(line: str):
    """Brute-force record split, one character at a time.  Returns ``None``
    when the line is not a sequence of comma-separated fields, each either
    quoted (``""`` for a quote) or free of commas and quotes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] or None)
        i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def spark_fields(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    fields = F.when(is_well_formed(F.col("line")), split_record(F.col("line")))
    out = df.select(F.transform(fields, field_value).alias("f")).collect()
    return [r[0] for r in out]


def test_csv_record_examples(spark):
    lines = ['1,,""', '"q""r",x', ' x ,"a,b"', 'a"b,c', '"open,1', "", ",", '"a"b']
    got = spark_fields(spark, lines)
    assert got[0] == ["1", None, ""]
    assert got[1] == ['q"r', "x"]
    assert got[2] == [" x ", "a,b"]
    assert got[3] is None and got[4] is None and got[7] is None
    assert got[5] == [None]
    assert got[6] == [None, None]


field = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6).map(
        lambda s: '"' + s.replace('"', '""') + '"'
    ),
    st.text(alphabet=st.sampled_from(list("ab x1-.")), max_size=6),
)


record = st.lists(field, min_size=1, max_size=6).map(",".join)
anything = st.text(alphabet=st.sampled_from(list('a,"x ')), max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(record, anything), min_size=1, max_size=12))
def test_csv_record_matches_brute_force(spark, lines):
    assert spark_fields(spark, lines) == [python_csv_fields(line) for line in lines]


def test_record_values_with_and_without_quotes(spark):
    lines = ["", ",", "a,,b,", " a ,\n", 'a,"",b', '"x, ""y""",', 'a"b,c', '"open,1', None]
    got = column_of(spark, lines, record_values)
    assert got == [None if line is None else python_csv_fields(line) for line in lines]

"""SQL fragments for the reference statements written in DuckDB SQL.

The reference SQL beside each plan states what a query returns, written
independently of the Spark code, and the test suite compares the two.  These
helpers spell out in SQL the rules shared by many statements: strict
parsing, title case and exact two-decimal rounding.  Rounding is done in
integer arithmetic on cents, which is exact whatever the engine's decimal
division returns.
"""

from __future__ import annotations

# White space for collapsing runs: space, tab, line feed, vertical tab, form
# feed and carriage return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def title(expr: str) -> str:
    """Title case: each run of letters and digits gets an upper-case first
    character and a lower-case rest; other characters are kept."""
    return (
        "array_to_string(list_transform(regexp_extract_all("
        f"{expr}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        "lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def collapse(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITE_SPACE}', ' ', 'g'), ' ')"


def int_text(expr: str, *, signed: bool = True, spaces: bool = False) -> str:
    s = f"trim({expr}, ' ')" if spaces else expr
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN try_cast({s} AS INTEGER) END"


def dec_text(expr: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN try_cast({expr} AS DECIMAL(10,2)) END"
    )


def _date_from(expr: str, pattern: str, y: int, m: int, d: int) -> str:
    def part(i: int) -> str:
        return f"try_cast(regexp_extract({expr}, '{pattern}', {i}) AS BIGINT)"

    return f"try(make_date({part(y)}, {part(m)}, {part(d)}))"


DAY_FIRST = r"([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})"
MONTH_FIRST = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def day_first(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DAY_FIRST}') "
        f"THEN {_date_from(expr, DAY_FIRST, 3, 2, 1)} END"
    )


def month_first_or_serial(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]+') "
        f"THEN DATE '1899-12-30' + try_cast({expr} AS INTEGER) "
        f"WHEN regexp_full_match({expr}, '{MONTH_FIRST}') "
        f"THEN {_date_from(expr, MONTH_FIRST, 3, 1, 2)} END"
    )


def div_round2(n: str, d: str) -> str:
    """``round(n / d, 2)`` half away from zero for integer ``n`` and ``d``
    (``d`` non-zero), as DECIMAL(20,2)."""
    cents = (
        f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    )
    return f"(({cents})::DECIMAL(36,0) * 0.01::DECIMAL(3,2))::DECIMAL(20,2)"


def cents(expr: str) -> str:
    """Sum of a two-decimal column in cents, as an integer."""
    return f"(sum({expr} * 100))::HUGEINT"


def mean2(expr: str) -> str:
    """Exact mean of the non-NULL values, rounded once; NULL without values."""
    return (
        f"CASE WHEN count({expr}) > 0 "
        f"THEN {div_round2(cents(expr), f'(count({expr}) * 100)::HUGEINT')} END"
    )


def percent(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN {div_round2(f'({part}) * 100', total)} END"


def margin(profit_sum_cents: str, sales_sum_cents: str) -> str:
    return f"{div_round2(f'{profit_sum_cents} * 100', sales_sum_cents)}"


def dec2_of_double(expr: str) -> str:
    return f"round(({expr})::DECIMAL(20,6), 2)::DECIMAL(20,2)"


def median(expr: str) -> str:
    return dec2_of_double(f"quantile_cont(({expr})::DOUBLE, 0.5)")


def quartile(expr: str, p: float) -> str:
    return dec2_of_double(f"quantile_cont(({expr})::DOUBLE, {p})")


def stddev2(expr: str) -> str:
    return f"round(stddev_samp(({expr})::DOUBLE)::DECIMAL(30,12), 2)::DECIMAL(20,2)"


def gap2(expr: str) -> str:
    """Exact mean minus interpolated median, rounded once after subtracting."""
    micro = f"((quantile_cont(({expr})::DOUBLE, 0.5))::DECIMAL(20,6) * 1000000)::HUGEINT"
    n = f"({cents(expr)} * 10000 - {micro} * count({expr}))"
    return f"CASE WHEN count({expr}) > 0 THEN {div_round2(n, f'(count({expr}) * 1000000)::HUGEINT')} END"


def threshold(expr: str, relation: str) -> str:
    """Mean plus three sample standard deviations of ``expr`` over ``relation``."""
    return (
        f"(SELECT avg(({expr})::DOUBLE) + 3 * stddev_samp(({expr})::DOUBLE) FROM {relation})"
    )

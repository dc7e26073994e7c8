"""Numeric predicates, exact division and number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, try_subtract

from marketbars.functions.evaluation import let

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Spark orders NaN above infinity, so a less-than comparison with this excludes both.
_INFINITY = "double('inf')"


def is_finite(*values: str) -> Column:
    """Check that none of the given doubles is infinite or NaN."""
    return expr(" AND ".join(f"abs({value}) < {_INFINITY}" for value in values))


def is_positive_finite(*values: str) -> Column:
    """Check whether all given doubles are positive and finite, as required for a price or ratio."""
    return expr(
        " AND ".join(f"{value} > 0 AND {value} < {_INFINITY}" for value in values)
    )


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    divisor = lit(divisor)
    return call_function("div", try_subtract(value, pmod(value, divisor)), divisor)


def null_if_zero(value: str) -> Column:
    """Replace 0 with null. Vendors send 0 for an unknown VWAP or trade count."""
    return expr(f"CASE WHEN {value} != 0 THEN {value} END")


def array_median(values: str) -> Column:
    """Return the median of a null-free array, averaging the two middle elements if its length is even."""
    median_expr = "get(ordered, (size(ordered) - 1) div 2) / 2 + get(ordered, size(ordered) div 2) / 2"
    return expr(let("ordered", f"sort_array({values})", median_expr))


def plain_decimal(value: str) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent or trailing zeros.

    Non-finite values are formatted as `NaN`, `+Inf` and `-Inf`. The digits come from the Jackson library bundled
    with Spark, because before Java 19 the JVM's own formatter may emit more digits than a double needs.
    """
    digits = "regexp_replace(text, '[.]?0*E.*|[-.]', '')"
    point_pos = "(int(substring_index(text, 'E', -1)) + 1)"
    without_exponent = f"""
        CASE WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
             WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0')
             ELSE overlay({digits}, '.', {point_pos} + 1, 0)
        END"""
    formatted = f"""
        CASE WHEN endswith(text, '.0') THEN substring_index(text, '.', 1)
             WHEN contains(text, 'E') THEN concat(IF({value} < 0, '-', ''), {without_exponent})
             WHEN abs({value}) = {_INFINITY} THEN IF({value} > 0, '+Inf', '-Inf')
             ELSE text
        END"""
    # Jackson emits at least two digits, but the smallest subnormal doubles need only one.
    one_digit = f"format_string('%.0E', {value})"
    shortest_repr = f"""
        IF({value} != 0 AND abs({value}) < 1e-321 AND double({one_digit}) = {value}, {one_digit},
           java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {value}, true))"""
    return expr(let("text", shortest_repr, formatted))

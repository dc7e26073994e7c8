"""Serialize bars as CSV lines and JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat_ws,
    expr,
    sort_array,
    struct,
    to_json,
)

from marketbars.functions.numbers import is_finite, null_if_zero, plain_decimal
from marketbars.schemas import BAR, PRICES

CSV_HEADER = ",".join(BAR)
CSV_READ_OPTIONS = {"header": "true", "positiveInf": "+Inf", "negativeInf": "-Inf"}
INTEGER_COLUMNS = ("t", "v", "n")


def bar_to_csv() -> Column:
    """Format a bar as a CSV line of plain decimals, with 0 for a missing VWAP or trade count."""
    values = {name: f"coalesce({name}, 0)" for name in BAR}
    # Apart from a trailing `.0`, Spark formats a double correctly if it has no exponent and at most 15 digits.
    cast_line = (
        f"concat_ws(',', {', '.join(f'string({value})' for value in values.values())})"
    )
    exact_cols = (
        expr(f"string({v})") if name in INTEGER_COLUMNS else plain_decimal(v)
        for name, v in values.items()
    )
    # A single anchored match both validates and returns the line, so its numbers are formatted only once.
    validated_line = (
        rf"regexp_substr({cast_line}, r'\A[-0-9]++(?:,-?+[0-9.]{{1,16}}+)++\z')"
    )
    return coalesce(
        expr(f"replace({validated_line}, '.0,', ',')"), concat_ws(",", *exact_cols)
    )


def is_json_serializable() -> Column:
    """Check whether a bar can be serialized as JSON, which cannot represent NaN or infinity."""
    return is_finite(*PRICES, "coalesce(vw, 0)")


def bar_to_json_struct() -> Column:
    """Convert a bar to a struct with null for a missing VWAP or trade count, so the JSON output omits it."""
    return struct(
        "t", *PRICES, "v", *(null_if_zero(name).alias(name) for name in ("vw", "n"))
    )


def collect_json_array(bar: Column) -> Column:
    """Aggregate a group's bars into a JSON array string, sorted by timestamp."""
    return to_json(sort_array(collect_list(bar)), {"ignoreNullFields": "true"})

"""Helpers that ensure an expensive expression, such as a JSON parse, is evaluated once per row."""

from pyspark.sql import DataFrame


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`, evaluating it once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_computed(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions so that downstream filters and projections do not recompute them.

    Spark inlines a projected expression into each filter that references it. Generator output is not inlined,
    so the columns are added through a generator that yields a single row.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")

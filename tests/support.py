"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketbars.schemas import TABLES

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

# Default values for columns omitted from dict rows.
_DEFAULTS = {
    **{"source": "massive", "asset_class": "stocks", "ticker": "A", "timeframe": "1d"},
    **{"o": 10.0, "h": 10.0, "l": 10.0, "c": 10.0, "v": 1, "price": 10.0, "size": 1},
    **{
        "run_id": 1,
        "row_no": 0,
        "chunk_no": 0,
        "chunk_count": 1,
        "page_no": 0,
        "lane": 0,
        "bars": 0,
    },
    **{"config_id": 1, "enabled": True, "http_status": 200},
    **{
        "run_day": date(2024, 1, 31),
        "from_day": date(2024, 1, 1),
        "to_day": date(2024, 1, 30),
    },
    **dict.fromkeys(
        ("received_at", "finished_at", "modified_at"), datetime(2024, 1, 31, tzinfo=UTC)
    ),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_millis(text: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch milliseconds."""
    return round(parse_utc(text).timestamp() * 1000)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. `schema` is an input table name or a DDL string."""
    fields = (field.split() for field in TABLES.get(schema, schema).split(", "))
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    records = [
        _DEFAULTS | row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as sorted values if exactly one is given."""
    selected = df.selectExpr(*columns) if columns else df
    rows = sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            if name in sql:
                conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and allowing for floating-point rounding in sums."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(f.name, "ascending") for f in sort_fields])
        for t in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-13, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                n
                for n, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )

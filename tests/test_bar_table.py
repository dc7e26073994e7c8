"""Test that upserts and range queries on the bar table touch only the relevant files."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketbars.operators.bars import MAX_PUSHED_TICKERS, bars_in_ranges
from marketbars.plans.lake import LANDED_BAR_DDL
from marketbars.queries import inputs
from marketbars.schemas import SERIES_DDL
from marketbars.session import configured
from tests.support import (
    DAY,
    HOUR,
    assert_matches_sql,
    make_df,
    get_physical_plan,
    values,
)

RANGE_DDL = f"{SERIES_DDL}, from_day date, to_day date"


def make_hourly_bars(spark, num_tickers, num_days, run_id=1):
    """Build hourly bars starting on 1970-01-01, using the data lake schema."""
    return spark.range(num_tickers * num_days * 24).selectExpr(
        "'massive' AS source",
        "'stocks' AS asset_class",
        f"concat('T', id % {num_tickers}) AS ticker",
        "'1h' AS timeframe",
        f"id div {num_tickers} * {HOUR} AS t",
        *(f"1D AS {name}" for name in ("o", "h", "l", "c", "vw")),
        *(f"1L AS {name}" for name in "vn"),
        *(f"0 AS {name}" for name in ("chunk_no", "page_no", "position")),
        f"{run_id}L AS run_id",
    )


def make_landed_bars(spark, *rows):
    return make_df(
        spark,
        LANDED_BAR_DDL,
        [{"timeframe": "1h", "run_id": 2, "position": 0} | row for row in rows],
    )


@pytest.fixture
def week(spark, tmp_path):
    """Return a one-week February range for one ticker, read from a file as in production."""
    ranges = [
        {
            "ticker": "T7",
            "timeframe": "1h",
            "from_day": date(1970, 2, 2),
            "to_day": date(1970, 2, 8),
        }
    ]
    make_df(spark, RANGE_DDL, ranges).write.parquet(f"{tmp_path}/ranges")
    return spark.read.parquet(f"{tmp_path}/ranges")


def get_last_plan_branch(df):
    """Return physical plan node names from root to leaf, following the last child of each node."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes[-1].children().nonEmpty():
        nodes.append(nodes[-1].children().last())
    return [node.nodeName() for node in nodes]


def get_scan_metric(spark, df, metric):
    """Execute the query and return the given metric from its bar table scan."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )


def test_time_and_ticker_filters_are_pushed_down_to_plain_table_scan(
    spark, odd_dir, week
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            bars_in_ranges(inputs.stored_bars(spark, odd_dir), week)
        )
    assert f"GreaterThanOrEqual(t,{32 * DAY})" in plan and "EqualTo(ticker,T7)" in plan


def test_ranges_keep_all_tickers_above_pushdown_limit(spark):
    bars = make_hourly_bars(spark, MAX_PUSHED_TICKERS + 1, 2)
    ranges = bars.selectExpr(
        "*", "DATE '1969-12-31' AS from_day", "DATE '1970-01-01' AS to_day"
    )
    assert bars_in_ranges(bars, ranges).count() == bars.count() / 2

"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np

from marketbars.queries import analytics, analytics_sql
from marketbars.queries.inputs_sql import TRADE_DAY, TRADES
from marketbars.schemas import INSTRUMENT
from tests.support import run_sql


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    group_cols = [*INSTRUMENT, "day"]
    grouped_trades = (
        run_sql(f"SELECT *, {TRADE_DAY} AS day FROM {TRADES}", data_dir)
        .to_pandas()
        .groupby(group_cols)
    )
    estimates = analytics.approx_trade_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(grouped_trades)
    for row in estimates:
        group = grouped_trades.get_group(tuple(row[name] for name in group_cols))
        assert row.trades == len(group)
        for column, percentile in (
            ("price", 50),
            ("size", 50),
            ("size", 90),
            ("size", 99),
        ):
            ranks = (
                np.flatnonzero(np.sort(group[column]) == row[f"{column}_p{percentile}"])
                + 1
            )
            assert (
                np.abs(ranks - len(group) * percentile / 100).min()
                <= 0.001 * len(group) + 1
            )


def test_approx_active_instrument_counts_are_within_five_percent(spark, data_dir):
    group_cols = ["asset_class", "day"]
    exact = (
        run_sql(analytics_sql.ACTIVE_INSTRUMENTS, data_dir)
        .to_pandas()
        .set_index(group_cols)
        .sort_index()
    )
    estimated = (
        analytics.approx_active_instruments(spark, data_dir)
        .toPandas()
        .set_index(group_cols)
        .sort_index()
    )
    assert estimated.index.equals(exact.index)
    assert ((estimated - exact).abs() <= np.maximum(exact * 0.05, 2)).all(axis=None)

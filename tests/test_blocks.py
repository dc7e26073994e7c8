"""Test that block-partitioned operators match the same computation over all rows of a key."""

import random
from bisect import bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, desc

from marketbars.functions.numbers import floor_div
from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.operators.bars import current_bars, earliest_bars
from marketbars.operators.blocks import (
    asof_join,
    with_row_positions,
    with_sliding_window,
)
from marketbars.operators.indicators import (
    exponential_averages,
    rolling_statistics,
    running_vwap,
)
from marketbars.operators.ticks import price_spikes, with_last_closed_bar
from marketbars.queries import analytics_sql, bars_sql
from marketbars.session import checkpoint, configured
from marketbars.sources.tables import read_tables
from tests.support import MINUTE, assert_matches_sql, make_df, values


def make_irregular_timestamps(seed, count):
    """Generate increasing timestamps with dense bursts, sparse intervals and long gaps."""
    rng = random.Random(seed)
    return np.cumsum(
        [rng.choice([1] * 30 + [7, 40, 900]) for _ in range(count)]
    ).tolist()


@pytest.mark.parametrize(
    "block_width, before, after",
    [(1, 3, 2), (50, 4, 0), (50, 3, 2), (50, 0, 1), (10**6, 3, 2)],
)
def test_sliding_window_spans_blocks_of_any_size(spark, block_width, before, after):
    df = make_df(
        spark,
        "key int, t bigint",
        [(key, t) for key in (1, 2) for t in make_irregular_timestamps(key, 400)]
        + [(3, 0)],
    )

    def build_window_columns(window):
        return {"seen": collect_list("t").over(window.rowsBetween(-before, after))}

    blocked_df = df.withColumn("block", floor_div("t", block_width))
    result = with_sliding_window(
        blocked_df, ["key"], ["t"], build_window_columns, before=before, after=after
    )
    assert values(result) == values(
        df.withColumns(build_window_columns(Window.partitionBy("key").orderBy("t")))
    )


@pytest.mark.parametrize("block_width", [1, 50, 10**6])
def test_asof_join_finds_latest_state_across_blocks(spark, block_width):
    state_times = make_irregular_timestamps(1, 100)
    event_times = [-5, *make_irregular_timestamps(2, 300)]
    states = make_df(
        spark, "key int, at bigint, since bigint", [(1, ts, ts) for ts in state_times]
    )
    events = make_df(
        spark,
        "key int, at bigint, id bigint",
        [(1, ts, ts) for ts in event_times] + [(2, 10**6, 0)],
    )
    expected = [
        (1, ts, [None, *state_times][bisect_right(state_times, ts)])
        for ts in event_times
    ] + [(2, 10**6, None)]
    join_inputs = (
        df.withColumn("block", floor_div("at", block_width))
        for df in (events.union(events), states)
    )
    assert (
        values(asof_join(*join_inputs, ["key"], "at", "id", crowded=None).drop("id"))
        == expected
    )


def test_exponential_averages_match_recurrence_over_long_history(spark):
    count, rng = 60_000, np.random.default_rng(0)
    bars = pd.DataFrame(
        {
            "t": np.array(make_irregular_timestamps(0, count)) * MINUTE,
            "c": np.exp(rng.normal(0, 1, count)),
        }
    )
    bars.loc[[0, 5000, 30_000], "c"] = 1e60
    bars = bars.assign(o=bars.c, h=bars.c * 1.1, l=bars.c * 0.8, v=1)
    stored_bars = make_df(
        spark, "stored_bars", bars.assign(timeframe="1min").to_dict("records")
    )
    result = (
        exponential_averages(checkpoint(stored_bars))
        .toArrow()
        .to_pandas()
        .sort_values("t")
    )

    price_ranges = [bars.h - bars.l, bars.h - bars.c.shift(), bars.l - bars.c.shift()]
    true_range = pd.concat(price_ranges, axis=1).abs().max(axis=1)
    np.testing.assert_allclose(
        result.ema_12, bars.c.ewm(span=12, adjust=False).mean(), rtol=1e-11
    )
    np.testing.assert_allclose(
        result.ema_26, bars.c.ewm(span=26, adjust=False).mean(), rtol=1e-11
    )
    np.testing.assert_allclose(
        result.atr_14, true_range.ewm(alpha=1 / 14, adjust=False).mean(), rtol=1e-11
    )


@pytest.mark.parametrize("limit, truncated", [(1, True), (2999, True), (3000, False)])
def test_earliest_bars_are_numbered_across_blocks(spark, limit, truncated):
    timestamps = [t * MINUTE for t in make_irregular_timestamps(0, 3000)]
    stored_bars = make_df(
        spark, "stored_bars", [{"timeframe": "1min", "t": t} for t in timestamps * 2]
    )
    expected = [
        (position, t, truncated) for position, t in enumerate(timestamps[:limit], 1)
    ]
    assert (
        values(earliest_bars(stored_bars, limit), "position", "t", "truncated")
        == expected
    )


def test_row_positions_are_contiguous_when_key_spans_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_row_positions(
            spark.range(1000).selectExpr("id < 900 AS key", "id"), ["key"], [desc("id")]
        )
    assert values(result, "id", "place", "total") == [
        (n, 899 - n, 900) for n in range(900)
    ] + [(n, 999 - n, 100) for n in range(900, 1000)]


def test_splitting_skewed_blocks_preserves_results(spark, odd_dir):
    ticks, stored_bars = read_tables(spark, odd_dir, "ticks", "stored_bars")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results = [
            (price_spikes(ticks, max_block_rows=30), bars_sql.PRICE_SPIKES),
            (
                rolling_statistics(stored_bars, max_block_rows=100),
                analytics_sql.ROLLING_STATISTICS,
            ),
            (
                exponential_averages(stored_bars, max_block_rows=100),
                analytics_sql.EXPONENTIAL_AVERAGES,
            ),
            (
                running_vwap(stored_bars, FIVE_MINUTES, max_block_rows=25),
                analytics_sql.RUNNING_VWAP,
            ),
        ]
        joined = with_last_closed_bar(
            ticks, current_bars(stored_bars), FIVE_MINUTES, max_block_rows=25
        )
    for result, sql in [*results, (joined, bars_sql.TRADES_WITH_LAST_BAR)]:
        assert_matches_sql(result, sql, odd_dir)

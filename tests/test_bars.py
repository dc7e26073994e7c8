"""Tests for building, rolling up and selecting bars."""

import math
from datetime import date

import pytest

from marketbars.functions.timeframes import FIVE_MINUTES, ONE_HOUR, Timeframe
from marketbars.operators.aggregate import bars_from_trades, roll_up, session_bars
from marketbars.operators.daily import adjusted_returns, daily_closes
from marketbars.operators.reports import failure_digests
from marketbars.queries import analytics, inputs
from marketbars.queries.bars import reconcile_splits
from marketbars.schemas import BAR
from tests.support import (
    DAY,
    MINUTE,
    assert_same_table,
    make_df,
    epoch_millis,
    parse_utc,
    values,
)


def test_timestamp_ties_break_by_seq_and_zero_volume_gives_null_vwap(spark):
    tied_ticks = [("00:00", -(2**63), 10.0, 1), ("00:00", 2**63 - 1, 12.0, 3)]
    ticks = [*tied_ticks, ("00:04:59", 3, 9.0, 4), ("00:05", 4, 11.0, 0)]
    rows = [
        {"ts": parse_utc(f"1970-01-01T{time}"), "seq": seq, "price": p, "size": size}
        for time, seq, p, size in ticks
    ]
    assert values(
        bars_from_trades(make_df(spark, "ticks", rows), FIVE_MINUTES), *BAR
    ) == [
        (0, 10.0, 12.0, 9.0, 9.0, 8, 10.25, 3),
        (300_000, 11.0, 11.0, 11.0, 11.0, 0, None, 1),
    ]


def test_rollup_matches_direct_aggregation_from_trades(spark, data_dir):
    trades = inputs.trades(spark, data_dir)
    rolled_up = roll_up(
        bars_from_trades(trades, FIVE_MINUTES), [(FIVE_MINUTES, ONE_HOUR)]
    )
    assert_same_table(rolled_up.toArrow(), bars_from_trades(trades, ONE_HOUR).toArrow())


def test_non_nested_timeframes_aggregate_in_single_pass(spark, data_dir):
    trades = inputs.trades(spark, data_dir)
    timeframes = (Timeframe(7, "minute"), Timeframe(5, "hour"))
    first, second = (bars_from_trades(trades, timeframe) for timeframe in timeframes)
    assert_same_table(
        bars_from_trades(trades, *timeframes).toArrow(), first.union(second).toArrow()
    )


def test_rollup_rejects_non_nested_timeframes(spark):
    with pytest.raises(ValueError, match="do not nest"):
        roll_up(
            make_df(spark, "stored_bars", []),
            [(Timeframe(1, "week"), Timeframe(1, "month"))],
        )


def test_regular_hours_follow_daylight_saving(spark):
    friday = ["2025-10-31T13:30", "2025-10-31T19:55"]
    monday = ["2025-11-03T14:30"]
    off_hours = [
        "2025-10-31T13:25",
        "2025-10-31T20:00",
        "2025-11-01T15:00",
        "2025-11-03T13:30",
    ]
    bars = make_df(
        spark,
        "stored_bars",
        [{"t": epoch_millis(ts)} for ts in friday + monday + off_hours],
    )
    assert values(session_bars(bars), "string(day)", "bars") == [
        ("2025-10-31", 2),
        ("2025-11-03", 1),
    ]


def test_split_alone_gives_growth_factor_of_one(spark):
    closes = {"2024-01-09": 100.0, "2024-01-10": 25.0}
    stored_bars = make_df(
        spark,
        "stored_bars",
        [{"t": epoch_millis(day), "c": close} for day, close in closes.items()],
    )
    splits = [
        (1, date(2024, 1, 10), 2.0),
        (2, date(2024, 1, 10), 4.0),
        (3, date(2024, 1, 10), 0.0),
    ]
    rows = [
        dict(zip(("split_id", "ex_day", "ratio"), split))
        for split in [*splits, (4, date(2030, 1, 1), 9.0)]
    ]
    returns = adjusted_returns(
        daily_closes(stored_bars), make_df(spark, "splits", rows), date(2024, 1, 31)
    )
    assert values(returns, "adjusted_close", "growth") == [(25.0, None), (25.0, 1.0)]


def make_flat_bars(ticker, closes, step=DAY, **overrides):
    return [
        {"ticker": ticker, "t": 4 * DAY + i * step, "row_no": i}
        | dict.fromkeys("ohlc", close)
        | overrides
        for i, close in enumerate(closes)
        if close
    ]


def test_reconcile_splits_classifies_splits_and_price_jumps(run):
    closes = {
        "SPLIT": [8, 4],
        "ADJUSTED": [8, 8],
        "WRONG": [8, 1],
        "SPIKE": [8, 80, 8],
        "CRASH": [8, 2, 1],
    }
    stored_bars = [
        bar
        for ticker, prices in closes.items()
        for bar in make_flat_bars(ticker, prices)
    ]
    splits = [
        {"split_id": n, "ticker": t, "ex_day": date(1970, 1, 6), "ratio": 2.0}
        for n, t in zip(range(3), closes)
    ]
    assert values(
        run(reconcile_splits, stored_bars=stored_bars, splits=splits),
        "ticker",
        "ratio",
        "status",
    ) == [
        ("ADJUSTED", 2.0, "not_in_prices"),
        *[("CRASH", None, "unexplained")] * 2,
        *[("SPIKE", None, "spike")] * 2,
        ("SPLIT", 2.0, "confirmed"),
        ("WRONG", 2.0, "mismatch"),
    ]


def test_portfolios_avoid_lookahead_and_give_delisted_holdings_zero_return(run):
    closes = {"UP": [1, 1, 1, 1, 4, 1, 3], "FLAT": [1, 1, 1, 1, 1, 2, None]}
    stored_bars = [
        bar
        for ticker, prices in closes.items()
        for bar in make_flat_bars(ticker, prices, step=7 * DAY)
    ]
    weekly_results = run(
        analytics.backtest_momentum_portfolios, stored_bars=stored_bars, splits=[]
    )
    assert values(
        weekly_results, "string(week)", "quintile", "entered", "growth", "wealth"
    ) == [
        ("1970-02-09", 1, 1, 0.25, 0.25),
        ("1970-02-09", 3, 1, 2.0, 2.0),
        ("1970-02-16", 1, 1, 1.0, 0.25),
        ("1970-02-16", 3, 1, 3.0, 6.0),
    ]


def test_realized_measures_skip_invalid_bars_and_days_with_one_return(run):
    intraday_bars = make_flat_bars(
        "A", [1, math.e**2, -1, math.e], step=MINUTE, timeframe="1min"
    )
    stored_bars = intraday_bars + make_flat_bars(
        "B", [1, 2], step=MINUTE, timeframe="1min"
    )
    (measures,) = values(run(analytics.realized_risk_measures, stored_bars=stored_bars))
    illiquidity = (2 / math.e**2 + 1 / math.e) / 2
    assert measures[5:] == pytest.approx(
        (2, 5, 1, math.pi, 1 + math.e + math.e**2, illiquidity)
    )


def test_digest_lists_six_failures_but_truncates_seven_to_five(spark):
    rows = [
        {
            "result_id": run_id * 10 + n,
            "run_id": run_id,
            "ticker": f"T{n}",
            "ok": False,
            "reason": "e",
        }
        for run_id in (6, 7)
        for n in range(1, run_id + 1)
    ]
    assert values(failure_digests(make_df(spark, "job_results", rows * 2))) == [
        (6, 6, "T1: e; T2: e; T3: e; T4: e; T5: e; T6: e"),
        (7, 7, "T1: e; T2: e; T3: e; T4: e; T5: e (+2 more)"),
    ]

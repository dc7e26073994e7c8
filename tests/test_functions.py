"""Tests for the number, date, timeframe and symbol functions."""

import math
import random
import struct
from datetime import date

import numpy as np
import pytest

from marketbars.functions.days import day_of, parse_day, years_before
from marketbars.functions.numbers import floor_div, plain_decimal
from marketbars.functions.symbols import WHITE_SPACE, first_occurrences
from marketbars.functions.timeframes import Timeframe
from tests.support import DAY, make_df, epoch_millis, values


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(0)
    numbers = [
        0.0,
        100.0,
        100.5,
        0.00001234,
        2e-3,
        1e7,
        2e23,
        1e23,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    numbers += [2.0**exponent for exponent in range(-70, 70)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-12, 25) for _ in range(3000)]
    numbers += [
        round(rng.random(), 4) * 10.0 ** rng.randrange(-9, 22) for _ in range(3000)
    ]
    numbers += filter(math.isfinite, struct.unpack("2000d", rng.randbytes(16000)))
    formatted = (
        make_df(spark, "x double", zip(numbers))
        .select("x", plain_decimal("x"))
        .collect()
    )
    assert [
        (x, text)
        for x, text in formatted
        if text != np.format_float_positional(x, trim="-")
    ] == []


def test_plain_decimal_formats_nan_and_infinity(spark):
    non_finite_df = make_df(spark, "x double", [(math.nan,), (math.inf,), (-math.inf,)])
    assert values(non_finite_df.select(plain_decimal("x"))) == [
        ("+Inf",),
        ("-Inf",),
        ("NaN",),
    ]


def test_floor_div_rounds_down_without_precision_loss(spark):
    numbers = [-7, -6, -1, 0, 5, 2**62 + 1]
    quotients = make_df(spark, "x bigint", zip(numbers)).select("x", floor_div("x", 3))
    assert values(quotients) == [(x, x // 3) for x in numbers]


def test_day_of_uses_utc_and_handles_pre_epoch_timestamps(spark):
    timestamps = make_df(
        spark, "t bigint", [(-1,), (0,), (DAY - 1,), (DAY,)]
    ).withColumn("day", day_of("t"))
    assert values(timestamps, "string(day)") == [
        "1969-12-31",
        "1970-01-01",
        "1970-01-01",
        "1970-01-02",
    ]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-09",
        " 2024-02-09",
        "2024-02-09\n",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    days = (
        make_df(spark, "text string", zip(date_strings))
        .select(parse_day("text"))
        .dropna()
    )
    assert values(days) == [(date(2024, 2, 29),)]


def test_years_before_maps_leap_day_to_march_first_in_non_leap_year():
    assert years_before(date(2024, 2, 29), 2) == date(2022, 3, 1)
    assert years_before(date(2024, 2, 29), 4) == date(2020, 2, 29)


def test_symbols_are_normalized_and_deduplicated_in_order(spark):
    symbols = [
        " msft",
        f"{WHITE_SPACE}AAPL{WHITE_SPACE}",
        "",
        None,
        "Msft",
        "straße",
        "\N{ZERO WIDTH SPACE}",
    ]
    normalized = make_df(spark, "symbols array<string>", [(symbols,)]).selectExpr(
        first_occurrences("symbols")
    )
    assert normalized.first()[0] == ["MSFT", "AAPL", "STRASSE", "\N{ZERO WIDTH SPACE}"]


@pytest.mark.parametrize(
    "multiplier, timespan", [(0, "minute"), (-1, "day"), (10_000, "day"), (1, "second")]
)
def test_rejects_invalid_timeframes(multiplier, timespan):
    with pytest.raises(ValueError):
        Timeframe(multiplier, timespan)


@pytest.mark.parametrize("label", ["05min", "1D", "30sec", "min", "1d\n"])
def test_rejects_invalid_timeframe_labels(label):
    with pytest.raises(ValueError):
        Timeframe.parse(label)


@pytest.mark.parametrize(
    "finer, coarser, nests",
    [
        ("5min", "1h", True),
        ("7min", "1h", False),
        ("1h", "5min", False),
        ("1d", "2wk", True),
        ("7d", "1wk", False),
        ("1wk", "2wk", True),
        ("1wk", "1mo", False),
        ("6h", "3mo", True),
        ("2mo", "3mo", False),
    ],
)
def test_timeframe_nesting(finer, coarser, nests):
    assert Timeframe.parse(finer).nests_in(Timeframe.parse(coarser)) is nests


@pytest.mark.parametrize(
    "label, time, start",
    [
        ("5min", "2024-01-01T00:04:59.999", "2024-01-01"),
        ("1wk", "2024-01-07T23:59", "2024-01-01"),
        ("2wk", "1970-01-04", "1969-12-22"),
        ("3mo", "2024-06-30T23:00", "2024-04-01"),
        ("5mo", "1969-12-31", "1969-08-01"),
    ],
)
def test_bucket_starts(spark, label, time, start):
    bucket = make_df(spark, "t bigint", [(epoch_millis(time),)]).select(
        Timeframe.parse(label).bucket_start("t")
    )
    assert bucket.first()[0] == epoch_millis(start)

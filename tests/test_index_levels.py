"""Tests that index levels are independent of partitioning and that the task count scales with the workload."""

from datetime import date, timedelta

import numpy as np
import pytest

from marketbars.operators.daily import index_levels
from marketbars.schemas import INSTRUMENT_DDL
from tests.support import make_df, values


@pytest.mark.parametrize("returns_per_task", [10, 25])
def test_task_count_scales_with_member_days_even_if_one_index_exceeds_task_size(
    spark, returns_per_task
):
    growth_factors = np.random.default_rng(0).choice([0.9, 1.0, 1.1], size=(5, 5))
    days = [date(2024, 1, 1) + timedelta(i) for i in range(5)]
    rows = [
        ("s", "c", f"T{i}", days[day], growth, np.log(growth))
        for (i, day), growth in np.ndenumerate(growth_factors)
    ]
    returns = make_df(
        spark, f"{INSTRUMENT_DDL}, day date, growth double, log_return double", rows
    )
    index_sizes = {None: 5, **{index: 1 + index % 5 for index in range(20)}}
    member_rows = [
        (index, "s", "c", f"T{i}")
        for index, size in index_sizes.items()
        for i in (*range(size), 99)
    ]
    members = make_df(spark, f"index int, {INSTRUMENT_DDL}", member_rows)

    levels = index_levels(members, returns, returns_per_task=returns_per_task)
    assert (
        levels.rdd.getNumPartitions()
        >= sum(index_sizes.values()) * len(days) / returns_per_task
    )
    assert values(levels) == [
        (
            index,
            day,
            size,
            (daily_growth > 1).sum(),
            (daily_growth < 1).sum(),
            pytest.approx(100 * level),
        )
        for index, size in index_sizes.items()
        for day, daily_growth, level in zip(
            days, growth_factors[:size].T, growth_factors[:size].mean(axis=0).cumprod()
        )
    ]

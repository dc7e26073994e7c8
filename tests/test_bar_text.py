"""Test that CSV lines are formatted once and correctly, whether or not Spark can format the values natively."""

import math

from marketbars.functions.bar_text import bar_to_csv
from tests.support import make_df, values


def test_bar_to_csv_formats_values_exactly_without_repeated_casts(spark):
    expected_text = {
        100.0: "100",
        -100.5: "-100.5",
        0.001: "0.001",
        0.00001234: "0.00001234",
        1e7: "10000000",
        1234567.12345678: "1234567.12345678",
        0.1 + 0.2: "0.30000000000000004",
        math.nan: "NaN",
        -math.inf: "-Inf",
    }
    cases = [(c, text, n) for c, text in expected_text.items() for n in (0, 10**18)]
    bars = make_df(
        spark, "stored_bars", [{"t": -1, "c": c, "n": n} for c, _, n in cases]
    )
    lines = values(bars.select(bar_to_csv().alias("line")), "line")
    assert lines == sorted(f"-1,10,10,10,{text},1,0,{n}" for _, text, n in cases)
    assert str(bar_to_csv()).count("string(coalesce(c, 0))") == 1

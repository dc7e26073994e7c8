"""Technical indicators per series, computed from the latest version of each stored bar."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from marketbars.functions.days import day_of
from marketbars.functions.numbers import floor_div, is_positive_finite
from marketbars.functions.timeframes import Timeframe
from marketbars.operators.bars import current_bars_in_blocks, is_valid_bar
from marketbars.operators.blocks import (
    MAX_BLOCK_ROWS,
    detect_skewed_blocks,
    deduplicate_in_blocks,
    with_running_sums,
    with_sliding_window,
)
from marketbars.operators.ordered import cumulative_frame
from marketbars.schemas import INSTRUMENT, SERIES, VERSION

# Maximum orders of magnitude spanned by the weights within one segment of an exponential average.
_SEGMENT_DECADES = 40
# Orders of magnitude between the largest and smallest double. Weights that decay further have no effect.
_DOUBLE_DECADES = 640


def rolling_statistics(
    stored_bars: DataFrame,
    *,
    length: int = 20,
    deviations: float = 2.0,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute the moving average, Bollinger bands, price channel and mean volume over the last `length` valid bars."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "seen": count("*").over(frame),
            "mean_c": avg("c").over(frame),
            "spread": stddev_pop("c").over(frame) * deviations,
            "highest_h": F.max("h").over(frame),
            "lowest_l": F.min("l").over(frame),
            "mean_v": avg("v").over(frame),
        }

    valid_bars = current_bars_in_blocks(stored_bars, max_block_rows).filter(
        is_valid_bar()
    )
    windowed = with_sliding_window(
        valid_bars, SERIES, ["t"], build_metrics, before=length - 1
    )
    return windowed.filter(col("seen") == length).select(
        *SERIES,
        "t",
        "mean_c",
        (col("mean_c") + col("spread")).alias("upper_band"),
        (col("mean_c") - col("spread")).alias("lower_band"),
        "highest_h",
        "lowest_l",
        "mean_v",
    )


def running_vwap(
    stored_bars: DataFrame,
    timeframe: Timeframe,
    *,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute cumulative volume and VWAP since the start of the UTC day for the bars of an intraday timeframe."""
    by_day = stored_bars.filter(col("timeframe") == timeframe.label).withColumn(
        "block", day_of("t")
    )
    skewed_blocks = detect_skewed_blocks(by_day, INSTRUMENT, max_block_rows)
    deduplicated = deduplicate_in_blocks(
        by_day, INSTRUMENT, ["t"], VERSION, crowded=skewed_blocks
    )
    valid_bars = deduplicated.filter(
        expr("t > 0 AND v >= 0") & is_positive_finite("c")
    ).withColumn("day", day_of("t"))
    price = when(is_positive_finite("vw"), col("vw")).otherwise(col("c"))
    amounts = {"day_volume": col("v"), "turnover": price * col("v")}
    totals = with_running_sums(
        valid_bars,
        [*INSTRUMENT, "day"],
        ["t"],
        amounts,
        one_block=skewed_blocks is None,
    )
    return totals.select(
        *INSTRUMENT,
        "t",
        "day_volume",
        try_divide("turnover", "day_volume").alias("day_vwap"),
    )


def exponential_averages(
    stored_bars: DataFrame,
    *,
    ema_spans: Sequence[int] = (12, 26),
    atr_span: int = 14,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute exponential moving averages of the close (`ema_N`) and true range (`atr_N`) over full histories.

    The recurrence `y = d * y_prev + (1 - d) * x` is linear in its initial value, so each series is split into
    segments that are averaged in parallel starting from zero. One summary row per segment is then used to derive
    each segment's true initial value, which is added back with weight `d ** step`.
    """
    if min(*ema_spans, atr_span) < 2:
        raise ValueError("an exponential average needs a span of at least 2 bars")
    atr_col = f"atr_{atr_span}"
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in ema_spans} | {
        atr_col: 1 - 1 / atr_span
    }
    block_keys = [*SERIES, "block"]
    segment_keys = [*SERIES, "block", "segment"]

    segment_size = int(_SEGMENT_DECADES / -math.log10(min(decays.values())))
    row_index = row_number().over(Window.partitionBy(*block_keys).orderBy("t")) - 1
    segment_window = Window.partitionBy(*segment_keys).orderBy("t")
    segmented = (
        current_bars_in_blocks(stored_bars, max_block_rows)
        .filter(is_valid_bar())
        .withColumns(
            {
                "segment": floor_div(row_index, segment_size).cast("int"),
                "step": row_index % segment_size,
            }
        )
        .withColumn("true_range", _true_range(lag("c").over(segment_window)))
    )

    def partial_average(name: str) -> Column:
        """Return the average excluding the segment's first bar, whose true range depends on the previous segment."""
        value = col("true_range" if name == atr_col else "c")
        weight = F.pow(decays[name], "step")
        total = F.sum(when(col("step") > 0, value / weight).otherwise(0.0)).over(
            cumulative_frame(segment_window)
        )
        return total * weight * (1 - decays[name])

    partials = segmented.withColumns({name: partial_average(name) for name in decays})
    initial = col("firsts")[col("segment")]
    emas = (
        (col(name) + initial[name] * F.pow(decay, "step")).alias(name)
        for name, decay in decays.items()
    )
    return partials.join(
        _segment_initial_averages(partials, decays, atr_col), block_keys
    ).select(*SERIES, "t", *emas)


def _true_range(previous_close: Column) -> Column:
    high, low = col("h"), col("l")
    return greatest(
        F.abs(high - low), F.abs(high - previous_close), F.abs(low - previous_close)
    )


def _segment_initial_averages(
    partials: DataFrame, decays: dict[str, float], atr_col: str
) -> DataFrame:
    """Return, per block, the averages at each segment's first bar (`firsts`), including decayed earlier segments."""
    summaries = partials.groupBy(*SERIES, "block", "segment").agg(
        count("*").alias("bars"),
        max_by("c", "step").alias("last_c"),
        *(min_by(name, "step").alias(name) for name in ("h", "l", "c")),
        *(max_by(name, "step").alias(name) for name in decays),
    )
    series_window = Window.partitionBy(*SERIES).orderBy("block", "segment")
    with_offsets = summaries.withColumns(
        {
            "start": F.sum("bars").over(cumulative_frame(series_window)) - col("bars"),
            "true_range": _true_range(lag("last_c").over(series_window)),
        }
    )
    start = col("start")
    last_step = col("bars") - 1

    def first_bar_term(name: str) -> Column:
        value = col("true_range" if name == atr_col else "c")
        return when(start == 0, value).otherwise(value * (1 - decays[name]))

    contribution = struct(
        (start + last_step).alias("end"),
        *(
            (col(name) + first_bar_term(name) * F.pow(d, last_step)).alias(name)
            for name, d in decays.items()
        ),
    )
    horizon = math.ceil(
        (_DOUBLE_DECADES + _SEGMENT_DECADES) / -math.log10(max(decays.values()))
    )
    lookback_window = (
        Window.partitionBy(*SERIES).orderBy("start").rangeBetween(-horizon, -1)
    )

    def initial_average(name: str) -> Column:
        return aggregate(
            "past",
            first_bar_term(name),
            lambda acc, segment: acc
            + segment[name] * F.pow(decays[name], start - segment["end"]),
        ).alias(name)

    with_history = with_offsets.withColumn(
        "past", collect_list(contribution).over(lookback_window)
    )
    initial_values = with_history.withColumn(
        "first", struct("segment", *map(initial_average, decays))
    )
    return initial_values.groupBy(*SERIES, "block").agg(
        sort_array(collect_list("first")).alias("firsts")
    )

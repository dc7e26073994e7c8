"""Split date ranges into chunks within the vendor's limits and build requests for them.

A range is a row with the dates `from_day` and `to_day`, both inclusive.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    substring_index,
    trunc,
    unix_date,
    xxhash64,
)

from marketbars.functions.days import end_ms, start_ms
from marketbars.functions.numbers import floor_div
from marketbars.functions.timeframes import (
    has_valid_label,
    label_multiplier,
    label_timespan,
    label_units_per_day,
)
from marketbars.operators.ordered import preceding_frame, cumulative_frame
from marketbars.schemas import SERIES

# The vendor's limit on bars per reply, the longest chunk we request, and the URL template for a chunk, which takes
# the ticker, multiplier, timespan, and first and last millisecond.
MAX_BARS_PER_REPLY = 50_000
MAX_CHUNK_DAYS = 730
BAR_REQUEST = f"/v2/aggs/ticker/%s/range/%d/%s/%d/%d?adjusted=true&limit={MAX_BARS_PER_REPLY}&sort=asc"

# Bin size for range joins, in days.
PERIOD_DAYS = 32


def split_into_chunks(ranges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split each series' range into chunks whose bars fit in a single reply.

    Chunks are contiguous to the millisecond. A reversed range produces no chunks. Additional input columns are
    kept only if listed in `passthrough_cols`.
    """
    days_per_reply = floor_div(
        label_multiplier() * MAX_BARS_PER_REPLY, label_units_per_day()
    )
    chunk_days = greatest(lit(1), least(days_per_reply, lit(MAX_CHUNK_DAYS))).cast(
        "int"
    )
    offsets = "sequence(0, datediff(to_day, from_day), chunk_days)"
    return (
        ranges.filter("from_day <= to_day")
        .withColumn("chunk_days", chunk_days)
        .selectExpr("*", f"posexplode({offsets}) AS (chunk_no, offset)")
        .selectExpr(
            *SERIES,
            "chunk_no",
            "int(datediff(to_day, from_day) div chunk_days + 1) AS chunk_count",
            "from_day + offset AS from_day",
            "least(from_day + (offset + chunk_days - 1), to_day) AS to_day",
            *passthrough_cols,
        )
        .withColumns({"from_ms": start_ms("from_day"), "to_ms": end_ms("to_day")})
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each series' overlapping or adjacent ranges. Window partitions are bounded to one row per start date."""
    longest = (
        ranges.filter("from_day <= to_day")
        .groupBy(*SERIES, "from_day")
        .agg(F.max("to_day").alias("to_day"))
    )
    window = Window.partitionBy(*SERIES).orderBy("from_day")
    return (
        longest.withColumn(
            "apart",
            datediff("from_day", F.max("to_day").over(preceding_frame(window))) > 1,
        )
        .withColumn("stretch", count_if("apart").over(cumulative_frame(window)))
        .groupBy(*SERIES, "stretch")
        .agg(F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"))
        .drop("stretch")
    )


def split_multi_range_jobs(ranges: DataFrame) -> DataFrame:
    """Like `split_into_chunks`, but accept multiple ranges per series and number their chunks as one job."""
    series_window = Window.partitionBy(*SERIES)
    chunk_numbering = {
        "chunk_no": row_number().over(series_window.orderBy("from_day")) - 1,
        "chunk_count": count("*").over(series_window).cast("int"),
    }
    return split_into_chunks(
        merge_ranges(ranges.filter(has_valid_label()))
    ).withColumns(chunk_numbering)


def clamp_to_settled(chunks: DataFrame, today: date) -> DataFrame:
    """Clamp each chunk's end date to yesterday (`settled_to`) and drop chunks with no settled days.

    The vendor returns delayed data for a day that is still open.
    """
    settled_to = least(col("to_day"), lit(today - timedelta(days=1)))
    return chunks.filter(col("from_day") <= settled_to).withColumns(
        {
            "settled_to": settled_to,
            "to_ms": end_ms(settled_to),
            "clamped": settled_to != col("to_day"),
        }
    )


def lane_for(num_lanes: int, *keys: Column | str) -> Column:
    """Hash a key to a lane, the index of the credential used for its calls. Credentials never appear in a column."""
    if num_lanes < 1:
        raise ValueError(f"at least one lane is required, not {num_lanes}")
    return pmod(xxhash64(*keys), lit(num_lanes))


def with_requests(chunks: DataFrame, num_lanes: int) -> DataFrame:
    """Add each chunk's `request` URL and `lane`. All chunks of a series share a lane."""
    request = format_string(
        BAR_REQUEST, "ticker", label_multiplier(), label_timespan(), "from_ms", "to_ms"
    )
    return chunks.withColumns(
        {"request": request, "lane": lane_for(num_lanes, *SERIES)}
    )


def lane_workloads(requests: DataFrame, delay_seconds: float) -> DataFrame:
    """Count series and requests per lane, and estimate the minimum `seconds` needed given a delay after each call."""
    series_count = count_if(col("chunk_no") == 0).alias("series")
    lane_counts = requests.groupBy("lane").agg(
        series_count, count("*").alias("requests")
    )
    return lane_counts.withColumn("seconds", col("requests") * float(delay_seconds))


def period_index(day: Column | str) -> Column:
    """Return the index of the period containing `day`."""
    return floor_div(unix_date(day), PERIOD_DAYS).cast("int")


def explode_into_periods(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per overlapping `period`, with its dates clipped to that period.

    This turns a range join into an equi-join. A reversed range produces no rows.
    """
    exploded = ranges.filter(col("from_day") <= col("to_day")).withColumn(
        "period", explode(sequence(period_index("from_day"), period_index("to_day")))
    )
    start = date_from_unix_date(col("period") * PERIOD_DAYS)
    end = date_add(start, PERIOD_DAYS - 1)
    return exploded.withColumns(
        {"from_day": greatest("from_day", start), "to_day": least("to_day", end)}
    )


def monthly_day_masks(ranges: DataFrame) -> DataFrame:
    """Return one row per series and `month` its ranges overlap, with its `first_day` and a bitmask of `wanted` days.

    Bit d represents day d of the month. Reversed ranges are ignored.
    """
    month_diff = (
        "(year(to_day) - year(from_day)) * 12 + month(to_day) - month(from_day)"
    )
    mask = "shiftleft(2L, day(least(to_day, last_day(first_day)))) - shiftleft(1L, day(greatest(from_day, first_day)))"
    return (
        ranges.filter("from_day <= to_day")
        .selectExpr(
            *SERIES, "from_day", "to_day", f"explode(sequence(0, {month_diff})) AS step"
        )
        .withColumn("first_day", add_months(trunc("from_day", "month"), "step"))
        .groupBy(*SERIES, "first_day")
        .agg(expr(f"bit_or({mask})").alias("wanted"))
        .withColumn("month", substring_index(col("first_day").cast("string"), "-", 2))
    )

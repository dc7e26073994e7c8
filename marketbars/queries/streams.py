"""Streaming jobs run by replaying stored tables.

Each table is replayed in several batches. The job stops after each batch and resumes from its checkpoints for the
next. `out_dir` must be a new directory. To stream from a live directory instead, see `marketbars.streaming.base`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from marketbars.session import resolve_output_folder
from marketbars.sources.tables import read_table
from marketbars.streaming.ingest import IncrementalIngest
from marketbars.streaming.monitoring import LaneErrors, LiveWatermarks, RunProgress
from marketbars.streaming.replay import replay
from marketbars.streaming.rollup import LiveRollup
from marketbars.streaming.trades import PriceBoard, SettledBars, TradingSessions


def ingest_incremental(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest responses incrementally across restarts: store bars, record outcomes and advance watermarks."""
    responses = read_table(spark, data_dir, "bar_responses")
    return replay(
        responses,
        unix_micros("received_at"),
        IncrementalIngest,
        resolve_output_folder(spark, out_dir),
    )


def stream_watermarks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Track the latest completed day of each series from a stream of job results."""
    results = read_table(spark, data_dir, "job_results")
    return replay(
        results, col("result_id"), LiveWatermarks, resolve_output_folder(spark, out_dir)
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report each run's cumulative progress per 15-minute window from a stream of job results."""
    results = read_table(spark, data_dir, "job_results")
    return replay(
        results, col("result_id"), RunProgress, resolve_output_folder(spark, out_dir)
    )


def stream_lane_errors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count each credential's calls, rate-limited responses and errors over a 15-minute sliding window."""
    responses = read_table(spark, data_dir, "bar_responses").drop("body", "error")
    return replay(
        responses, col("response_id"), LaneErrors, resolve_output_folder(spark, out_dir)
    )


def stream_settled_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish finalized five-minute bars from a trade stream, and route late trades to a separate output."""
    ticks = read_table(spark, data_dir, "ticks")
    return replay(
        ticks,
        unix_micros("reported_at"),
        SettledBars,
        resolve_output_folder(spark, out_dir),
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Track each instrument's latest trade and that day's high, low and volume."""
    ticks = read_table(spark, data_dir, "ticks")
    return replay(
        ticks,
        unix_micros("reported_at"),
        PriceBoard,
        resolve_output_folder(spark, out_dir),
    )


def stream_trading_spells(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each instrument's trade stream, so that halts and outages appear as gaps between sessions."""
    ticks = read_table(spark, data_dir, "ticks")
    return replay(
        ticks,
        unix_micros("reported_at"),
        TradingSessions,
        resolve_output_folder(spark, out_dir),
    )


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain an hourly rollup as new and restated five-minute bars arrive."""
    bars = read_table(spark, data_dir, "stored_bars").filter("timeframe = '5min'")
    return replay(
        bars, col("run_id"), LiveRollup, resolve_output_folder(spark, out_dir)
    )

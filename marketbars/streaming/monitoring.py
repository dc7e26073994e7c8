"""Live crawl metrics, computed from streams of job results and vendor responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from marketbars.operators.ordered import cumulative_frame
from marketbars.operators.watermarks import candidate_watermark
from marketbars.schemas import SERIES, SERIES_DDL
from marketbars.sinks.tables import KeyedTable
from marketbars.streaming.base import StreamJob, IncrementalAggregationJob


class LiveWatermarks(StreamJob):
    """Tracks the latest completed day per series. Duplicates do not affect a maximum, so no ids are stored."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        self.table = KeyedTable(
            self.spark, f"{folder}/table", f"{SERIES_DDL}, last_day date", SERIES
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        watermarks = (
            self.stream.filter("ok")
            .groupBy(*SERIES)
            .agg(F.max(candidate_watermark()).alias("last_day"))
        )
        return {
            "table": watermarks.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()


class RunProgress(IncrementalAggregationJob):
    """Tracks each run's cumulative totals at the end of every 15-minute window that has results.

    The table stores per-window counts, so a late result updates only one row; `read` computes the running totals.
    """

    key = ("run_id", "window_end_ms")
    id_column = "result_id"

    def counted(self) -> DataFrame:
        return self.stream.select("result_id", "run_id", "finished_at", "ok", "bars")

    def shares(self, df: DataFrame) -> DataFrame:
        return df.withColumn("quarter", window("finished_at", "15 minutes")).selectExpr(
            "run_id",
            "unix_millis(quarter.end) AS window_end_ms",
            "1L AS done",
            "bigint(ok) AS succeeded",
            "bigint(NOT ok) AS failed",
            "IF(ok, bars, 0) AS bars",
        )

    def read(self) -> DataFrame:
        cumulative_window = cumulative_frame(
            Window.partitionBy("run_id").orderBy("window_end_ms")
        )
        running_totals = (
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("done", "succeeded", "failed", "bars")
        )
        return self.table.read().select(*self.key, *running_totals)


class LaneErrors(IncrementalAggregationJob):
    """Counts calls and errors per credential over 15-minute windows that slide every 5 minutes."""

    key = ("lane", "window_start_ms")
    id_column = "response_id"

    def counted(self) -> DataFrame:
        return self.stream.select("response_id", "lane", "http_status", "received_at")

    def shares(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "quarter", window("received_at", "15 minutes", "5 minutes")
        ).selectExpr(
            "lane",
            "unix_millis(quarter.start) AS window_start_ms",
            "1L AS calls",
            "bigint(http_status <=> 429) AS rate_limited",
            "bigint(http_status IS NULL) AS transport_errors",
            "bigint((http_status NOT IN (200, 429)) IS TRUE) AS other_errors",
        )

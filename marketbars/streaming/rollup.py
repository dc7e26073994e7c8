"""Incrementally roll up a stream of bars and their restatements to a coarser timeframe."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from marketbars.functions.days import day_of
from marketbars.functions.timeframes import FIVE_MINUTES, ONE_HOUR, Timeframe
from marketbars.operators.aggregate import roll_up
from marketbars.operators.bars import current_bars, is_valid_bar
from marketbars.schemas import BAR_DDL, BAR_KEY, INSTRUMENT, SERIES, SERIES_DDL, TABLES
from marketbars.sinks.tables import KeyedTable, TieredTable
from marketbars.streaming.base import StreamJob


class LiveRollup(StreamJob):
    """Recomputes the coarse bars affected by each batch.

    A restatement can lower a high or invalidate a bar, which a running aggregate cannot handle. Instead, the fine
    bars are stored in a table partitioned by day, and a batch reads only the partitions of its own buckets.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        finer: Timeframe = FIVE_MINUTES,
        coarser: Timeframe = ONE_HOUR,
    ) -> None:
        super().__init__(stream, folder)
        self.finer, self.coarser = finer, coarser
        fine_ddl = f"{TABLES['stored_bars']}, bucket bigint, day int"
        self._fine = TieredTable(
            self.spark, f"{folder}/fine", fine_ddl, partition_by=["day"]
        )
        self._coarse = KeyedTable(
            self.spark, f"{folder}/coarse", f"{SERIES_DDL}, {BAR_DDL}", BAR_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"rollup": self.stream.writeStream.foreachBatch(self.apply)}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch of stored bars. Reapplying the last batch is idempotent."""
        fine_bars = batch.filter(
            (col("timeframe") == self.finer.label) & (col("t") > 0)
        )
        bucketed = fine_bars.withColumn("bucket", self.coarser.bucket_start("t"))
        new_bars = bucketed.withColumn(
            "day", coalesce(unix_date(day_of("bucket")), lit(0))
        )
        # Safe to collect: the result is bounded by the number of calendar days.
        if not (
            days := [day for (day,) in new_bars.select("day").distinct().collect()]
        ):
            return
        self._fine.append(new_bars, batch_id)
        affected_buckets = new_bars.select(*INSTRUMENT, "bucket").distinct()
        bar_versions = self._fine.read(*days).join(
            affected_buckets, affected_buckets.columns, "left_semi"
        )
        coarse_bars = roll_up(
            current_bars(bar_versions).filter(is_valid_bar()),
            [(self.finer, self.coarser)],
        )
        # A bucket with no valid bars left gets a row of nulls, which acts as a tombstone for its previous bar.
        keys = affected_buckets.select(
            *INSTRUMENT, lit(self.coarser.label), "bucket"
        ).toDF(*SERIES, "t")
        self._coarse.upsert(keys.join(coarse_bars, keys.columns, "left"))
        self._fine.fold()

    def compact(self) -> None:
        """Compact each day partition of the fine bars into one folder. Safe while the job is running."""
        self._fine.compact()

    def read(self) -> DataFrame:
        return self._coarse.read().filter("c IS NOT NULL")

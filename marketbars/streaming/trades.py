"""Streaming jobs on the trade feed."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lag,
    least,
    lit,
    max_by,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from marketbars.functions.days import MINUTE_MS, month_of
from marketbars.functions.evaluation import let
from marketbars.functions.numbers import floor_div
from marketbars.functions.timeframes import EPOCH_ALIGNED_MS, FIVE_MINUTES, Timeframe
from marketbars.operators.aggregate import finalize_bars, trade_aggregates, trade_order
from marketbars.operators.ordered import latest, cumulative_frame
from marketbars.operators.ticks import TRADE_COLUMNS, is_valid_tick, trade_day
from marketbars.schemas import BAR_DDL, INSTRUMENT, SERIES_DDL, TABLES
from marketbars.sinks.tables import KeyedTable, TieredTable
from marketbars.streaming.base import StreamJob, IncrementalAggregationJob

log = logging.getLogger(__name__)

QUARANTINE_REASONS = ("unusable", "late", "missed")
# Each state row holds a bar's trades for a range of this many sequence numbers, which bounds the row size.
_SEQS_PER_ROW = 2**18


class SettledBars(StreamJob):
    """Append each bar once the watermark, which lags the feed by `grace_ms`, reaches its end. Bars are never updated.

    Every tick is accounted for. A tick is quarantined as `unusable` if it fails validation, as `late` if it is reported
    more than `grace_ms` after its trade, or as `missed` if its file arrives after its bar has closed, even if it is a
    duplicate. All other ticks are aggregated. The event time used for the watermark is capped at `reported_at`, so a
    future-dated tick cannot close windows early and stays in state until its own window closes.

    Each micro-batch commits its bars, quarantined ticks and metrics atomically.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        timeframe: Timeframe = FIVE_MINUTES,
        grace_ms: int = 10 * MINUTE_MS,
    ) -> None:
        if timeframe.timespan not in EPOCH_ALIGNED_MS:
            raise ValueError(
                f"settled bars span minutes, hours or days, not {timeframe.label}"
            )
        super().__init__(stream, folder)
        self.timeframe = timeframe
        self.grace_ms = grace_ms
        ddl = f"bar struct<{SERIES_DDL}, {BAR_DDL}>, tick struct<{TABLES['ticks']}>, reason string"
        schema = f"{ddl}, kind string, month string"
        self._output = TieredTable(
            self.spark,
            f"{folder}/output",
            schema,
            partition_by=["kind", "month"],
            fold_at=8,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        is_late = unix_micros("reported_at") - unix_micros("ts") > self.grace_ms * 1000
        reason = when(~is_valid_tick().eqNullSafe(True), "unusable").when(
            is_late, "late"
        )
        valid_ticks = self.stream.filter(reason.isNull()).withColumn(
            "clock", least("ts", "reported_at")
        )
        watermarked = valid_ticks.withWatermark(
            "clock", f"{self.grace_ms} milliseconds"
        )
        # Spark closes windows on whichever column carries the watermark metadata, so copy that metadata to `ts`.
        trades = watermarked.select(*TRADE_COLUMNS).withMetadata(
            "ts", watermarked.schema["clock"].metadata
        )
        bucket = window("ts", f"{self.timeframe.width_ms} milliseconds").alias("bucket")
        # Deduplicate with an aggregate because, unlike `dropDuplicates`, it starts deduplicating before the shuffle.
        # State store overhead is per row, so pack a bar's trades into shared rows.
        trade_set = expr(
            "collect_set(struct(seq, unix_micros(ts) AS micros, price, size)) AS trades"
        )
        packed_trades = trades.groupBy(
            *INSTRUMENT, bucket, expr(f"seq div {_SEQS_PER_ROW} AS span")
        ).agg(trade_set)
        bars = (
            _deduplicate_trades(packed_trades)
            .groupBy(*INSTRUMENT, "bucket")
            .agg(*trade_aggregates())
            .withColumns(
                {
                    "timeframe": lit(self.timeframe.label),
                    "t": unix_millis("bucket.start"),
                }
            )
        )
        # Spark silently drops ticks whose window has closed, so also send every raw tick to the sink.
        raw_ticks = self.stream.select(
            struct("*").alias("tick"), reason.alias("reason")
        )
        combined = (
            finalize_bars(bars)
            .select(struct("*").alias("bar"))
            .unionByName(raw_ticks, allowMissingColumns=True)
        )
        return {"bars": combined.writeStream.foreachBatch(self._commit)}

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._output.has_batch(batch_id):
            # Evaluate the replayed batch anyway: Spark commits streaming state only once the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        previous = self._output.log.current().notes
        observation = Observation()
        bucket_end = (
            self.timeframe.bucket_start("unix_millis(tick.ts)")
            + self.timeframe.width_ms
        )
        reason = coalesce(
            "reason", when(bucket_end <= previous.get("closed_until", 0), "missed")
        )
        conditions = {"landed": "tick IS NOT NULL"} | {
            name: f"reason = '{name}'" for name in QUARANTINE_REASONS
        }
        event_time = (
            "IF(reason IS NULL, unix_millis(least(tick.ts, tick.reported_at)), NULL)"
        )
        observed_df = batch_df.withColumn("reason", reason).observe(
            observation,
            expr(f"greatest(max({event_time}), {previous.get('clock', 0)}L)").alias(
                "clock"
            ),
            expr(f"coalesce(sum(bar.n), 0) + {previous.get('in_bars', 0)}").alias(
                "in_bars"
            ),
            *(
                expr(f"count_if({cond}) + {previous.get(name, 0)}").alias(name)
                for name, cond in conditions.items()
            ),
        )
        output_df = observed_df.filter(
            "bar IS NOT NULL OR reason IS NOT NULL"
        ).withColumns(
            {
                "kind": expr("IF(bar IS NULL, 'quarantine', 'bars')"),
                "month": month_of("coalesce(bar.t, unix_millis(tick.reported_at))"),
            }
        )
        # A batch closes windows using the watermark computed from the preceding batches.
        watermark_ms = max(previous.get("clock", 0) - self.grace_ms, 0)
        self._output.append(
            output_df,
            batch_id,
            lambda: observation.get | {"closed_until": watermark_ms},
        )
        self._output.fold()
        if missed_count := self.account()["missed"] - previous.get("missed", 0):
            log.warning(
                "batch %d: %d ticks landed after their bars were closed",
                batch_id,
                missed_count,
            )

    def read(self) -> DataFrame:
        return self._output.read().filter("kind = 'bars'").select("bar.*")

    def quarantined(self) -> DataFrame:
        """Return the quarantined ticks with their `reason`."""
        return (
            self._output.read().filter("kind = 'quarantine'").select("tick.*", "reason")
        )

    def account(self) -> dict[str, int]:
        """Return the counts of ticks ingested (`landed`), aggregated (`in_bars`) and quarantined for each reason.

        Any remaining ticks are duplicates or belong to a bar that is still open. Does not trigger a Spark job.
        """
        metrics = self._output.log.current().notes
        return {
            name: metrics.get(name, 0)
            for name in ("landed", "in_bars", *QUARANTINE_REASONS)
        }


class PriceBoard(IncrementalAggregationJob):
    """Track each instrument's latest trade, with the high, low and volume of that trade's UTC day.

    The table stores the current snapshot: each micro-batch upserts only the instruments it has trades for.
    """

    key = INSTRUMENT
    id_column = "seq"

    def counted(self) -> DataFrame:
        return self.stream.filter(is_valid_tick()).select(*TRADE_COLUMNS)

    def shares(self, trades: DataFrame) -> DataFrame:
        return trades.select(
            *INSTRUMENT,
            "seq",
            col("price").alias("last_price"),
            trade_day(),
            *(col("price").alias(name) for name in ("day_high", "day_low")),
            col("size").alias("day_volume"),
            trade_order().alias("order"),
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        daily_stats = partial_aggs.groupBy(*INSTRUMENT, "day").agg(
            *(max_by(name, "order").alias(name) for name in ("seq", "last_price")),
            *(F.max(name).alias(name) for name in ("order", "day_high")),
            F.min("day_low").alias("day_low"),
            F.sum("day_volume").alias("day_volume"),
            bool_or("changed").alias("changed"),
        )
        return latest(daily_stats, INSTRUMENT, ["day"])

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/table",
            self.shares(self.counted()).schema,
            self.key,
        )

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        updates = self.shares(new_rows).withColumn("changed", lit(True))
        merged = self.merge(
            updates.unionByName(self.table.read(), allowMissingColumns=True)
        )
        self.table.upsert(merged.filter("changed"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("order")


class TradingSessions(IncrementalAggregationJob):
    """Sessionize each instrument's trades, starting a new session after a gap of more than 30 minutes.

    A session window would shuffle all of an instrument's trades to one task. Instead, the stream pre-aggregates them
    into slots as wide as the maximum gap, so no session can split within a slot, and `read` merges adjacent slots.
    """

    key = (*INSTRUMENT, "slot")
    id_column = "seq"
    max_gap_ms = 30 * MINUTE_MS

    def counted(self) -> DataFrame:
        return self.stream.filter(is_valid_tick()).select(
            "seq", *INSTRUMENT, "ts", "size"
        )

    def shares(self, trades: DataFrame) -> DataFrame:
        with_slot = trades.withColumn(
            "slot", floor_div(unix_millis("ts"), self.max_gap_ms)
        )
        return with_slot.selectExpr(
            *self.key,
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS trades",
            "size AS volume",
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*self.key).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in ("trades", "volume")),
        )

    def read(self) -> DataFrame:
        slot_window = Window.partitionBy(*INSTRUMENT).orderBy("slot")
        gap_micros = unix_micros("first_ts") - unix_micros(
            lag("last_ts").over(slot_window)
        )
        return (
            self.table.read()
            .withColumn("breaks", gap_micros > self.max_gap_ms * 1000)
            .withColumn("spell", count_if("breaks").over(cumulative_frame(slot_window)))
            .groupBy(*INSTRUMENT, "spell")
            .agg(
                unix_millis(F.min("first_ts")).alias("first_ms"),
                unix_millis(F.max("last_ts")).alias("last_ms"),
                F.sum("trades").alias("trades"),
                F.sum("volume").alias("volume"),
            )
            .drop("spell")
        )


def _deduplicate_trades(packed_trades: DataFrame) -> DataFrame:
    """Explode each `trades` array into one row per `seq`, taking each field's maximum when duplicates conflict."""

    def max_per_seq_sql(field: str) -> str:
        sorted_sql = f"sort_array(transform(trades, trade -> struct(trade.seq AS seq, trade.{field} AS value)))"
        last_per_seq = "filter(ordered, (one, place) -> place = size(ordered) - 1 OR one.seq != get(ordered, place + 1).seq)"
        return f"IF(agree, trades.{field}, {let('ordered', sorted_sql, f'{last_per_seq}.value')}) AS {field}"

    keys = [*INSTRUMENT, "bucket"]
    fields = ("seq", "micros", "price", "size")
    return (
        packed_trades.withColumn(
            "agree", size(array_distinct("trades.seq")) == size("trades")
        )
        .selectExpr(*keys, *map(max_per_seq_sql, fields))
        .select(*keys, inline(arrays_zip(*fields)))
        .withColumn("ts", timestamp_micros("micros"))
        .withColumn("order", trade_order())
    )

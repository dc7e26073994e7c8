"""Base classes for streaming jobs, covering table and checkpoint locations and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketbars.schemas import TABLES
from marketbars.session import ROCKSDB_STATE_CONFIG, configured
from marketbars.sinks.tables import KeyedTable
from marketbars.streaming.seen_ids import SeenIds


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that land under `path`, with the declared schema of an input table."""
    return (
        spark.readStream.schema(TABLES[table_name])
        .options(recursiveFileLookup="true", **options)
        .parquet(path)
    )


class StreamJob(ABC):
    """Updates tables in `folder` from a stream. A new job on the same folder resumes from its checkpoints."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.stream = stream
        self.folder = folder
        self.spark = stream.sparkSession

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, sql_conf: Mapping[str, str] | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the job with a Spark trigger, such as `processingTime="1 minute"`, and optional SQL config overrides.

        The state store is RocksDB. Its partition count is fixed to the session's shuffle partitions at the first start.
        """
        with configured(self.spark, {**ROCKSDB_STATE_CONFIG, **(sql_conf or {})}):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self, sql_conf: Mapping[str, str] | None = None) -> None:
        """Process all data that has arrived since the job last ran, then stop."""
        queries = self.start(sql_conf, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class IncrementalAggregationJob(StreamJob):
    """Aggregates a stream by `key`, counting each row exactly once even if it is late or duplicated.

    Lateness is unbounded, so every `id_column` value is retained indefinitely, as one bit in `seen`. Each batch writes
    the partial aggregates of its new rows to a table, without reading the existing ones.
    """

    key: Sequence[str]
    id_column: str

    @abstractmethod
    def counted(self) -> DataFrame:
        """Return the stream rows to aggregate, with only their id and the columns that `shares` needs."""

    @abstractmethod
    def shares(self, df: DataFrame) -> DataFrame:
        """Map each input row to its own partial aggregate."""

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per `key`. By default, all non-key columns are summed."""
        metric_cols = (name for name in self.table.schema.names if name not in self.key)
        return partial_aggregates.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    @cached_property
    def table(self) -> KeyedTable:
        """The table that stores the aggregates."""
        schema = self.shares(self.counted()).schema
        return KeyedTable(
            self.spark, f"{self.folder}/table", schema, self.key, merge=self.merge
        )

    @cached_property
    def seen(self) -> SeenIds:
        """The ids of the rows already aggregated."""
        return SeenIds(self.spark, f"{self.folder}/seen", self.id_column)

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        """Aggregate and upsert a batch's previously unseen rows. Reapplying the last batch is idempotent."""
        self.table.upsert(self.merge(self.shares(new_rows)), batch_id)

    def writers(self) -> dict[str, DataStreamWriter]:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Record the ids last so that no row is marked as seen before it has been aggregated.
            self.apply(self.seen.unseen(batch), batch_id)
            self.seen.add(batch, batch_id)

        return {"table": self.counted().writeStream.foreachBatch(process_batch)}

    def read(self) -> DataFrame:
        return self.table.read()

"""Replay a stored table through a streaming job to backfill the job's tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, try_divide

from marketbars.session import configured
from marketbars.sinks.folders import Folder
from marketbars.streaming.base import StreamJob

# Renames are atomic on a mounted file system, where Spark's default manager spawns several processes per file.
_CHECKPOINT_MANAGER_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def replay(
    df: DataFrame,
    arrival_order: Column,
    job_factory: Callable[[DataFrame, str], StreamJob],
    folder: str,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stage the rows of `df` unchanged in a new `folder`, stream them through the job and return its result.

    The numeric range of `arrival_order` is split into `deliveries` equal-width buckets. After each one is delivered,
    the job resumes from its checkpoints, processes the new data and stops, as it would on a schedule.
    """
    spark = df.sparkSession
    arrival_order = arrival_order.cast("double")
    min_arrival, max_arrival = df.agg(
        F.min(arrival_order), F.max(arrival_order)
    ).first()
    normalized_arrival = try_divide(
        arrival_order - lit(min_arrival), lit(max_arrival) - lit(min_arrival)
    )
    delivery_col = least(floor(normalized_arrival * deliveries), lit(deliveries - 1))
    df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        f"{folder}/waiting"
    )

    replay_dir = Folder(spark, folder)
    replay_dir.create("landed")
    stream = spark.readStream.schema(df.schema).parquet(
        f"{folder}/landed", recursiveFileLookup=True
    )
    job = job_factory(stream, folder)
    with configured(
        spark, _CHECKPOINT_MANAGER_CONFIG if replay_dir.path.startswith("file:") else {}
    ):
        for delivery_no in range(deliveries):
            for partition_dir in replay_dir.glob(f"waiting/delivery={delivery_no}"):
                replay_dir.rename(partition_dir, f"landed/{delivery_no}")
                job.catch_up()
    return job.read()

"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `NAME.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

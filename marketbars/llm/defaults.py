"""Input tables, settings and models shared by the built-in jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from marketbars.llm.packing import sequence_costs
from marketbars.llm.quality_classifier import QualityModel, train_quality_model
from marketbars.llm.secret_scan import SecretModel, train_secret_model
from marketbars.llm.secret_starter import generate_starter_findings
from marketbars.llm.texts import encode_utf8
from marketbars.llm.vocabulary import load_dictionary

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Below 0.5, because dropping a good document is worse than passing a borderline one to downstream stages.
MIN_QUALITY = 0.3

SEQUENCE_COSTS = sequence_costs(512, 1024, 2048, 4096, 8192)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out for evaluation. Null ids are always held out."""
    return crc32(encode_utf8("doc_id")) % 5 == 0


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in `data_dir`, excluding those that match `held_out`."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels.filter(~held_out()))


def train_starter_secret_model(
    spark: SparkSession, vocabulary: str | None = None
) -> SecretModel:
    """Train a secret detection model on the starter findings, using a vocabulary file as its dictionary."""
    dictionary = load_dictionary(vocabulary)
    return train_secret_model(generate_starter_findings(spark, dictionary), dictionary)

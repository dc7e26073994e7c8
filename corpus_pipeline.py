"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All but the last
preserve the schema of `docs`. Null, empty, duplicate and very long texts are handled by each stage's underlying
operator. Every stage returns an empty result for empty input. Extra columns, whatever their names, pass through the
first four stages unchanged and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.decontamination import decontaminate
from marketbars.llm.defaults import (
    MIN_QUALITY,
    SEQUENCE_COSTS,
    train_default_quality_model,
    read_corpus_table,
    train_starter_secret_model,
)
from marketbars.llm.packing import pack_sequences
from marketbars.llm.secret_scan import remove_secrets
from marketbars.llm.simhash import drop_near_duplicates
from marketbars.llm.vocabulary import load_tokenizer
from marketbars.session import resolve_output_folder
from marketbars.sinks.commits import CommitLog
from marketbars.sinks.folders import Folder, escape_glob, scratch

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in `sf_dir`. Null and empty texts share one score."""
    return train_default_quality_model(spark, sf_dir).keep_good(docs, MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group. Duplicate rows collapse to one, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with 5% of their words in benchmark passages, and remove those passages from the rest.

    Null and empty texts are kept, as are incidental matches of under 13 words in the retained documents.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and texts without credentials are unchanged."""
    return remove_secrets(docs, train_starter_secret_model(spark), path="source")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of several lengths. A null or empty text becomes one end-of-text token."""
    return pack_sequences(docs, load_tokenizer(), SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_for_training),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed sequences.

    Each stage writes Parquet to `out_dir/STAGE/version=N`, which the next stage reads. Each run needs its own
    `out_dir`. Use `resume` with the same input to continue an interrupted run: completed stages are skipped, and the
    incomplete stage restarts in a new directory. A stage's intermediate tables are deleted when it ends.
    """
    output_path = resolve_output_folder(spark, out_dir)
    if not resume and any(
        Folder(spark, output_path).exists(name) for name, _ in STAGES
    ):
        raise FileExistsError(
            f"{output_path} holds another run; resume that, or choose a new folder"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (result_df := read_stage_result(spark, output_path, name)) is None:
            stage_dir = Folder(spark, f"{output_path}/{name}")
            with scratch(spark):
                writer = stage(spark, docs, sf_dir).write.options(
                    **_SUCCESS_MARKER_OPTIONS
                )
                writer.parquet(
                    f"{stage_dir.path}/version={CommitLog(stage_dir).claim_version()}"
                )
            result_df = read_stage_result(spark, output_path, name)
        docs = result_df
    return docs


def read_stage_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Read a stage's output from `out_dir`, or return None if the stage has not completed."""
    stage_dir = Folder(spark, f"{out_dir}/{name}")
    marker = min(stage_dir.glob("version=*/_SUCCESS"), default=None)
    return marker and spark.read.parquet(
        escape_glob(f"{stage_dir.path}/{marker.removesuffix('/_SUCCESS')}")
    )

"""Predefined corpus jobs. Each takes `(spark, data_dir)`, reads full tables from `data_dir` and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from marketbars.llm.clustering import cluster_vectors
from marketbars.llm.decontamination import find_contamination
from marketbars.llm.defaults import (
    MIN_QUALITY,
    SEQUENCE_COSTS,
    held_out,
    train_default_quality_model,
    read_corpus_table,
    train_starter_secret_model,
)
from marketbars.llm.hard_negatives import mine_hard_negatives
from marketbars.llm.licenses import BASE_PHRASES, scan_licenses
from marketbars.llm.packing import pack_sequences
from marketbars.llm.pii import replace_personal_data
from marketbars.llm.pivot_search import build_pivot_index
from marketbars.llm.quality_rules import judge_documents
from marketbars.llm.secret_scan import redact_secrets, train_secret_model
from marketbars.llm.sharding import write_shards
from marketbars.llm.simhash import near_duplicate_groups
from marketbars.llm.substrings import drop_repeated_passages
from marketbars.llm.texts import encode_utf8
from marketbars.llm.vocabulary import load_dictionary, load_tokenizer
from marketbars.session import resolve_output_folder


def secret_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    findings: str | None = None,
    vocabulary: str | None = None
) -> DataFrame:
    """Redact the credentials in every document, and list all candidates with the forest model's prediction.

    `findings` is the path of a Parquet table of reviewed candidates (`value`, `before`, `after`, `path`, `is_secret`)
    to train on instead of the starter findings. A document's source is used as its path.
    """
    if findings:
        model = train_secret_model(
            spark.read.parquet(findings), load_dictionary(vocabulary)
        )
    else:
        model = train_starter_secret_model(spark, vocabulary)
    redacted = redact_secrets(
        read_corpus_table(spark, data_dir, "documents"), model, path="source"
    )
    return redacted.select("doc_id", "text", "n_secrets", "findings")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across all documents, keeping the first occurrence in the corpus."""
    deduplicated = drop_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "removed_bytes", "removed_spans")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document mentions and report its reuse terms.

    `n_base`, `first_word`, `last_word` and `base_labels` cover only the names of the four most common licences.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
        "terms",
        array_join("licenses", ",").alias("licenses"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stratified_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16, out_dir: str | None = None
) -> DataFrame:
    """Write shards with equal row counts, stratified by source, and return a manifest of their documents.

    `size` (bytes, including a separator) and `text_crc32` are computed from each text as read back. The sharding
    strategy (`law`) uses row counts rather than a key, so a document's shard after one is added (`grown_shard`) cannot
    be predicted.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(docs, shards, resolve_output_folder(spark, out_dir)).select(
        "doc_id",
        (length(encode_utf8()).cast("bigint") + 1).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack them into training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        read_corpus_table(spark, data_dir, "documents"),
        load_tokenizer(vocabulary),
        SEQUENCE_COSTS,
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, *, key: str = "public demonstration key"
) -> DataFrame:
    """Replace the PII in every document with surrogate values.

    Pass a secret `key` if the corpus will be shared: anyone can reverse replacements made with the default key.
    """
    pseudonymised = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), key
    )
    return pseudonymised.select("doc_id", "text", "n_entities", "entities")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, with a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and score every document. The 20% `held_out` split is never trained on."""
    scored = train_default_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check them against the thresholds for its language and source."""
    return judge_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the exact top `k` neighbours by inner product for each vector whose id is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_pivot_index(embeddings, scale=64).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def training_triples(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all vectors for each anchor whose id is a multiple of `anchor_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0, scale=256)


def vector_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 40,
    dims: int = 64,
    rounds: int = 5,
    seed: int = 2
) -> DataFrame:
    """Assign each `dims`-dimensional vector to a k-means cluster, and add the per-cluster and total inertia.

    `centroid_sha256` is a digest of the cluster's centroid, for comparing runs.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        size("embedding") == dims
    )
    assignments, clusters = cluster_vectors(
        embeddings, k, scale=256, rounds=rounds, seed=seed
    )
    cluster_stats = clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sum(inertia) OVER () AS inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    # Safe to broadcast: there are at most `k` clusters.
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )

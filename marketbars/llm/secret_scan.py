"""Detect and redact credentials, using a random forest to distinguish them from hashes, ids and placeholders.

Patterns alone either miss unknown key formats or flag every checksum. Candidate extraction therefore favours recall,
and a forest trained on labelled findings filters out false positives. MLlib trains the forest. Its nodes are then
broadcast and evaluated in the task that holds the text, so redacting a corpus takes one pass and no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, make_valid_utf8

from marketbars.llm.secret_features import (
    candidates,
    extract_features,
    compute_bigram_surprisals,
)
from marketbars.llm.tables import save
from marketbars.llm.texts import REWRITTEN_COLUMN, annotate, replace_texts, apply_edits
from marketbars.sinks.folders import scratch_path

_CANDIDATES_SCHEMA = "found array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"
_SCAN_SCHEMA = (
    f"{REWRITTEN_COLUMN} string, n_secrets int, "
    "findings array<struct<kind:string,start:int,end:int,score:double,is_secret:boolean>>"
)
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("share", "f8"),
    ]
)


@dataclass(frozen=True)
class SecretModel:
    """Random forest nodes indexed by tree and node id, and the dictionary used for feature extraction."""

    nodes: np.ndarray
    dictionary: frozenset[str]


def list_candidates(docs: DataFrame, *, path: str | None = None) -> DataFrame:
    """Return one row per candidate for review: `doc_id`, `path`, `kind`, `start`, `end`, `value`, `before`, `after`.

    Add an `is_secret` column to use these rows as training data. They contain secrets in plaintext. `path` names the
    optional column with each document's file path or URL.
    """
    docs_with_path = docs.select("doc_id", "text", _string_or_empty(path).alias("path"))
    candidates_df = annotate(
        docs_with_path,
        lambda texts: {"found": [candidates(_decode(text)) for text in texts]},
        _CANDIDATES_SCHEMA,
    )
    return candidates_df.select("doc_id", "path", inline("found"))


def with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Add a `features` array computed from `value`, `before`, `after` and `path`. Nulls are treated as empty."""
    lexicon = _broadcast_lexicon(findings.sparkSession, dictionary)

    def extract_batch_features(values: list[bytes], *context: list[str]) -> dict:
        return {
            "features": [
                extract_features(*finding, *lexicon.value)
                for finding in zip(map(_decode, values), *context)
            ]
        }

    context_cols = map(_string_or_empty, ("before", "after", "path"))
    return annotate(
        findings,
        extract_batch_features,
        "features array<double>",
        *context_cols,
        text="value",
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    *,
    model_dir: str | None = None,
    trees: int = 32,
    depth: int = 12,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on findings with a non-null `is_secret` and save it to the new directory `model_dir`.

    Raises ValueError unless there are both positive and negative examples.
    """
    spark = findings.sparkSession
    labelled = with_features(findings.filter("is_secret IS NOT NULL"), dictionary)
    training_df = save(
        labelled.select("features", col("is_secret").cast("double").alias("label"))
    )
    if tuple(training_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError(
            "training needs findings that are secrets and findings that are not"
        )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    output_dir = model_dir or scratch_path(spark)
    classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    ).save(output_dir)
    return load_secret_model(spark, output_dir, dictionary)


def load_secret_model(
    spark: SparkSession, model_dir: str, dictionary: frozenset[str]
) -> SecretModel:
    """Load a random forest saved by `train_secret_model`. It has fewer than `trees * 2 ** (depth + 1)` nodes."""
    nodes_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    node_table = nodes_df.selectExpr(
        "treeID",
        "id",
        "split.featureIndex AS feature",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "leftChild AS left",
        "rightChild AS right",
        "nvl(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) AS share",
    ).toArrow()
    tree_ids = node_table["treeID"].to_numpy()
    node_ids = node_table["id"].to_numpy()
    nodes = np.zeros((tree_ids.max() + 1, node_ids.max() + 1), _NODE_DTYPE)
    for field in _NODE_DTYPE.names:
        nodes[field][tree_ids, node_ids] = node_table[field].to_numpy()
    return SecretModel(nodes, dictionary)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each candidate scoring at least `min_score` with `[SECRET]`, and add `n_secrets` and `findings`.

    Each finding has `kind`, `start` and `end` (character offsets in the input), `score` and `is_secret`, but omits the
    value. Secrets are fully redacted regardless of length, and overlapping secrets are merged. `path` names the column
    with each document's file path or URL.

    Texts without secrets, including null and empty texts, are unchanged. A null path is treated as empty. Rows are
    scanned independently, so empty input gives empty output. Existing `n_secrets` and `findings` columns are replaced.
    """
    return _redact(docs, model, path, min_score, _SCAN_SCHEMA)


def remove_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact texts like `redact_secrets`, but return only the columns of `docs`."""
    return _redact(docs, model, path, min_score, f"{REWRITTEN_COLUMN} string")


def forest_scores(nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score each feature row as the fraction of secrets in the leaf it reaches, averaged over all trees."""
    row_idx, tree_idx = np.indices((len(features), len(nodes)))
    current_nodes = nodes[tree_idx, 0]
    while (is_internal := current_nodes["left"] >= 0).any():
        split = current_nodes[is_internal]
        goes_left = (
            features[row_idx[is_internal], split["feature"]] <= split["threshold"]
        )
        current_nodes[is_internal] = nodes[
            tree_idx[is_internal], np.where(goes_left, split["left"], split["right"])
        ]
    return current_nodes["share"].mean(axis=1)


def _redact(
    docs: DataFrame, model: SecretModel, path: str | None, min_score: float, schema: str
) -> DataFrame:
    spark = docs.sparkSession
    scan = partial(
        _scan,
        spark.sparkContext.broadcast(model.nodes),
        _broadcast_lexicon(spark, model.dictionary),
        min_score,
    )
    return replace_texts(
        annotate(docs, scan, schema, _string_or_empty(path)), col(REWRITTEN_COLUMN)
    )


def _scan(
    nodes: Broadcast,
    lexicon: Broadcast,
    min_score: float,
    encoded: list[bytes],
    paths: list[str],
) -> list[dict]:
    texts = list(map(_decode, encoded))
    findings_per_text = list(map(candidates, texts))
    features = [
        extract_features(
            finding["value"], finding["before"], finding["after"], path, *lexicon.value
        )
        for findings, path in zip(findings_per_text, paths)
        for finding in findings
    ]
    scores = iter(forest_scores(nodes.value, np.array(features)).tolist())
    rows = []
    for text, findings in zip(texts, findings_per_text):
        edits = []
        for finding, score in zip(findings, scores):
            finding |= {"score": score, "is_secret": score >= min_score}
            if finding["is_secret"] and edits and finding["start"] < edits[-1][1]:
                edits[-1][1] = max(edits[-1][1], finding["end"])
            elif finding["is_secret"]:
                edits.append([finding["start"], finding["end"], "[SECRET]"])
        rows.append(
            {
                REWRITTEN_COLUMN: apply_edits(text, edits) if edits else None,
                "n_secrets": len(edits),
                "findings": findings,
            }
        )
    return rows


def _broadcast_lexicon(spark: SparkSession, dictionary: frozenset[str]) -> Broadcast:
    return spark.sparkContext.broadcast(
        (dictionary, compute_bigram_surprisals(dictionary))
    )


def _string_or_empty(column: str | None) -> Column:
    return (
        coalesce(make_valid_utf8(col(column).cast("string")), lit(""))
        if column
        else lit("")
    )


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")

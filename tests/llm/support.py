"""Helpers for building small synthetic corpora and checking results."""

import random
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.defaults import TABLES
from tests.support import assert_same_table, make_df

_RNG = random.Random(0)
VOCABULARY = [
    "".join(_RNG.choices(string.ascii_lowercase + "éü", k=_RNG.randint(2, 8)))
    for _ in range(3000)
]


def prose(seed: int, words: int = 120) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0, in at most two partitions."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, TABLES["documents"], rows).coalesce(2)


def collect_by_doc_id(result: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `doc_id`, as tuples, or as scalars for a single column."""
    rows = sorted(
        result.selectExpr("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the DuckDB reference query on every column the query returns."""
    with duckdb.connect() as conn:
        for name in filter(sql.__contains__, TABLES):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)

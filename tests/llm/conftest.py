"""Model and data directory fixtures shared by the LLM tests."""

import os

import pyarrow.parquet as pq
import pytest

from marketbars.llm.defaults import TABLES, train_starter_secret_model
from marketbars.llm.vocabulary import load_tokenizer
from tests.llm.support import prose
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def secret_model(spark, tokenizer):
    return train_starter_secret_model(spark)


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_tokenizer()


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """Create a directory of synthetic data: 60 good and 20 low-quality documents, a few edge cases and a benchmark."""
    texts = [
        prose(seed) if seed % 4 else prose(seed).replace(" ", "### ")
        for seed in range(80)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "MIT\nLicense, cc by CC-BY",
        "a b c a b c\n\na b c a b c\n\n \n ",
        "2+2 É?",
    ]
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        "labels": [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(80)]
        + [(80, None, None)],
        "benchmark": [
            (1, prose(1000, 30)),
            (10, "2 + 2 É"),
            (9, "2, 2"),
            (9, "2, 2"),
            (3, None),
            (4, "?"),
        ],
        "embeddings": [],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)

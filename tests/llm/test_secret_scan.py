"""Tests for secret candidate detection, random forest scoring and redaction. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr, length

from marketbars.llm import queries, secret_scan
from marketbars.llm.secret_features import (
    FEATURES,
    candidates,
    extract_features,
    compute_bigram_surprisals,
)
from marketbars.llm.secret_starter import generate_starter_findings
from tests.llm.support import collect_by_doc_id, make_corpus, prose


def random_string(size, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def random_hex(size, seed=0):
    return random_string(size, "0123456789abcdef", seed)


def test_extracts_candidate_features():
    dictionary = frozenset({"dragon", "drag"})
    surprisals = compute_bigram_surprisals(dictionary)
    features = extract_features(
        "Dragon42",
        'db_password = "',
        '" # sample',
        "tests/a.py",
        dictionary,
        surprisals,
    )
    expected = {
        "length": 8,
        "entropy": 3,
        "class_changes": 2 / 8,
        "dictionary_coverage": 6 / 8,
        "is_assigned": 1,
    }
    expected |= {
        "credential_word_nearness": 1,
        "harmless_word_after": 1,
        "harmless_path": 1,
        "sensitive_path": 0,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == expected


def test_candidates_use_character_offsets():
    (candidate,) = candidates(f"電 é pwd: {random_string(9)}; x\nnext")
    assert (
        candidate["start"],
        candidate["value"],
        candidate["before"],
        candidate["after"],
    ) == (9, random_string(9), "電 é pwd: ", "; x")


def test_total_candidate_length_is_linear_on_adversarial_input():
    for fragment in ("key:", "key>1", "a://b:", 'key:"', "token "):
        assert (
            sum(len(candidate["value"]) for candidate in candidates(fragment * 50_000))
            <= 2 * len(fragment) * 50_000
        )


@pytest.mark.parametrize("size", [513, 100_000])
def test_long_secret_is_fully_redacted(spark, secret_model, size):
    secret = ".".join(random_string(11, seed=seed) for seed in range(size // 12 + 1))
    templates = [
        "password={}",
        'password="{}"',
        "db://app:{}@db.example/main",
        "tool --token {} --quiet",
    ]
    docs = make_corpus(spark, [template.format(secret) for template in templates])
    assert collect_by_doc_id(
        secret_scan.redact_secrets(docs, secret_model), "text"
    ) == [template.format("[SECRET]") for template in templates]


def brute_force_redaction(text, model):
    """Score every candidate with every tree, then redact the detected secrets character by character."""
    surprisals = compute_bigram_surprisals(model.dictionary)
    secret_offsets = set()
    for candidate in candidates(text):
        features = extract_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            "",
            model.dictionary,
            surprisals,
        )
        tree_scores = []
        for tree in model.nodes:
            node = tree[0]
            while node["left"] >= 0:
                node = tree[
                    node[
                        (
                            "left"
                            if features[node["feature"]] <= node["threshold"]
                            else "right"
                        )
                    ]
                ]
            tree_scores.append(node["share"])
        secret_offsets.update(
            range(candidate["start"], candidate["end"])
            if np.mean(tree_scores) >= 0.5
            else ()
        )
    return "".join(
        (
            char
            if i not in secret_offsets
            else "" if i - 1 in secret_offsets else "[SECRET]"
        )
        for i, char in enumerate(text)
    )


def test_model_generalizes_to_formats_missing_from_starter_findings(
    spark, secret_model
):
    secrets, benign = [], []
    for seed in range(25):
        key = random_string(40, seed=seed)
        password = random_string(14, seed=seed)
        digest = random_hex(40, seed)
        secrets += [
            f'client = Client(base, "sk-{key}", retries=3)',
            f"use hf_{key[:34]} to log in",
            f"mysql -h db --password {password} shop",
            f"mysql -u root -p{password} shop",
            f"curl -u admin:{password} https://api.example/v1",
            f"<password>{password}</password>",
            f"CREATE USER app IDENTIFIED BY '{password}';",
            f"define('DB_PASSWORD', '{password}');",
            f"machine ftp.example login ann password {password}",
            f'headers.put("X-Api-Key", "{digest}");',
            f"https://api.example/v2/items?limit=5&access_token={key}",
            f"ENV REGISTRY npm_{key[:36]}",
            f":secret => '{digest}',",
        ]
        benign += [
            f"git checkout {digest}",
            f"FROM registry.example/app@sha256:{random_hex(64, seed)}",
            f"see https://docs.example/document/d/{key}/edit",
            f'<img src="data:image/gif;base64,{random_string(300, string.ascii_letters + string.digits + "+/", seed)}">',
            f'<script integrity="sha384-{random_string(64, seed=seed)}">',
            f"Request ID req_{key[:24]} failed",
            f"Merge pull request from feature/{seed}-add-password-reset-form",
            f"backup_2024{seed:04}_customer_orders.sql",
            "the key JavaScript feature",
            "mkdir -p build/output2",
            f"password must have at least {seed} characters",
        ]
    redacted = collect_by_doc_id(
        secret_scan.redact_secrets(make_corpus(spark, secrets + benign), secret_model),
        "text",
    )
    changed = np.array(redacted) != secrets + benign
    assert (
        changed[: len(secrets)].mean() >= 0.95
        and changed[len(secrets) :].mean() <= 0.05
    )
    assert redacted[::24] == [
        brute_force_redaction(text, secret_model) for text in (secrets + benign)[::24]
    ]


def test_redacts_secrets_without_false_positives(spark, secret_model):
    texts, expected = [], []
    for seed in range(20):
        key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(128, seed=seed)}\n-----END RSA PRIVATE KEY-----"
        secrets = [
            ('token = "{}"', random_hex(40, seed)),
            ("password={}", random_hex(18, seed)),
            ("password={}", random_string(16, string.digits, seed)),
            ("for example password={}", random_hex(18, seed)),
            (
                "{}",
                "AKIA"
                + random_string(16, string.ascii_uppercase + string.digits, seed),
            ),
            (
                "aws_access_key_id = {}",
                "AKIA"
                + random_string(16, string.ascii_uppercase + string.digits, seed),
            ),
            ("{}", "ghp_" + random_string(36, seed=seed)),
            ("postgres://app:{}@db.example/main", random_string(14, seed=seed)),
            (
                '"{}"',
                f"xoxb-{random_string(12, string.digits, seed)}-{random_string(24, seed=seed)}",
            ),
            ("{}", key_block),
        ]
        benign = [
            f"commit {random_hex(40, seed)}",
            f'"sha256": "{random_hex(64, seed)}"',
            f"cache_key={random_hex(32, seed)}",
            'api_key = "YOUR_API_KEY_HERE"',
            "password=${DB_PASSWORD}",
            "token = settings.access_token",
            "AbstractSingletonProxyFactoryBean2",
            "AKIA" + "X" * 16,
            "the secret: patience",
        ]
        wrap_in_prose = f"{prose(seed, 9)} {{}} {prose(seed + 1, 9)}".format
        texts += [
            wrap_in_prose(template.format(value)) for template, value in secrets
        ] + list(map(wrap_in_prose, benign))
        expected += [
            wrap_in_prose(template.format("[SECRET]")) for template, _ in secrets
        ] + list(map(wrap_in_prose, benign))
    redacted = secret_scan.redact_secrets(make_corpus(spark, texts), secret_model)
    assert collect_by_doc_id(redacted, "text", "n_chars", "n_secrets") == [
        (t, len(t), t.count("[SECRET]")) for t in expected
    ]


def test_forest_scores_match_mllib_and_are_accurate_on_held_out_findings(
    spark, secret_model, out_dir
):
    dictionary = secret_model.dictionary
    model = secret_scan.train_secret_model(
        generate_starter_findings(spark, dictionary),
        dictionary,
        model_dir=out_dir,
        trees=8,
    )
    held_out = secret_scan.with_features(
        generate_starter_findings(spark, dictionary, rows=600, seed=1), dictionary
    )
    vectors = held_out.withColumn("features", array_to_vector("features"))
    rows = RandomForestClassificationModel.load(out_dir).transform(vectors).collect()
    scores = secret_scan.forest_scores(
        model.nodes, np.array([row.features.toArray() for row in rows])
    )
    np.testing.assert_allclose(scores, [row.probability[1] for row in rows])
    assert np.mean((scores >= 0.5) == [row.is_secret for row in rows]) >= 0.97


def test_model_learns_path_features_from_reviewed_findings(spark, secret_model):
    def make_docs_with_paths(seeds):
        docs = make_corpus(
            spark, [f"token={random_string(24, seed=seed)}" for seed in seeds]
        )
        return docs.withColumn(
            "file", expr("IF(doc_id % 2 = 0, 'tests/login.py', 'src/login.py')")
        )

    findings = secret_scan.list_candidates(make_docs_with_paths(range(60)), path="file")
    reviewed = findings.withColumn("is_secret", expr("doc_id % 2 = 1"))
    model = secret_scan.train_secret_model(
        reviewed, secret_model.dictionary, trees=8, depth=3
    )
    assert collect_by_doc_id(
        secret_scan.redact_secrets(
            make_docs_with_paths(range(100, 104)), model, path="file"
        ),
        "n_secrets",
    ) == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="training needs"):
        secret_scan.train_secret_model(
            reviewed.filter("is_secret"), secret_model.dictionary
        )


def test_job_trains_on_reviewed_findings_table(spark, tokenizer, tmp_path):
    lines = [
        f"token={random_string(24 if seed % 2 else 48, seed=seed)}"
        for seed in range(64)
    ]
    reviewed = secret_scan.list_candidates(make_corpus(spark, lines[4:])).withColumn(
        "is_secret", length("value") == 24
    )
    reviewed.write.parquet(f"{tmp_path}/findings")
    make_corpus(spark, lines[:4]).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = queries.secret_scan(spark, str(tmp_path), findings=f"{tmp_path}/findings")
    assert collect_by_doc_id(scanned, "text") == [
        lines[0],
        "token=[SECRET]",
        lines[2],
        "token=[SECRET]",
    ]

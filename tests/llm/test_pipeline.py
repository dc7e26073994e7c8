"""End-to-end pipeline tests with injected test cases. The token and the low-quality text are synthetic."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketbars.llm.__main__ import main
from marketbars.llm.defaults import TABLES
from tests.llm.support import collect_by_doc_id, prose
from tests.support import make_arrow_table


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tmp_path, out_dir, tokenizer
):
    injected_texts = {
        100: prose(100).replace(" ", "### "),
        101: prose(1).replace(" ", "\n"),
        102: f"{prose(102)} {prose(1000, 30)}",
        103: f"{prose(103)} token=q7Rz2Lk9Xw4Bn8Vc3Jm6",
        104: prose(104),
    }
    input_dir = shutil.copytree(small_dir, tmp_path / "tables")
    injected_table = make_arrow_table(
        TABLES["documents"],
        [(n, text, "en", "web", len(text)) for n, text in injected_texts.items()],
    )
    pq.write_table(
        pa.concat_tables(
            [pq.read_table(input_dir / "documents.parquet"), injected_table]
        ),
        input_dir / "documents.parquet",
    )

    packed = corpus_pipeline.run(spark, str(input_dir), out_dir=out_dir).collect()
    stages = [
        corpus_pipeline.read_stage_result(spark, out_dir, name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean_ids = [doc_id for doc_id in range(80) if doc_id % 4]
    assert [
        collect_by_doc_id(stage.filter("doc_id NOT BETWEEN 80 AND 99"), "doc_id")
        for stage in stages
    ] == [
        [*clean_ids, 101, 102, 103, 104],
        [*clean_ids, 102, 103, 104],
        [*clean_ids, 103, 104],
        [*clean_ids, 103, 104],
    ]
    texts = [
        text
        for row in packed
        for text in tokenizer.decode(row.input_ids).split("<|endoftext|>")[:-1]
    ]
    assert sorted(texts) == sorted(
        text or "" for text in collect_by_doc_id(stages[-1], "text")
    )
    assert f"{prose(103)} token=[SECRET]" in texts


def test_failed_run_resumes_from_incomplete_stage(
    spark, small_dir, out_dir, monkeypatch
):
    started_stages = []

    def set_stages(**conditions):
        def make_stage(name):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    set_stages(
        low="doc_id < 6", even="assert_true(doc_id < 0, 'stopped midway') IS NULL"
    )
    with pytest.raises(Exception, match="stopped midway"):
        corpus_pipeline.run(spark, small_dir, out_dir=out_dir)
    assert corpus_pipeline.read_stage_result(spark, out_dir, "even") is None

    set_stages(low="doc_id < 6", even="doc_id % 2 = 0")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small_dir, out_dir=out_dir)
    assert collect_by_doc_id(
        corpus_pipeline.run(spark, small_dir, out_dir=out_dir, resume=True), "doc_id"
    ) == [0, 2, 4]
    assert started_stages == ["low", "even", "even"]


def test_cli_runs_job(spark, small_dir, out_dir):
    assert (
        main(["run", "stratified_shards", small_dir, "shards=2", "--save", out_dir])
        == 0
    )
    assert set(collect_by_doc_id(spark.read.parquet(out_dir), "shard")) == {0, 1}

"""Tests for resuming from persisted stages and writing job output through the CLIs."""

import pytest

import corpus_pipeline
from cancelmart.llm import cli
from cancelmart.llm.stages import run_stages, get_stage_sizes
from cancelmart.llm.token_files import read_tokens
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    make_edge_case_documents,
)
from tests.support import Stopped, stopping_at, values


def write_corpus(df, corpus_dir, table="documents"):
    df.write.parquet(str(corpus_dir / f"{table}.parquet"))
    return str(corpus_dir)


def make_filter_stage(condition, calls):
    def stage(spark, docs, location):
        calls.append(condition)
        return docs.filter(condition)

    return stage


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path, warehouse):
    location = write_corpus(
        make_documents(spark, ["a", None, "ccc", "dd😀d"]), tmp_path
    )
    calls = []
    stages = [
        (f"from_{n}", make_filter_stage(f"doc_id >= {n}", calls)) for n in (1, 3, 9)
    ]
    with stopping_at("from_3"), pytest.raises(Stopped):
        run_stages(stages, location, warehouse)
    assert values(get_stage_sizes(stages, location, warehouse), "stage") == [
        "documents",
        "from_1",
    ]

    for _ in range(2):
        assert run_stages(stages, location, warehouse).collect() == []
    assert calls == ["doc_id >= 1", "doc_id >= 3", "doc_id >= 3", "doc_id >= 9"]
    assert [
        tuple(row) for row in get_stage_sizes(stages, location, warehouse).collect()
    ] == [
        (0, "documents", 4, 8),
        (1, "from_1", 3, 7),
        (2, "from_3", 1, 4),
        (3, "from_9", 0, 0),
    ]


def test_rejects_tables_from_different_corpus_or_stage_order(
    spark, tmp_path, warehouse
):
    location, other_location = (
        write_corpus(make_edge_case_documents(spark), tmp_path / name)
        for name in ("a", "b")
    )
    stages = [(name, make_filter_stage("true", [])) for name in ("first", "second")]
    assert_passed_through(run_stages(stages, location, warehouse).collect())
    with pytest.raises(ValueError, match="first in .* was made from"):
        run_stages(stages, other_location, warehouse)
    with pytest.raises(ValueError, match="second in .* was made from"):
        run_stages(stages[1:], location, warehouse)


def test_pipeline_cli_persists_every_stage(spark, data_root, warehouse, capsys):
    corpus_pipeline.main([str(data_root / "sf0.001"), warehouse.root])
    row_counts = [
        warehouse.table(name).read().count() for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        row_counts == sorted(row_counts, reverse=True)
        and row_counts[0] > row_counts[-1] > 0
    )
    assert set(values(warehouse.table("bpe_encoding").read(), "round_trips")) == {True}
    assert "bpe_encoding" in capsys.readouterr().out


def test_token_export_cli_writes_token_files_and_report(spark, tmp_path):
    location = write_corpus(make_documents(spark, ["two words", None]), tmp_path)
    output = tmp_path / "out"
    cli.main(["token_plane_export", location, str(output)])
    for df in spark.read.parquet(f"{output}/report"), read_tokens(
        spark, f"{output}/tokens"
    ):
        assert values(df, "doc_id", "start", "n_tokens") == [(0, 0, 3), (1, 3, 1)]


def test_license_cli_reads_files_table(spark, tmp_path):
    rows = [
        ("app/LICENSE", "Licensed under the MIT License"),
        ("app/src/main.py", "pass"),
    ]
    location = write_corpus(
        spark.createDataFrame(rows, ["path", "text"]), tmp_path, "files"
    )
    cli.main(["file_licenses", location, str(tmp_path / "out")])
    assert values(
        spark.read.parquet(f"{tmp_path}/out/report"), "license", "license_origin"
    ) == [
        ("MIT", "inherited"),
        ("MIT", "license_file"),
    ]

"""Tests for jobs and stages with control characters, invalid UTF-8, extreme IDs and nested columns."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import array, col, create_map, lit, struct

import corpus_pipeline
from cancelmart.llm import cli, queries
from tests.llm.support import collect_sorted_by_id

# Synthetic and deliberately corrupted texts, in ascending ID order.
TEXTS = {
    -(2**63): b"nul\x00byte and \x1c\x7f controls\r\nin two lines, a@example.com",
    -1: "İSTANBUL ǅ ß\u2028\u0085\ufeff e\u0301 👩\u200d👩\u200d👧 中文 ٣٤٥ 10.0.0.1".encode(),
    0: b"<|endoftext|> in the middle<|endoftext|>",
    1: b"broken \xff\xfe bytes, licensed \xed\xa0\x80 to b@example.com and cut \xe2\x82",
    2: b"\n" * 40_000,
    2**63 - 1: "😀".encode() * 10_000,
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("unusual")
    docs = spark.createDataFrame(TEXTS.items(), "doc_id bigint, text binary").select(
        "doc_id",
        col("text").cast("string"),
        lit("en").alias("lang"),
        lit("a").alias("source"),
        create_map(lit("k"), array("doc_id")).alias("KEY"),
        struct(lit("inner").alias("text")).alias("Row"),
    )
    tables = {
        "documents": docs,
        "files": docs.selectExpr("*", "concat(doc_id, '/LICENSE') AS path"),
        "labels": docs.selectExpr(
            "*", "int(doc_id > 0) AS quality", "int(doc_id > 0) AS toxic"
        ),
        "benchmark": docs.filter("doc_id IN (0, 1)").selectExpr(
            "*", "doc_id AS item_id"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_every_job_reports_every_document(spark, location, tokenizer):
    with ThreadPoolExecutor(4) as pool:
        reports = pool.map(
            lambda job: collect_sorted_by_id(job(spark, location)), cli.JOBS.values()
        )
        reports = dict(zip(cli.JOBS, reports, strict=True))
    for name, rows in reports.items():
        assert [row.doc_id for row in rows] == list(TEXTS), name
    assert [row.n_email for row in reports["personal_data_spans"]] == [1, 0, 0, 1, 0, 0]
    assert [
        row.doc_id for row in reports["benchmark_contamination"] if row.contaminated
    ] == [0, 1]

    for encoded, exported in zip(
        reports["bpe_round_trip"], reports["token_plane_export"], strict=True
    ):
        text = TEXTS[encoded.doc_id].decode(errors="replace")
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()
        assert encoded.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert exported.ids_crc32 == zlib.crc32(
            ids + queries.END_OF_DOCUMENT.to_bytes(4, "little")
        )


def test_every_stage_preserves_nested_columns(spark, location):
    docs = queries.read_table(spark, location, "documents")
    with ThreadPoolExecutor(4) as pool:
        stages = dict(corpus_pipeline.STAGES).values()
        results = list(
            pool.map(lambda stage: stage(spark, docs, location).collect(), stages)
        )
    assert [len(rows) for rows in results[1:]] == [6, 4, 6, 6]
    for rows in results:
        assert rows and all(
            (row.KEY, row.Row) == ({"k": [row.doc_id]}, ("inner",)) for row in rows
        )

"""Tests that token files round-trip token IDs exactly and in document order."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from cancelmart.llm.plane_file import Layout, PlaneReader, PlaneWriter
from cancelmart.llm.queries import read_table, token_plane_export
from cancelmart.llm.token_files import read_tokens, write_tokens
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import settings


def token_file_bytes(ids, layout):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return sink.getvalue().to_pybytes()


def assert_contiguous(rows):
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


@pytest.mark.parametrize(
    "layout", [Layout(64, 8), Layout(64, 1), Layout(13, 1), Layout(5000, 8)]
)
def test_range_reads_return_written_ids(layout):
    ids = np.random.default_rng(1).integers(0, 2**32, 1003, dtype="<u4")
    reader = PlaneReader(pa.BufferReader(token_file_bytes(ids, layout)))
    assert reader.bounds.tolist() == [0, 335, 669, 1003]
    for start, end in [
        (0, 1003),
        (0, 0),
        (63, 65),
        (64, 128),
        (1002, 1003),
        (1003, 1003),
    ]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(0, 1004)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_planes_add_negligible_size(plane_bits):
    ids = np.random.default_rng(1).integers(0, 2**16, 200_000, dtype="<u4")
    assert len(token_file_bytes(ids, Layout(plane_bits=plane_bits))) < 2.02 * len(ids)


def test_corruption_is_detected_and_other_chunks_stay_readable():
    ids = np.random.default_rng(1).integers(0, 2**32, 256, dtype="<u4")
    # Deliberately corrupt one byte in the first chunk.
    corrupted = bytearray(token_file_bytes(ids, Layout(64)))
    corrupted[30] ^= 1
    reader = PlaneReader(pa.BufferReader(corrupted))
    assert reader.read(64, 256).tolist() == ids[64:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a finished file"):
        PlaneReader(pa.BufferReader(corrupted[:-1]))


def test_handles_edge_case_rows(spark, tokenizer, tmp_path):
    output_dir = tmp_path / "a folder"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            make_edge_case_documents(spark, "ids", "start"),
            str(output_dir),
            2,
            layout=Layout(100, 1),
        )
    (output_dir / "data" / "00000000-000000-lost.planes").write_bytes(
        b"left by a lost executor"
    )
    rows = read_tokens(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 6, 7]
    assert_contiguous(rows)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "").ids, 2]) for row in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            make_documents(spark, [LONG_TEXT] * 12), str(tmp_path), 2, file_tokens=1000
        )
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert_contiguous(
        collect_sorted_by_id(read_tokens(spark, str(tmp_path)).drop("ids"))
    )


def test_empty_export_is_readable_and_not_overwritten(spark, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_documents(spark, ["a"]), str(tmp_path), 2)


def test_token_plane_export_matches_tokenizer_on_sample_corpus(
    spark, corpus, tokenizer
):
    rows = collect_sorted_by_id(token_plane_export(spark, corpus))
    assert_contiguous(rows)
    for doc, row in zip(
        collect_sorted_by_id(read_table(spark, corpus, "documents")), rows, strict=True
    ):
        ids = np.array([*tokenizer.encode(doc.text).ids, 2], "<u4")
        assert (row.doc_id, row.n_tokens, row.ids_crc32) == (
            doc.doc_id,
            len(ids),
            zlib.crc32(ids),
        )

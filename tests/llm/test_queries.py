"""Tests that each built-in job returns one row per document for edge-case and empty input."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

from cancelmart.llm import queries
from cancelmart.llm.ngrams import NGrams
from tests.llm.support import make_edge_case_documents
from tests.support import values

JOBS = (
    queries.benchmark_contamination,
    queries.token_plane_export,
    queries.language_identification,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.personal_data_spans,
    queries.line_frequency_filter,
    queries.simhash_groups,
)


@pytest.mark.parametrize("has_rows", [True, False])
def test_jobs_return_one_row_per_document_without_nulls(spark, tmp_path, has_rows):
    docs = make_edge_case_documents(
        spark, "score", "held_out", "kept", "spans", "start"
    ).filter(str(has_rows))
    tables = {
        "documents": docs,
        "labels": docs.selectExpr(
            "*", "int(doc_id % 2) AS quality", "int(doc_id % 3) AS toxic"
        ),
        "benchmark": docs.selectExpr("*", "doc_id AS item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))

    expected_ids = sorted(values(docs, "doc_id"), key=str)
    for job, rows in zip(JOBS, results, strict=True):
        assert (
            sorted((row.doc_id for row in rows), key=str) == expected_ids
        ), job.__name__
        assert all(None not in row[1:] for row in rows if row.doc_id), job.__name__


def test_pickled_task_runs_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['cancelmart'] = None; "
    worker_script += "pickle.load(sys.stdin.buffer)('a text')"
    pickled_task = cloudpickle.dumps(NGrams((1, 2), 8).count)
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled_task, check=True
    )

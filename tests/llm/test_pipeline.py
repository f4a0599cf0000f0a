"""Tests for the corpus pipeline stages, in isolation and end to end."""

import re

import pytest

import corpus_pipeline
from cancelmart.llm import queries
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    collect_sorted_by_id,
    make_edge_case_documents,
)
from tests.support import values

ALL_EDGE_CASE_IDS = [None, 1, 2, 3, 4, 5, 5, 6, 6, 7]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    docs = make_edge_case_documents(
        spark, "quality", "component_id", "contaminated", "spans", "sanitized"
    )
    result = stage(spark, docs, corpus)
    added_columns = ["ids", "n_tokens", "round_trips"] if name == "bpe_encoding" else []
    assert result.columns == docs.columns + added_columns
    rows = collect_sorted_by_id(result)
    passthrough_columns = [*INTERNAL_COLUMN_NAMES, "quality", "spans"]
    assert all(row[column] == "extra" for row in rows for column in passthrough_columns)

    ids = [row.doc_id for row in rows]
    if name == "quality_classifier":
        assert 1 in ids and (2 in ids) == (3 in ids)
    else:
        assert ids == (
            [None, 1, 2, 5, 6, 6, 7]
            if name == "simhash_near_dedup"
            else ALL_EDGE_CASE_IDS
        )
    assert stage(spark, docs.limit(0), corpus).collect() == []


def test_pipeline_applies_every_stage(spark, corpus, tokenizer):
    high_quality_ids = values(
        queries.quality_scores(spark, corpus).filter("predicted = 1"), "doc_id"
    )
    contaminated_ids = values(
        queries.benchmark_contamination(spark, corpus).filter("contaminated"), "doc_id"
    )
    components = dict(
        values(queries.simhash_groups(spark, corpus), "doc_id", "component_id")
    )
    min_id_by_component = {
        components[doc_id]: doc_id for doc_id in reversed(high_quality_ids)
    }
    assert len(min_id_by_component) < len(high_quality_ids) < len(components)

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus))
    assert [row.doc_id for row in rows] == sorted(
        {*min_id_by_component.values()} - {*contaminated_ids}
    )
    assert any("[EMAIL]" in row.text for row in rows)
    for row in rows:
        assert not re.search(r"\w@\w+\.\w", row.text, re.ASCII) and row.n_chars == len(
            row.text
        )
        assert row.round_trips and row.n_tokens == len(tokenizer.encode(row.text).ids)

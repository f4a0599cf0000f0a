"""Tests for in-document repetition metrics and per-host boilerplate line removal."""

import random
import re
from collections import Counter
from itertools import zip_longest

import duckdb
import pytest
from pyspark.sql.functions import lit

from cancelmart import sql_specs
from cancelmart.llm.boilerplate import BoilerplateThresholds, remove_boilerplate
from cancelmart.llm.queries import line_frequency_filter, read_table
from cancelmart.llm.repetition import COUNT_COLUMNS, with_repetition
from tests.llm.support import (
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import NO_BROADCAST, assert_same_rows, final_plan, settings


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, text.split("\n")))
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def normalized(line):
    return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line.lower())))


def run_sql_filter(corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{corpus_dir}/documents.parquet/*.parquet"
        ).create_view("documents")
        return connection.sql(
            sql_specs.build_statement("line_frequency_filter")
        ).to_arrow_table()


def test_repetition_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b\n", "😀#\t", "\r\n", "\xa0", "<|", "\x1c"]
    texts = ["".join(rng.choices(fragments[: 2 + n % 8], k=n % 90)) for n in range(400)]
    rows = collect_sorted_by_id(with_repetition(make_documents(spark, texts)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        *map(plain_counts, texts)
    ]


def test_lines_are_counted_per_host_and_distinct_text(spark):
    rows = [
        ("Page 1 of 9\nfirst story here\n\n---\ntwice only", "a"),
        ("second story here\nPAGE 22 OF 9!\n\n---\ntwice only\npage 3 of 9", "a"),
        ("page 4  of 9\nshort\n\n---", "a"),
        ("Page 1 of 9\nanother host", "b"),
        *[("a much copied article\nin two lines", "b")] * 4,
        *[(f"menu\nan own line {word}", None) for word in ("x", "y", "z")],
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(rows_with_ids, ["doc_id", "text", "site"]).coalesce(2)
    cleaned = collect_sorted_by_id(
        remove_boilerplate(
            docs, "site", BoilerplateThresholds(max_documents=2, min_words=3)
        )
    )
    assert [tuple(row)[3:] for row in cleaned] == [
        ("first story here\n\n---\ntwice only", 1, 4, False),
        ("second story here\n\n---\ntwice only", 2, 8, False),
        ("short\n\n---", 1, 4, True),
        ("Page 1 of 9\nanother host", 0, 0, False),
        *[("a much copied article\nin two lines", 0, 0, False)] * 4,
        *[(f"an own line {word}", 1, 1, False) for word in ("x", "y", "z")],
    ]


def test_removes_lines_shared_by_small_fraction_of_large_host(spark, tmp_path):
    footer = "this footer is long enough to pass for a whole document of its own"
    unique_words = [
        "".join(chr(ord("a") + int(digit)) for digit in str(n)) for n in range(5000)
    ]
    shared_lines = (
        [footer] * 36 + ["just over the limit"] * 6 + ["just at the limit"] * 5
    )
    texts = [
        f"{word}\n{line}"
        for word, line in zip_longest(unique_words, shared_lines, fillvalue="")
    ]
    docs = make_documents(spark, texts).withColumn("source", lit("large"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = line_frequency_filter(spark, str(tmp_path))
    rows = collect_sorted_by_id(result)
    assert [row.doc_id for row in rows if row.n_removed_lines] == list(range(42))
    assert {(row.base_failed, row.kept) for row in rows[:36]} == {(False, False)}
    assert_same_rows(result.toArrow(), run_sql_filter(tmp_path))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "n_words", "clean_text", "depleted")
    rows = remove_boilerplate(with_repetition(docs)).collect()
    assert_passed_through(rows)
    for row in rows:
        assert [row[name] for name in COUNT_COLUMNS] == plain_counts(row.text or "")
        assert (row.clean_text, row.depleted) == (row.text, False)
    assert remove_boilerplate(with_repetition(docs.limit(0))).collect() == []


def test_line_frequency_filter_does_not_shuffle_text(spark, corpus):
    with settings(spark, NO_BROADCAST):
        plan = final_plan(line_frequency_filter(spark, corpus))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and not re.search(
        r"text|row#\d+,", "".join(shuffle_inputs)
    )


@pytest.mark.parametrize("odd", [False, True])
def test_line_frequency_filter_matches_sql_spec(spark, corpus, tmp_path, odd):
    docs = (
        make_edge_case_documents(spark)
        if odd
        else read_table(spark, corpus, "documents")
    )
    docs.select("doc_id", "text", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = run_sql_filter(tmp_path)
    assert_same_rows(line_frequency_filter(spark, str(tmp_path)).toArrow(), expected)


def test_line_frequency_filter_matches_reference_on_sample_corpus(spark, corpus):
    docs = collect_sorted_by_id(read_table(spark, corpus, "documents"))
    thresholds = BoilerplateThresholds()
    distinct_docs = {(doc.source, doc.text) for doc in docs}
    doc_frequency = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in {*map(normalized, text.split("\n"))} - {""}
    )
    rows = collect_sorted_by_id(line_frequency_filter(spark, corpus))
    assert any(row.n_removed_lines for row in rows)
    max_docs = thresholds.max_documents
    for doc, row in zip(docs, rows, strict=True):
        lines = doc.text.split("\n")
        removed = [
            line
            for line in lines
            if doc_frequency[doc.source, normalized(line)] > max_docs
        ]
        n_remaining = row.n_words - len(words_of(" ".join(removed)))
        depleted = bool(removed) and n_remaining < max(
            thresholds.min_words, thresholds.min_share * row.n_words
        )
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert [row[name] for name in COUNT_COLUMNS] == plain_counts(doc.text)
        assert (row.n_removed_lines, row.base_failed) == (len(removed), failed)
        assert row.kept == (not failed and not depleted)

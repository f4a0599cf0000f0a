"""Language, toxicity and quality classifier tests: held-out accuracy, sampling and edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cancelmart.llm import language, ngrams, quality, queries, toxicity
from cancelmart.llm.sampling import sample_labelled_docs, sample_per_class
from tests.llm.support import (
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import final_plan, values


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(1)


def confusion_counts(spark, location, job, label_column):
    """Count each (label, prediction) pair among the held-out documents."""
    scored = job(spark, location).filter("held_out")
    labelled = scored.join(queries.read_table(spark, location, "labels"), "doc_id")
    return Counter(values(labelled, label_column, "predicted"))


def test_chunked_counting_preserves_all_ngrams(monkeypatch):
    featurizer = ngrams.NGrams((1, 3, 5), 20)
    text = "the quick 😀 fox, the quick dog " * 9
    buckets, counts = featurizer.count(text)
    padded = f" {text} "
    expected = Counter(
        padded[n : n + k] for k in featurizer.orders for n in range(len(padded) - k + 1)
    )
    assert sorted(counts) == sorted(expected.values())
    monkeypatch.setattr(ngrams, "_STEP_CHARS", 7)
    np.testing.assert_array_equal(featurizer.count(text), (buckets, counts))


def test_samples_are_bounded_and_do_not_depend_on_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "string(id) text", "int(id < 3) label"
    )
    sampled = values(sample_per_class(docs, 50), "label", "text")
    assert Counter(label for label, _ in sampled) == {0: 50, 1: 3}
    assert (
        values(sample_per_class(docs.union(docs).repartition(3), 50), "label", "text")
        == sampled
    )
    sampled = values(sample_labelled_docs(docs, docs, 50), "text")
    assert len(sampled) == 50
    assert (
        values(sample_labelled_docs(docs.union(docs), docs.repartition(3), 50), "text")
        == sampled
    )


def test_held_out_language_accuracy(spark, large):
    labels = queries.read_table(spark, large, "documents").select("doc_id", "lang")
    rows = (
        queries.language_identification(spark, large)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = rows.collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.99
    assert np.mean([row.rejected for row in rows]) < 0.03
    assert all(0 <= row.score <= 1 for row in rows)


def test_unknown_scripts_are_rejected(spark, corpus):
    model = language.fit_language_model(queries.read_table(spark, corpus, "documents"))
    assert min(Counter(model.languages).values()) > 1
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-3)
    unknown_script_texts = [
        "Съешь же ещё этих мягких французских булок, да выпей чаю",
        "天地玄黄，宇宙洪荒" * 9,
    ]
    for row in language.with_language(
        make_documents(spark, unknown_script_texts), model
    ).collect():
        assert (row.rejected, row.language) == (True, "und")
        assert row.nearest_language in model.languages


def test_language_identification_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "language", "cosine")
    rows = collect_sorted_by_id(
        language.with_language(docs, language.fit_language_model(docs))
    )
    assert_passed_through(rows)
    assert [row.language for row in rows] == "en en und und und en en fr fr en".split()
    untrained_model = language.fit_language_model(docs.limit(0))
    predictions = values(
        language.with_language(docs, untrained_model), "language", "cosine"
    )
    assert set(predictions) == {("und", 0)}
    assert language.with_language(docs.limit(0), untrained_model).collect() == []


def test_held_out_toxicity_accuracy(spark, large):
    confusion = confusion_counts(spark, large, queries.toxicity_scores, "toxic")
    assert confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.01 * confusion[0, 0]


def test_toxic_ngrams_have_positive_ratios_and_are_detected_at_any_position(spark):
    # Synthetic toxic and non-toxic examples.
    texts = [f"you {('kind friend', 'vile toad')[n % 2]} number {n}" for n in range(60)]
    labels = make_labels(spark, [(n, n % 2) for n in range(60)])
    model = toxicity.fit_toxicity(make_documents(spark, texts), labels)
    toxic_mask = np.isin(model.buckets, model.ngrams.count("vile toad")[0])
    assert toxic_mask.any() and (model.ratios[toxic_mask] > 0).all()
    eval_docs = make_documents(
        spark, ["filler " * 50_000 + "VILE\ntoad", "my kind friend", None, ""]
    )
    toxic_score, benign_score, null_score, empty_score = (
        row.toxicity
        for row in collect_sorted_by_id(toxicity.with_toxicity(eval_docs, model))
    )
    assert toxic_score > 0.9 and benign_score < 0.1
    assert (
        null_score == empty_score == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )


def test_held_out_quality_accuracy(spark, large):
    confusion = confusion_counts(spark, large, queries.quality_scores, "quality")
    assert confusion[0, 0] > 0.93 * (confusion[0, 0] + confusion[0, 1])
    assert confusion[1, 0] < 0.005 * confusion[1, 1]


@pytest.mark.parametrize(
    "job",
    [queries.language_identification, queries.toxicity_scores, queries.quality_scores],
)
def test_scores_do_not_depend_on_held_out_labels_source_or_row_order(
    spark, data_root, tmp_path, job
):
    location = str(data_root / "sf0.001")
    rows = collect_sorted_by_id(job(spark, location))
    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels = {
        name: F.abs(is_held_out.cast("int") - col(name))
        for name in ("quality", "toxic")
    }
    doc_overrides = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    for name, overrides in {
        "labels": flipped_labels,
        "documents": doc_overrides,
    }.items():
        modified = queries.read_table(spark, location, name).withColumns(overrides)
        modified.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_by_id(job(spark, str(tmp_path))) == rows


def test_text_statistics_match_hand_computed_values(spark):
    stats = quality.text_statistics(lit("Go go go, 42\n\nok!\nok!"))
    assert spark.range(1).select(stats).first()[0].asDict() == pytest.approx(
        {
            "words": 6,
            "chars_per_word": 21 / 6,
            "words_per_line": 2,
            "distinct_word_share": 5 / 6,
            "distinct_line_share": 2 / 3,
            "stutter_share": 1 / 6,
            "stops_per_word": 1 / 6,
            "capital_share": 1 / 21,
            "digit_share": 2 / 21,
            "symbol_share": 2 / 21,
        }
    )


def test_quality_rules_compile_to_plan_without_python_udfs(spark, corpus):
    model = queries.train_quality_model(spark, corpus)
    assert 0 < len(model.weights) < 60 and any(len(rule) > 1 for rule in model.weights)
    docs = queries.read_table(spark, corpus, "documents")
    plan = final_plan(quality.drop_low_quality(docs, model, 0.3))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )

    docs = docs.withColumn("measures", quality.text_statistics(col("text")))
    for row in quality.with_quality(docs, model).collect():
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (row.measures[feature] > threshold) == (op == ">")
                for feature, op, threshold in rule
            )
        )
        assert row.quality == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [
        (toxicity.fit_toxicity, toxicity.with_toxicity, "toxicity"),
        (quality.fit_quality, quality.with_quality, "quality"),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, fit, score, column):
    docs = make_edge_case_documents(spark, column)
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (5, 0),
        (5, 1),
        (6, 7),
        (7, 0),
        (99, 1),
    ]
    labels = make_labels(spark, labels)
    rows = collect_sorted_by_id(score(docs, fit(docs, labels)))
    assert_passed_through(rows)
    assert (
        all(0 <= row[column] <= 1 for row in rows)
        and rows[2][column] == rows[3][column]
    )

    single_class_model = fit(docs, labels.filter("label = 1"))
    untrained_model = fit(docs.limit(0), labels)
    assert values(score(docs, single_class_model), column) == pytest.approx(
        [3 / 4] * 10
    )
    assert values(score(docs, untrained_model), column) == [0.5] * 10
    assert score(docs.limit(0), untrained_model).collect() == []

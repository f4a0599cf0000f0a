"""Tests for entity detection and term disclosure against reference regexes and the scoring formula.

All addresses, names and numbers are synthetic.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col

from cancelmart.llm.entities import find_entities, build_phrase_entity_kind
from cancelmart.llm.queries import personal_data_spans, read_table
from cancelmart.llm.sanitization import (
    SanitizationPolicy,
    sanitize,
    compute_term_disclosures,
    with_private_spans,
)
from tests.llm.support import (
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import final_plan, values


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}

CLINIC_TEXTS = [
    "😀 Quillon wrote from ward 7714 as quillon@example.com today",
    "ask quillon@example.com or QUILLON, ward 7714",
    "ward 7714: quillon@example.com",
    "room 7714 is free",
    "ask Zorvath in the annex, other@example.com",
    "the annex is shut",
    *(f"ask in the ward, as we wrote from day {n} or today" for n in range(994)),
]


def reference_entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_entities(spark, texts):
    rows = collect_sorted_by_id(
        make_documents(spark, texts).withColumn("all", find_entities(col("text")))
    )
    return [
        [(entity.kind, entity.start, entity.end) for entity in row.all] for row in rows
    ]


def test_entities_match_reference_patterns(spark):
    fragments = [
        *"@.. -+(_0019a😀\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0" * 10,
        "+1 555 010 0199",
    ]
    fragments.append("4111 1111 1111 1111")
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    assert collect_entities(spark, texts) == [
        reference_entities(text) for text in texts
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "+1" + "(" * 300_000]
    entities = collect_entities(spark, [*runs, "a@" + "b." * 100_000])
    assert entities == [[], [], [], [], [("email", 0, 200_001)]]
    emails = "".join(f"é u{n}@example.com\n" for n in range(10_000))
    assert values(sanitize(make_documents(spark, [emails])), "text") == [
        "é [EMAIL]\n" * 10_000
    ]


def test_disclosure_is_mutual_information_over_information_content(spark):
    def disclosure(joint_count, term_count):
        return pytest.approx(
            math.log(joint_count / term_count * 1000 / 3) / math.log(1000 / 3)
        )

    assert values(
        compute_term_disclosures(make_documents(spark, CLINIC_TEXTS)),
        "term",
        "disclosure",
        "entity",
    ) == [
        ("7714", disclosure(3, 4), "email:quillon@example.com"),
        ("com", disclosure(3, 4), "email:quillon@example.com"),
        ("example", disclosure(3, 4), "email:quillon@example.com"),
        ("quillon", 1, "email:quillon@example.com"),
        ("ward", disclosure(3, 997), "email:quillon@example.com"),
        ("zorvath", 1, "email:other@example.com"),
    ]


def test_masks_disclosing_terms_in_documents_without_the_entity(spark):
    rows = collect_sorted_by_id(with_private_spans(make_documents(spark, CLINIC_TEXTS)))
    assert [row.sanitized for row in rows] == [
        "😀 [REMOVED] wrote from ward [NUMBER] as [EMAIL] today",
        "ask [EMAIL] or [REMOVED], ward [NUMBER]",
        "ward [NUMBER]: [EMAIL]",
        "room [NUMBER] is free",
        "ask [REMOVED] in the annex, [EMAIL]",
        *CLINIC_TEXTS[5:],
    ]
    spans = [(span.kind, span.start, span.end) for span in rows[0].spans]
    assert spans == [("term", 2, 9), ("term", 26, 30), ("email", 34, 53)]


def test_context_window_applies_only_to_single_document_cooccurrences(spark):
    gap = "and so on " * 20
    letters = [
        f"dear {{}} {{}} {gap} {word} a@example.com" for word in ("yours", "regards")
    ]
    single_doc = f"Farrow {gap} {{}}{' ' * 58}b@example.com{' ' * 59}Beyond"
    texts = [letter.format("Brannoch", "Velt") for letter in letters * 2]
    texts += [single_doc.format("Within"), "dear Velt"]
    texts += [f"dear and so on yours regards {n}" for n in range(994)]
    masked = [letter.format("[REMOVED]", "[TERM]") for letter in letters * 2]
    masked += [single_doc.format("[REMOVED]"), "dear [TERM]", *texts[6:]]
    expected = [re.sub("[ab]@example.com", "[EMAIL]", text) for text in masked]
    assert [
        row.text for row in collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    ] == expected


def test_computes_disclosures_for_long_near_duplicate_email_lists(spark):
    emails = " ".join(f"u{n:04d}@example.com" for n in range(3000))
    disclosures = compute_term_disclosures(
        make_documents(spark, [f"old {emails}", f"new {emails}", "other"])
    )
    assert (
        values(disclosures, "disclosure", "entity")
        == [(1, "email:u2999@example.com")] * 3002
    )


def test_handles_phrase_entities_taxonomy_and_terms_outside_context_window(spark):
    texts = [
        "zorbex vexil Blue Fever far distant",
        "vexil zorbex blue fever no, way distant",
    ]
    texts += ["buy zorbex", *(f"filler {n}" for n in range(200))]
    policy = SanitizationPolicy(
        [build_phrase_entity_kind("illness", ["blue fever"])], 13, generalize_at=0.9
    )
    taxonomy = spark.createDataFrame(
        [("Zorbex", "Vexil"), ("zorbex", "drug")], ["term", "broader"]
    )
    assert [
        row.text
        for row in collect_sorted_by_id(
            sanitize(make_documents(spark, texts), policy, taxonomy)
        )[:3]
    ] == [
        "drug [REMOVED] [ILLNESS] far [REMOVED]",
        "[REMOVED] drug [ILLNESS] no, way [REMOVED]",
        "buy drug",
    ]


def test_duplicate_documents_do_not_inflate_cooccurrence_counts(spark):
    texts = ["write to a@example.com"] * 3 + ["something else"] * 9
    assert (
        values(sanitize(make_documents(spark, texts)), "text")[9:]
        == ["write to [EMAIL]"] * 3
    )


@pytest.mark.parametrize(
    "others, copies, name", [(511, 40, "[REMOVED]"), (510, 1, "Zorvath")]
)
def test_single_document_rule_counts_duplicates_once(spark, others, copies, name):
    texts = ["Zorvath a@example.com"] * copies + [
        f"filler {n}" for n in range(others)
    ] * 2
    rows = collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    assert [row.text for row in rows] == [f"{name} [EMAIL]"] * copies + texts[copies:]


def test_masks_overlapping_entities_as_one_span(spark):
    texts = ["at +1 10.20.30.40 55 x", "1.2.3.4@example.com,4111111111111111"]
    assert values(sanitize(make_documents(spark, texts)), "text") == [
        "[EMAIL],[CARD]",
        "at [PHONE] x",
    ]


def test_masks_card_number_exposed_by_earlier_masking(spark):
    (row,) = with_private_spans(
        make_documents(spark, ["4111111111111111 1.2.3.4"])
    ).collect()
    assert ([span.kind for span in row.spans], row.sanitized) == (["ip"], "[CARD] [IP]")


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "spans", "sanitized")
    rows = with_private_spans(docs).collect()
    assert_passed_through(rows)
    assert all((row.spans, row.sanitized) == ([], row.text) for row in rows)
    assert sanitize(docs.limit(0)).collect() == []


def test_personal_data_spans_match_reference_on_sample_corpus(spark, corpus):
    result = personal_data_spans(spark, corpus)
    assert not re.search("Python|Pandas|Arrow", final_plan(result))
    for doc, row in zip(
        collect_sorted_by_id(read_table(spark, corpus, "documents")),
        collect_sorted_by_id(result),
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_entities(doc.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_ENTITY_RULES] == [
            *map(row.spans.count, REFERENCE_ENTITY_RULES)
        ]
        assert set(expected_spans) <= set(row.spans.split(","))

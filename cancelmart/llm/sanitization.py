"""Redact protected entities and the terms that disclose them. No Python runs on the executors.

An entity c has information content IC(c) = -log P(c). A term t discloses
PMI(c; t) = log P(c | t) - log P(c) of it, even in a text that never mentions c (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016). The ratio PMI / IC
is the term's *disclosure*. It is estimated over the full corpus: P(c) is the fraction of rows that
mention c, and P(c | t) is the fraction of rows containing t that mention c, at any distance from t.

Terms are alphanumeric sequences, lowercased for comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    nvl,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rpad,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from cancelmart.llm.arrays import (
    paged_substring,
    find_all,
    let,
    split_into_pages,
    replace_spans,
    prefix_scan,
)
from cancelmart.llm.entities import PII_KINDS, TERM_CHARACTER, EntityKind, find_entities
from cancelmart.llm.frames import (
    digest,
    document_key,
    with_optimizer_barrier,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from cancelmart.operators.joins import KeyBloomFilter, join_on
from cancelmart.storage import materialize

TERM_KIND = "term"

_TERM_PATTERN = f"{TERM_CHARACTER}++"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Protected entity kinds and disclosure thresholds.

    Attributes:
        context_chars: A term is near an entity if it lies entirely within this many characters.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur, at
            any distance. Prevents one chance co-occurrence from redacting a term in unrelated texts.
        min_bits: A single text is sufficient if the term is near the entity, occurs nowhere else
            and discloses at least this many bits, e.g. a surname next to its owner's address. Most
            words are unique in a small corpus, so this needs at least 2 ** min_bits distinct texts.
        generalize_at: Disclosure at or above which a term is replaced by a more general one.
        remove_at: Disclosure at or above which a term is removed. A disclosure of 1 means the term
            never occurs without the entity.
    """

    kinds: Sequence[EntityKind] = PII_KINDS
    context_chars: int = 64
    min_texts: int = 2
    min_bits: float = 9
    generalize_at: float = 0.95
    remove_at: float = 1.0


def compute_term_disclosures(
    corpus: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each `term` with enough support, its maximum `disclosure` and the matching `entity`.

    Duplicate texts count once for `min_texts` and `min_bits`, but every row counts toward the
    probabilities. An entity mentioned in every row has zero information content and is excluded.
    Ties are broken by the largest entity value.
    """
    texts = corpus.select(text_or_empty().alias("text"))
    text = col("text")
    annotated = texts.withColumn(
        "mentions", with_optimizer_barrier(find_entities(text, policy.kinds))
    )
    entity_texts = materialize(
        annotated.filter(size("mentions") > 0).withColumn("digest", digest(text))
    )
    links = entity_texts.select(
        "digest", explode(array_distinct("mentions.entity")).alias("entity")
    )
    links = materialize(
        links.groupBy("digest", "entity").agg(count("*").alias("copies"))
    )
    entity_stats = materialize(_aggregate_entities(links))
    nearby_pairs = _count_nearby_pairs(entity_texts, policy).filter(
        col("texts") < policy.min_texts
    )
    pairs = materialize(
        _count_cooccurrences(entity_texts, links, entity_stats, policy).unionByName(
            nearby_pairs
        )
    )

    terms = texts.select(explode(array_distinct(_extract_terms(text))).alias("term"))
    doc_frequencies = (
        KeyBloomFilter(pairs.select("term")).candidates(terms).groupBy("term").count()
    )
    n_rows, n_texts = texts.agg(count("*"), count_distinct(digest(text))).first()
    information_content = log2(lit(n_rows) / col("naming"))
    disclosure = 1 + try_divide(log2(col("rows") / col("count")), information_content)
    bits = log2(lit(n_texts) / col("naming_texts"))
    is_exclusive = (col("rows") == col("count")) & (bits >= policy.min_bits)
    return (
        join_on(join_on(pairs, entity_stats, ["entity"]), doc_frequencies, ["term"])
        .filter(
            (information_content > 0)
            & ((col("texts") >= policy.min_texts) | is_exclusive)
        )
        .groupBy("term")
        .agg(F.max(struct(disclosure.alias("disclosure"), "entity")).alias("worst"))
        .select("term", "worst.*")
    )


def build_term_replacements(
    corpus: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return the `replacement` for each `term` whose `disclosure` meets a policy threshold.

    Removed terms become `[REMOVED]`. Generalized terms become the lexicographically first
    non-sensitive `broader` term in the optional (`term`, `broader`) taxonomy, falling back to
    `[NUMBER]` or `[TERM]`.
    """
    min_disclosure = min(policy.generalize_at, policy.remove_at)
    sensitive_terms = materialize(
        compute_term_disclosures(corpus, policy).filter(
            col("disclosure") >= min_disclosure
        )
    )
    generalized = when(col("term").rlike(r"^\p{N}+$"), "[NUMBER]").otherwise("[TERM]")
    if taxonomy is not None:
        candidates = taxonomy.select(lower("term"), "broader", lower("broader"))
        safe_candidates = join_on(
            candidates.toDF("narrow", "broader", "term"),
            sensitive_terms,
            ["term"],
            "left_anti",
        )
        broader_terms = (
            safe_candidates.groupBy("narrow")
            .agg(F.min("broader"))
            .toDF("term", "broader")
        )
        sensitive_terms = sensitive_terms.join(broader_terms, "term", "left")
        generalized = coalesce("broader", generalized)
    replacement = when(col("disclosure") >= policy.remove_at, "[REMOVED]").otherwise(
        generalized
    )
    return sensitive_terms.select(
        "term", "disclosure", replacement.alias("replacement")
    )


def with_private_spans(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add the `spans` of entities and sensitive terms, and the redacted text as `sanitized`.

    Each span has `start` and `end` code point offsets, a `kind` and a `replacement`. Spans are
    sorted by start, then by kind in policy order with `term` last. Terms inside an entity get no
    separate span. Null and empty texts have no spans and are returned unchanged.

    Supports texts of any length and preserves duplicate rows and null ids. Empty input produces
    empty output. Output columns overwrite input columns of the same name.
    """
    annotated = _annotate_documents(docs, policy, taxonomy)
    return unpack_rows(annotated, spans=col("spans"), sanitized=col("sanitized"))


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with `text` replaced by the sanitized text from `with_private_spans`."""
    sanitized_row = col("row").withField("text", col("sanitized"))
    return unpack_rows(
        _annotate_documents(docs, policy, taxonomy).withColumn("row", sanitized_row)
    )


def _annotate_documents(
    docs: DataFrame, policy: SanitizationPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    """Return each `row` with `spans` and `sanitized`. Most rows without edits skip the shuffle."""
    edits = materialize(
        _find_term_edits(docs, build_term_replacements(docs, policy, taxonomy), policy)
    )
    keyed_docs = pack_rows(docs, key=document_key())
    bloom_filter = KeyBloomFilter(edits.select("key"))
    candidates = join_on(
        bloom_filter.candidates(keyed_docs), edits, ["key"], "left"
    ).select("row", "edits")
    rows = candidates.union(
        bloom_filter.others(keyed_docs).select("row", lit(None).alias("edits"))
    )
    text = col("row.text").cast("string")
    spans = _find_private_spans(nvl(text, lit("")), col("edits"), policy)
    annotated = rows.select("row", with_optimizer_barrier(spans).alias("spans"))
    return annotated.withColumn("sanitized", _redact_text(text, col("spans"), policy))


def _find_term_edits(
    docs: DataFrame, replacements: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Collect the index (`place`) and `replacement` of each term to redact, per document `key`.

    Two Bloom filters prune non-sensitive terms before the shuffle. Nearly all sensitive terms have
    a disclosure of 1, so they occur only in texts that mention an entity. The filter for all other
    texts can omit those terms, so it stays selective even when the full filter is saturated.
    """
    term, text = col("term"), text_or_empty()
    has_entity = (size(find_entities(text, policy.kinds)) > 0).alias("names_entity")
    terms = docs.select(
        document_key().alias("key"), has_entity, text.alias("text")
    ).select(
        "key",
        "names_entity",
        posexplode(_extract_terms(col("text"))).alias("place", "term"),
    )
    probes = terms.withColumn("probe", when(col("names_entity"), "").otherwise(term))
    filter_keys = array(lit(""), when(col("disclosure") < 1, term).otherwise(""))
    candidates = KeyBloomFilter(
        replacements.select(explode(filter_keys).alias("probe"))
    ).candidates(probes)
    candidates = KeyBloomFilter(replacements.select("term")).candidates(candidates)
    return (
        join_on(candidates, replacements, ["term"])
        .groupBy("key")
        .agg(collect_set(struct("place", "replacement")).alias("edits"))
    )


def _redact_text(text: Column, spans: Column, policy: SanitizationPolicy) -> Column:
    """Redact `spans`, then redact any entities that only become detectable afterwards.

    For example, a card number followed by an IP address fails validation until the IP is redacted.
    """

    def redact_remaining(redacted: Column) -> Column:
        return let(
            _find_entity_spans(redacted, policy),
            lambda new_spans: replace_spans(redacted, new_spans),
        )

    return when(
        size(spans) > 0, let(replace_spans(text, spans), redact_remaining)
    ).otherwise(text)


def _extract_terms(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(_TERM_PATTERN), 0), lambda term: lower(term)
    )


def _aggregate_entities(links: DataFrame) -> DataFrame:
    """Count the rows (`naming`) and distinct texts (`naming_texts`) that mention each `entity`.

    `signature` is an order-independent hash of those texts.
    """
    signature_parts = [
        bit_xor(xxhash64(substring("digest", start, 16))) for start in (1, 17)
    ]
    return links.groupBy("entity").agg(
        F.sum("copies").alias("naming"),
        count("*").alias("naming_texts"),
        array(*signature_parts).alias("signature"),
    )


def _count_cooccurrences(
    entity_texts: DataFrame,
    links: DataFrame,
    entity_stats: DataFrame,
    policy: SanitizationPolicy,
) -> DataFrame:
    """Count `rows` and `texts` per (`term`, `entity`) pair found in at least `min_texts` texts.

    Entities mentioned in exactly the same texts tie for every term, so only the largest is kept as
    a representative. For example, two versions of an address list pair their terms with one address
    rather than with all of them.
    """
    frequent_entities = entity_stats.filter(col("naming_texts") >= policy.min_texts)
    representatives = frequent_entities.groupBy("signature").agg(
        F.max("entity").alias("entity")
    )
    links = materialize(
        join_on(links, representatives.select("entity"), ["entity"], "left_semi")
    )
    terms = (
        KeyBloomFilter(links.select("digest"))
        .candidates(entity_texts)
        .select(
            "digest", explode(array_distinct(_extract_terms(col("text")))).alias("term")
        )
    )
    return (
        join_on(terms.distinct(), links, ["digest"])
        .groupBy("term", "entity")
        .agg(F.sum("copies").alias("rows"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )


def _count_nearby_pairs(
    entity_texts: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Count the `rows` and distinct `texts` in which each `term` occurs near an `entity`."""
    return (
        entity_texts.select(
            "digest",
            explode(_extract_nearby_pairs(col("text"), policy)).alias("meeting"),
        )
        .groupBy("meeting")
        .agg(count("*").alias("rows"), count_distinct("digest").alias("texts"))
        .select(*_split_term_entity_pair(col("meeting")), "rows", "texts")
    )


def _extract_nearby_pairs(text: Column, policy: SanitizationPolicy) -> Column:
    """Return the distinct `<term> <entity>` pairs from the context windows around `mentions`."""
    radius = policy.context_chars + 1

    def extract_mention_pairs(pages: Column, mention: Column) -> Column:
        start, end = mention["start"], mention["end"]
        before = lpad(
            paged_substring(pages, greatest(start - radius, lit(0)), start), radius, " "
        )
        after = rpad(paged_substring(pages, end, end + radius), radius, " ")
        context = regexp_replace(
            concat_ws(" ", before, after), rf"^{_TERM_PATTERN}|{_TERM_PATTERN}\z", ""
        )
        terms = _extract_terms(context)
        return transform(terms, lambda term: concat(term, lit(" "), mention["entity"]))

    def extract_all_pairs(pages: Column) -> Column:
        return flatten(
            transform("mentions", lambda mention: extract_mention_pairs(pages, mention))
        )

    return array_distinct(let(split_into_pages(text), extract_all_pairs))


def _split_term_entity_pair(pair: Column) -> list[Column]:
    parts = split(pair, " ", 2)
    return [parts[0].alias("term"), parts[1].alias("entity")]


def _build_span(
    match: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    fields = {"start": match["start"], "rank": rank, "end": match["end"]}
    fields |= {"kind": kind, "replacement": replacement}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_entity_spans(text: Column, policy: SanitizationPolicy) -> Column:
    def mention_to_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention["kind"]), lit("]"))
        return _build_span(mention, mention["rank"], mention["kind"], placeholder)

    return transform(find_entities(text, policy.kinds), mention_to_span)


def _find_private_spans(
    text: Column, edits: Column, policy: SanitizationPolicy
) -> Column:
    """Return spans for the entities in a text and for the terms that `edits` references by index."""

    def build_term_spans(terms: Column) -> Column:
        rank = lit(len(policy.kinds))
        kind = lit(TERM_KIND)
        return transform(
            edits,
            lambda edit: _build_span(
                get(terms, edit["place"]), rank, kind, edit["replacement"]
            ),
        )

    entity_spans = _find_entity_spans(text, policy)
    all_spans = sort_array(
        concat(entity_spans, let(find_all(text, _TERM_PATTERN), build_term_spans))
    )
    spans = when(edits.isNull(), entity_spans).otherwise(
        let(all_spans, _drop_enclosed_terms)
    )
    return transform(spans, lambda span: span.dropFields("rank"))


def _drop_enclosed_terms(spans: Column) -> Column:
    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span["kind"] != TERM_KIND) | (span["end"] > nvl(prev_max_end, lit(0)))

    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans, lambda span, index: should_keep(span, get(max_ends, index - 1))
        ),
    )

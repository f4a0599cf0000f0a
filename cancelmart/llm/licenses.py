"""Detect each file's license from its text, falling back to the nearest ancestor license file.

Passages containing license keywords (anywhere in a file) and entire license files are matched to
templates by cosine similarity over sparse TF-IDF vectors of unigrams and bigrams. Licenses from
license files are then propagated down the directory tree by joining on path prefixes. Text is read
once and never shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    explode,
    lit,
    max_by,
    min_by,
    nvl,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cancelmart.llm.batches import iter_decoded_slices
from cancelmart.llm.frames import pack_rows, text_or_empty, unpack_rows
from cancelmart.llm.license_templates import get_common_templates
from cancelmart.operators.joins import join_on
from cancelmart.storage import materialize

MIN_COSINE = 0.65
# Every template contains one of these keywords. Passages are extracted around matching lines.
LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|rights reserved|permission|distribut|public domain|cc0|cc.by"

_LICENSE_FILE = r"(?i)(^|[-_.])((un)?licen[cs]es?|copying)([-_.]|$)"
_SOURCE_FILE = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|scala|sh|ts)$"
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=\D)")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_PASSAGE_LINES = (2, 4, 8, 16, 32, 64)


class TemplateIndex:
    """An inverted index from terms to their weights in L2-normalized template vectors."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._licenses = [license_id for license_id, _ in templates]
        term_counts = [_count_terms(text) for _, text in templates]
        doc_freqs = Counter(term for terms in term_counts for term in terms)
        self._idf = {
            term: 1 + math.log(len(term_counts) / doc_freq)
            for term, doc_freq in doc_freqs.items()
        }
        self._norms = []
        self._postings = defaultdict(list)
        for template_idx, vector in enumerate(map(self._weighted, term_counts)):
            self._norms.append(math.hypot(*vector.values()))
            for term, weight in vector.items():
                self._postings[term].append((template_idx, weight / self._norms[-1]))

    def best(self, passages: set[str], min_cosine: float) -> tuple[str, float] | None:
        """Return the license and cosine similarity of the highest-scoring match, if any.

        Each passage's nearest template is scored by cosine similarity times the template's vector
        norm, so a full license outranks an "All rights reserved" line above it.
        """
        matches = [
            (
                -cosine * self._norms[template_idx],
                self._licenses[template_idx],
                min(cosine, 1.0),
            )
            for cosine, template_idx in map(self._nearest, passages)
            if cosine > 0 and cosine >= min_cosine
        ]
        return min(matches)[1:] if matches else None

    def _nearest(self, passage: str) -> tuple[float, int]:
        vector = self._weighted(_count_terms(passage))
        dot_products = defaultdict(float)
        for term, weight in vector.items():
            for template_idx, template_weight in self._postings.get(term, ()):
                dot_products[template_idx] += weight * template_weight
        if not dot_products:
            return 0.0, 0
        template_idx = min(
            dot_products, key=lambda i: (-dot_products[i], self._licenses[i])
        )
        return dot_products[template_idx] / math.hypot(*vector.values()), template_idx

    def _weighted(self, term_counts: Counter) -> dict:
        """Compute TF-IDF weights. Unseen terms get the minimum IDF and only reduce similarity."""
        return {
            term: (1 + math.log(count)) * self._idf.get(term, 1.0)
            for term, count in term_counts.items()
        }


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = MIN_COSINE,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Replace `text` with `license`, `license_cosine`, `license_origin` and `license_path`.

    `path` is slash-separated and should start with the repository name. The origin is `header` or
    `license_file` for a match in the row's own text, or `inherited` for a match in the nearest
    license file in the same or an ancestor directory. `license_path` identifies the matched file.
    All four columns are null if nothing matches. An unrecognized license file still overrides those
    in ancestor directories because its terms are unknown: it and the files that inherit from it get
    `NOASSERTION`.

    Rows with null or empty text can only inherit a license, and rows with a null path never inherit.
    If a directory has several license files, the one with the highest cosine similarity is used,
    with ties broken by license, then path. Duplicate paths are scanned independently. `templates`
    are (identifier, text) pairs whose text must match the keyword pattern `cues`.

    Text length is unlimited. Duplicate rows and null IDs are preserved, empty input produces empty
    output, and output columns overwrite input columns of the same name.
    """
    index = TemplateIndex(get_common_templates() if templates is None else templates)
    path = col("path").cast("string")
    path_parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    filename = substring_index(path, "/", -1)
    is_license_file = nvl(
        filename.rlike(_LICENSE_FILE) & ~filename.rlike(_SOURCE_FILE), lit(False)
    )
    scanned_df = pack_rows(
        files,
        path=path,
        directory=F.filter(path_parts, lambda _, i: i < size(path_parts) - 1),
        governs=is_license_file & text_or_empty().rlike(r"\S"),
        own=_detect_file_license(index, is_license_file, min_cosine, cues),
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", col("row").dropFields("text"))
    )

    origin = when(col("governs"), "license_file").otherwise("header")
    has_own_license = col("own.license").isNotNull() | col("governs")
    resolved_license = when(has_own_license, _license_match_struct(origin)).otherwise(
        col("inherited")
    )
    return unpack_rows(
        join_on(
            scanned_df, _resolve_inherited_licenses(scanned_df), ["directory"], "left"
        ),
        license=resolved_license["license"],
        license_cosine=resolved_license["cosine"],
        license_origin=resolved_license["origin"],
        license_path=resolved_license["path"],
    )


def _license_match_struct(origin: Column) -> Column:
    license_id = nvl("own.license", lit("NOASSERTION")).alias("license")
    return struct(license_id, "own.cosine", origin.alias("origin"), "path")


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Resolve the license of each `directory` from the nearest license file at or above it."""
    sort_key = struct(-nvl("own.cosine", lit(0.0)), "own.license", "path")
    declared_licenses_df = (
        scanned_df.filter("governs")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            min_by(_license_match_struct(lit("inherited")), sort_key).alias("declared")
        )
    )
    depths = sequence(lit(0), array_size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    ancestors_df = (
        scanned_df.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    return (
        join_on(ancestors_df, declared_licenses_df, ["ancestor"])
        .groupBy("directory")
        .agg(max_by("declared", size("ancestor")).alias("inherited"))
    )


def _detect_file_license(
    index: TemplateIndex, include_full_text: Column, min_cosine: float, cues: str
) -> Column:
    keyword_regex = re.compile(cues)

    @arrow_udf("license string, cosine double")
    def match_templates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct({"license": pa.string(), "cosine": pa.float64()})
        for batch, flags in batches:
            full_text_flags = iter(flags.to_pylist())
            for texts in iter_decoded_slices([batch]):
                passage_sets = (
                    _extract_passages(text, keyword_regex, next(full_text_flags))
                    for text in texts
                )
                yield pa.array(
                    [index.best(passages, min_cosine) for passages in passage_sets],
                    result_type,
                )

    text = text_or_empty()
    return match_templates(when(text.rlike(cues), text), include_full_text)


def _extract_passages(
    text: str, keyword_regex: re.Pattern, include_full_text: bool
) -> set[str]:
    """Extract sentences and line ranges with keywords, using several window sizes at 50% overlap."""
    lines = text.splitlines()
    matched_indices = [i for i, line in enumerate(lines) if keyword_regex.search(line)]
    sentences = (
        sentence for i in matched_indices for sentence in _SENTENCE_END.split(lines[i])
    )
    passages = set(filter(keyword_regex.search, sentences)) | (
        {text} if include_full_text else set()
    )
    for window_size in _PASSAGE_LINES:
        for offset in (0, window_size // 2):
            window_line_pairs = [
                ((i + offset) // window_size, i) for i in matched_indices
            ]
            for _, group in groupby(window_line_pairs, key=lambda pair: pair[0]):
                line_indices = [i for _, i in group]
                passages.add("\n".join(lines[line_indices[0] : line_indices[-1] + 2]))
    return passages


def _count_terms(text: str) -> Counter:
    words = [
        _SPELLINGS.get(word, word.removesuffix(".0"))
        for word in _WORD.findall(text.lower())
    ]
    return Counter([*words, *pairwise(words)])

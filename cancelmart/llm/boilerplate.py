"""Remove lines shared by many documents of a host, and flag documents with too little text left.

Menus, cookie notices and footers repeat across a site while its content does not. Lines are
normalized by lowercasing, stripping punctuation and spaces, and replacing every number with 0. Only
line hashes are counted, with partial aggregation at each step, so a large host does not cause skew.
The flags are derived from the same counts; texts are shuffled only if `clean_text` is read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    to_json,
    transform,
    when,
    xxhash64,
)

from cancelmart.llm.arrays import let
from cancelmart.llm.frames import digest, pack_rows, text_or_empty, unpack_rows
from cancelmart.operators.joins import KeyBloomFilter, join_on
from cancelmart.storage import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying lines as boilerplate and documents as depleted.

    Attributes:
        max_documents: a line is removed if it appears in more than this many documents of a host,
            regardless of the host's size.
        min_words, min_share: a document with removed lines is depleted if its remaining word count
            is below `min_words` or below `min_share` of the original count.
    """

    max_documents: int = 5
    min_words: int = 10
    min_share: float = 0.2


def remove_boilerplate(
    docs: DataFrame,
    host: str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `n_removed_words` and `depleted`.

    Documents are deduplicated by text before counting, so that a frequently copied article is not
    mistaken for boilerplate. Null hosts form their own group. A line counts once per document, and
    lines without a letter or digit are always kept. Null and empty texts are returned unchanged and
    are not flagged as depleted.

    Texts may have any length. Duplicate rows and null ids are preserved, empty input gives empty
    output, and input columns that share a name with an output column are overwritten.
    """
    host_key = to_json(array(col(host)))
    doc_key = digest(concat(host_key, text_or_empty()))
    texts = docs.select(
        xxhash64(host_key).alias("host"),
        doc_key.alias("key"),
        text_or_empty().alias("text"),
    )
    removals = materialize(_find_boilerplate_lines(texts, thresholds))
    joined = join_on(pack_rows(docs, key=doc_key), removals, ["key"], "left")

    text = col("row.text").cast("string")
    line_indices = col("places")
    kept_words = col("kept_words")
    removed_words = col("removed_words")
    is_depleted = (kept_words < thresholds.min_words) | (
        kept_words < thresholds.min_share * (kept_words + removed_words)
    )
    return unpack_rows(
        joined,
        clean_text=when(line_indices.isNull(), text).otherwise(
            _remove_lines(text, line_indices)
        ),
        n_removed_lines=coalesce(array_size(line_indices), lit(0)).cast("bigint"),
        n_removed_words=coalesce(removed_words, lit(0)).cast("bigint"),
        depleted=coalesce(is_depleted, lit(False)),
    )


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return boilerplate line indices (`places`) and word counts per distinct affected text."""
    normalized = regexp_replace(lower("text"), r"[^\p{L}\p{M}\p{N}\n]+", "")
    line_hashes = transform(
        split(regexp_replace(normalized, "[0-9]+", "0"), "\n"),
        lambda line: when(line != "", xxhash64("host", line)),
    )
    word_counts = transform(
        split("text", "\n"), lambda line: regexp_count(line, lit(r"\S+"))
    )
    hashed = texts.select(
        "host", "key", line_hashes.alias("lines"), word_counts.alias("words")
    )
    hashed = materialize(hashed.distinct())

    counts = hashed.select(
        "host", explode(array_distinct("lines")).alias("line")
    ).dropna()
    counts = (
        counts.groupBy("host", "line")
        .count()
        .filter(col("count") > thresholds.max_documents)
    )
    frequent_lines = materialize(counts.select("host", "line"))

    total_words = aggregate("words", lit(0), lambda acc, x: acc + x)
    lines = (
        hashed.withColumn("total", total_words)
        .select("host", "key", "total", posexplode(arrays_zip("lines", "words")))
        .selectExpr(
            "host", "key", "total", "pos AS place", "col.lines AS line", "col.words"
        )
    )
    matched_lines = join_on(
        KeyBloomFilter(frequent_lines).candidates(lines),
        frequent_lines,
        ["host", "line"],
        "left_semi",
    )
    return matched_lines.groupBy("key").agg(
        collect_list("place").alias("places"),
        F.sum("words").alias("removed_words"),
        (F.max("total") - F.sum("words")).alias("kept_words"),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_indices)
        return array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")

    return let(split(text, "\n"), join_remaining_lines)

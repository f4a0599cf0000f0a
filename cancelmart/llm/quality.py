"""Interpretable rule-based quality classifier built on text statistics.

Each root-to-node path in a small random forest becomes a rule: a conjunction of threshold
conditions. L1-regularized logistic regression fits the rule weights and shrinks most to zero
(Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The remaining rules compile
to a single Spark column expression, so scoring needs no Python UDF or shuffle.
"""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from cancelmart.llm.arrays import let
from cancelmart.llm.frames import (
    with_optimizer_barrier,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from cancelmart.llm.sampling import sort_deterministically, sample_labelled_docs
from cancelmart.storage import Scratch

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for rule extraction and weight fitting.

    Attributes:
        max_rows: Maximum number of labelled rows to sample.
        trees: Number of trees in the random forest.
        depth: Maximum tree depth, which also limits the number of conditions per rule.
        lasso: L1 regularization strength. Higher values retain fewer rules.
    """

    max_rows: int = 30_000
    trees: int = 16
    depth: int = 4
    lasso: float = 0.002
    iterations: int = 40
    seed: int = 7


class Condition(NamedTuple):
    """A threshold condition on one statistic; `comparison` is `<=` or `>`."""

    statistic: str
    comparison: str
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.limit:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the `text_statistics` columns."""
        contributions = [
            when(_rule_to_predicate(rule), w).otherwise(0.0)
            for rule, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *contributions])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def text_statistics(text: Column) -> Column:
    """Return a struct of full-text statistics for any space-delimited language, with 0/0 as 0."""

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        n_chars = parts["chars"]
        consecutive_repeats = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )

        def count_chars(char_class: str) -> Column:
            return n_chars - length(regexp_replace(text, f"{char_class}+", ""))

        fractions = {
            "words": (size(words), lit(1)),
            "chars_per_word": (n_chars, size(words)),
            "words_per_line": (size(words), size(lines)),
            "distinct_word_share": (size(array_distinct(words)), size(words)),
            "distinct_line_share": (size(array_distinct(lines)), size(lines)),
            "stutter_share": (size(consecutive_repeats), size(words)),
            "stops_per_word": (count_chars("[.,]"), size(words)),
            "capital_share": (count_chars(r"\p{Lu}"), n_chars),
            "digit_share": (count_chars("[0-9]"), n_chars),
            "symbol_share": (count_chars(r"[!#$%&*+<=>@^_|~{}]"), n_chars),
        }
        ratios = (
            (n / greatest(d, lit(1))).alias(name) for name, (n, d) in fractions.items()
        )
        return struct(*ratios)

    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        array_remove(F.split(text, "\n"), "").alias("lines"),
        length(text).alias("chars"),
    )
    return let(parts, compute_statistics)


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> RuleEnsemble:
    """Train a quality classifier on (`doc_id`, `label`) rows, where 1 means good quality.

    See `sample_labelled_docs` for how invalid and duplicate rows are handled. If no rule separates
    the classes, the model always predicts the smoothed positive rate (0.5 if there are no labels).
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = _with_text_statistics(
            sample_labelled_docs(docs, labels, training.max_rows)
        )
        feature_names = sample.drop("row").columns
        sample = scratch.save(sample.select("row.label", *feature_names))
        n_rows, n_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
        sample = sort_deterministically(sample)
        rules = (
            _extract_tree_paths(sample, feature_names, training)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )

        lasso = LogisticRegression(
            regParam=training.lasso,
            elasticNetParam=1.0,
            maxIter=training.iterations,
            tol=1e-4,
        ).fit(_assemble_features(sample, [_rule_to_predicate(rule) for rule in rules]))
    rule_weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def with_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `quality` score in [0, 1] based only on the full text. Null text is scored as empty.

    Supports texts of any length and preserves duplicate rows and null ids. Empty input produces
    empty output. An existing `quality` column is overwritten.
    """
    return unpack_rows(_with_text_statistics(docs), quality=model.probability())


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_quality: float
) -> DataFrame:
    """Return the unmodified rows whose `with_quality` score is at least `min_quality`."""
    return unpack_rows(
        _with_text_statistics(docs).filter(model.probability() >= min_quality)
    )


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    statistics = with_optimizer_barrier(text_statistics(text_or_empty()))
    return pack_rows(docs, statistics=statistics).select("row", "statistics.*")


def _assemble_features(sample: DataFrame, columns: list[Column]) -> DataFrame:
    values = array(*columns).cast("array<double>")
    return sample.select("label", array_to_vector(values).alias("features"))


def _extract_tree_paths(
    sample: DataFrame, feature_names: list[str], training: TrainingConfig
) -> list[Rule]:
    """Fit a random forest and return its distinct root-to-node paths as rules."""
    forest = RandomForestClassifier(
        numTrees=training.trees,
        maxDepth=training.depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=training.seed,
    ).fit(_assemble_features(sample, [col(name) for name in feature_names]))
    # PySpark exposes splits only in the debug string: one branch per line, indented by depth.
    rules, path = set(), {}
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        forest.toDebugString
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], comparison, float(threshold)
        )
        tightest_bounds = {
            (split.statistic, split.comparison): split for split in path.values()
        }
        rules.add(tuple(sorted(tightest_bounds.values())))
    return sorted(rules)


def _rule_to_predicate(rule: Rule) -> Column:
    return expr(
        " AND ".join(f"{name} {op} {threshold!r}D" for name, op, threshold in rule)
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree; chaining hundreds would overflow the planner's stack."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )

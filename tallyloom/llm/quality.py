"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). A training split of the labelled
documents selects a path of increasingly strict cutoffs, and the remaining good documents form the
holdout set. Each stratum applies cutoffs along the path as long as an exact binomial test on its
holdout shows that the false rejection rate is within the limit. Fixed-sequence testing needs no
multiple testing correction along the path, and a Bonferroni correction across strata makes the
guarantee hold for all strata simultaneously.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, random_int64
from tallyloom.llm.documents import store
from tallyloom.llm.text_statistics import text_statistics
from tallyloom.plans.lookup import Lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CUTOFF_STEPS = 200

# Rule name -> (numerator, denominator, is_complement). Each ratio is in [0, 1], and higher means lower quality.
RULES: Mapping[str, tuple[str, str, bool]] = {
    "symbols": ("n_symbols", "word_chars", False),
    "non_letters": ("n_letters", "word_chars", True),
    "capitals": ("n_capitals", "word_chars", False),
    "digits": ("n_digits", "word_chars", False),
    "long_words": ("n_short_words", "n_words", True),
    "duplicate_lines": ("n_dup_lines", "n_lines", False),
    "repeated_words": ("n_repeat_words", "n_words", False),
}


@dataclass(frozen=True)
class RiskLimits:
    """Bound every stratum's false rejection rate by ``false_rejection``, with probability ``1 - error_probability``.

    The limit is an upper bound, not a target: a cutoff is proposed only if it rejects more than ``rejection_cost``
    bad documents per good document in the training split, which includes ``design_percent`` of the good documents.
    """

    false_rejection: float = 0.05
    error_probability: float = 0.05
    rejection_cost: float = 5.0
    design_percent: int = 25


class Cutoff(NamedTuple):
    """A threshold that rejects documents whose ratio for ``rule`` exceeds ``step / CUTOFF_STEPS``."""

    rule: str
    step: int

    def rejects(self, stats: Column) -> Column:
        return _quantize_ratio(self.rule, stats) > self.step


@dataclass(frozen=True)
class QualityFilter:
    """A calibrated filter. ``certificates`` holds each stratum's test results and number of ``path`` cutoffs to apply."""

    path: tuple[Cutoff, ...]
    certificates: Lookup
    stratum: str

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``failed_rule`` and ``kept`` to the ``quality`` struct from :func:`measure`.

        A stratum with no documents labelled good has no certificate, so only the base rules apply to it.
        """
        rows = stats_df.select(F.struct("*").alias("row"))
        stratum = F.col("row")[self.stratum].cast("string")
        rows = self.certificates.attach(
            rows, stratum, "stratum", {"n_cutoffs": "n_cutoffs"}, match_null=True
        )
        stats = F.col("row.quality")
        failures = [
            F.when((F.col("n_cutoffs") > i) & cutoff.rejects(stats), cutoff.rule)
            for i, cutoff in enumerate(self.path)
        ]
        failed_rule = F.coalesce(*failures, F.lit(None).cast("string"))
        result = stats.withField("base_failed", fails_base_rules(stats)).withField(
            "failed_rule", failed_rule
        )
        result = result.withField(
            "kept", ~fails_base_rules(stats) & failed_rule.isNull()
        )
        return rows.select(
            F.col("row").withField("quality", result).alias("row")
        ).select("row.*")


def measure(docs: DataFrame) -> DataFrame:
    """Add a ``quality`` struct column from :func:`text_statistics`. Null or empty text has zero words."""
    return docs.withColumn("quality", text_statistics("text"))


def fails_base_rules(stats: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of labels."""
    return (stats.n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    )


def calibrate(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limits: RiskLimits = RiskLimits(),
) -> QualityFilter:
    """Calibrate cutoffs on all documents that pass the base rules and have a ``quality`` label (1 good, 0 bad).

    Null labels and null ids are ignored, a document with conflicting labels counts as good, and rows
    are deduplicated. Null is treated as its own stratum. Strata whose holdouts are too small to reach
    significance are pooled, and the guarantee then applies to the pool as a whole. With no labels,
    only the base rules apply.
    """
    doc_labels = (
        labels.where(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("is_good"))
    )
    doc_stats = stats_df.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), "quality"
    )
    labelled = store(doc_stats.join(doc_labels, "doc_id").distinct(), "labelled-counts")
    labelled = labelled.where(~fails_base_rules(F.col("quality")))
    split_bucket = F.pmod(random_int64("doc_id", DEFAULT_SEED, "quality holdout"), 100)
    is_holdout = F.col("is_good") & (split_bucket >= limits.design_percent)
    path = _select_cutoff_path(labelled.where(~is_holdout), limits.rejection_cost)
    return QualityFilter(
        path,
        Lookup.measure(_certify(labelled.where(is_holdout), path, limits)),
        stratum,
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact probability of at most ``successes`` in ``trials``."""
    if successes >= trials:
        return 1.0
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts) + math.log(
        probability / (1 - probability)
    )
    log_terms = trials * math.log1p(-probability) + np.append(
        0.0, np.cumsum(log_ratios)
    )
    return min(1.0, math.exp(np.logaddexp.reduce(log_terms)))


def _quantize_ratio(rule: str, stats: Column) -> Column:
    count_field, total_field, is_complement = RULES[rule]
    numerator = (
        stats[total_field] - stats[count_field] if is_complement else stats[count_field]
    )
    return F.ceil(CUTOFF_STEPS * numerator / F.greatest(stats[total_field], F.lit(1)))


def _select_cutoff_path(
    train_df: DataFrame, rejection_cost: float
) -> tuple[Cutoff, ...]:
    """Greedily add the cutoff with the highest gain on the remaining documents, using each rule at most once."""
    path = []
    rules = list(RULES)
    stats = F.col("quality")
    while rules:
        steps = F.posexplode(
            F.array(*(_quantize_ratio(rule, stats) for rule in rules))
        ).alias("rule_no", "step")
        weight = F.when(F.col("is_good"), -rejection_cost).otherwise(1.0).alias("worth")
        histogram = np.zeros((len(rules), CUTOFF_STEPS + 1))
        for rule_idx, step, total in (
            train_df.select(steps, weight)
            .groupBy("rule_no", "step")
            .sum("worth")
            .collect()
        ):
            histogram[rule_idx, step] = total
        gains = histogram.sum(axis=1, keepdims=True) - histogram.cumsum(axis=1)
        if gains.max() <= 0:
            break
        # Break ties with the midpoint of the widest margin between good and bad documents, which generalises best.
        is_best = gains == gains.max()
        rule_idx = int(is_best.sum(axis=1).argmax())
        best_steps = np.flatnonzero(is_best[rule_idx])
        path.append(Cutoff(rules.pop(rule_idx), int(best_steps[len(best_steps) // 2])))
        train_df = train_df.where(~path[-1].rejects(stats))
    return tuple(path)


def _certify(
    holdout_df: DataFrame, path: tuple[Cutoff, ...], limits: RiskLimits
) -> DataFrame:
    """Return each stratum's holdout size, false rejection counts and p-values along the path, and ``n_cutoffs``."""
    is_rejected, rejection_counts = F.lit(False), []
    for cutoff in path:
        is_rejected |= cutoff.rejects(F.col("quality"))
        rejection_counts.append(F.count_if(is_rejected))
    agg_exprs = F.count("*").alias("row_count"), F.array(*rejection_counts).cast(
        "array<long>"
    ).alias("n_rejected")
    strata = store(holdout_df.groupBy("stratum").agg(*agg_exprs), "holdout-counts")

    alpha = limits.error_probability / max(strata.count(), 1)
    is_small = F.col("row_count") < math.log(alpha) / math.log1p(
        -limits.false_rejection
    )
    totals = F.sum("row_count"), *(
        F.sum(F.col("n_rejected")[i]) for i in range(len(path))
    )
    groups = {
        row[0]: row[1:]
        for row in strata.groupBy(is_small).agg(F.count("*"), *totals).collect()
    }
    n_large = groups.get(False, [0])[0]
    _, pool_size, *pool_rejected = groups.get(True, (0, 0))
    alpha = limits.error_probability / max(n_large + (pool_size > 0), 1)

    def compute_p_values(sizes: pa.Array, rejected: pa.Array) -> pa.Array:
        rows = zip(sizes.to_pylist(), rejected.to_pylist())
        p_values = [
            [binomial_cdf(count, size, limits.false_rejection) for count in counts]
            for size, counts in rows
        ]
        return pa.array(p_values, pa.list_(pa.float64()))

    test_results = strata.withColumns(
        {
            "is_pooled": is_small,
            "n_holdout": F.when(is_small, pool_size).otherwise(F.col("row_count")),
            "n_rejected": F.when(
                is_small, F.lit(pool_rejected).cast("array<long>")
            ).otherwise(F.col("n_rejected")),
        }
    ).withColumn(
        "p_values",
        F.arrow_udf(compute_p_values, "array<double>")("n_holdout", "n_rejected"),
    )
    # Rejection counts never decrease along the path, so the passing tests always form a prefix.
    return test_results.withColumn(
        "n_cutoffs", F.size(F.filter("p_values", lambda p_value: p_value <= alpha))
    )

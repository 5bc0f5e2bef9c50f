"""Document quality filters with thresholds calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). The rules tighten together along a threshold grid that
is fixed before any label is seen, so all labelled documents serve as the holdout set. In each stratum, a grid step
is certified if an exact binomial test rejects the hypothesis that its false rejection rate exceeds the limit. Steps
use fixed-sequence testing, which needs no correction, and the error rate is split across strata (Bonferroni).
Everything is implemented with native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtempo.llm.tables import (
    pack_row,
    document_key,
    materialize_for_join,
    materialize_and_free_shuffles,
    unpack_row,
)
from railtempo.llm.words import WORD_PATTERN, let, split_words
from railtempo.operators.joins import lookup_join

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CALIBRATION_STEPS = 40
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when `score`, a SQL expression over its metrics, is beyond the cutoff.

    Cutoffs are geometrically spaced from `lenient` at step 1 to `strict` at the last step. Both must be positive,
    and their order determines whether high or low scores are rejected.
    """

    name: str
    score: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        return F.lit(
            [
                self.lenient
                * (self.strict / self.lenient) ** (step / (CALIBRATION_STEPS - 1))
                for step in range(CALIBRATION_STEPS)
            ]
        )

    def steps_passed(self) -> Column:
        """Return the strictest step at which a document passes this rule. A null score passes every step."""
        sign = 1 if self.lenient > self.strict else -1
        return CALIBRATION_STEPS - F.size(
            F.filter(
                self.cutoffs(), lambda cutoff: sign * F.expr(self.score) > sign * cutoff
            )
        )


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 2.0, 0.02),
    QualityRule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    QualityRule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.8, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 8.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.5),
)


def symbol_count(text: Column | str) -> Column:
    """Count the characters of `text` that are in `SYMBOLS`."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast(
        "long"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Trigrams are sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.transform(
        F.slice(words, 1, num_trigrams),
        lambda word, i: F.struct(
            F.concat_ws(" ", word, words[i + 1], words[i + 2]).alias("text"),
            i.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["text"].isin(
                F.get(sorted_trigrams, i - 1)["text"],
                F.get(sorted_trigrams, i + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(let(F.sort_array(trigrams), find_duplicate_starts), count_covered_words)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full `text`, and the `base_failed` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines containing a word),
    `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by repeated trigrams).
    `text_hash` identifies exact duplicates. A text fails the base rules if it has fewer than 50 words or more than
    half of them are repeated. Null text is treated as empty. Existing columns with these names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_word_metrics(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        return F.array(F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = F.concat(
        let(split_words(text), compute_word_metrics),
        let(lines, compute_line_metrics),
        F.array(symbol_count(text)),
    )
    # Explode a single-element array to stop the optimizer from inlining the whole expression at every reference.
    packed_df = pack_row(
        documents, counts=F.explode(F.array(counts)), text_hash=F.xxhash64(text)
    )
    metric_names = [
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
        "n_symbols",
    ]
    packed_df = packed_df.withColumns(
        {name: F.col("counts")[i] for i, name in enumerate(metric_names)}
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    return unpack_row(packed_df, *metric_names, "text_hash", "base_failed")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial probability P(X <= `successes`). Terms are summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + (log(probability) - log1p(-probability))
        )
        log_cdf = F.greatest(log_pmf, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["total"]))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * log1p(-probability)
    k_values = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(
            k_values,
            F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
            add_term,
        )["total"]
    )


def _steps_passed(rules: Sequence[QualityRule]) -> Column:
    return F.array_min(F.array(*(rule.steps_passed() for rule in rules)))


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Select the `step` and `cutoffs` for each stratum, using `labels` with `quality` 1 (good) or 0 (bad).

    With probability at least 1 - `error_rate`, the cutoffs reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. Among the certified steps with the fewest
    misclassifications, the median is selected. Step 0 rejects nothing and is the fallback when no other step is
    certified or performs better.

    Strata with too few good documents to certify any step share one row marked `pooled`, whose bound applies to
    them as a group. Null is treated as a regular stratum. Texts are deduplicated because duplicates aren't
    independent samples. Null labels and IDs are ignored, and a text with conflicting labels counts as good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 0.5):
        raise ValueError(
            "the false rejection must lie between 0 and 1, and the error rate between 0 and 0.5"
        )
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    scored_df = metrics_df.filter(~F.col("base_failed")).select(
        "doc_id",
        "text_hash",
        F.col(stratum_col).alias("stratum"),
        _steps_passed(rules).alias("passed"),
    )
    labelled_df = lookup_join(scored_df, doc_labels, "doc_id")
    unique_texts = labelled_df.groupBy("stratum", "text_hash", "passed").agg(
        F.max("good").alias("good")
    )
    counts = unique_texts.groupBy("stratum", "passed").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    )
    counts = materialize_and_free_shuffles(
        counts.withColumn("holdout", F.sum("good").over(Window.partitionBy("stratum")))
    )

    # Pooling depends only on stratum sizes, never on scores, so the tests remain valid.
    max_tests = max(counts.select("stratum").distinct().count(), 1)
    is_pooled = F.col("holdout") < log(error_rate / max_tests) / log1p(
        -max_false_rejection
    )
    counts = counts.withColumns(
        {"pooled": is_pooled, "stratum": F.when(~is_pooled, F.col("stratum"))}
    )
    significance_level = error_rate / max(
        counts.select("pooled", "stratum").distinct().count(), 1
    )

    is_rejected = F.col("passed") < F.col("step")
    step_stats = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_STEPS)))
    )
    step_stats = step_stats.groupBy("pooled", "stratum", "step").agg(
        F.sum("good").alias("n_good"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(F.col("bad"))).alias(
            "errors"
        ),
    )
    # The p-value is non-decreasing across steps, so the certified steps are those before the first failure.
    candidate_steps = step_stats.filter(
        F.col("good_rejected") <= max_false_rejection * F.col("n_good")
    )
    tested_steps = candidate_steps.withColumn(
        "p_value",
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
    )
    certified_steps = tested_steps.filter(
        (F.col("step") == 0) | (F.col("p_value") <= significance_level)
    )
    stratum_window = Window.partitionBy("pooled", "stratum")
    best_steps = certified_steps.withColumn(
        "rank", F.rank().over(stratum_window.orderBy("errors", F.col("step") > 0))
    ).filter("rank = 1")
    selected_steps = best_steps.withColumn(
        "middle", F.percentile_approx("step", 0.5).over(stratum_window)
    ).filter("step = middle")
    cutoffs = F.struct(
        *(F.get(rule.cutoffs(), F.col("step") - 1).alias(rule.name) for rule in rules)
    )
    return materialize_and_free_shuffles(
        selected_steps.drop("rank", "middle").withColumn("cutoffs", cutoffs)
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    calibration_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add a `kept` flag that is true if a document passes the base rules and the cutoffs from `calibrate`.

    A stratum without its own cutoffs falls back to the pooled cutoffs, or to the base rules alone. Each row is
    evaluated independently, including duplicates and rows with null IDs. An existing `kept` column is overwritten.
    """
    pooled_step = calibration_df.filter("pooled").agg(F.max("step")).first()[0] or 0
    packed_df = pack_row(
        metrics_df,
        stratum=F.col(stratum_col),
        passed=_steps_passed(rules),
        failed=F.col("base_failed"),
    )
    stratum_steps = calibration_df.filter(~F.col("pooled")).select("stratum", "step")
    passes_rules = ~F.col("failed") & (
        F.col("passed") >= F.coalesce("step", F.lit(pooled_step))
    )
    return unpack_row(
        lookup_join(
            packed_df, stratum_steps, "stratum", "left", null_safe=True
        ).withColumn("kept", passes_rules),
        "kept",
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Calibrate the rules on `labels` and return the passing rows unchanged. Metrics are computed only once."""
    packed_df = pack_row(documents, **document_key(), stratum=F.col(stratum_col))
    join_keys = packed_df.columns[1:]
    metrics_df = materialize_and_free_shuffles(
        add_quality_metrics(
            packed_df.select(*join_keys, "row.doc_id", "row.text")
        ).drop("text")
    )
    flagged_df = apply_quality_rules(
        metrics_df, calibrate(metrics_df, labels, "stratum"), "stratum"
    )
    rejected_df = materialize_for_join(
        flagged_df.filter(~F.col("kept")).select(*join_keys).distinct()
    )
    return unpack_row(
        lookup_join(packed_df, rejected_df, join_keys, "left_anti", null_safe=True)
    )

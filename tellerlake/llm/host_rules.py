"""Document quality rules, plus host-level filtering by how often a host's documents fail them.

The raw failure rate is noisy for hosts with few documents, so host rates are modelled as draws
from a shared beta prior, fitted by the method of moments (Kleinman, "Proportions with extraneous
variance", 1973). Each host is then scored by its posterior mean.

Only Spark's built-in functions are used. Texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.groups import join_skewed_groups
from tellerlake.operators.aggregates import summarize
from tellerlake.sources.scratch import stash

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two rules drop a document; all five count against its host."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.6


class BetaPrior(NamedTuple):
    """Beta prior. `dispersion` is 1 / (alpha + beta + 1), or 0 if all hosts share one rate."""

    mean: float
    dispersion: float

    def posterior_mean(self, failures: Column, documents: Column) -> Column:
        """Return (failures + alpha) / (documents + alpha + beta), even for infinite alpha + beta."""
        data_weight = self.dispersion
        prior_weight = 1 - self.dispersion
        return (data_weight * failures + prior_weight * self.mean) / (
            data_weight * documents + prior_weight
        )


def extract_host(url: Column) -> Column:
    """Return the URL's host, or else the raw value, lowercased and without a leading `www.`."""
    url = F.trim(url.cast("string"))
    host = F.coalesce(F.try_parse_url(url, F.lit("HOST")), url)
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def apply_host_rules(
    docs: DataFrame, url_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to each full `text` and to the host parsed from `url_col`.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `host`, the five
    metrics from `measure_texts`, `base_failed`, `rule_failed`, `host_documents`, the smoothed
    `host_failure_rate`, and `kept`. Other input columns are ignored. A null text has no words.
    Documents without a host skip the host check. A host exactly at the threshold passes.
    """
    texts = docs.select("doc_id", extract_host(F.col(url_col)).alias("host"), "text")
    flagged_docs = stash(_with_failures(measure_texts(texts), rules).drop("n_lines"))
    host_stats = stash(
        summarize(
            flagged_docs.dropna(subset="host"),
            ["host"],
            members="count(*)",
            failures="count_if(rule_failed)",
        )
    )
    failure_rate = fit_prior(host_stats).posterior_mean(
        F.col("failures"), F.col("members")
    )
    host_failed = F.coalesce(failure_rate > rules.max_host_failure_rate, F.lit(False))
    # Null hosts bypass the join, which would shuffle them all into one partition.
    joined = join_skewed_groups(
        flagged_docs.dropna(subset="host"), host_stats, "host", ["doc_id", "word_chars"]
    )
    joined = joined.unionByName(
        flagged_docs.filter("host IS NULL"), allowMissingColumns=True
    )
    return joined.select(
        "doc_id",
        *_MEASURES,
        "base_failed",
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        "rule_failed",
        "host",
        F.col("members").alias("host_documents"),
        failure_rate.alias("host_failure_rate"),
    )


def measure_texts(texts: DataFrame) -> DataFrame:
    """Compute text quality metrics for rows of (`doc_id`, `host`, `text`).

    `n_words` counts tokens split on ASCII whitespace and `word_chars` their code points. `n_symbols`
    counts the characters #*$%&|<>. Of the `n_lines` non-blank lines, `n_dup_lines` duplicate an
    earlier one. `n_repeat_words` counts the words covered by trigrams that occur more than once.

    Repeats are found by sorting, so a text of n words costs O(n log n) however repetitive it is.
    Each array is built in a separate projection so that Spark evaluates it only once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trigrams_sql = """transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) ->
        struct(concat_ws(' ', word, words[i + 1], words[i + 2]) AS words, i AS start))"""
    repeated_trigrams_sql = """filter(windows, (window, i) ->
        window.words = get(windows, i - 1).words OR window.words = get(windows, i + 1).words)"""
    newly_covered_sql = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return (
        texts.select(
            "doc_id",
            "host",
            F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias(
                "lines"
            ),
            F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
        )
        .selectExpr(
            "* EXCEPT (words, lines)",
            "size(words) AS n_words",
            "length(concat_ws('', words)) AS word_chars",
            "size(lines) AS n_lines",
            "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
            f"sort_array({trigrams_sql}) AS windows",
        )
        .selectExpr(
            "* EXCEPT (windows)", f"sort_array({repeated_trigrams_sql}.start) AS starts"
        )
        .selectExpr(
            "*", f"aggregate({newly_covered_sql}, 0, (a, b) -> a + b) AS n_repeat_words"
        )
        .select(
            "doc_id",
            "host",
            "n_lines",
            *(F.col(name).cast("long") for name in _MEASURES),
        )
    )


def _with_failures(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    word_count = F.col("n_words")
    min_mean_length, max_mean_length = rules.mean_word_length
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * word_count)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(
            min_mean_length * word_count, max_mean_length * word_count
        )
    )
    return metrics.withColumns({"base_failed": base_failed, "rule_failed": rule_failed})


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the beta prior to per-host (`members`, `failures`) rows using five global aggregates.

    The dispersion measures the variance in host failure rates beyond binomial sampling noise.
    """
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sq_rates = (
        host_stats.selectExpr(
            "count(*)",
            "sum(members)",
            "sum(failures)",
            "sum(pow(members, 2))",
            "sum(pow(failures, 2) / members)",
        ).first()
    )
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_docs or mean in (0, 1):
        return BetaPrior(mean, 0.0)
    chi_squared = (weighted_sq_rates - num_docs * mean**2) / (mean * (1 - mean))
    dispersion = (chi_squared - (num_hosts - 1)) / (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    return BetaPrior(mean, min(max(dispersion, 0.0), 1.0))

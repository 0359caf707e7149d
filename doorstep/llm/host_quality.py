"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

The observed failure rate is noisy for hosts with few documents, so it is smoothed towards the mean across hosts using
a beta prior fitted to all hosts (empirical Bayes shrinkage). Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    try_parse_url,
    var_samp,
    when,
)

from doorstep.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    word_ngrams,
    split_words,
)
from doorstep.operators.joins import lookup_join
from doorstep.storage.scratch import materialize

REPEAT_WINDOW = 5
# Each rule is a SQL predicate over a document's metrics that is true when the document fails the rule.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
# The prior strength is clamped between one and this many pseudo-documents.
_MAX_PRIOR_DOCUMENTS = 1_000.0


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, stripping a leading ``www.`` or ``m.``. Return null if there is none."""
    return regexp_replace(
        lower(try_parse_url(trim(url), lit("HOST"))), r"^(www|m)\.(?=.+\.)|\.$", ""
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["run"] == get(entries, i - 1)["run"]) | (
                entry["run"] == get(entries, i + 1)["run"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        transform(
            windows, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
        )
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. Words are split on whitespace and lines on line feeds."""

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                word_ngrams(words, REPEAT_WINDOW), _count_repeated_words
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates and return its mean and its strength in pseudo-documents.

    Uses the method of moments on the variance in observed rates that sampling noise does not explain. All hosts are
    weighted equally.
    """
    rate = col("host_failures") / col("host_documents")
    mean = avg(rate)
    sampling_noise = avg(1 / col("host_documents"))
    correlation = try_divide(
        try_divide(var_samp(rate), mean * (1 - mean)) - sampling_noise,
        1 - sampling_noise,
    )
    clamped = least(
        greatest(correlation, lit(1 / (_MAX_PRIOR_DOCUMENTS + 1))), lit(0.5)
    )
    return tuple(
        host_stats.agg(
            F.round(coalesce(mean, lit(0.0)), 9), F.round(1 / clamped - 1, 6)
        ).first()
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a ``host_rejected`` flag."""
    counts = F.count("*").alias("host_documents"), count_if(
        size("failed_rules") > 0
    ).alias("host_failures")
    host_stats = materialize(
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    smoothed_rate = (col("host_failures") + prior_mean * prior_strength) / (
        col("host_documents") + prior_strength
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > max_failure_rate,
        }
    )


def evaluate_quality_by_host(
    documents: DataFrame,
    host: Column,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, :func:`text_metrics`, ``failed_rules``, host results and ``kept`` per input row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most ``max_failure_rate``.
    Text is read once and never shuffled, and the rows of very large hosts are not shuffled either.

    Null text is treated as empty, so it fails ``too_short``. Rows with a null host are evaluated by the rules alone.
    IDs are passed through, and duplicate rows are each counted. Texts may be any length, other columns are ignored,
    and empty input produces empty output.
    """
    metrics = documents.select(
        "doc_id", host.alias("host"), inline(array(text_metrics(text_or_empty())))
    )
    failed_rules = array_compact(
        array(*[when(expr(condition), name) for name, condition in rules.items()])
    )
    rule_results = materialize(metrics.withColumn("failed_rules", failed_rules))
    host_results = evaluate_hosts(rule_results, max_failure_rate)
    joined = lookup_join(rule_results, host_results, ["host"]).fillna(
        False, "host_rejected"
    )
    passes_checks = (size("failed_rules") == 0) & ~col("host_rejected")
    return joined.select(
        *rule_results.columns, *host_results.columns[1:], passes_checks.alias("kept")
    )

"""Rule-based quality filtering, in which a host's record also counts against its documents.

Each document is measured and held against a few rules. Failures are totalled per host, and each
host's rate is shrunk towards a beta prior fitted to all hosts, so that two bad pages do not condemn
a small site while a large one is judged by its own record. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.columns import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    sanitize_text,
)
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.session import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_RUN_PATTERN = r"\p{Lu}{2,}+"
_WINDOW_WORDS = 3

# How many documents the prior is worth at least and at most. Hosts that do not differ beyond
# chance would otherwise make it infinitely strong.
_PRIOR_STRENGTH_BOUNDS = (5.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits beyond which a document, or a host, fails. Shares are of words or of lines."""

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_symbols_per_word: float = 0.2
    max_capital_word_share: float = 0.4
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.6


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of `docs`: its measures, its `failed_rules`, its host's rate and `kept`.

    `base_failed` marks texts that are too short or too repetitive. A document is `kept` if it
    fails no rule and its host is not blocked. The host is that of the URL in `source`, or else
    `source` itself, in lower case and without `www.`; a null source is judged by its text alone.
    A null or empty text has no words and fails, and long texts are measured whole. Repeated rows
    each count for their host. Null `doc_id`s pass through, other columns are ignored, and no rows
    give no rows.
    """
    judged = materialize(_with_failed_rules(_compute_metrics(docs), rules))
    hosts = _host_failure_rates(judged)
    blocked = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    verdicts = {
        "host_blocked": blocked,
        "kept": (F.size("failed_rules") == 0) & ~blocked,
    }
    return (
        lookup_join(judged, broadcast_if_small(hosts), "host")
        .withColumns(verdicts)
        .drop("host")
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns unchanged."""
    rejected = (
        evaluate_document_quality(docs, rules)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    return lookup_join(
        rows, broadcast_if_small(rejected), "row_key", "left_anti"
    ).select("row.*")


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and strength of the beta distribution behind the `failures` of hosts' `documents`.

    This is the moment estimate of Kleinman (1973): what the rates scatter beyond binomial chance
    is put down to real differences between hosts.
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    count, total, failed, squared_sizes, squared_failures = hosts.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(documents**2),
        F.sum(failures**2 / documents),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if not count:
        return 0.0, weakest
    mean = failed / total
    variance = mean * (1 - mean)
    excess = squared_failures - failed * mean - variance * (count - 1)
    greatest_excess = variance * (total - squared_sizes / total - (count - 1))
    strength = greatest_excess / excess - 1 if excess > 0 else strongest
    return mean, min(max(strength, weakest), strongest)


def _host_failure_rates(judged: DataFrame) -> DataFrame:
    hosts = materialize(
        judged.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    mean, strength = estimate_beta_prior(hosts)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", rate.alias("host_failure_rate"))


def _host_key() -> Column:
    """A digest stands in for the name, so that a count of hosts bounds their broadcast."""
    source = F.trim(F.col("source").cast("string"))
    name = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), source))
    return F.unhex(F.md5(F.regexp_replace(name, r"^www\.", "")))


def _row_key() -> Column:
    """All that a verdict depends on."""
    return F.unhex(F.md5(F.concat(document_key(), F.coalesce(_host_key(), F.lit(b"")))))


def _compute_metrics(docs: DataFrame) -> DataFrame:
    keys = ("doc_id", _row_key().alias("row_key"), _host_key().alias("host"))
    parts = docs.select(*keys, sanitize_text().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capital_words": F.regexp_count("text", F.lit(_UPPERCASE_RUN_PATTERN)),
    }
    counts = (measure.cast("long").alias(name) for name, measure in measures.items())
    return parts.select("doc_id", "row_key", "host", *counts)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting puts equal windows side by side."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    shifts = range(_WINDOW_WORDS)

    def window(start: Column) -> Column:
        phrase = F.concat_ws(" ", *(words[start + shift] for shift in shifts))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, i: Column) -> Column:
            return own["phrase"].isin(
                F.get(windows, i - 1).phrase, F.get(windows, i + 1).phrase
            )

        return F.filter(windows, has_twin)["start"]

    repeated = evaluate_once(F.sort_array(F.transform(starts, window)), repeated_starts)
    covered = F.transform(
        repeated, lambda start: F.array(*(start + shift for shift in shifts))
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _with_failed_rules(measured: DataFrame, rules: QualityRules) -> DataFrame:
    words = F.col("n_words")
    failures = {
        "short": words < rules.min_words,
        "repetitive": F.col("n_repeat_words") > rules.max_repeat_word_share * words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * words,
        "capitals": F.col("n_capital_words") > rules.max_capital_word_share * words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
    }
    failed = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in failures.items()))
    )
    return measured.withColumns(
        {
            "base_failed": failures["short"] | failures["repetitive"],
            "failed_rules": failed,
        }
    )

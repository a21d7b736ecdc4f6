"""Quality rules with cutoffs calibrated to bound the false rejection rate. Runs entirely in the JVM.

One third of the labelled documents is used to fit candidate cutoffs per stratum. Each level sets the cutoff of every
measure that many standard deviations above the mean for good documents. The other two thirds form the holdout set.
A level is certified if an exact binomial test rejects the hypothesis that its false rejection rate exceeds the limit,
which is equivalent to the Clopper-Pearson upper bound being below that limit. The significance level is split evenly
across strata (Bonferroni correction). Levels need no correction: each rejects a subset of the documents rejected by the
level below, so fixed-sequence testing applies. The certified level with the fewest holdout errors is selected.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import index_range, let, alias_columns
from loreloom.functions.text import coalesce_text
from loreloom.llm.labels import clean_labels
from loreloom.operators.evaluation import with_computed
from loreloom.operators.joins import lookup
from loreloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

LEVELS = [2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0, 12.0, 16.0, 24.0, 32.0]
_MIN_DEVIATION = 0.01
_POSITION_BITS = 31


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries with equal keys must be adjacent when sorted."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Candidates are found by hash, then verified by exact match."""

    def pack_trigram(i: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[i], words[i + 1], words[i + 2]), _POSITION_BITS
        ).bitwiseOR(i)

    def unpack_trigram(entry: Column) -> Column:
        i = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            *alias_columns(
                window=F.concat_ws(" ", words[i], words[i + 1], words[i + 2]), at=i
            )
        )

    packed_trigrams = F.transform(index_range(F.size(words) - 2), pack_trigram)
    candidates = _find_duplicate_entries(
        packed_trigrams, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    positions = _find_duplicate_entries(
        F.transform(candidates, unpack_trigram), lambda entry: entry["window"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(positions, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def text_counts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` and the ``text`` counts used by the rules. Nulls are treated as empty strings."""
    texts = docs.select(
        "doc_id",
        *alias_columns(
            text=coalesce_text("text"),
            stratum=coalesce_text(F.col(stratum).cast("string")),
        )
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    tokenized = with_computed(
        texts, words=F.regexp_extract_all("text", F.lit(WORD), 0), lines=lines
    )

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all("text", F.lit(pattern), 0), "")
        )

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
    }
    return tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def default_measures() -> dict[str, Column]:
    """Return the default quality measures over ``text_counts`` columns. Higher values mean lower quality."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols": ratio("n_symbols", "word_chars"),
        "capitals": ratio("n_capitals", "word_chars"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "long_words": ratio("word_chars", "n_words"),
        "short_words": -ratio("word_chars", "n_words"),
    }


def binomial_tail(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact binomial CDF at ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k) / (k + 1) * (p / (1 - p)))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(*alias_columns(term=log_term, total=log_total))

    log_p0 = trials * F.log1p(F.lit(-p))
    return F.exp(
        F.aggregate(
            index_range(successes),
            F.struct(*alias_columns(term=log_p0, total=log_p0)),
            add_term,
        )["total"]
    )


def _violated_rules(measures: Mapping[str, Column]) -> Column:
    violations = [
        F.when(measure > F.col("cutoffs")[name], name)
        for name, measure in measures.items()
    ]
    return F.array_compact(F.array(*violations))


def calibrate(
    counts: DataFrame,
    labels: DataFrame,
    measures: Mapping[str, Column],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Return the selected ``cutoffs`` and their holdout statistics for each stratum with a certified level."""
    is_good = F.col("label") == 1
    is_training = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    labelled = counts.join(clean_labels(labels), "doc_id")

    def fit_cutoffs(level: float) -> Column:
        cutoffs = {
            name: F.avg(measure)
            + level * F.greatest(F.stddev_pop(measure), F.lit(_MIN_DEVIATION))
            for name, measure in measures.items()
        }
        return F.struct(
            *alias_columns(
                level=F.lit(level), cutoffs=F.struct(*alias_columns(**cutoffs))
            )
        )

    candidates = (
        labelled.where(is_training & is_good)
        .groupBy("stratum")
        .agg(F.array(*map(fit_cutoffs, LEVELS)).alias("ladder"))
    )
    holdout = lookup(
        labelled.where(~is_training), materialize(candidates), ["stratum"]
    ).select("*", F.inline("ladder"))
    rejected = F.size(_violated_rules(measures)) > 0
    aggregations = alias_columns(
        n_good=F.count_if(is_good),
        good_rejected=F.count_if(is_good & rejected),
        errors=F.count_if(is_good == rejected),
    )
    level_stats = materialize(
        holdout.groupBy("stratum", "level", "cutoffs").agg(*aggregations)
    )
    n_strata = max(level_stats.count() // len(LEVELS), 1)
    n_good = F.col("n_good")
    good_rejected = F.col("good_rejected")
    is_below_limit = good_rejected < n_good * max_false_rejection
    p_value = F.when(
        is_below_limit, binomial_tail(good_rejected, n_good, max_false_rejection)
    )
    certified = level_stats.withColumn("p_value", p_value).where(
        F.col("p_value") <= alpha / n_strata
    )
    level_summary = F.struct("level", "cutoffs", "n_good", "good_rejected", "p_value")
    best_level = F.min_by(level_summary, F.struct("errors", -F.col("level")))
    return (
        certified.groupBy("stratum")
        .agg(best_level.alias("best"))
        .select("stratum", "best.*")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate ``docs`` against two fixed rules and cutoffs calibrated on ``labels`` (``label`` 1 means good).

    With confidence ``1 - alpha``, the cutoffs in every stratum reject at most ``max_false_rejection`` of the good
    documents that pass the fixed rules, assuming the labelled documents are a random sample. Strata with too few labels
    for this guarantee use only the fixed rules.

    Returns ``text_counts`` plus ``base_failed``, ``kept``, ``broken_rules`` and the stratum's ``level``. A measure
    equal to its cutoff passes. Null text is treated as empty and fails; a null stratum becomes the empty string.
    Duplicate rows are each evaluated, but deduplicated for calibration. Other columns are ignored.
    """
    measures = measures or default_measures()
    n_words = F.col("n_words")
    base_passed = ~F.col("base_failed")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    counts = materialize(text_counts(docs, stratum)).withColumn(
        "base_failed", base_failed
    )
    cutoffs = calibrate(
        counts.where(base_passed).distinct(),
        labels,
        measures,
        max_false_rejection,
        alpha,
    )
    result_cols = alias_columns(
        kept=base_passed & (F.size(_violated_rules(measures)) == 0),
        broken_rules=_violated_rules(measures),
    )
    return lookup(counts, cutoffs, ["stratum"], "left").select(
        *counts.columns, *result_cols, "level"
    )

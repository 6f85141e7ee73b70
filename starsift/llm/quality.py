"""Text quality rules, defined as thresholds and compiled into one projection of built-in functions.

The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.rows import let, alias_columns, text_or_empty

REPEAT_WINDOW = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "en": "the of and to a in is that it for was on with as be by at this are from have",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}


class QualityRule(NamedTuple):
    """Requires ``measure / per`` to be between ``least`` and ``most``, inclusive.

    Ratios are unreliable on short texts, so a rule applies only to texts with at least
    ``from_words`` words. If ``languages`` is set, it applies only to texts in those languages. A
    zero denominator never fails a rule.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    languages: tuple[str, ...] | None = None


QUALITY_RULES = (
    QualityRule("word_count", "n_words", least=10),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.2),
    QualityRule("doubled_words", "n_doubled_words", "n_words", most=0.3),
    QualityRule("word_length", "word_chars", "n_words", least=2, most=15),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule(
        "letterless_words", "n_letterless_words", "n_words", most=0.3, from_words=30
    ),
    QualityRule("capital_words", "n_capital_words", "n_words", most=0.4),
    QualityRule(
        "stop_words",
        "n_stop_words",
        "n_words",
        0.02,
        from_words=50,
        languages=(*STOP_WORDS,),
    ),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.4, from_words=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, from_words=50),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3, from_words=50
    ),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    language: Column | None = None,
) -> DataFrame:
    """Add the ``compute_text_metrics`` counts, the ``broken_rules`` names and a ``kept`` flag.

    Rows are evaluated independently during the scan, so duplicates are retained and there is no
    shuffle. All metrics are zero for null or empty text. Language-specific rules are skipped when
    ``language`` is null or omitted. Output columns overwrite existing columns of the same name;
    all other columns are preserved.
    """
    # Stage the metrics struct in a column that is overwritten anyway. Filters are not pushed down
    # through a generator, so a downstream filter on the result does not recompute the metrics.
    with_metrics = documents.withColumn(
        "kept", F.explode(F.array(compute_text_metrics(text_or_empty())))
    )
    metrics = {
        name: F.col("kept")[name] for name in with_metrics.schema["kept"].dataType.names
    }
    failed = _find_failed_rules(F.col("kept"), rules, language)
    return with_metrics.withColumns(
        {**metrics, "broken_rules": failed, "kept": F.size(failed) == 0}
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    language: Column | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding any columns."""
    text_metrics = compute_text_metrics(text_or_empty())
    failed = let(
        text_metrics, lambda metrics: _find_failed_rules(metrics, rules, language)
    )
    return documents.where(F.size(failed) == 0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics that rules can reference. Blank lines are not counted.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated 5-gram, including its first occurrence. ``n_doubled_words`` counts words
    equal to the preceding word.
    """
    lowercase_words = {word for words in STOP_WORDS.values() for word in words.split()}
    stop_words = sorted(
        lowercase_words | {word.capitalize() for word in lowercase_words}
    )

    def build_metrics(split_text: Column) -> Column:
        words = split_text["words"]
        lines = split_text["lines"]

        def equals_previous(word: Column, index: Column) -> Column:
            return word == F.get(words, index - 1)

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letterless_words": F.regexp_count(
                text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
            "n_capital_words": F.regexp_count(
                text, F.lit(r"(?<!\S)\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)")
            ),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_doubled_words": F.size(F.filter(words, equals_previous)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.regexp_count(
                text, F.lit(r"(?dm)^[ \t]*+[-*•‣◦▪][ \t]")
            ),
            "n_ellipsis_lines": F.regexp_count(
                text, F.lit(r"(?dm)[.…](?<=\.{3}|…)[ \t\r]*+$")
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(F.struct(*alias_columns(words=words, lines=lines)), build_metrics)


def _find_failed_rules(
    metrics: Column, rules: Sequence[QualityRule], language: Column | None
) -> Column:
    def fails_rule(rule: QualityRule) -> Column:
        value = F.try_divide(
            metrics[rule.measure], metrics[rule.per] if rule.per else F.lit(1)
        )
        applies = metrics["n_words"] >= rule.from_words
        if rule.languages is not None:
            applies &= F.lit(language).isin(*rule.languages)
        return applies & ((value < F.lit(rule.least)) | (value > F.lit(rule.most)))

    failed_names = F.array(*[F.when(fails_rule(rule), rule.name) for rule in rules])
    return F.array_compact(failed_names.cast("array<string>"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Duplicate n-grams are located by sorting their 64-bit hashes. The sort is skipped when all
    hashes are distinct.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                *[F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda x, index: F.struct(*alias_columns(hash=x, start=index))
        )
        n_repeated = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeated
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)

"""Test quality metrics against a Python reference, and verdicts on labeled and synthetic text."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starsift.llm import jobs
from starsift.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpora import (
    collect_by_id,
    documents,
    collect_ordered_column,
    prose,
    read_texts,
    words_of,
)
from tests.support import assert_same_rows


def repeated_words(words: list[str]) -> int:
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )


def test_metrics_match_python_reference(spark, corpus_dir):
    def compute_metrics(text: str) -> tuple:
        words = words_of(text, lower=False)
        lines = [line for line in text.split("\n") if words_of(line)]
        n_symbols, n_repeat_words = len(re.findall("[#*$%&|<>]", text)), repeated_words(
            words
        )
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        n_duplicate_lines = len(lines) - len(set(lines))
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_duplicate_lines,
            n_repeat_words,
            base_failed,
        )

    verdicts = jobs.quality_verdicts(spark, corpus_dir).toArrow()
    expected = [
        (doc_id, *compute_metrics(text or ""))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_same_rows(verdicts.drop_columns(["kept", "broken_rules"]), expected)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.to_pylist())


def test_overlapping_repeats_count_each_word_once(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a", "A", "aa"], k=size % 60)) for size in range(300)
    ]
    expected = [repeated_words(text.split()) for text in texts]
    assert (
        collect_ordered_column(
            evaluate_quality(documents(spark, texts)), "n_repeat_words"
        )
        == expected
    )


def test_each_rule_violation_is_reported_by_name(spark):
    words = prose(1).split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
    failing_texts = {
        "word_count": " ".join(words[:9]),
        "repeated_words": " ".join(words + words[:20]),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "word_length": " the ".join(word * 9 for word in words),
        "symbols": "# ".join(lines),
        "letterless_words": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "capital_words": " ".join(
            word if len(word) < 4 else word.upper() for word in words
        ),
        "stop_words": " ".join(word for word in words if len(word) > 4),
        "duplicate_lines": " ".join(words) + "\nagain\n\nagain\nagain",
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "...\r\n".join(lines),
    }
    verdicts_df = evaluate_quality(
        documents(spark, [*failing_texts.values(), prose(1)]), language=F.col("lang")
    )
    assert collect_ordered_column(verdicts_df, "broken_rules") == [
        *[[name] for name in failing_texts],
        [],
    ]
    for language in ("fi", None):
        other_language_df = evaluate_quality(
            documents(spark, [failing_texts["stop_words"]]), language=F.lit(language)
        )
        assert collect_ordered_column(other_language_df, "kept") == [True]


def test_custom_thresholds_are_inclusive(spark):
    rules = [QualityRule("line_length", "n_words", "n_lines", least=2, most=3)]
    docs_df = documents(spark, ["a", "a b", "a b c\nd e f", "a b c d", None])
    assert collect_ordered_column(evaluate_quality(docs_df, rules), "kept") == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert all(collect_ordered_column(evaluate_quality(docs_df, []), "kept"))


def test_verdicts_agree_with_labels(spark, sample_dir):
    rows = collect_by_id(jobs.quality_verdicts(spark, sample_dir))
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]]["kept"])
        for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if rows[label["doc_id"]]["n_words"] >= 10
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

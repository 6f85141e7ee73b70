"""Test span deduplication against a sequential Python reference implementation."""

import random
import re
from itertools import accumulate

import pytest
from xxhash import xxh3_64_intdigest

from starsift.llm import jobs
from starsift.llm.repeated_spans import (
    SENTENCE_END_PATTERN,
    SpanRule,
    remove_repeated_spans,
)
from tests.llm.corpora import (
    documents,
    collect_ordered_column,
    prose,
    get_shingles,
    read_texts,
    words_of,
)
from tests.support import assert_same_rows


def expected_spans(sentences: list[list[str]], rule: SpanRule) -> set[tuple[int, int]]:
    words = [word for sentence in sentences for word in sentence]
    boundaries = [0, *accumulate(map(len, sentences))]
    sentence_spans = set()
    for i, boundary in enumerate(boundaries):
        for other_boundaries in (boundaries[i + 1 :], boundaries[:i][::-1]):
            for sentence_count, other_boundary in enumerate(other_boundaries, 1):
                required_words = (
                    rule.long_words
                    if sentence_count < rule.sentences
                    else rule.min_words
                )
                if abs(other_boundary - boundary) >= required_words:
                    sentence_spans.add(
                        (min(boundary, other_boundary), max(boundary, other_boundary))
                    )
                    break

    covered_starts = {
        i
        for start, end in sentence_spans
        for i in range(end - rule.passage_words + 1, start)
    }
    minimizer_spans = set()
    for window_start in (
        set(range(len(words) - rule.passage_words + 1)) - covered_starts
    ):
        candidates = range(
            window_start, window_start + rule.passage_words - rule.long_words + 1
        )
        start = min(candidates, key=lambda i: xxh3_64_intdigest(words[i].encode()))
        minimizer_spans.add((start, start + rule.long_words))
    return sentence_spans | minimizer_spans


def expected_cleaned_texts(texts: dict[int, str | None], rule: SpanRule) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        sentences = [
            *filter(
                words_of,
                re.findall(rf"(?s).*?(?:{SENTENCE_END_PATTERN})|.+", text or ""),
            )
        ]
        tokens = [
            (sentence_index, token)
            for sentence_index, sentence in enumerate(sentences)
            for token in re.findall(r"(?a)\S+\s*", sentence)
        ]
        words, removed = [words_of(token)[0] for _, token in tokens], set()
        for start, end in sorted(expected_spans([*map(words_of, sentences)], rule)):
            if tuple(words[start:end]) in seen:
                removed.update(range(start, end))
            seen.add(tuple(words[start:end]))
        leading_space = "" if 0 in removed else re.match(r"(?a)\s*", text or "")[0]
        cleaned = leading_space + "".join(
            token for i, (_, token) in enumerate(tokens) if i not in removed
        )
        affected_sentences = {tokens[i][0] for i in removed}
        results.append(
            (
                doc_id,
                None if text is None else cleaned,
                len(affected_sentences),
                len(removed),
            )
        )
    return results


def test_job_matches_python_reference(spark, corpus_dir):
    expected = expected_cleaned_texts(read_texts(corpus_dir), SpanRule())
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.texts_without_repeats(spark, corpus_dir), expected)


@pytest.mark.parametrize("passage_words", [9, 12, 50])
def test_dense_repeats_within_and_across_documents(spark, passage_words):
    rng = random.Random(5)
    sentences = [
        "A b. ",
        "a  B.\n",
        "C! ",
        '"D e f?" ',
        "g h i j k l m. ",
        "\n \n",
        "文。",
        "n.o ",
    ]
    texts = ["".join(rng.choices(sentences, k=size % 25)) for size in range(120)]
    rule = SpanRule(sentences=3, min_words=5, long_words=9, passage_words=passage_words)
    cleaned_df = remove_repeated_spans(
        documents(spark, texts).select("doc_id", "text"), rule
    )
    assert_same_rows(cleaned_df, expected_cleaned_texts(dict(enumerate(texts)), rule))


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passages = [prose(1, 60), " ".join(prose(2, 55).replace(".", "").split()) + "."]
    unique_parts = [
        (f"{prose(10 + n)} End {n}.", f"Start {n}. {prose(50 + n)}") for n in range(20)
    ]
    texts = [
        f"{prefix} {passages[n % 2]} {suffix}"
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    short_phrases = [f"Yes. No. Thank you. {prose(100 + n)}" for n in range(3)]
    cleaned = collect_ordered_column(
        remove_repeated_spans(documents(spark, texts + short_phrases)), "text"
    )
    assert cleaned == [*texts[:2], *map(" ".join, unique_parts[2:]), *short_phrases]


@pytest.mark.parametrize("full_stops", [0, 0.02, 0.1])
def test_detects_duplicate_passage_at_any_offset(spark, full_stops):
    rng = random.Random(7)

    def generate_words(size: int) -> list[str]:
        punctuation = rng.choices([".", ""], [full_stops, 1 - full_stops], k=size)
        return [f"w{rng.randrange(10**12)}{mark}" for mark in punctuation]

    passages = [generate_words(rng.choice([50, 51, 60, 300])) for _ in range(100)]
    parts = [
        (generate_words(rng.randrange(90)), passage, generate_words(rng.randrange(90)))
        for passage in passages * 3
    ]
    texts = [" ".join(prefix + passage + suffix) for prefix, passage, suffix in parts]
    cleaned = collect_ordered_column(
        remove_repeated_spans(documents(spark, texts)), "text"
    )
    assert cleaned[:100] == texts[:100]
    for text, (prefix, passage, suffix) in zip(cleaned[100:], parts[100:]):
        assert not get_shingles(text, 50) & get_shingles(" ".join(passage), 50)
        assert [word for word in text.split() if word not in passage] == prefix + suffix


def test_collapses_long_run_of_repeated_word(spark):
    texts = ["again " * 100_000, "other " * 49]
    cleaned = collect_ordered_column(
        remove_repeated_spans(documents(spark, texts)), "text"
    )
    assert cleaned == ["again " * 11, texts[1]]

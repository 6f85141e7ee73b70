"""Test the sharded trigram model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from starsift.llm import jobs, language_model, token_blocks
from starsift.llm.language_model import DIVERSITY, LanguageModel, train
from tests.llm.corpora import (
    collect_by_id,
    documents,
    collect_ordered_column,
    prose,
    read_texts,
    words_of,
)
from tests.support import assert_same_rows, to_tuples

BOUNDARY_TOKEN = ""


class ReferenceModel:
    def __init__(self, texts):
        sequences = [
            [BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN] for text in texts
        ]
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        self.pairs = Counter(
            bigram for tokens in sequences for bigram in pairwise(tokens)
        )
        self.triples = Counter(
            trigram
            for tokens in sequences
            for trigram in zip(tokens, tokens[1:], tokens[2:])
        )
        self.successors = Counter(trigram[:2] for trigram in self.triples)
        self.total = self.words.total()

    def unigram(self, word: str) -> float:
        return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def chance(self, first: str | None, second: str, word: str) -> float:
        heaps_exponent = math.log(len(self.words) + 2, self.total + 2)
        pseudocount = DIVERSITY * max(self.words[second], 1) ** heaps_exponent
        bigram_prob = self.pairs[second, word] + pseudocount * self.unigram(word)
        bigram_prob /= self.words[second] + pseudocount
        pseudocount = DIVERSITY * self.successors[first, second] or 1
        smoothed_trigram_count = (
            self.triples[first, second, word] + pseudocount * bigram_prob
        )
        return smoothed_trigram_count / (self.pairs[first, second] + pseudocount)

    def score(self, text: str | None) -> float:
        tokens = [None, BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN]
        return sum(
            math.log10(self.chance(*trigram))
            for trigram in zip(tokens, tokens[1:], tokens[2:])
        )


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return collect_by_id(jobs.language_model_scores(spark, corpus_dir))


def test_scores_match_reference_model(scores, corpus_dir):
    texts = read_texts(corpus_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    assert set(scores) == set(texts)
    for doc_id, row in scores.items():
        tokens = [*words_of(texts[doc_id]), BOUNDARY_TOKEN]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            model.total,
        )
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum(token in model.words for token in tokens)
        assert row["base_score"] == pytest.approx(
            sum(math.log10(model.unigram(t)) for t in tokens)
        )
        quantization_tolerance = 0.05 + 0.02 * len(tokens)
        assert row["score"] == pytest.approx(
            model.score(texts[doc_id]), abs=quantization_tolerance
        )


def test_trigram_model_outperforms_unigram_on_held_out_texts(scores):
    held_out_rows = [row for row in scores.values() if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )


def test_saved_model_has_lower_perplexity_for_training_word_order(spark, tmp_path):
    def make_sequential_words(start: int) -> list[str]:
        return [f"w{(start + step) % 40}" for step in range(25)]

    train(
        documents(
            spark, [" ".join(make_sequential_words(n)) for n in range(0, 200, 3)]
        ),
        str(tmp_path),
    )
    ordered = make_sequential_words(1)
    shuffled = random.Random(1).sample(make_sequential_words(1), 25)
    eval_df = documents(spark, [" ".join(ordered), " ".join(shuffled), "never seen"])
    rows = collect_by_id(LanguageModel(spark, str(tmp_path)).score(eval_df))
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert rows[0]["perplexity"] < 2 and rows[1]["perplexity"] > 30
    assert (rows[2]["n_tokens"], rows[2]["n_known"]) == (3, 1)


def test_text_probabilities_sum_to_one(spark, tmp_path):
    model = train(documents(spark, ["", "a", "a a", "a a a", "a"] * 200), str(tmp_path))
    scores_df = model.score(documents(spark, ["a " * length for length in range(30)]))
    assert sum(
        10**score for score in collect_ordered_column(scores_df, "score")
    ) == pytest.approx(1, abs=0.04)


def test_sharding_and_splitting_skewed_bigram_preserve_scores(
    spark, tmp_path, monkeypatch
):
    skewed_text = " ".join(f"of the w{i % 3000}" for i in range(4000))
    train_df = documents(spark, [*map(prose, range(40)), skewed_text, None])
    eval_df = train_df.union(documents(spark, map(prose, range(30, 150))))
    expected = to_tuples(train(train_df, str(tmp_path / "few")).score(eval_df))
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 300)
    assert_same_rows(train(train_df, str(tmp_path / "many")).score(eval_df), expected)
    shard_sizes = pq.read_table(tmp_path / "many" / "shards")["trigrams"].to_pylist()
    assert len(shard_sizes) > 30 and max(shard_sizes) < 1500


def test_model_trained_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    scores_df = train(documents(spark, []), str(tmp_path)).score(
        documents(spark, ["two words"])
    )
    assert to_tuples(scores_df) == [(0, 3, 0, 0, 0.0, 0.0, 1.0)]

"""Distributed trigram language model backed by a sharded Elias-Fano trie.

No n-grams are pruned, and no single machine holds the full model or vocabulary. Each document
block's distinct trigrams are routed to the shards, first for counting and then for lookup, as in
Brants et al., "Large Language Models in Machine Translation" (2007).

The model uses interpolated Witten-Bell smoothing. A context seen n times with t distinct successors
assigns ``count / (n + DIVERSITY * t)`` to each successor and the remaining probability mass to the
next lower order. A unigram's successors span many shards, so its t is estimated from n using
Heaps' law.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    Lists,
    byte_lengths,
    chunk_slices,
    count_distinct_rows,
    distinct_rows,
    lengths_to_offsets,
    to_utf8_bytes,
    slice_by_size,
    decode_varints,
)
from starsift.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITY_CODEBOOK,
    Trie,
    level_starts,
    quantize,
)
from starsift.llm.rows import get_shuffle_partitions, stored
from starsift.llm.token_blocks import (
    CountClasses,
    cell,
    count_words,
    build_id_blocks,
    map_blocks,
    assign_word_ids,
    read_training_tokens,
    read_tokens,
    build_word_blocks,
)
from starsift.llm.trigram_routing import (
    TRIGRAM_COLUMNS,
    TrigramRouter,
    hot_pairs,
    trigram_codes,
)
from starsift.workspace import brief_folder, create_scratch_folder

DIVERSITY = 4

# Maximum training tokens per shard, so that a single task can build a shard in memory.
SHARD_TOKENS = 600_000

_TRIGRAMS = "shard long, first binary, second binary, third binary"


class LanguageModel:
    """A trigram model saved by ``train`` to a folder that is accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        n_shards = spark.read.parquet(f"{folder}/shards").count()
        self._routing = TrigramRouter(
            n_shards, spark.read.parquet(f"{folder}/hot_pairs").toArrow()
        )
        self._vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        self._classes = CountClasses.of(self._vocabulary)

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability of each document, returning one row per input row.

        Tokens are the ASCII-lowercased words plus an end token; null or blank text yields only the
        end token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, the unigram ``base_score``, and the trigram ``score`` and ``perplexity``.
        Null and duplicate ids are preserved. Only ``doc_id`` and ``text`` are read.
        """
        with brief_folder(documents.sparkSession) as tmp_dir:
            blocks = stored(
                build_word_blocks(documents, learn=F.lit(False)), f"{tmp_dir}/blocks"
            )
            corpus = stored(build_id_blocks(blocks, self._vocabulary, self._classes))
        return self.score_blocks(corpus).drop("held_out")

    def score_blocks(self, corpus: DataFrame) -> DataFrame:
        """Score the materialized output of ``build_id_blocks``.

        Returns the same columns as ``score``, plus a ``held_out`` flag for non-training rows.
        """
        router, classes = self._routing, self._classes
        responses = F.collect_list(F.struct("shard", "codes")).alias("replies")
        joined = corpus.join(
            stored(self._look_up(corpus)).groupBy("block").agg(responses), "block"
        )
        label_type = corpus.schema["labels"].dataType.elementType.simpleString()
        scores = map_blocks(
            joined,
            lambda block: _score_block(block, router, classes),
            f"label {label_type}, n_tokens long, n_known long, base_score double, score double",
        )
        return scores.selectExpr(
            "label.doc_id",
            "NOT label.learned AS held_out",
            "n_tokens",
            "n_known",
            f"{classes.tokens}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )

    def _look_up(self, corpus: DataFrame) -> DataFrame:
        """Look up probability codes per block and shard. Tasks per shard scale with corpus size."""
        folder, router = self._folder, self._routing

        def build_requests(block: pa.RecordBatch) -> dict:
            tokens = read_tokens(block)
            routed = router.route(tokens, count_distinct_rows(trigram_codes(tokens))[0])
            block_ids = np.full(len(routed.shards), block["block"][0].as_py())
            return routed.messages() | {
                "block": block_ids,
                "size": np.diff(routed.offsets),
            }

        def handle_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                trie = Trie.open(_shard_path(folder, batch["shard"][0].as_py()))
                for chunk in slice_by_size(batch["size"].to_numpy(), SHARD_TOKENS):
                    yield _lookup_probabilities(trie, batch[chunk])

        n_tokens = (
            corpus.selectExpr("sum(aggregate(lengths, 0L, (a, b) -> a + b))").first()[0]
            or 0
        )
        n_replicas = max(round(n_tokens / (router.shards * SHARD_TOKENS)), 1)
        blocks = corpus.select("block", "lengths", "id_gaps", "codes")
        requests = map_blocks(
            blocks, build_requests, f"{_TRIGRAMS}, block long, size long"
        )
        requests = requests.withColumn(
            "replica", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
        )
        grouped = requests.groupBy("shard", "replica")
        return grouped.applyInArrow(
            handle_requests, "block long, shard long, codes binary"
        )


def train(documents: DataFrame, folder: str) -> LanguageModel:
    """Train on all rows, including duplicates, and save the model to a new folder.

    ``folder`` must be an absolute path or a URI that both Spark and PyArrow can open. A model
    trained on an empty DataFrame contains only the unknown token and scores every document as 0.
    """
    _fit_and_save(documents, F.lit(True), folder)
    return LanguageModel(documents.sparkSession, folder)


def train_and_score(
    documents: DataFrame, learn: Column, folder: str | None = None
) -> DataFrame:
    """Train on rows where ``learn`` is true and score all rows, scanning the text only once.

    Returns the columns of ``LanguageModel.score``, plus a ``held_out`` flag for non-training rows.
    """
    folder = folder or create_scratch_folder(documents.sparkSession)
    corpus = _fit_and_save(documents, learn, folder)
    return LanguageModel(documents.sparkSession, folder).score_blocks(corpus)


def _fit_and_save(documents: DataFrame, learn: Column, folder: str) -> DataFrame:
    """Fit and save the model, writing the shard manifest last, and return the token id blocks."""
    spark = documents.sparkSession
    with brief_folder(spark) as tmp_dir:
        blocks = stored(build_word_blocks(documents, learn), f"{tmp_dir}/blocks")
        counts = stored(count_words(blocks), f"{tmp_dir}/counts")
        vocabulary = stored(assign_word_ids(counts), f"{folder}/vocabulary")
        classes = CountClasses.of(vocabulary)
        corpus = stored(build_id_blocks(blocks, vocabulary, classes))
    n_shards = max(
        math.ceil(classes.tokens / SHARD_TOKENS), get_shuffle_partitions(spark)
    )
    hot_bigrams = stored(
        hot_pairs(corpus, classes, SHARD_TOKENS), f"{folder}/hot_pairs"
    )
    router = TrigramRouter(n_shards, hot_bigrams.toArrow())

    def count_trigrams(block: pa.RecordBatch) -> dict:
        tokens = read_training_tokens(block)
        distinct_trigrams, counts = count_distinct_rows(trigram_codes(tokens))
        routed = router.route(tokens, distinct_trigrams)
        return routed.messages() | {"counts": routed.per_shard(counts)}

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hot bigram lookups can hit any shard, so add them to each one with a sentinel successor.
        bigrams = [router.hot[name].to_numpy() for name in TRIGRAM_COLUMNS[:2]]
        sentinels = [
            np.full(len(router.hot), value) for value in (classes.words + 1, 1)
        ]
        shard, trigrams, counts = _aggregate_trigram_counts(
            batches, [*bigrams, *sentinels]
        )
        _build_smoothed_trie(trigrams, counts, classes, router).save(
            _shard_path(folder, shard)
        )
        yield pa.record_batch({"shard": [shard], "trigrams": [len(counts)]})

    counted = map_blocks(corpus, count_trigrams, f"{_TRIGRAMS}, counts binary")
    # Write a file for empty shards too, so that a missing file is always an error.
    counted = counted.unionByName(
        spark.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    manifest = counted.groupBy("shard").applyInArrow(
        build_shard, "shard long, trigrams long"
    )
    stored(manifest, f"{folder}/shards")
    return corpus


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/trie/{shard // 1000}/{shard}.arrow"


def _aggregate_trigram_counts(
    batches: Iterator[pa.RecordBatch], initial_columns: list[np.ndarray]
) -> tuple[int, list[np.ndarray], np.ndarray]:
    """Return the shard id, sorted trigrams and counts. Memory scales with distinct trigrams."""

    def merge_counts(partials: list[list[np.ndarray]]) -> list[np.ndarray]:
        *words, counts = map(np.concatenate, zip(*partials))
        trigrams, inverse = distinct_rows(words)
        return [*trigrams, np.bincount(inverse, counts).astype(np.int64)]

    partials = [initial_columns]
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for chunk in slice_by_size(byte_lengths(batch["counts"]), SHARD_TOKENS):
            partials.append(
                [
                    decode_varints(batch[name][chunk])
                    for name in (*TRIGRAM_COLUMNS, "counts")
                ]
            )
            if sum(len(cols[0]) for cols in partials) > 2 * max(
                len(partials[0][0]), SHARD_TOKENS
            ):
                partials = [merge_counts(partials)]
    *trigrams, counts = merge_counts(partials)
    return shard, trigrams, counts


def _estimate_backoff_mass(counts: np.ndarray, classes: CountClasses) -> np.ndarray:
    """Estimate the number of distinct successors from word counts, scaled by ``DIVERSITY``."""
    heaps_exponent = math.log(classes.words + 2, classes.tokens + 2)
    return DIVERSITY * np.maximum(counts, 1) ** heaps_exponent


def _build_smoothed_trie(
    trigrams: list[np.ndarray],
    counts: np.ndarray,
    classes: CountClasses,
    router: TrigramRouter,
) -> Trie:
    starts = np.append(np.flatnonzero(level_starts(trigrams)[1]), len(counts))
    bigram_counts = np.diff(lengths_to_offsets(counts)[starts])
    n_successors = np.diff(starts)
    first, second = (words[starts[:-1]] for words in trigrams[:2])
    idx, hot = router.find_hot(first, second)
    bigram_counts[idx], n_successors[idx] = (
        hot["count"].to_numpy(),
        hot["successors"].to_numpy(),
    )
    bigram_totals = bigram_counts + DIVERSITY * n_successors
    word_counts = classes.count_of(first)
    probabilities = {
        "bigram": bigram_counts
        / (word_counts + _estimate_backoff_mass(word_counts, classes)),
        "backoff": DIVERSITY * n_successors / bigram_totals,
        "trigram": counts / np.repeat(bigram_totals, np.diff(starts)),
    }
    return Trie.build(
        trigrams, {name: quantize(value) for name, value in probabilities.items()}
    )


def _lookup_probabilities(trie: Trie, requests: pa.RecordBatch) -> pa.RecordBatch:
    """Return three bytes per trigram: prefix probability, prefix backoff, trigram probability."""
    trigrams = [decode_varints(requests[name]) for name in TRIGRAM_COLUMNS]
    order = np.argsort(trigrams[0] << 32 | trigrams[1])
    codes = np.empty((len(order), 3), np.uint8)
    for chunk in chunk_slices(len(order)):
        _, bigram_nodes, trigram_nodes = trie.walk(
            [words.take(order[chunk]) for words in trigrams]
        )
        codes[order[chunk], 0] = trie.read("bigram", bigram_nodes, absent=IMPOSSIBLE)
        codes[order[chunk], 1] = trie.read("backoff", bigram_nodes, absent=CERTAIN)
        codes[order[chunk], 2] = trie.read("trigram", trigram_nodes, absent=IMPOSSIBLE)
    codes = Lists(
        codes.ravel(), 3 * lengths_to_offsets(requests["size"].to_numpy())
    ).to_binary()
    return pa.record_batch(
        {"block": requests["block"], "shard": requests["shard"], "codes": codes}
    )


def _score_block(
    block: pa.RecordBatch, router: TrigramRouter, classes: CountClasses
) -> dict:
    tokens, (shard_ids, responses) = (
        read_tokens(block),
        block["replies"].flatten().flatten(),
    )
    distinct_trigrams, inverse = distinct_rows(trigram_codes(tokens))
    routed = router.route(tokens, distinct_trigrams)
    response_idx = np.empty_like(routed.order)
    response_idx[routed.order] = np.arange(len(response_idx))
    codes = to_utf8_bytes(responses.take(pc.sort_indices(shard_ids))).values.reshape(
        -1, 3
    )
    bigram, backoff, trigram = codes.take(response_idx.take(inverse), axis=0).T

    # Trigrams are indexed by their middle token, so shift by one to align each with its last token.
    # No trigram ends at the first token of a document.
    doc_starts = lengths_to_offsets(tokens.lengths)[:-1]
    backoff = np.roll(backoff, 1)
    trigram = np.roll(trigram, 1)
    backoff[doc_starts], trigram[doc_starts] = CERTAIN, IMPOSSIBLE

    counts = classes.count_of(tokens.ids)
    backoff_mass = _estimate_backoff_mass(counts, classes)
    probs = (backoff_mass / (counts + backoff_mass)).take(np.roll(tokens.codes, 1))
    probs *= classes.unigram(counts).take(tokens.codes)
    probs = PROBABILITY_CODEBOOK[trigram] + PROBABILITY_CODEBOOK[backoff] * (
        PROBABILITY_CODEBOOK[bigram] + probs
    )
    return {
        "label": block["labels"].flatten(),
        "n_tokens": tokens.lengths,
        "n_known": cell(block, "n_known"),
        "base_score": cell(block, "base_score"),
        "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), doc_starts),
    }

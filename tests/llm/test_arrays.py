"""Test the array helpers, Elias-Fano sequences and n-gram trie against plain Python references."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import arrays
from starsift.llm.elias_fano import EliasFano
from starsift.llm.ngram_trie import PROBABILITY_CODEBOOK, Trie, quantize
from tests.llm.corpora import get_shingles, words_of

numbers = st.integers(0, 62).flatmap(lambda bits: st.integers(0, 2**bits))
text_lists = st.lists(st.none() | st.text("aB é\n\t "))
no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.lists(numbers)))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    encoded = arrays.encode_varints(
        arrays.Lists(values, arrays.lengths_to_offsets([*map(len, rows)]))
    )
    for i, row in enumerate(rows):
        assert arrays.decode_varints(encoded[i : i + 1]).tolist() == row
    assert arrays.decode_varints(encoded).tolist() == values.tolist()


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**30, 2**40])] * 3), min_size=1))
def test_distinct_rows_are_sorted_even_when_packed_key_would_overflow(rows):
    columns, inverse_indices = arrays.distinct_rows(list(np.array(rows).T))
    distinct = list(zip(*[column.tolist() for column in columns]))
    assert (
        distinct == sorted(set(rows)) and [distinct[i] for i in inverse_indices] == rows
    )
    key_columns, counts = arrays.count_distinct_rows(list(np.array(rows).T))
    assert np.array_equal(key_columns, columns) and counts.tolist() == [
        *map(rows.count, distinct)
    ]


@no_deadline
@given(text_lists, st.integers(1, 5))
def test_words_and_shingles_match_reference(texts, width):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = arrays.split_words(column)
    assert words.names.take(words.codes).to_pylist() == [
        w for t in texts for w in words_of(t)
    ]
    hash_sets = arrays.hash_shingles(column, width).as_sets().views()
    assert [*map(len, hash_sets)] == [len(get_shingles(text, width)) for text in texts]
    all_shingles = set().union(*[get_shingles(text, width) for text in texts])
    assert len({value for hashes in hash_sets for value in hashes.tolist()}) == len(
        all_shingles
    )


@no_deadline
@given(st.lists(numbers.map(lambda gap: gap >> 9), max_size=300), st.lists(numbers))
def test_elias_fano_random_access_and_search(gaps, extra_queries):
    values = list(accumulate(gaps))
    sequence = EliasFano.encode(np.array(values, np.int64))
    assert sequence.at(np.arange(len(values))).tolist() == values
    queries = [*values, *[value + 1 for value in values], *extra_queries]
    expected = [values.index(value) if value in values else -1 for value in queries]
    assert sequence.find(np.array(queries, np.int64)).tolist() == expected


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 2**30, 2**16))
    bits_per_value = (
        8 * sum(part.nbytes for part in EliasFano.encode(values)) / len(values)
    )
    assert bits_per_value < 30 - 16 + 5.5


def test_memory_mapped_trie_finds_exactly_the_stored_ngrams(tmp_path):
    sampled_ngrams = np.random.default_rng(2).zipf(1.3, (3, 20_000)) % 5000
    stored_ngrams, _ = arrays.distinct_rows(list(sampled_ngrams[:, :10_000] + 1))
    payloads = (np.arange(len(stored_ngrams[0])) % 200).astype(np.uint8)
    Trie.build(stored_ngrams, {"mark": payloads}).save(str(tmp_path / "shard"))

    allocated_before = pa.total_allocated_bytes()
    trie = Trie.open((tmp_path / "shard").as_uri())
    assert pa.total_allocated_bytes() - allocated_before < 1000
    for length, nodes in enumerate(trie.walk(list(sampled_ngrams)), 1):
        prefixes = sorted(
            set(zip(*[word_ids.tolist() for word_ids in stored_ngrams[:length]]))
        )
        node_by_prefix = {prefix: i for i, prefix in enumerate(prefixes)}
        assert nodes.tolist() == [
            node_by_prefix.get(tuple(row), -1)
            for row in sampled_ngrams[:length].T.tolist()
        ]
    assert (
        trie.read("mark", nodes, 255) == np.where(nodes < 0, 255, nodes % 200)
    ).all()


def test_empty_trie_returns_no_matches(tmp_path):
    Trie.build([np.empty(0, np.int64)] * 2, {}).save(str(tmp_path / "shard"))
    nodes = Trie.open(str(tmp_path / "shard")).walk([np.array([0, 7])] * 2)
    assert np.all(np.array(nodes) == -1)


def test_probability_quantization_error_is_bounded():
    exact = np.logspace(-12, 0, 1000)
    assert np.abs(np.log10(PROBABILITY_CODEBOOK[quantize(exact)] / exact)).max() < 0.06

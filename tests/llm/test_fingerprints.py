"""Test scaled sketch estimates against exact results from full shingle sets."""

import pytest

from starsift.llm import fingerprints, jobs
from starsift.llm.fingerprints import containment, estimate_jaccard, sketch
from tests.llm.corpora import (
    collect_by_id,
    documents,
    collect_ordered_column,
    prose,
    get_shingles,
    read_texts,
)
from tests.support import create_dataframe, settings, to_tuples


def pairs(spark, rows: list[tuple], scale: int = fingerprints.SCALE):
    texts_df = create_dataframe(spark, "one string, other string", rows)
    return texts_df.select(
        *[sketch(name, scale).alias(name) for name in texts_df.columns]
    )


def test_sketch_keeps_hashes_below_scale_threshold(spark, corpus_dir):
    unscaled, scaled = (
        collect_by_id(jobs.document_sketches(spark, corpus_dir, scale))
        for scale in (1, 8)
    )
    for doc_id, text in read_texts(corpus_dir).items():
        hashes = unscaled[doc_id]["sketch"]
        assert hashes == sorted(set(hashes)) and len(hashes) == len(
            get_shingles(text, 5)
        )
        assert scaled[doc_id]["sketch"] == [value for value in hashes if value < 2**60]
    sizes = [
        sum(len(row["sketch"]) for row in rows.values()) for rows in (unscaled, scaled)
    ]
    assert sizes[0] / sizes[1] == pytest.approx(8, rel=0.05)


@pytest.mark.parametrize("quoted_words", [0, 500, 1000])
def test_estimates_containment_in_100x_longer_text(spark, quoted_words):
    short_text = prose(1, 1000)
    long_text = f"{prose(2, 50_000)} {' '.join(short_text.split()[:quoted_words])} {prose(3, 50_000)}"
    pairs_df = pairs(spark, [(short_text, long_text)])
    containment_score, jaccard_score = pairs_df.select(
        containment("one", "other"), estimate_jaccard("one", "other")
    ).first()
    assert (
        containment_score == pytest.approx(quoted_words / 1000, abs=0.12)
        and jaccard_score < 0.02
    )


def test_empty_sketches_return_null_estimates(spark):
    pairs_df = pairs(
        spark, [(None, " "), ("", "Few words"), ("few\nWORDS", "Few words")], scale=1
    )
    estimates_df = pairs_df.select(
        containment("one", "other"), estimate_jaccard("one", "other")
    )
    assert to_tuples(estimates_df) == [(None, None), (None, 0.0), (1.0, 1.0)]


def test_sketches_merge_and_downsample_without_source_text(spark):
    texts = [prose(1, 900), prose(1, 400) + " " + prose(2, 900)]
    coarse_sketches = collect_ordered_column(
        documents(spark, texts).withColumn("sketch", sketch("text", 20)), "sketch"
    )
    expected = sorted({*coarse_sketches[0], *coarse_sketches[1]})
    merged_sketch = fingerprints.downsample_sketch(
        fingerprints.merge_sketches("one", "other"), 20
    )
    row = (
        pairs(spark, [tuple(texts)])
        .select(merged_sketch, fingerprints.sketch_to_hex(merged_sketch))
        .first()
    )
    assert tuple(row) == (expected, "".join(f"{value:016X}" for value in expected))

    sketches_df = documents(spark, texts).withColumn("sketch", sketch("text", 20))
    merged_df = fingerprints.merge_sketches_by_group(sketches_df, "source", "sketch")
    assert sorted(to_tuples(merged_df)) == [("site", value) for value in expected]


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-12), (8, 0.12)])
def test_corpus_containment_matches_exact_shingle_sets(spark, scale, error):
    corpus = [prose(seed, 1500) for seed in range(20)] * 2
    overlapping_text = f"{prose(1, 300)} {prose(50, 400)} {prose(2, 300)}"
    query_texts = [
        overlapping_text,
        overlapping_text,
        corpus[3],
        prose(51, 1000),
        None,
        "",
    ]
    corpus_shingles = set().union(*[get_shingles(text, 5) for text in corpus])
    shingle_sets = [get_shingles(text, 5) for text in query_texts]
    expected = [
        len(shingles & corpus_shingles) / len(shingles) if shingles else None
        for shingles in shingle_sets
    ]

    query_df, corpus_df = (
        documents(spark, input_texts).withColumn("sketch", sketch("text", scale))
        for input_texts in (query_texts, corpus)
    )
    merged_df = fingerprints.merge_sketches_by_group(corpus_df, "doc_id", "sketch")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_ordered_column(
            fingerprints.estimate_containment(query_df, "sketch", merged_df),
            "containment",
        )
    assert actual == pytest.approx(expected, abs=error)
    empty_corpus_result_df = fingerprints.estimate_containment(
        query_df, "sketch", merged_df.limit(0)
    )
    assert collect_ordered_column(empty_corpus_result_df, "containment") == [
        0,
        0,
        0,
        0,
        None,
        None,
    ]

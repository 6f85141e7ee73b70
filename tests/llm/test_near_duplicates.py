"""Test near-duplicate clustering against all-pairs comparison, and Bayesian pruning in isolation."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from starsift.llm import jobs, near_duplicates
from starsift.llm.jobs_sql import NEAR_DUPLICATE_CLASSES
from starsift.llm.minhash import MinHash, posterior_tail_probability
from starsift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_ordered_column,
    prose,
    make_document_rows,
    write_documents,
)
from tests.support import assert_same_rows, create_dataframe, run_sql, settings


def test_job_matches_all_pairs_reference(spark, corpus_dir):
    expected = run_sql(corpus_dir, NEAR_DUPLICATE_CLASSES)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.near_duplicate_classes(spark, corpus_dir), expected)


def test_clusters_borderline_and_transitive_duplicates_with_small_tiles(
    spark, tmp_path, monkeypatch
):
    texts = [
        apply_random_edits(prose(seed % 2), 3 + seed % 7, seed) for seed in range(240)
    ] + [prose(5)]
    for step in range(60):
        texts.append(apply_random_edits(texts[-1], 5, step))
    random.Random(1).shuffle(texts)
    data_dir = write_documents(tmp_path, make_document_rows(texts))
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 20_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = jobs.near_duplicate_classes(spark, data_dir)
        assert_same_rows(clusters_df, run_sql(data_dir, NEAR_DUPLICATE_CLASSES))


def test_templated_pages_skip_pairwise_comparison(spark, tmp_path, monkeypatch):
    def make_page(page_id: int, num_unique_words: int = 41) -> str:
        unique_words = [f"own{page_id}x{i}" for i in range(num_unique_words)]
        return " ".join([*[f"template{i}" for i in range(120)], *unique_words])

    # A page has 160 shingles. Truncating to 128 exactly meets the threshold; 127 falls just below.
    texts = [
        *map(make_page, range(200)),
        *[make_page(page_id, 9 - page_id % 2) for page_id in range(10)],
    ]
    data_dir = write_documents(tmp_path, make_document_rows(texts))
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 1)
    with patch.object(
        near_duplicates, "_tiled", wraps=near_duplicates._tiled
    ) as tiled_spy:
        clusters_df = jobs.near_duplicate_classes(spark, data_dir)
    assert_same_rows(clusters_df, run_sql(data_dir, NEAR_DUPLICATE_CLASSES))
    assert tiled_spy.call_args.args[0].select("node").distinct().count() <= 15


def test_linkable_nodes_use_inclusive_threshold_and_ignore_own_component(spark):
    rows = [
        (1, 1, "a b c d e"),
        (2, 2, "a b c d"),
        (3, 3, "a b c x y"),
        (4, 3, "a b c x y"),
    ]
    nodes_df = create_dataframe(spark, "node long, component long, text string", rows)
    assert_same_rows(
        near_duplicates._find_linkable_nodes(nodes_df, MinHash(1, 0.8, 1e-5)),
        [(1,), (2,)],
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("A", 80),
        make_text("b", 100),
        make_text("b", 79),
        "short",
        "Short",
        "",
        "",
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_ordered_column(clusters_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (None, prose(1)),
        (7, prose(1)),
        (7, prose(1)),
        (7, prose(2)),
        (None, prose(3)),
    ]
    rows += [(9, apply_random_edits(prose(2), 1, 0)), (1, None), (2, None)]
    deduplicated_df = drop_near_duplicates(
        create_dataframe(spark, "doc_id long, text string", rows)
    )
    assert_same_rows(deduplicated_df, [*rows[2:5], *rows[6:]])


def test_posterior_matches_beta_distribution_tail():
    rates = (np.arange(100_000) + 0.5) / 100_000
    for matches in (0, 20, 26, 32):
        density = rates**matches * (1 - rates) ** (32 - matches)
        expected = density[rates > 0.8].sum() / density.sum()
        assert posterior_tail_probability(0.8, 32)[matches] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(
    ("shared", "miss_probability", "least", "most"),
    [(80, 1e-5, 1, 1), (80, 0.05, 0.95, 0.9999), (60, 1e-5, 0, 0.001)],
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    shared, miss_probability, least, most
):
    minhash = MinHash(5, 0.8, miss_probability)
    num_pairs = 2000
    unions = np.random.default_rng(shared).integers(
        0, 2**64, (num_pairs, 100), np.uint64
    )
    signatures = minhash.signatures([*unions, *unions[:, :shared]])
    retained_pairs = minhash.survivors(
        signatures, np.arange(num_pairs), num_pairs + np.arange(num_pairs)
    )
    assert least <= len(retained_pairs) / num_pairs <= most
    collision_rate = (
        (signatures[:num_pairs] == signatures[num_pairs:]).any(axis=1).mean()
    )
    assert collision_rate == pytest.approx(
        1 - (1 - (shared / 100) ** 8) ** minhash.bands, abs=0.04
    )

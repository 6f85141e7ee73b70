"""Tests for product families and brand propagation on long chains and hub-and-spoke graphs."""

import math
import random
from unittest.mock import patch

from starsift.operators import graphs
from starsift.operators.variants import infer_missing_brands, find_product_families
from starsift.plans import products, products_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    source,
    write_tables,
)


def make_variant_chain(length: int) -> tuple[list[str], list[dict]]:
    asins = [
        f"P{number:05d}" for number in random.Random(1).sample(range(length), length)
    ]
    return asins, [{"asins": f"{src},{dst}"} for src, dst in zip(asins, asins[1:])]


def test_long_chain_and_hub_each_form_one_family(spark):
    asins, variant_rows = make_variant_chain(600)
    spokes = [f"S{number}" for number in range(300)]
    variant_rows += [{"asins": f"hub,{spoke}"} for spoke in spokes] + [
        {"asins": "alone"}
    ]
    reviews_df = source(
        spark, "reviews", [{"asin": asins[0], "overall": 2}, {"asin": asins[-1]}]
    )
    expected = [
        *[(asin, "P00000", 600, 2, 2.0) for asin in asins],
        *[(asin, "S0", 301, 0, None) for asin in ["hub", *spokes]],
        ("alone", "alone", 1, 0, None),
    ]
    assert_same_rows(
        find_product_families(
            source(spark, "recommendations", variant_rows), reviews_df
        ),
        expected,
    )


def test_brands_propagate_any_distance_with_lexicographic_tiebreak(spark):
    asins, variant_rows = make_variant_chain(401)
    known_brands = {asins[0]: "Zed", asins[-1]: "Acme"}
    listings_df = source(
        spark,
        "products",
        [{"asin": asin, "brand": known_brands.get(asin)} for asin in asins],
    )
    expected = [
        (asin, "Zed", position) if position < 200 else (asin, "Acme", 400 - position)
        for position, asin in enumerate(asins)
        if asin not in known_brands
    ]
    assert_same_rows(
        infer_missing_brands(
            source(spark, "recommendations", variant_rows), listings_df
        ),
        expected,
    )


def test_chain_of_over_100_000_rows_converges_in_logarithmic_iterations(spark):
    num_links = 51_000
    members_df = spark.range(num_links).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS node"
    )
    members_df = members_df.selectExpr("*", "IF(node = 0, 'start', NULL) AS label")
    with patch.object(
        graphs, "_take_offers", wraps=graphs._take_offers
    ) as iteration_spy:
        labels_df = graphs.find_nearest_labels(members_df)
    assert iteration_spy.call_count < 2.5 * math.log2(2 * num_links)
    assert_same_rows(
        labels_df, [(node, "start", node) for node in range(1, num_links + 1)]
    )


def test_contracts_long_chain_of_overlapping_groups(spark):
    num_groups, span = 1000, 4
    node_expr = f"explode(sequence(id, id + {span})) AS node"
    members_df = spark.range(num_groups).selectExpr("id AS group", node_expr)
    members_df = members_df.selectExpr("*", "IF(node = 0, 'start', NULL) AS label")
    with patch.object(
        graphs, "_take_offers", wraps=graphs._take_offers
    ) as iteration_spy:
        labels_df = graphs.find_nearest_labels(members_df)
    # Propagating the label one edge at a time would take 500 iterations.
    assert iteration_spy.call_count < 50
    expected = [
        (node, "start", math.ceil(node / span)) for node in range(1, num_groups + span)
    ]
    assert_same_rows(labels_df, expected)


def test_labels_propagate_through_graph_too_dense_to_contract(spark):
    members = [
        (f"{layer}:{replica}", node, None if node else "start")
        for layer in range(3)
        for replica in range(5)
        for node in range(5 * layer, 5 * layer + 6)
    ]
    labels_df = graphs.find_nearest_labels(
        create_dataframe(spark, "group string, node int, label string", members)
    )
    assert_same_rows(
        labels_df, [(node, "start", (node + 4) // 5) for node in range(1, 16)]
    )


def test_random_graph_matches_sql(spark, tmp_path):
    rng = random.Random(5)
    asins = [f"P{number}" for number in range(500)]
    data_dir = write_tables(
        tmp_path,
        recommendations=[
            {"asins": ",".join(rng.choices(asins, k=rng.randint(1, 3)))}
            for _ in range(260)
        ],
        products=[
            {"asin": a, "brand": a if rng.random() < 0.03 else None}
            for a in asins[:400]
        ],
    )
    families_df = products.product_families(spark, data_dir)
    assert_matches_sql(families_df, data_dir, products_sql.PRODUCT_FAMILIES)
    brands_df = products.fill_missing_brands(spark, data_dir)
    assert_matches_sql(brands_df, data_dir, products_sql.FILL_MISSING_BRANDS)

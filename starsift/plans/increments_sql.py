"""DuckDB SQL equivalents of the incremental merge jobs, computed as a full refresh."""

from starsift.plans.common_sql import (
    IS_COMPLETE,
    REVIEW_LABELS,
    STARS,
    YEAR,
    rounded_mean,
)

_WAS_STORED = "coalesce(loaded_at < TIMESTAMP '2023-01-01', false)"

REFRESH_PERIOD_TABLES = f"""
    SELECT asin, {YEAR} AS review_year, count(*) AS num_reviews,
        {rounded_mean(STARS, 2)} AS avg_stars,
        CASE WHEN bool_and({_WAS_STORED}) THEN 'kept'
             WHEN bool_or({_WAS_STORED}) THEN 'updated' ELSE 'inserted' END AS change_type
    FROM reviews JOIN (SELECT asin FROM products) USING (asin) GROUP BY asin, review_year"""

MERGE_SCORED_REVIEWS = f"""
    SELECT review_id, asin, overall, predicted_sentiment,
        CASE WHEN {_WAS_STORED} THEN 'kept'
             WHEN bool_or({_WAS_STORED}) OVER copies THEN 'updated'
             ELSE 'inserted' END AS change_type
    FROM reviews JOIN ({REVIEW_LABELS}) USING (review_id) WHERE {IS_COMPLETE}
    WINDOW copies AS (PARTITION BY asin, review_text)
    QUALIFY review_id = max(review_id) OVER copies"""

_IS_LATEST = """row_number() OVER (
    PARTITION BY asin ORDER BY loaded_at DESC NULLS LAST, product_row_id DESC) = 1"""

UPSERT_CATALOGUE = f"""
    SELECT asin, n.product_row_id, n.brand, n.price, n.categories,
        CASE WHEN o.product_row_id IS NULL THEN 'inserted'
             WHEN n.brand IS DISTINCT FROM o.brand OR n.price IS DISTINCT FROM o.price
               OR n.categories IS DISTINCT FROM o.categories THEN 'updated'
             ELSE 'kept' END AS change_type
    FROM (FROM products WHERE asin IS NOT NULL QUALIFY {_IS_LATEST}) n
    LEFT JOIN (FROM products WHERE {_WAS_STORED} QUALIFY {_IS_LATEST}) o USING (asin)"""

"""DuckDB reference queries for the brand jobs."""

from starsift.plans.common_sql import (
    CLEAN_REVIEWS,
    FIRST_LISTINGS,
    LENIENT_PRICE,
    SCORED_REVIEWS,
    STARS,
    STRICT_PRICE,
    YEAR,
    correlation,
    rounded_mean,
)

_BRAND_PAIRS = f"""
    SELECT brand, {STARS} AS stars, {LENIENT_PRICE} AS price
    FROM products LEFT JOIN reviews USING (asin) WHERE brand <> 'Unknown'"""

BRAND_STATS = f"""
    SELECT brand, count(*) AS review_count, {rounded_mean("stars", 1)} AS avg_stars,
        {rounded_mean("price", 2)} AS avg_price
    FROM ({_BRAND_PAIRS}) GROUP BY brand"""

CORRECTED_BRAND_STATS = f"""
    SELECT brand, count(*) AS product_count, count(n) AS reviewed_products,
        coalesce(sum(n), 0)::BIGINT AS review_count, sum(stars) / sum(n) AS avg_stars,
        avg({LENIENT_PRICE}) AS avg_price
    FROM ({FIRST_LISTINGS}) LEFT JOIN (
        SELECT asin, count(*) AS n, sum(overall) AS stars FROM ({CLEAN_REVIEWS}) GROUP BY asin
    ) USING (asin)
    WHERE brand <> 'Unknown' GROUP BY brand"""

BRAND_PRICE_RATING_CORRELATION = f"""
    SELECT count(*) AS brand_count, {correlation("price", "stars")} AS correlation,
        CASE WHEN min(price) < max(price) THEN regr_slope(stars, price) END AS slope
    FROM (SELECT avg(price) AS price, avg(stars) AS stars FROM ({_BRAND_PAIRS}) GROUP BY brand)
    WHERE price IS NOT NULL AND stars IS NOT NULL"""

BRAND_SENTIMENT_MISMATCH = f"""
    SELECT *, (overrated + underrated) / review_count AS mismatch_rate,
        (overrated + underrated) * sum(review_count) OVER ()
            > sum(overrated + underrated) OVER () * review_count AS concern
    FROM (
        SELECT brand, count(*) AS review_count,
            avg((predicted_sentiment = 'positive')::INTEGER) AS positive_share,
            count(*) FILTER (predicted_sentiment = 'negative' AND overall >= 4) AS overrated,
            count(*) FILTER (predicted_sentiment = 'positive' AND overall <= 2) AS underrated
        FROM ({SCORED_REVIEWS}) GROUP BY brand)"""

# Input features for brand clustering.
BRAND_POSITIONS = f"""
    WITH prices AS (
        SELECT brand, avg({STRICT_PRICE}) AS avg_price FROM ({FIRST_LISTINGS})
        WHERE {STRICT_PRICE} > 0 AND brand <> 'Unknown' GROUP BY brand),
    stars AS (
        SELECT brand, avg({STARS}) AS avg_stars FROM ({FIRST_LISTINGS}) JOIN reviews USING (asin)
        GROUP BY brand HAVING avg_stars IS NOT NULL)
    FROM prices JOIN stars USING (brand)"""

# Exact distinct reviewer counts, for validating the approximate counts.
EXACT_BRAND_AUDIENCES = f"""
    SELECT brand, period, count(*) AS review_count, count(DISTINCT reviewer_id) AS authors
    FROM (SELECT *, unnest([{YEAR}, 'all']) AS period FROM reviews WHERE {YEAR} IS NOT NULL)
    JOIN ({FIRST_LISTINGS}) USING (asin)
    WHERE brand <> 'Unknown' AND reviewer_id IS NOT NULL GROUP BY brand, period"""

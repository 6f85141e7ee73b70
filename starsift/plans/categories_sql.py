"""DuckDB reference queries for the category and price tier jobs."""

from starsift.plans.common_sql import (
    BRANDED_REVIEWS,
    CATEGORY_ENTRIES,
    CATEGORY_MEMBERS,
    CLEAN_LISTINGS,
    CLEAN_REVIEWS,
    FIRST_LISTINGS,
    LENIENT_PRICE,
    MONTH,
    PRICE_TIER,
    STARS,
    TIME,
    YEAR,
    rounded_mean,
)

PRODUCT_CATEGORIES = CATEGORY_ENTRIES

CATEGORY_STATS = f"""
    SELECT category, count(*) AS review_count, {rounded_mean("stars", 2)} AS avg_stars,
        {rounded_mean("price", 2)} AS avg_price
    FROM (
        SELECT category, {STARS} AS stars, {LENIENT_PRICE} AS price
        FROM ({CATEGORY_ENTRIES})
        JOIN products USING (product_row_id, asin) JOIN reviews USING (asin))
    GROUP BY category HAVING count(stars) > 0"""

CATEGORY_TREE_STATS = f"""
    WITH nodes AS (
        SELECT DISTINCT asin, string_agg(category, ' > ') OVER along AS path, depth
        FROM ({FIRST_LISTINGS}) JOIN ({CATEGORY_ENTRIES}) USING (product_row_id, asin)
        WINDOW along AS (PARTITION BY asin, path_number ORDER BY depth)
        QUALIFY count(category) OVER along = depth)
    SELECT path, depth, count(DISTINCT asin) AS product_count, count(review_id) AS review_count,
        avg({STARS}) AS avg_stars
    FROM nodes LEFT JOIN reviews USING (asin) GROUP BY path, depth"""

PRICE_TIER_RATINGS = f"""
    SELECT {PRICE_TIER} AS price_tier, avg(overall) AS avg_rating
    FROM ({BRANDED_REVIEWS}) JOIN ({CLEAN_LISTINGS}) USING (asin)
    WHERE price_tier IS NOT NULL GROUP BY price_tier"""

CATEGORY_PRICE_RATINGS = f"""
    SELECT category, price_tier, count(DISTINCT asin) AS product_count, count(*) AS review_count,
        avg(overall) AS avg_rating, any_value(category_rating) AS category_rating
    FROM (
        SELECT category, asin, overall, {PRICE_TIER} AS price_tier,
            avg(overall) OVER (PARTITION BY category) AS category_rating
        FROM ({CATEGORY_MEMBERS}) JOIN ({CLEAN_REVIEWS}) USING (asin) WHERE price_tier IS NOT NULL)
    GROUP BY category, price_tier"""

_DATED_MEMBER_REVIEWS = f"""
    SELECT category, asin, {YEAR} AS review_year, month({TIME}) AS month, {STARS} AS stars
    FROM ({CATEGORY_MEMBERS}) JOIN reviews USING (asin) WHERE review_year IS NOT NULL"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    SELECT category, review_year,
        row_number() OVER (yearly ORDER BY count(*) DESC, asin)::INTEGER AS position,
        asin, count(*) AS num_reviews, count(*) / sum(count(*)) OVER yearly AS share,
        avg(stars) AS avg_stars
    FROM ({_DATED_MEMBER_REVIEWS}) GROUP BY category, review_year, asin
    WINDOW yearly AS (PARTITION BY category, review_year) QUALIFY position <= 10"""

CATEGORY_SEASONALITY = f"""
    SELECT category, month_of_year, count(*) FILTER (month = month_of_year) AS review_count,
        12 * review_count / count(*) AS seasonal_index
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month_of_year FROM ({_DATED_MEMBER_REVIEWS}))
    GROUP BY category, month_of_year"""

# Monthly review counts: the history and the actuals used to evaluate forecasts.
CATEGORY_MONTH_COUNTS = f"""
    SELECT category, {MONTH} AS review_month, count(*) AS review_count
    FROM ({CATEGORY_MEMBERS}) JOIN reviews USING (asin)
    WHERE review_month IS NOT NULL GROUP BY category, review_month"""

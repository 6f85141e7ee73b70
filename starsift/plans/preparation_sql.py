"""DuckDB SQL equivalents of the cleaning and data quality jobs."""

from starsift.plans import common_sql
from starsift.plans.common_sql import (
    CATEGORY_ENTRIES,
    CLEAN_LISTINGS,
    IS_COMPLETE,
    LENGTH,
    LENIENT_PRICE,
    MONTH,
    PRICE_TIER,
    STAR_CLASS,
    STAR_INDEX,
    STRICT_PRICE,
    VOTES,
    YEAR,
)

CLEAN_REVIEWS = f"""
    SELECT review_id, asin, review_text, overall, helpful, unix_review_time
    FROM ({common_sql.CLEAN_REVIEWS})"""

CLEAN_PRODUCTS = f"""
    SELECT product_row_id, asin, brand, price, {STRICT_PRICE} AS strict_price,
        {LENIENT_PRICE} AS lenient_price, {PRICE_TIER} AS price_tier
    FROM ({CLEAN_LISTINGS})"""

REVIEW_FEATURES = f"""
    SELECT review_id, asin, overall, {STAR_CLASS} AS sentiment, {STAR_INDEX} AS sentiment_index,
        {VOTES} AS vote_count, {LENGTH} AS review_length,
        if(review_length > 500, 'Long', 'Short') AS length_category,
        {MONTH} AS review_month, {YEAR} AS review_year
    FROM reviews"""

_VIOLATION_CONDITIONS = {
    "reviews": {
        "null_asin": "asin IS NULL",
        "null_text": "review_text IS NULL",
        "bad_stars": "overall IS NULL OR overall NOT IN (1, 2, 3, 4, 5)",
        "no_votes": "helpful[2] IS NULL",
        "bad_time": "unix_review_time IS NULL OR unix_review_time <= 0",
        "not_in_catalogue": (
            "asin IS NOT NULL AND NOT EXISTS (FROM products p WHERE p.asin = reviews.asin)"
        ),
    },
    "products": {
        "null_asin": "asin IS NULL",
        "no_brand": "brand IS NULL OR brand = 'Unknown'",
        "bad_price": f"{STRICT_PRICE} IS NULL",
        "no_categories": f"product_row_id NOT IN (SELECT product_row_id FROM ({CATEGORY_ENTRIES}))",
    },
    "recommendations": {
        "null_asins": "asins IS NULL",
        "bad_flag": "do_recommend IS NULL OR do_recommend NOT IN ('TRUE', 'FALSE')",
    },
}

VALIDATE_SOURCES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS bad_rows,
            (SELECT count(*) FROM {source}) AS total_rows
        FROM {source} WHERE {condition}"""
    for source, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)

RECONCILE_RESULT_TOTALS = f"""
    SELECT fate, count(*) AS review_count,
        sum(if(fate = 'scored', brands, 0))::BIGINT AS scored_rows,
        sum(coalesce(listings, 0))::BIGINT AS period_rows
    FROM (
        SELECT listings, brands,
            CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                 WHEN review_id NOT IN (SELECT review_id FROM ({CLEAN_REVIEWS})) THEN 'duplicate'
                 WHEN listings IS NULL THEN 'not_in_catalogue'
                 WHEN brands = 0 THEN 'no_brand'
                 ELSE 'scored' END AS fate
        FROM reviews LEFT JOIN (
            SELECT asin, count(*) AS listings, count(DISTINCT brand) AS brands
            FROM products GROUP BY asin) USING (asin))
    GROUP BY fate"""

CATALOGUE_CONFLICTS = """
    SELECT *, review_count * (row_count - 1) AS extra_reviews
    FROM (
        SELECT asin, count(*) AS row_count, count(DISTINCT brand) AS brand_count,
            count(DISTINCT price) AS price_count, count(DISTINCT categories) AS categories_count,
            (SELECT count(*) FROM reviews r WHERE r.asin = p.asin) AS review_count
        FROM products p WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) > 1)"""

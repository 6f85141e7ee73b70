"""DuckDB reference queries for the browsing jobs, using their default filters."""

from starsift.plans.brands_sql import BRAND_STATS
from starsift.plans.categories_sql import CATEGORY_STATS
from starsift.plans.common_sql import BRANDED_REVIEWS, SCORED_REVIEWS
from starsift.plans.products_sql import MONTHLY_REVIEWS, YEARLY_REVIEWS
from starsift.plans.votes_sql import REVIEW_LENGTH_SUMMARY

PREVIEW_TABLE = f"""
    SELECT row_number() OVER (ORDER BY asin, brand, review_text)::INTEGER AS position,
        asin, brand, predicted_sentiment, overall
    FROM ({SCORED_REVIEWS}) QUALIFY position <= 1000"""

FILTER_VALUES = f"""
    SELECT * FROM ({YEARLY_REVIEWS})
    WHERE review_year IN ('2019', '2022', '2023') AND avg_stars IN (1, 4.5, 5)"""

FILTER_CONTAINS = f"""
    SELECT review_id, brand, asin, review_text, vote_count, overall FROM ({BRANDED_REVIEWS})
    WHERE regexp_matches(review_text, 'batter(y|ies)|charg|énorme', 'i')
      AND regexp_matches(vote_count::VARCHAR, '[1-9]')"""

FACETED_FILTER = f"""
    WITH scored AS ({SCORED_REVIEWS}),
    by_brand AS (
        FROM scored
        QUALIFY count(DISTINCT brand) OVER () <= 50 OR regexp_matches(brand, 'a|e', 'i')),
    by_text AS (
        FROM by_brand
        QUALIFY count(DISTINCT review_text) OVER () <= 50
             OR regexp_matches(review_text, 'battery|button|refund', 'i')),
    by_label AS (FROM by_text WHERE predicted_sentiment IN ('negative', 'Unknown')),
    by_votes AS (
        FROM by_label
        QUALIFY if(count(DISTINCT vote_count) OVER () > 50,
                   regexp_matches(vote_count::VARCHAR, '^[1-9]'), vote_count IN (0, 1, 2, 3)))
    FROM by_votes QUALIFY count(DISTINCT overall) OVER () > 50 OR overall IN (1, 2, 5)"""

_FACETS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS distinct_count,
            if(count(*) > 50, 'contains', 'values') AS filter_kind,
            if(count(*) > 50, NULL, coalesce(list(v::VARCHAR ORDER BY v), [])) AS choices
        FROM (SELECT DISTINCT {name} AS v FROM scored WHERE v IS NOT NULL)"""
    for name in (
        "asin",
        "brand",
        "review_text",
        "predicted_sentiment",
        "sentiment_index",
        "vote_count",
        "review_length",
        "overall",
    )
)
COLUMN_FACETS = f"WITH scored AS MATERIALIZED ({SCORED_REVIEWS}) {_FACETS}"

VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS row_count,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
    FROM (SELECT unnest(['predicted_sentiment', 'brand']) AS column_name,
              unnest([predicted_sentiment, brand]) AS value
          FROM ({SCORED_REVIEWS}))
    GROUP BY column_name, value"""

SHARE_OF_TOTAL = f"""
    SELECT length_category, review_count,
        ((2000 * review_count + total) // (2 * total)) / 10 AS percent_of_total
    FROM (SELECT *, sum(review_count) OVER () AS total FROM ({REVIEW_LENGTH_SUMMARY}))"""

CHART_SERIES = f"""
    SELECT row_number() OVER (ORDER BY review_month NULLS LAST, asin) AS position,
        review_month, asin, num_reviews, avg_stars
    FROM ({MONTHLY_REVIEWS})"""

TOP_BRANDS_AND_CATEGORIES = f"""
    SELECT ranking,
        row_number() OVER (
            PARTITION BY ranking
            ORDER BY if(ranking = 'brand', review_count, avg_stars) DESC, name NULLS LAST
        )::INTEGER AS position,
        name, review_count, avg_stars, avg_price
    FROM (
        SELECT 'brand' AS ranking, * RENAME (brand AS name) FROM ({BRAND_STATS})
        UNION ALL
        SELECT 'category', * FROM ({CATEGORY_STATS}))
    QUALIFY position <= 20"""

EXPORT_RESULT_VIEW = f"""
    SELECT review_text, asin, overall, vote_count FROM ({SCORED_REVIEWS})
    WHERE predicted_sentiment IN ('negative', 'Unknown') AND regexp_matches(brand, 'a|e', 'i')"""

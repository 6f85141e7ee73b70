"""DuckDB SQL equivalents of the product jobs."""

from starsift.plans.common_sql import (
    CATEGORY_ENTRIES,
    CLEAN_REVIEWS,
    FIRST_LISTINGS,
    MONTH,
    REVIEW_LABELS,
    STARS,
    NORMALIZED_ANSWERS,
    TIME,
    VOTES,
    YEAR,
    exact_sum,
    rounded_mean,
)

MONTHLY_REVIEWS = f"""
    SELECT asin, {MONTH} AS review_month, count(*) AS num_reviews,
        {rounded_mean(STARS, 2)} AS avg_stars
    FROM reviews JOIN products USING (asin) GROUP BY asin, review_month"""

YEARLY_REVIEWS = f"""
    SELECT asin, {YEAR} AS review_year, count(*) AS num_reviews,
        {rounded_mean(STARS, 2)} AS avg_stars
    FROM reviews JOIN products USING (asin) GROUP BY asin, review_year"""

PRODUCT_MONTHLY_TREND = f"""
    WITH dated AS (
        SELECT asin, {MONTH} AS review_month, year({TIME}) * 12 + month({TIME}) AS n,
            {STARS} AS stars
        FROM reviews WHERE review_month IS NOT NULL AND asin IN (SELECT asin FROM products))
    SELECT asin, m.review_month, count(*) FILTER (r.n = m.n) AS num_reviews,
        count(*) FILTER (r.n = m.n - 1) AS previous_reviews,
        count(*) FILTER (r.n <= m.n) AS cumulative_reviews,
        avg(stars) FILTER (r.n BETWEEN m.n - 2 AND m.n) AS trailing_stars
    FROM (SELECT DISTINCT asin, review_month, n FROM dated) m JOIN dated r USING (asin)
    GROUP BY asin, m.review_month"""

RATING_DROP_ALERTS = f"""
    WITH dated AS (SELECT asin, {MONTH} AS review_month, overall FROM ({CLEAN_REVIEWS})),
    compared AS (
        SELECT asin, m.review_month,
            CASE WHEN r.review_month = m.review_month THEN overall END AS present,
            CASE WHEN r.review_month < m.review_month THEN overall END AS past
        FROM (SELECT DISTINCT asin, review_month FROM dated) m JOIN dated r USING (asin))
    SELECT asin, review_month, count(present) AS month_reviews, avg(present) AS month_stars,
        count(past) AS prior_reviews, avg(past) AS prior_stars
    FROM compared GROUP BY asin, review_month
    HAVING month_reviews >= 3 AND prior_reviews >= 3
       AND {exact_sum("past")} * month_reviews - {exact_sum("present")} * prior_reviews
           >= 1000000000::HUGEINT * month_reviews * prior_reviews"""

_NEIGHBOURS = f"""
    WITH listed AS MATERIALIZED ({NORMALIZED_ANSWERS})
    SELECT DISTINCT a.asin, b.asin AS neighbour FROM listed a JOIN listed b USING (answer_id)"""

PRODUCT_FAMILIES = f"""
    WITH RECURSIVE neighbours AS ({_NEIGHBOURS}),
    reachable AS (
        SELECT asin, neighbour FROM neighbours
        UNION
        SELECT r.asin, n.neighbour FROM reachable r JOIN neighbours n ON n.asin = r.neighbour),
    members AS (SELECT asin, min(neighbour) AS family_id FROM reachable GROUP BY asin)
    SELECT * FROM members JOIN (
        SELECT family_id, count(DISTINCT asin) AS family_size, count(review_id) AS family_reviews,
            avg({STARS}) AS family_stars
        FROM members LEFT JOIN reviews USING (asin) GROUP BY family_id) USING (family_id)"""

FILL_MISSING_BRANDS = f"""
    WITH RECURSIVE neighbours AS ({_NEIGHBOURS}),
    reached (asin, brand, hops) USING KEY (asin) AS (
        SELECT asin, min(brand), 0 FROM products
        WHERE brand <> 'Unknown' AND asin IS NOT NULL GROUP BY asin
        UNION ALL
        SELECT neighbour, min(brand), min(hops) + 1 FROM reached JOIN neighbours USING (asin)
        WHERE neighbour NOT IN (SELECT asin FROM recurring.reached) GROUP BY neighbour)
    SELECT asin, brand AS inferred_brand, hops
    FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL) LEFT JOIN reached USING (asin)
    WHERE hops IS DISTINCT FROM 0"""

PRODUCT_SCORECARD = f"""
    WITH firsts AS (
        SELECT product_row_id, first(category ORDER BY path_number, depth) AS category,
            true AS filed
        FROM ({CATEGORY_ENTRIES}) GROUP BY product_row_id),
    figures AS (
        SELECT asin, count(*) AS reviews, avg(overall) AS avg_stars,
            avg((predicted_sentiment = 'negative')::INTEGER) AS negative_share,
            first(review_id ORDER BY {VOTES} DESC NULLS LAST, review_id) AS top_review_id,
            first(predicted_sentiment ORDER BY {VOTES} DESC NULLS LAST, review_id) AS top_label
        FROM ({CLEAN_REVIEWS}) JOIN ({REVIEW_LABELS}) USING (review_id) GROUP BY asin)
    SELECT asin, title, brand, if(filed, category, 'Unknown') AS first_category,
        coalesce(reviews, 0) AS review_count, avg_stars, negative_share, top_review_id,
        coalesce(top_label, 'Unknown') AS top_review_sentiment
    FROM ({FIRST_LISTINGS})
    LEFT JOIN firsts USING (product_row_id) LEFT JOIN figures USING (asin)"""

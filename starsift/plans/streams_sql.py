"""DuckDB SQL for the results of the streaming jobs after all input has been processed."""

from starsift.plans.brands_sql import BRAND_STATS
from starsift.plans.common_sql import (
    ANSWERS,
    IS_COMPLETE,
    MONTH,
    PRODUCT_BRANDS,
    REVIEW_LABELS,
    STARS,
    TIME,
    VOTES,
    rounded_mean,
)

STREAM_BRAND_STATS = BRAND_STATS

STREAM_SCORE_REVIEWS = f"""
    SELECT review_id, brand, asin, predicted_sentiment, sentiment_index, overall
    FROM reviews JOIN ({PRODUCT_BRANDS}) USING (asin) JOIN ({REVIEW_LABELS}) USING (review_id)
    WHERE {IS_COMPLETE}"""

STREAM_MONTHLY_REVIEWS = f"""
    SELECT asin, {MONTH} AS review_month, count(*) AS num_reviews,
        {rounded_mean(STARS, 2)} AS avg_stars,
        count(*) FILTER (loaded_at > {TIME} + INTERVAL 168 HOURS) AS late_reviews
    FROM reviews JOIN (SELECT asin FROM products) USING (asin) GROUP BY asin, review_month"""

STREAM_RECOMMENDATION_SENTIMENT = f"""
    SELECT do_recommend AS recommendation, avg(sentiment_index) AS avg_sentiment,
        avg({VOTES}) AS avg_votes, count(*) AS pair_count
    FROM reviews JOIN ({REVIEW_LABELS}) USING (review_id) JOIN ({ANSWERS}) USING (asin)
    WHERE do_recommend IS NOT NULL GROUP BY do_recommend"""

STREAM_NEGATIVE_BURSTS = f"""
    SELECT asin, window_start, count(*) AS review_count,
        count(*) FILTER (overall BETWEEN 1 AND 2) AS negative_count
    FROM (SELECT *, {TIME}::DATE - unnest(range(7))::INTEGER AS window_start FROM reviews)
    WHERE asin IS NOT NULL AND window_start IS NOT NULL GROUP BY asin, window_start
    HAVING negative_count >= 3 AND 2 * negative_count >= review_count"""

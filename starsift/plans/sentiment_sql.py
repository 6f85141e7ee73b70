"""DuckDB SQL equivalents of the sentiment jobs."""

from starsift.plans.common_sql import (
    ANSWERS,
    CLEAN_REVIEWS,
    REVIEW_LABELS,
    SCORED_REVIEWS,
    STAR_CLASS,
    NORMALIZED_ANSWERS,
    YEAR,
    vote_report_sql,
)

REVIEW_SENTIMENT = SCORED_REVIEWS

SCORE_REVIEW_TEXT = f"SELECT * EXCLUDE (sentiment_index) FROM ({REVIEW_LABELS})"

PREDICTED_SENTIMENT_REPORT = vote_report_sql(SCORED_REVIEWS, "predicted_sentiment")

SENTIMENT_STAR_AGREEMENT = f"""
    SELECT star_class, predicted_sentiment, count(*) AS review_count,
        count(*) / sum(count(*)) OVER (PARTITION BY star_class) AS share_of_class
    FROM (SELECT review_id, {STAR_CLASS} AS star_class FROM ({CLEAN_REVIEWS}))
    JOIN ({REVIEW_LABELS}) USING (review_id)
    GROUP BY star_class, predicted_sentiment"""

RECOMMENDATION_SENTIMENT = f"""
    SELECT do_recommend AS recommendation, avg(sentiment_index) AS avg_sentiment,
        avg(vote_count) AS avg_votes, count(*) AS count
    FROM ({SCORED_REVIEWS}) JOIN ({ANSWERS}) USING (asin)
    WHERE do_recommend IS NOT NULL GROUP BY do_recommend"""

PRODUCT_RECEPTION = f"""
    WITH texts AS (
        SELECT asin, count(*) AS review_count,
            avg((predicted_sentiment = 'positive')::INTEGER) AS positive_share
        FROM ({CLEAN_REVIEWS}) JOIN ({REVIEW_LABELS}) USING (review_id) GROUP BY asin),
    answers AS (
        SELECT asin, count(*) AS answer_count, avg((answer = 'true')::INTEGER) AS recommend_share
        FROM ({NORMALIZED_ANSWERS}) WHERE answer IN ('true', 'false') GROUP BY asin)
    SELECT asin, review_count, answer_count, positive_share, recommend_share
    FROM texts JOIN answers USING (asin)"""

# Exact shares, computed by labelling every review text instead of a sample.
EXACT_SENTIMENT_SHARES = f"""
    SELECT {YEAR} AS review_year, count(*) AS review_count, count(*) AS scored_count,
        avg((predicted_sentiment = 'negative')::INTEGER) AS negative_share
    FROM reviews JOIN ({REVIEW_LABELS}) USING (review_id)
    WHERE review_text IS NOT NULL GROUP BY review_year"""

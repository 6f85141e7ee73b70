"""DuckDB SQL equivalents of the vote analysis jobs."""

from starsift.plans.common_sql import (
    BRANDED_REVIEWS,
    CLEAN_REVIEWS,
    LENGTH,
    STAR_CLASS,
    STAR_INDEX,
    STARS,
    VOTES,
    correlation,
    vote_report_sql,
)

STAR_RATING_ANALYSIS = vote_report_sql(
    f"""SELECT overall, {STAR_CLASS} AS sentiment, {STAR_INDEX} AS sentiment_index,
            {VOTES} AS vote_count, {LENGTH} AS review_length
        FROM reviews""",
    "sentiment",
)

REVIEW_LENGTH_SUMMARY = f"""
    SELECT if(review_length > 500, 'Long', 'Short') AS length_category,
        avg(vote_count) AS avg_votes, count(*) AS review_count
    FROM ({BRANDED_REVIEWS}) GROUP BY length_category"""

VOTES_BY_LENGTH_DECILE = f"""
    SELECT decile, count(*) AS review_count, min(size) AS min_length, max(size) AS max_length,
        avg(votes) AS avg_votes, count(*) FILTER (votes > 0) / count(*) AS voted_share
    FROM (
        SELECT {LENGTH} AS size, {VOTES} AS votes,
            (1 + 10 * (rank() OVER (ORDER BY size) - 1) // count(*) OVER ())::INTEGER AS decile
        FROM ({CLEAN_REVIEWS}))
    GROUP BY decile"""


def _rank_correlation_sql(measure: str, value_expr: str) -> str:
    return f"""
        SELECT '{measure}' AS measure, count(*) AS pair_count, {correlation("x", "y")} AS pearson,
            {correlation("x_rank", "y_rank")} AS spearman
        FROM (
            SELECT {VOTES} AS x, {value_expr} AS y,
                rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
                rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
            FROM reviews WHERE x IS NOT NULL AND y IS NOT NULL)"""


VOTE_RANK_CORRELATIONS = f"""
    {_rank_correlation_sql("review_length", LENGTH)} UNION ALL {_rank_correlation_sql("overall", STARS)}"""

EVEN_VOTE_SQUARES = f"""
    SELECT review_id, {VOTES} AS vote_count, vote_count::BIGINT * vote_count AS square
    FROM reviews WHERE square % 2 = 0"""

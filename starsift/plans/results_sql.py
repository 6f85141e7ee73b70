"""DuckDB SQL equivalents of the main job's control totals, charts and busiest-months query."""

from starsift.plans.brands_sql import BRAND_STATS
from starsift.plans.browsing_sql import SHARE_OF_TOTAL
from starsift.plans.categories_sql import CATEGORY_STATS, PRICE_TIER_RATINGS
from starsift.plans.common_sql import BRANDED_REVIEWS, REVIEW_LABELS
from starsift.plans.models_sql import FIT_SENTIMENT_MODEL
from starsift.plans.products_sql import MONTHLY_REVIEWS, YEARLY_REVIEWS
from starsift.plans.sentiment_sql import RECOMMENDATION_SENTIMENT, REVIEW_SENTIMENT
from starsift.plans.votes_sql import REVIEW_LENGTH_SUMMARY

# Maps each result table to its query and the column summed for its control total.
RESULT_TABLE_QUERIES = {
    "review_sentiment": (REVIEW_SENTIMENT, "sentiment_index"),
    "df_price_rating": (PRICE_TIER_RATINGS, "avg_rating"),
    "review_length_summary": (REVIEW_LENGTH_SUMMARY, "review_count"),
    "df_recommend_sentiment": (RECOMMENDATION_SENTIMENT, "count"),
    "brand_stats": (BRAND_STATS, "review_count"),
    "category_stats": (CATEGORY_STATS, "review_count"),
    "monthly_reviews": (MONTHLY_REVIEWS, "num_reviews"),
    "yearly_reviews": (YEARLY_REVIEWS, "num_reviews"),
}

PUBLISH_ALL_RESULTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
            coalesce(sum("{column}"), 0)::DOUBLE AS total
        FROM ({query})""" for name, (query, column) in RESULT_TABLE_QUERIES.items()
)

QUERY_RESULTS = f"""
    SELECT asin, review_month[:4] AS review_year, sum(m.num_reviews)::BIGINT AS num_reviews,
        count(*) AS active_months,
        first(review_month ORDER BY m.num_reviews DESC, review_month) AS peak_month,
        max(m.num_reviews) AS peak_reviews
    FROM ({MONTHLY_REVIEWS}) m WHERE review_month IS NOT NULL GROUP BY asin, review_year"""

SWAP_SENTIMENT_MODEL = f"""
    SELECT brand, o.predicted_sentiment AS old_label, n.predicted_sentiment AS new_label,
        count(*) AS review_count, avg(overall) AS avg_stars
    FROM ({BRANDED_REVIEWS})
    JOIN ({REVIEW_LABELS}) o USING (review_id)
    JOIN (WITH sentiment_lexicon AS ({FIT_SENTIMENT_MODEL}) FROM ({REVIEW_LABELS})) n
        USING (review_id)
    GROUP BY ALL"""


def _chart_sql(
    name: str, kind: str, label: str, measures: list[str], query: str | None = None
) -> str:
    order_by = "row_count DESC, label" if measures == ["row_count"] else "label, series"
    return f"""
        SELECT '{name}' AS table_name, '{kind}' AS chart, position, label, series,
            unnest({measures}) AS measure, unnest([{", ".join(measures)}]::DOUBLE[]) AS value
        FROM (
            SELECT *, {label} AS label, {"asin" if kind == "line" else "NULL"}::VARCHAR AS series,
                row_number() OVER (ORDER BY {order_by}) AS position
            FROM ({query or RESULT_TABLE_QUERIES[name][0]}))"""


_LABEL_COUNTS = f"""
    SELECT predicted_sentiment, count(*) AS row_count FROM ({REVIEW_SENTIMENT}) GROUP BY ALL"""

RESULT_CHARTS = " UNION ALL ".join(
    [
        _chart_sql(
            "review_sentiment",
            "bar",
            "predicted_sentiment",
            ["row_count"],
            _LABEL_COUNTS,
        ),
        _chart_sql("df_price_rating", "bar", "price_tier", ["avg_rating"]),
        _chart_sql(
            "review_length_summary",
            "pie",
            "length_category",
            ["percent_of_total"],
            SHARE_OF_TOTAL,
        ),
        _chart_sql(
            "df_recommend_sentiment", "bar", "recommendation", ["avg_sentiment"]
        ),
        _chart_sql("brand_stats", "bar", "brand", ["review_count", "avg_stars"]),
        _chart_sql("category_stats", "bar", "category", ["review_count", "avg_stars"]),
        _chart_sql(
            "monthly_reviews", "line", "review_month", ["num_reviews", "avg_stars"]
        ),
        _chart_sql(
            "yearly_reviews", "line", "review_year", ["num_reviews", "avg_stars"]
        ),
    ]
)

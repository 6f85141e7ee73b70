"""Review volume forecasting by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import review_date
from starsift.operators.categories import join_categories, sum_by_month
from starsift.operators.totals import aggregate_ratings
from starsift.workspace import materialize

# Yearly decay factor for seasonal history, and damping factor for the growth trend.
SEASON_DECAY = 0.9
GROWTH_DAMPING = 0.7

# Pseudo-counts, in reviews, that shrink each category's seasonality and growth towards the pooled
# estimates. Small categories rely mostly on the pooled data and large ones on their own history.
SEASON_PRIOR = 200
GROWTH_PRIOR = 1000


def forecast_categories(
    reviews: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return forecast and actual review counts per category for each month of ``year``.

    The forecast applies a damped trend and monthly seasonality to the previous year's volume. It is
    fitted on all earlier years, with recent years weighted most. Categories with no reviews in the
    previous year are excluded.
    """
    date_col = review_date()
    age = (year - F.year(date_col)).alias("age")
    month = F.month(date_col).alias("month")
    totals = aggregate_ratings(reviews.where(F.year(date_col) <= year), age, month)
    weighted_count_sql = f"IF(age > 0, reviews * pow({SEASON_DECAY}, age - 1), 0)"
    history = materialize(
        join_categories(totals, products)
        .groupBy("category")
        .agg(
            sum_by_month("IF(age = 0, reviews, 0)").alias("actual"),
            sum_by_month(weighted_count_sql).alias("season"),
            F.expr(f"sum({weighted_count_sql}) AS past"),
            F.expr("sum(IF(age = 1, reviews, 0)) AS last_year"),
            F.expr("sum(IF(age = 2, reviews, 0)) AS year_before"),
        )
    )
    pooled_cols = [
        "past",
        "last_year",
        "year_before",
        *[f"season[{index}]" for index in range(12)],
    ]
    weighted_total, last_year, year_before, *monthly_totals = history.selectExpr(
        *[f"coalesce(sum({name}), 0)" for name in pooled_cols]
    ).first()

    growth = F.lit(0.0)
    if last_year and year_before:
        prior_delta = GROWTH_PRIOR * (last_year - year_before) / last_year
        smoothed_delta = F.col("last_year") - F.col("year_before") + prior_delta
        growth = smoothed_delta / (F.col("last_year") + GROWTH_PRIOR)
    # Growth is relative to last year. Extrapolate increases linearly, and decreases geometrically
    # so the forecast never reaches zero.
    trend_factor = F.when(growth >= 0, 1 + GROWTH_DAMPING * growth)
    trend_factor = trend_factor.otherwise(F.pow(1 - growth, -GROWTH_DAMPING))
    monthly_priors = F.lit(
        [SEASON_PRIOR * count / (weighted_total or 1) for count in monthly_totals]
    )
    month_weight = F.get("season", "index") + F.get(monthly_priors, "index")
    forecast = (
        F.col("last_year")
        * trend_factor
        * month_weight
        / (F.col("past") + SEASON_PRIOR)
    )

    return (
        history.where("last_year > 0")
        .select("*", F.posexplode("actual").alias("index", "actual_reviews"))
        .select(
            "category",
            F.format_string(f"{year:04d}-%02d", F.col("index") + 1).alias(
                "review_month"
            ),
            "actual_reviews",
            forecast.alias("forecast_reviews"),
        )
    )

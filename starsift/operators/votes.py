"""Analysis of review votes by review length, rating and sentiment."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.functions.reviews import (
    SHORT_REVIEW_LENGTH,
    STAR_CLASSES,
    TEXT_LABELS,
    length_category,
    clean_rating,
    sentiment_index,
    star_class,
)
from starsift.functions.statistics import pearson_correlation, varies
from starsift.operators.cleaning import clean_reviews, with_review_metrics
from starsift.operators.ordering import with_running_total
from starsift.operators.totals import aggregate_to_rows
from starsift.workspace import materialize

# Maps each predictor of vote count to the name of its correlation column.
PREDICTORS = {
    "review_length": "corr_length",
    "overall": "corr_rating",
    "sentiment_index": "corr_sentiment",
}

# Predictors are treated as collinear if their correlation matrix has a determinant below this.
COLLINEARITY_TOLERANCE = 1e-12


def build_star_rating_report(
    reviews: DataFrame, *, skip_missing: bool = False
) -> DataFrame:
    """Return review count and mean votes per star class, plus vote correlations over all reviews.

    Correlations treat missing values as 0, or exclude those rows if ``skip_missing`` is true.
    """
    df = with_review_metrics(reviews).withColumn("sentiment", star_class())
    df = df.withColumn("sentiment_index", sentiment_index("sentiment"))
    return _build_vote_report(df, "sentiment", STAR_CLASSES, skip_missing)


def build_sentiment_report(
    scored_reviews: DataFrame, *, skip_missing: bool = False
) -> DataFrame:
    """Return the same metrics as ``build_star_rating_report``, grouped by predicted sentiment."""
    return _build_vote_report(
        scored_reviews, "predicted_sentiment", TEXT_LABELS, skip_missing
    )


def vote_totals(reviews: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate review counts and vote totals, grouped by the ``by`` columns."""
    return reviews.groupBy(*by).agg(
        F.count("*").alias("reviews"),
        F.sum("vote_count").cast("double").alias("votes"),
        F.count("vote_count").alias("with_votes"),
    )


def aggregate_by_length(
    reviews: DataFrame,
    *by: str,
    short_up_to: int = SHORT_REVIEW_LENGTH,
    totals: Callable[..., DataFrame] = vote_totals,
) -> DataFrame:
    """Compute additive metrics, grouped by the ``by`` columns and length category (long or short).

    To compute more metrics in the same pass, supply a ``totals`` function whose output includes
    the ``vote_totals`` columns.
    """
    category = length_category(short_up_to=short_up_to).alias("length_category")
    return totals(reviews, *by, category)


def summarise_length_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_length`` output to mean votes and review count per length category."""
    return totals.groupBy("length_category").agg(
        F.try_divide(F.sum("votes"), F.sum("with_votes")).alias("avg_votes"),
        F.sum("reviews").alias("review_count"),
    )


def votes_by_length_decile(reviews: DataFrame) -> DataFrame:
    """Return vote statistics per length decile of the cleaned reviews; ties share a decile.

    Deciles are exact. They are computed from a histogram of lengths to avoid sorting the reviews.
    """
    length_histogram = (
        clean_reviews(with_review_metrics(reviews))
        .groupBy("review_length")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("vote_count").alias("votes"),
            F.count("vote_count").alias("counted"),
            F.count_if(F.col("vote_count") > 0).alias("voted"),
        )
    )
    return (
        with_running_total(length_histogram, ["review_length"], "reviews")
        .groupBy(F.expr("CAST(1 + 10 * total_before div grand_total AS INT) AS decile"))
        .agg(
            F.sum("reviews").alias("review_count"),
            F.min("review_length").alias("min_length"),
            F.max("review_length").alias("max_length"),
            F.try_divide(F.sum("votes"), F.sum("counted")).alias("avg_votes"),
            (F.sum("voted") / F.sum("reviews")).alias("voted_share"),
        )
    )


def compute_rank_correlations(reviews: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of votes with review length and with rating.

    Pairs with a missing value are excluded. A single scan aggregates the reviews to a count per
    value pair, and exact ranks are derived from those counts.
    """
    measures = ["review_length", "overall"]
    pair_counts = materialize(
        with_review_metrics(reviews)
        .unpivot("vote_count", measures, "measure", "y")
        .dropna()
        .groupBy("measure", F.col("vote_count").cast("double").alias("x"), "y")
        .agg(F.count("*").alias("n"))
    )
    z_scores = materialize(_compute_z_scores(pair_counts))
    for side in ("x", "y"):
        side_scores = z_scores.where(F.col("side") == side).selectExpr(
            "measure",
            f"value AS {side}",
            f"value_score AS {side}_value",
            f"rank_score AS {side}_rank",
        )
        pair_counts = pair_counts.join(side_scores, ["measure", side])

    def build_correlation_struct(measure: str) -> Column:
        weight = f"IF(measure = '{measure}', n, NULL)"
        return F.struct(
            F.lit(measure).alias("measure"),
            F.expr(f"coalesce(sum({weight}), 0) AS pair_count"),
            F.expr(f"sum({weight} * x_value * y_value) / sum({weight}) AS pearson"),
            F.expr(f"sum({weight} * x_rank * y_rank) / sum({weight}) AS spearman"),
        )

    return aggregate_to_rows(pair_counts, map(build_correlation_struct, measures))


def vote_regression(reviews: DataFrame) -> DataFrame:
    """Fit an OLS regression of votes on length, rating and star sentiment for cleaned reviews.

    A single aggregation computes the covariances; Cramer's rule solves the three normal equations.
    The coefficients are null if the fit is not unique or votes are constant.
    """
    terms = list(PREDICTORS)
    variables = [*terms, "vote_count"]
    variable_pairs = combinations_with_replacement(variables, 2)
    df = clean_reviews(with_review_metrics(reviews)).where("vote_count IS NOT NULL")
    moments = df.withColumn("sentiment_index", sentiment_index(star_class())).agg(
        F.count("*").alias("review_count"),
        F.least(*map(varies, variables)).alias("all_vary"),
        *[F.avg(name).alias(name) for name in variables],
        *[F.covar_pop(*pair).alias(_cov_column_name(*pair)) for pair in variable_pairs],
    )

    def build_det_expr(replaced_term: str | None = None) -> str:
        columns = ["vote_count" if term == replaced_term else term for term in terms]
        return _determinant(
            [[_cov_column_name(row, column) for column in columns] for row in terms]
        )

    variance_product = " * ".join(_cov_column_name(term, term) for term in terms)
    divisor = f"IF(all_vary AND {build_det_expr()} > {COLLINEARITY_TOLERANCE} * {variance_product}, {build_det_expr()}, NULL)"
    slopes = moments.selectExpr(
        "*", *[f"{build_det_expr(t)} / {divisor} AS b_{t}" for t in terms]
    )
    mean_contribution = " + ".join(f"b_{term} * {term}" for term in terms)
    explained_variance = " + ".join(
        f"b_{term} * {_cov_column_name(term, 'vote_count')}" for term in terms
    )
    fit = slopes.selectExpr(
        "review_count",
        f"try_divide({explained_variance}, {_cov_column_name('vote_count', 'vote_count')}) AS r_squared",
        f"vote_count - ({mean_contribution}) AS intercept",
        *[f"b_{term} AS {term}" for term in terms],
    )
    coefficients = fit.unpivot(
        ["review_count", "r_squared"], None, "term", "coefficient"
    )
    return coefficients.select("term", "coefficient", "review_count", "r_squared")


def _build_vote_report(
    df: DataFrame, label_col: str, labels: Sequence[str], skip_missing: bool
) -> DataFrame:
    """Compute per-label vote metrics and overall correlations.

    The labels are known in advance, so a single pass computes both.
    """

    def correlate_with_votes(predictor_col: str) -> Column:
        votes = F.col("vote_count")
        predictor = clean_rating(predictor_col)
        if not skip_missing:
            return pearson_correlation(F.zeroifnull(votes), F.zeroifnull(predictor))
        return pearson_correlation(
            F.when(predictor.isNotNull(), votes), F.when(votes.isNotNull(), predictor)
        )

    def build_label_metrics(label: str) -> Column:
        has_label = F.col(label_col) == label
        return F.struct(
            F.lit(label).alias(label_col),
            F.count_if(has_label).alias("review_count"),
            F.avg(F.when(has_label, F.col("vote_count"))).alias("avg_votes"),
        )

    summary = df.agg(
        F.array(*map(build_label_metrics, labels)).alias("labels"),
        *[
            correlate_with_votes(name).alias(alias)
            for name, alias in PREDICTORS.items()
        ],
    )
    return summary.select(F.inline("labels"), *PREDICTORS.values()).where(
        "review_count > 0"
    )


def _compute_z_scores(pair_counts: DataFrame) -> DataFrame:
    """Compute the z-scores of each value and its average rank, per measure and side."""
    group_cols = ["measure", "side"]
    counts = (
        pair_counts.unpivot(["measure", "n"], ["x", "y"], "side", "value")
        .groupBy(*group_cols, "value")
        .agg(F.sum("n").alias("n"))
    )
    # The running total does not reset between groups; mean-centring removes the rank offset.
    ranked = with_running_total(counts, [*group_cols, "value"], "n").selectExpr(
        *group_cols, "value", "n", "total_before + n / 2 AS rank"
    )
    means = ranked.groupBy(*group_cols).agg(
        F.expr("IF(count(*) > 1, sum(n * value) / sum(n), NULL) AS mean_value"),
        F.expr("IF(count(*) > 1, sum(n * rank) / sum(n), NULL) AS mean_rank"),
    )
    centred = ranked.join(means, group_cols).selectExpr(
        *group_cols,
        "value",
        "n",
        "value - mean_value AS value_gap",
        "rank - mean_rank AS rank_gap",
    )
    stddevs = centred.groupBy(*group_cols).agg(
        F.expr("sqrt(sum(n * value_gap * value_gap) / sum(n)) AS value_spread"),
        F.expr("sqrt(sum(n * rank_gap * rank_gap) / sum(n)) AS rank_spread"),
    )
    return centred.join(stddevs, group_cols).selectExpr(
        *group_cols,
        "value",
        "try_divide(value_gap, value_spread) AS value_score",
        "try_divide(rank_gap, rank_spread) AS rank_score",
    )


def _cov_column_name(x_col: str, y_col: str) -> str:
    return "cov_" + "_".join(sorted([x_col, y_col]))


def _determinant(matrix: list[list[str]]) -> str:
    """Build the determinant of a small matrix of SQL expressions by first-row Laplace expansion."""
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for index, entry in enumerate(matrix[0]):
        minor = [row[:index] + row[index + 1 :] for row in matrix[1:]]
        terms.append(f"{'-' if index % 2 else '+'} {entry} * {_determinant(minor)}")
    return f"({' '.join(terms)})"

"""DuckDB SQL equivalents of sentiment model training and cross-validation."""

from starsift.plans.common_sql import TEXT_FEATURES

_EXAMPLES = """
    SELECT review_id, overall >= 4 AS positive, (length(review_text) % 5)::INTEGER AS fold
    FROM reviews
    WHERE review_text IS NOT NULL AND (overall BETWEEN 1 AND 2 OR overall BETWEEN 4 AND 5)"""

_MUTUAL_INFORMATION = " + ".join(
    f"CASE WHEN {joint_count} > 0 THEN {joint_count} / t * ln({joint_count} * t / ({feature_total} * {class_total})) ELSE 0 END"
    for joint_count, feature_total, class_total in [
        ("p", "(p + n)", "positives"),
        ("n", "(p + n)", "negatives"),
        ("(positives - p)", "(t - p - n)", "positives"),
        ("(negatives - n)", "(t - p - n)", "negatives"),
    ]
)

# Computes feature ranks and weights per model. Requires the "training" and "features" CTEs.
_WEIGHTS = f"""
    SELECT model, feature, p AS positive_count, n AS negative_count,
        round(1e6 * (ln((p + 1) / (positives + 2)) - ln((n + 1) / (negatives + 2))))::BIGINT
            AS weight,
        row_number() OVER (PARTITION BY model ORDER BY round({_MUTUAL_INFORMATION}, 9) DESC, feature)
            AS position
    FROM (
        SELECT model, feature, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
        FROM training JOIN features USING (review_id) GROUP BY model, feature)
    JOIN (
        SELECT model, count(*)::DOUBLE AS t, count(*) FILTER (positive) AS positives,
            count(*) FILTER (NOT positive) AS negatives
        FROM training GROUP BY model) USING (model)
    WHERE p + n >= 2"""

FIT_SENTIMENT_MODEL = f"""
    WITH features AS ({TEXT_FEATURES}), training AS (SELECT *, 0 AS model FROM ({_EXAMPLES}))
    SELECT feature, positive_count, negative_count, weight
    FROM ({_WEIGHTS}) WHERE position <= 200"""

CROSS_VALIDATE_SENTIMENT = f"""
    WITH features AS ({TEXT_FEATURES}),
    examples AS ({_EXAMPLES}),
    training AS (FROM (SELECT *, unnest(range(5)) AS model FROM examples) WHERE model <> fold),
    weights AS ({_WEIGHTS}),
    outcomes AS (
        SELECT feature_limit, fold, positive,
            sum(weight) FILTER (position <= feature_limit) AS score
        FROM (SELECT *, unnest([50, 200, 1000, 5000]) AS feature_limit FROM examples)
        LEFT JOIN features USING (review_id)
        LEFT JOIN weights ON model = fold AND weights.feature = features.feature
        GROUP BY feature_limit, fold, positive, review_id)
    SELECT feature_limit, fold, count(*) AS tested, count(*) - count(score) AS unknown_count,
        count(*) FILTER ((score >= 0) = positive) AS correct, correct / tested AS accuracy
    FROM outcomes GROUP BY feature_limit, fold"""

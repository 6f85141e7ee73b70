"""DuckDB SQL equivalents of the word analysis jobs."""

from starsift.plans.common_sql import (
    CLEAN_REVIEWS,
    FIRST_LISTINGS,
    TEXT_FEATURES,
    TOKENS,
    WORDS,
)

TOKENIZE_REVIEWS = f"""
    SELECT review_id, coalesce({TOKENS}, []) AS tokens, coalesce(features, []) AS features
    FROM reviews LEFT JOIN (
        SELECT review_id, list(feature ORDER BY feature) AS features
        FROM ({TEXT_FEATURES}) GROUP BY review_id) USING (review_id)"""

SPLIT_WORD_COUNTS = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(review_text, ' ')) AS word FROM reviews) GROUP BY word"""

BRAND_COMPLAINT_TERMS = f"""
    WITH complaints AS (
        SELECT review_id, brand, review_text
        FROM ({CLEAN_REVIEWS}) JOIN ({FIRST_LISTINGS}) USING (asin)
        WHERE overall BETWEEN 1 AND 2 AND brand <> 'Unknown'),
    uses AS (SELECT brand, unnest(list_distinct({WORDS})) AS word FROM complaints),
    counts AS (
        SELECT brand, word, count(*) AS complaint_count,
            (SELECT count(*) FROM complaints) AS total,
            (SELECT count(*) FROM complaints c WHERE c.brand = uses.brand)
                * sum(count(*)) OVER (PARTITION BY word) AS expected
        FROM uses GROUP BY brand, word)
    SELECT brand,
        row_number() OVER (
            PARTITION BY brand ORDER BY complaint_count * total - expected DESC, word
        )::INTEGER AS position,
        word, complaint_count, expected / total AS expected_count
    FROM counts WHERE complaint_count >= 3 AND complaint_count * total > expected
    QUALIFY position <= 10"""

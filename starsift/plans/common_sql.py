"""Shared DuckDB SQL fragments for the reference queries.

The queries use plain joins and are deliberately not optimized for scale, so that they provide an
independent check on the Spark jobs.
"""

VOTES = "TRY_CAST(helpful[2] AS INTEGER)"
LENGTH = "length(review_text)::INTEGER"
STARS = "CASE WHEN NOT isnan(overall) THEN overall END"
IS_COMPLETE = f"(asin IS NOT NULL AND review_text IS NOT NULL AND {STARS} IS NOT NULL)"
STAR_INDEX = (
    "CASE WHEN overall BETWEEN 1 AND 2 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END"
)
STAR_CLASS = f"['Negative', 'Neutral', 'Positive'][1 + {STAR_INDEX}]"
WORDS = r"regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+')"
TOKENS = r"regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[.,!?;:]')"

TIME = """(CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(unix_review_time * 1000000) END)"""
YEAR = f"strftime({TIME}, '%Y')"
MONTH = f"strftime({TIME}, '%Y-%m')"

STRICT_PRICE = (
    r"CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]*)?') THEN price::DOUBLE END"
)
LENIENT_PRICE = r"""
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN price::DOUBLE END"""
PRICE_TIER = f"""
    CASE WHEN {STRICT_PRICE} < 50 THEN 'Low'
         WHEN {STRICT_PRICE} <= 150 THEN 'Medium'
         WHEN {STRICT_PRICE} > 150 THEN 'High' END"""


def exact_sum(expr: str) -> str:
    """Return SQL for the sum of a double expression as a fixed-point integer scaled by 1e9."""
    return f"sum((({expr})::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT)"


def rounded_mean(expr: str, decimals: int) -> str:
    """Return SQL for the exact mean, rounded half away from zero."""
    scaled_sum = exact_sum(expr)
    scaled_count = f"(count({expr})::HUGEINT * 1000000000)"
    scaled_abs_mean = f"((2 * abs({scaled_sum}) * {10**decimals} + {scaled_count}) // (2 * {scaled_count}))"
    return f"sign({scaled_sum}) * {scaled_abs_mean} / {10**decimals}"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def vote_report_sql(source_query: str, label_col: str) -> str:
    """Return SQL for review count and mean votes per label, plus overall vote correlations."""
    votes, length, stars = (
        f"coalesce({expr}, 0)" for expr in ("vote_count", "review_length", STARS)
    )
    return f"""
        WITH measured AS ({source_query})
        SELECT {label_col}, count(*) AS review_count, avg(vote_count) AS avg_votes,
            (SELECT {correlation(votes, length)} FROM measured) AS corr_length,
            (SELECT {correlation(votes, stars)} FROM measured) AS corr_rating,
            (SELECT {correlation(votes, "sentiment_index")} FROM measured) AS corr_sentiment
        FROM measured GROUP BY {label_col}"""


CLEAN_REVIEWS = f"""
    SELECT * FROM reviews WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY asin, review_text ORDER BY review_id) = 1"""

CLEAN_LISTINGS = """
    SELECT * FROM products WHERE asin IS NOT NULL AND brand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin, brand ORDER BY product_row_id) = 1"""

FIRST_LISTINGS = """
    SELECT * FROM products WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY product_row_id) = 1"""

TEXT_FEATURES = f"""
    WITH tokens AS (
        SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT review_id, {TOKENS} AS tokens FROM reviews)),
    clauses AS (
        SELECT *, count(*) FILTER (token IN ('.', ',', '!', '?', ';', ':'))
                      OVER (PARTITION BY review_id ORDER BY place) AS clause
        FROM tokens),
    negations AS (
        SELECT *, count(*) FILTER (token IN ('not', 'no'))
                      OVER (PARTITION BY review_id, clause ORDER BY place) AS negators
        FROM clauses)
    SELECT DISTINCT review_id, if(negators % 2 = 1, 'not_', '') || token AS feature
    FROM negations WHERE token NOT IN ('not', 'no', '.', ',', '!', '?', ';', ':')"""

REVIEW_LABELS = f"""
    SELECT review_id, count(weight)::INTEGER AS matched_features, sum(weight)::BIGINT AS score,
        CASE WHEN score < 0 THEN 'negative' WHEN score >= 0 THEN 'positive' ELSE 'Unknown' END
            AS predicted_sentiment,
        CASE WHEN score < 0 THEN 0 ELSE 2 END AS sentiment_index
    FROM reviews
    LEFT JOIN ({TEXT_FEATURES}) USING (review_id)
    LEFT JOIN sentiment_lexicon USING (feature)
    GROUP BY review_id"""

PRODUCT_BRANDS = "SELECT DISTINCT asin, brand FROM products WHERE brand IS NOT NULL"

BRANDED_REVIEWS = f"""
    SELECT *, {VOTES} AS vote_count, {LENGTH} AS review_length
    FROM ({CLEAN_REVIEWS}) JOIN ({PRODUCT_BRANDS}) USING (asin)"""

SCORED_REVIEWS = f"""
    SELECT asin, brand, review_text, predicted_sentiment, sentiment_index, vote_count,
        review_length, overall
    FROM ({BRANDED_REVIEWS}) JOIN ({REVIEW_LABELS}) USING (review_id)"""

ANSWERS = (
    "SELECT unnest(string_split(asins, ',')) AS asin, do_recommend FROM recommendations"
)

NORMALIZED_ANSWERS = """
    SELECT DISTINCT answer_id, trim(piece, ' ') AS asin, lower(trim(do_recommend, ' ')) AS answer
    FROM (SELECT *, unnest(string_split(asins, ',')) AS piece
          FROM (SELECT *, row_number() OVER () AS answer_id FROM recommendations))
    WHERE trim(piece, ' ') <> ''"""

# DuckDB parses only standard JSON, so convert single-quoted strings to double-quoted first.
CATEGORY_ENTRIES = r"""
    WITH requoted AS (
        SELECT product_row_id, asin, array_to_string(list_transform(
            regexp_extract_all(categories, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|.$$),
            lambda part: CASE WHEN part LIKE $$'%'$$
                THEN '"' || replace(replace(part[2:-2], $$\'$$, $$'$$), '"', '\"') || '"'
                ELSE part END), '') AS text
        FROM products),
    parsed AS (
        SELECT product_row_id, asin,
            CASE WHEN json_valid(text) AND NOT regexp_matches(text, ',\s*\]')
                 THEN TRY_CAST(text::JSON AS JSON[][]) END AS paths
        FROM requoted),
    paths AS (
        SELECT product_row_id, asin, unnest(paths) AS path,
            generate_subscripts(paths, 1)::INTEGER AS path_number
        FROM parsed
        WHERE list_count(paths) = len(paths)
          AND len([e FOR e IN flatten(paths) IF json_type(e) NOT IN ('VARCHAR', 'NULL')]) = 0)
    SELECT product_row_id, asin, path_number, generate_subscripts(path, 1)::INTEGER AS depth,
        unnest(path) ->> '$' AS category
    FROM paths"""

CATEGORY_MEMBERS = f"""
    SELECT DISTINCT asin, price, category
    FROM ({FIRST_LISTINGS}) JOIN ({CATEGORY_ENTRIES}) USING (product_row_id, asin)
    WHERE category IS NOT NULL"""

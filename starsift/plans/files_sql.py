"""DuckDB SQL for the expected result of the CSV export round trip."""

from starsift.plans.common_sql import LENGTH, VOTES

REVIEW_CSV_ROUND_TRIP = f"""
    SELECT review_id, asin, review_text, {VOTES} AS vote_count, {LENGTH} AS review_length, overall
    FROM reviews"""

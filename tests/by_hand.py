"""Plain Python reference implementations of the Spark jobs' row-level rules and file parsers."""

import csv
import io
import json
import math
from datetime import datetime, timedelta

import regex

TEXT_KEYS = ["asin", "reviewerID", "reviewText", "summary"]
PRODUCT_COLUMNS = ["asin", "title", "brand", "price", "categories", "description"]


def star_class(review: dict) -> str:
    stars = review["overall"]
    if stars is not None and 1 <= stars <= 2:
        return "Negative"
    return "Neutral" if stars == 3 else "Positive"


def votes(review: dict) -> int | None:
    total_votes = [*(review["helpful"] or []), None, None][1]
    return (
        total_votes
        if total_votes is not None and -(2**31) <= total_votes < 2**31
        else None
    )


def year(review: dict) -> str | None:
    try:
        return f"{(datetime(1970, 1, 1) + timedelta(seconds=review['unix_review_time'])).year:04d}"
    except (OverflowError, TypeError):
        return None


def is_complete(review: dict) -> bool:
    required_values = [review["asin"], review["review_text"], review["overall"]]
    return None not in required_values and not math.isnan(review["overall"])


def clean(reviews: list[dict]) -> list[dict]:
    newest_first = sorted(
        filter(is_complete, reviews), key=lambda review: -review["review_id"]
    )
    return list({(r["asin"], r["review_text"]): r for r in newest_first}.values())


def tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+|[.,!?;:]", (text or "").lower())


def words(text: str | None) -> list[str]:
    return [token for token in tokens(text) if token not in ".,!?;:"]


def features(text: str | None) -> set[str]:
    feature_set, negated = set(), False
    for token in tokens(text):
        if token in ("not", "no"):
            negated = not negated
        elif token in ".,!?;:":
            negated = False
        else:
            feature_set.add("not_" + token if negated else token)
    return feature_set


def filter_readable_files(
    files: list[dict], extension: str, dataset: str | None = None
) -> list[dict]:
    dataset_files = [file for file in files if dataset in (None, file["dataset"])]
    return [
        f
        for f in dataset_files
        if f["file_name"].endswith(extension) and (f["content"] or "").strip()
    ]


def lines(file: dict) -> list[str]:
    return [line for line in file["content"].split("\n") if line.strip()]


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_review_rows(files: list[dict]) -> list[tuple]:
    def is_nullable_long(value) -> bool:
        return value is None or (type(value) is int and -(2**63) <= value < 2**63)

    def to_string(value) -> str | None:
        is_nullable_string = value is None or isinstance(value, str)
        return value if is_nullable_string else json.dumps(value, separators=(",", ":"))

    def parse_line(line: str) -> tuple:
        record = parse_json_object(line)
        if record is None:
            return *[None] * 7, line
        stars, helpful, timestamp = map(
            record.get, ["overall", "helpful", "unixReviewTime"]
        )
        typed_values = [
            float(stars) if type(stars) in (int, float) else None,
            (
                helpful
                if isinstance(helpful, list) and all(map(is_nullable_long, helpful))
                else None
            ),
            timestamp if is_nullable_long(timestamp) else None,
        ]
        is_corrupt = typed_values.count(None) > [stars, helpful, timestamp].count(None)
        return (
            *[to_string(record.get(key)) for key in TEXT_KEYS],
            *typed_values,
            line if is_corrupt else None,
        )

    review_files = filter_readable_files(files, ".json", "reviews")
    return [
        (file["file_name"], *parse_line(line))
        for file in review_files
        for line in lines(file)
    ]


def parse_csv_file(file: dict) -> tuple[list[str], list[dict]]:
    header, *records = filter(
        None, csv.reader(io.StringIO(file["content"], newline=""))
    )
    return header, [{k: v for k, v in zip(header, record) if v} for record in records]


def parse_csv_rows(files: list[dict], dataset: str, columns: list[str]) -> list[tuple]:
    return [
        (file["file_name"], *map(record.get, columns))
        for file in filter_readable_files(files, ".csv", dataset)
        for record in parse_csv_file(file)[1]
    ]

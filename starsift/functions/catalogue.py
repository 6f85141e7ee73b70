"""Column expressions for parsing loosely formatted brands, prices, categories and ID lists."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column

# The catalogue's placeholder for a missing brand, and the bounds of the medium price tier.
UNKNOWN_BRAND = "Unknown"
MEDIUM_PRICE_RANGE = (50, 150)

UNSIGNED_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]*+)?"
DECIMAL_NUMBER_PATTERN = (
    rf"[+-]?(?:{UNSIGNED_NUMBER_PATTERN}|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)


def _build_list_pattern(item_pattern: str) -> str:
    return rf"\[\s*+(?:{item_pattern}\s*+(?:,\s*+{item_pattern}\s*+)*+)?\]"


# Validate by regex first: Spark's JSON parser accepts numeric entries and ignores trailing text.
_CATEGORY_ENTRY_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|null)"""
_CATEGORY_PATHS_PATTERN = (
    rf"\A\s*+{_build_list_pattern(_build_list_pattern(_CATEGORY_ENTRY_PATTERN))}\s*+\z"
)


def is_known_brand(brand: ColumnOrName = "brand") -> Column:
    brand = column(brand)
    return brand.isNotNull() & (brand != UNKNOWN_BRAND)


def strict_price(price: ColumnOrName = "price") -> Column:
    """Parse a price made of digits with an optional fractional part; return null otherwise."""
    price = column(price)
    return F.when(
        price.rlike(rf"\A{UNSIGNED_NUMBER_PATTERN}\z"), price.try_cast("double")
    )


def lenient_price(price: ColumnOrName = "price") -> Column:
    """Parse a finite decimal price, allowing surrounding whitespace, a sign and an exponent."""
    price = column(price)
    parsed_price = price.try_cast("double")
    is_decimal = price.rlike(rf"\A\s*+{DECIMAL_NUMBER_PATTERN}\s*+\z")
    return F.when(is_decimal & (F.abs(parsed_price) < math.inf), parsed_price)


def price_tier(
    price: ColumnOrName, medium: tuple[float, float] = MEDIUM_PRICE_RANGE
) -> Column:
    """Bucket a numeric price as Low, Medium or High. The ``medium`` bounds are inclusive."""
    price = column(price)
    low, high = medium
    return (
        F.when(price < low, "Low")
        .when(price <= high, "Medium")
        .when(price > high, "High")
    )


def parse_category_paths(categories: ColumnOrName = "categories") -> Column:
    """Parse category paths from a string like ``[['Electronics', 'Sound']]``; null if malformed."""
    categories = column(categories)
    valid_categories = F.when(categories.rlike(_CATEGORY_PATHS_PATTERN), categories)
    return F.from_json(
        valid_categories, "array<array<string>>", {"allowSingleQuotes": "true"}
    )


def category_entries(categories: ColumnOrName = "categories") -> Column:
    """Flatten the category paths into one array, keeping duplicates and nulls."""
    return F.flatten(parse_category_paths(categories))


def extract_category_names(categories: ColumnOrName = "categories") -> Column:
    """Return a product's distinct non-null category names."""
    return F.array_except(
        category_entries(categories), F.array(F.lit(None).cast("string"))
    )


def listed_ids(asins: ColumnOrName = "asins", *, normalize: bool = False) -> Column:
    """Split a comma-separated ID list into an array.

    ``normalize`` trims surrounding spaces and drops empty and duplicate IDs.
    """
    if not normalize:
        return F.split(column(asins), ",")
    return F.array_distinct(
        F.regexp_extract_all(column(asins), F.lit("[^, ](?:[^,]*[^, ])?"), 0)
    )


def recommends(answer: ColumnOrName = "do_recommend") -> Column:
    """Parse "true" or "false" as a boolean, ignoring case and surrounding spaces; else null."""
    answer = column(answer)
    return F.when(answer.rlike(r"(?i)\A *(?:true|false) *\z"), answer.rlike("(?i)true"))

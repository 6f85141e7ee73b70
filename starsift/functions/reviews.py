"""Column expressions for per-review ratings, sentiment, votes and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column

# Rating-based and text-based sentiment labels, and the maximum character count of a short review.
STAR_CLASSES = ("Negative", "Neutral", "Positive")
TEXT_LABELS = ("negative", "positive", "Unknown")
SHORT_REVIEW_LENGTH = 500


def clean_rating(stars: ColumnOrName = "overall") -> Column:
    """Replace NaN ratings with null so that aggregates ignore them."""
    return F.nanvl(column(stars), F.lit(None))


def is_complaint(stars: ColumnOrName = "overall") -> Column:
    return column(stars).between(1, 2)


def is_positive_rating(stars: ColumnOrName = "overall") -> Column:
    return column(stars).between(4, 5)


def star_class(stars: ColumnOrName = "overall", *, strict: bool = False) -> Column:
    """Classify a rating as Negative (1 to 2), Neutral (3) or Positive (any other value or null).

    With ``strict``, only ratings from 4 to 5 are Positive, and unmatched values return null.
    """
    stars = column(stars)
    negative_or_neutral = F.when(is_complaint(stars), "Negative").when(
        stars == 3, "Neutral"
    )
    return (
        negative_or_neutral.when(is_positive_rating(stars), "Positive")
        if strict
        else negative_or_neutral.otherwise("Positive")
    )


def text_label(score: ColumnOrName) -> Column:
    """Map a sentiment score to a label. A null score means every word was out of vocabulary."""
    score = column(score)
    return (
        F.when(score < 0, "negative").when(score >= 0, "positive").otherwise("Unknown")
    )


def sentiment_index(label: ColumnOrName, *, strict: bool = False) -> Column:
    """Encode a star class or text label as 0 (negative), 1 (neutral) or 2 (anything else).

    With ``strict``, only positive labels map to 2, and unknown labels map to null.
    """
    label = column(label)
    negative_or_neutral = F.when(label.isin("negative", "Negative"), 0).when(
        label.isin("neutral", "Neutral"), 1
    )
    return (
        negative_or_neutral.when(label.isin("positive", "Positive"), 2)
        if strict
        else negative_or_neutral.otherwise(2)
    )


def vote_count(helpful: ColumnOrName = "helpful") -> Column:
    """Extract the total from ``[helpful votes, total votes]``; null if missing or outside int32."""
    return F.get(column(helpful), 1).try_cast("int")


def review_length(text: ColumnOrName = "review_text") -> Column:
    """Return the text length in code points, including whitespace."""
    return F.length(column(text))


def length_category(
    length: ColumnOrName = "review_length", short_up_to: int = SHORT_REVIEW_LENGTH
) -> Column:
    return F.when(column(length) > short_up_to, "Long").otherwise("Short")

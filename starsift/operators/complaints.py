"""Term and topic extraction from complaints (cleaned one- and two-star reviews)."""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.reviews import is_complaint
from starsift.functions.text import (
    PUNCTUATION,
    NEGATED_PREFIX,
    split_words,
    tokens_and_features,
)
from starsift.operators.categories import join_categories
from starsift.operators.cleaning import filter_branded_products, clean_reviews
from starsift.operators.joins import join_salted, join_skewed
from starsift.operators.ordering import top_n_per_group
from starsift.operators.training import WEIGHT_SCALE, fit_weights
from starsift.operators.vocabulary import count_terms
from starsift.workspace import materialize, materialize_table

MIN_COMPLAINTS = 3

# Clauses end at punctuation or a conjunction. A topic phrase starts a clause or follows a
# determiner, except after a preposition of place or time. Linking verbs and generic nouns are
# treated as stop words.
CLAUSE_END_PATTERN = rf"[{PUNCTUATION}]+| (?:and|but|while) "
DETERMINERS = ("the", "its", "my", "our", "this", "these")
PREPOSITIONS = ("in", "at", "for", "during", "after", "before")
LINKING_VERBS = (
    "feels",
    "felt",
    "seems",
    "seemed",
    "looks",
    "looked",
    "keeps",
    "kept",
    "got",
)
GENERIC_NOUNS = ("one", "ones", "thing")
PAST_TENSE_PATTERN = r"(?:ed|\A(?:broke|fell|froze|quit|burnt|tore))\z"

# A word is an opinion word if one class uses it at least twice as often as the other and the
# difference is statistically significant (chi-square test, p < 0.05).
OPINION_ODDS_THRESHOLD = 2
OPINION_CHI_SQUARE_THRESHOLD = 3.84


def brand_complaint_terms(
    reviews: DataFrame, products: DataFrame, max_terms: int = 10
) -> DataFrame:
    """Return the words that most exceed their expected complaint count for each known brand.

    The expected count is based on the word's frequency in complaints across all brands.
    """
    brands = filter_branded_products(products).select("asin", "brand")
    complaints = join_salted(
        _get_deduplicated_complaints(reviews), brands, reviews.where(is_complaint())
    )
    counts = materialize(count_terms(complaints, "brand", "complaint", split_words))
    brand_totals = counts.where("term IS NULL").selectExpr("brand", "count AS of_brand")
    word_counts = counts.where("term IS NOT NULL").toDF(
        "brand", "word", "complaint_count"
    )
    word_totals = word_counts.groupBy("word").agg(
        F.sum("complaint_count").alias("with_word")
    )
    total_complaints = brand_totals.select(F.sum("of_brand")).scalar()

    candidates = word_counts.where(F.col("complaint_count") >= MIN_COMPLAINTS)
    candidates = join_skewed(
        join_skewed(candidates, word_totals, "word"), brand_totals, "brand"
    )
    # Observed minus expected count, scaled by the total complaint count to keep it exact.
    excess = F.expr(
        "CAST(complaint_count AS DECIMAL(19)) * overall - CAST(of_brand AS DECIMAL(19)) * with_word"
    )
    candidates = candidates.withColumn("overall", total_complaints).withColumn(
        "excess", excess
    )
    ranked = top_n_per_group(
        candidates.where("excess > 0"), ["brand"], [F.desc("excess"), "word"], max_terms
    )
    return ranked.selectExpr(
        "brand",
        "position",
        "word",
        "complaint_count",
        "double(of_brand) * with_word / overall AS expected_count",
    )


def extract_complaint_topics(
    reviews: DataFrame, products: DataFrame, max_topics: int = 10, max_faults: int = 5
) -> DataFrame:
    """Return the most frequent complaint topics per category, with their most common faults.

    Opinion words are learned from star ratings. A topic is a noun phrase in a clause whose last
    opinion word is negative: ``hinge`` in "I regret the wobbly hinge", or ``power button`` in
    "Power button died" (based on Hu and Liu, "Mining and Summarizing Customer Reviews", 2004).
    Incidental mentions are not counted.
    """
    counts = materialize(
        join_categories(_count_mentions(reviews), products)
        .groupBy("category", "topic", "fault")
        .agg(F.sum("complaints").alias("complaints"), F.min("example").alias("example"))
    )
    category_totals = counts.where("topic IS NULL").selectExpr(
        "category", "complaints AS in_category"
    )
    recurring = counts.where(
        f"topic IS NOT NULL AND fault IS NULL AND complaints >= {MIN_COMPLAINTS}"
    )
    topics = top_n_per_group(
        recurring, ["category"], [F.desc("complaints"), "topic"], max_topics
    )
    keys = ["category", "topic"]
    typical_faults = (
        top_n_per_group(
            counts.dropna(), keys, [F.desc("complaints"), "fault"], max_faults
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, fault))).fault AS typical_faults"
            )
        )
    )
    return (
        topics.join(category_totals, "category")
        .join(typical_faults, keys)
        .selectExpr(
            "category",
            "position",
            "topic",
            "complaints AS complaint_count",
            "complaints / in_category AS complaint_share",
            "typical_faults",
            "example AS example_review_id",
        )
    )


def _get_deduplicated_complaints(reviews: DataFrame) -> DataFrame:
    """Return the complaints that remain after deduplication.

    A duplicate with any rating can supersede a complaint, so all reviews are compared, but text is
    retained only for complaints.
    """
    annotated = reviews.withColumn(
        "complaint", F.when(is_complaint(), F.col("review_text"))
    )
    return (
        clean_reviews(annotated)
        .where(is_complaint())
        .select("review_id", "asin", "complaint")
    )


def _count_mentions(reviews: DataFrame) -> DataFrame:
    """Count complaints per product, topic and fault. A null topic or fault marks a subtotal."""
    clause_cols = F.posexplode(F.split("complaint", CLAUSE_END_PATTERN)).alias(
        "clause", "text"
    )
    clauses = _get_deduplicated_complaints(reviews).select(
        "review_id", "asin", clause_cols
    )
    clauses = clauses.withColumn("parsed", tokens_and_features("text"))
    clauses = materialize_table(
        clauses.select("review_id", "asin", "clause", "parsed.*")
    )

    keys = ["review_id", "clause"]
    features = clauses.select(*keys, F.explode("features").alias("feature"))
    opinions = join_skewed(features, _learn_opinion_words(reviews), "feature").groupBy(
        *keys
    )
    opinions = opinions.agg(
        F.collect_list(F.struct("feature", "weight")).alias("opinions")
    )

    def to_position_and_weight(opinion: Column) -> Column:
        position = F.array_position(
            "tokens", _strip_negation_prefix(opinion["feature"])
        )
        return F.struct(position, opinion["weight"].alias("weight"))

    def is_fault(opinion: Column) -> Column:
        return (opinion["weight"] < 0) & ~F.array_contains(
            "words", _strip_negation_prefix(opinion["feature"])
        )

    last_opinion = F.array_max(F.transform("opinions", to_position_and_weight))
    topic_words = _extract_topic_words(
        F.col("tokens"), F.transform("opinions.feature", _strip_negation_prefix)
    )
    fault_words = F.filter("opinions", is_fault)["feature"]
    mentions = (
        clauses.join(opinions, keys)
        .where(last_opinion["weight"] < 0)
        .withColumn("words", F.explode(topic_words))
        .where((F.size("words") > 0) & (F.size(fault_words) > 0))
        .select(
            "review_id",
            "asin",
            F.array_join("words", " ").alias("topic"),
            F.explode(F.array_append(fault_words, None)).alias("fault"),
        )
    )
    complaints = clauses.where("clause = 0").select("review_id", "asin")
    return (
        mentions.distinct()
        .unionByName(complaints, allowMissingColumns=True)
        .groupBy("asin", "topic", "fault")
        .agg(F.count("*").alias("complaints"), F.min("review_id").alias("example"))
    )


def _load_stop_words() -> list[str]:
    return [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *LINKING_VERBS,
        *GENERIC_NOUNS,
    ]


def _strip_negation_prefix(feature: Column) -> Column:
    return F.replace(feature, F.lit(NEGATED_PREFIX))


def _learn_opinion_words(reviews: DataFrame) -> DataFrame:
    weights = fit_weights(reviews, significant=OPINION_CHI_SQUARE_THRESHOLD).select(
        "feature", "weight"
    )
    candidates = weights.where(
        F.abs("weight") >= WEIGHT_SCALE * math.log(OPINION_ODDS_THRESHOLD)
    )
    return materialize_table(
        candidates.where(
            ~_strip_negation_prefix(F.col("feature")).isin(_load_stop_words())
        )
    )


def _extract_topic_words(tokens: Column, opinion_words: Column) -> Column:
    """Extract the non-opinion words of each topic phrase in a clause.

    A topic that appears only in complaints can be misclassified as opinion words. If a phrase has
    no neutral words, fall back to all of its words except a trailing past-tense verb. A phrase
    without a determiner must end in such a verb.
    """

    def tag_token(token: Column) -> Column:
        tagged = F.when(token.isin(*DETERMINERS), "<").when(
            token.isin(*PREPOSITIONS), "@"
        )
        return tagged.when(token.isin(_load_stop_words()), ">").otherwise(token)

    def extract_topic(phrase: Column) -> Column:
        words = F.regexp_extract_all(phrase, F.lit("[^< ]+"), 0)
        neutral_words = F.array_except(words, opinion_words)
        ends_in_verb = F.element_at(words, -1).rlike(PAST_TENSE_PATTERN)
        return (
            F.when(~phrase.startswith("<") & ~ends_in_verb, None)
            .when(F.size(neutral_words) > 0, neutral_words)
            .otherwise(F.slice(words, 1, F.size(words) - ends_in_verb.cast("int")))
        )

    tagged_text = F.concat_ws(" ", F.lit(""), F.transform(tokens, tag_token))
    phrases = F.regexp_extract_all(
        tagged_text, F.lit(r"(?:\A|(?<!@ )<)(?: [^<>@ ]++)++"), 0
    )
    return F.transform(phrases, extract_topic)

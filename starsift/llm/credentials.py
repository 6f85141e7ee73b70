"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong matches are recognizable on their own and are always reported. Weak matches, such as short
passwords, account names and hosts, are reported only if a complementary match occurs nearby in the
same paragraph. The implementation uses only built-in Spark functions.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.rows import (
    document_key,
    let,
    alias_columns,
    unwrap_columns,
    wrap_columns,
)
from starsift.workspace import materialize_table

# Maximum number of characters between two linked matches.
MAX_LINK_DISTANCE = 200
REDACTION_MARKER = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A detection rule. Group 1 of ``pattern`` is the value and must end where the match ends.

    Values with at least ``strong_from`` characters are reported on their own. Patterns without
    ``strong_from`` are weak.
    """

    kind: str
    role: str
    pattern: str
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
_HOST_PATTERN = r"([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"
_SECRET_NAME_PATTERN = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key)"
_ACCOUNT_NAME_PATTERN = (
    "(?i:(?:user|account)(?:_?name)?|login|uid|(?:user|client|app|key)[ _]?id)"
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong_from=12,
    ),
    CredentialPattern("access", "identifier", "(AKIA[A-Z0-9]{14,})", strong_from=18),
    CredentialPattern("hex", "secret", "([0-9a-f]{16,})", strong_from=16),
    CredentialPattern(
        "weak",
        "secret",
        rf"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}{{4,}})",
    ),
    CredentialPattern("weak", "secret", r"://[^\s/:@]*+:([^\s/@]++)(?=@)"),
    CredentialPattern(
        "weak",
        "secret",
        rf"(?<!{_BASE64_CHAR_PATTERN})({_BASE64_CHAR_PATTERN}{{40}})(?!{_BASE64_CHAR_PATTERN})",
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"{_ACCOUNT_NAME_PATTERN}{_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
    ),
    CredentialPattern("account", "identifier", r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    CredentialPattern("endpoint", "endpoint", rf"://(?:[^\s/@]*+@)?{_HOST_PATTERN}"),
    CredentialPattern(
        "endpoint",
        "endpoint",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]++://){_HOST_PATTERN}",
    ),
    CredentialPattern("paragraph", "scope", r"(\n[\x20\t\r]*+\n)"),
)


def find_secrets(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``linked`` of each finding.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by
    ``CREDENTIAL_PATTERNS`` order, and spans of different kinds may overlap. ``linked`` is true if a
    complementary match is within ``max_distance``: an identifier or endpoint for a secret, or a
    secret for an identifier or endpoint.

    If ``with_names`` is true, an ``assign`` span covers the whole assignment, from its name to the
    end of its value. Link distance is always measured between values.

    All rows, including duplicates, and all other columns are preserved. Null, empty and clean texts
    have no spans. Runtime is linear in text length, and linking shuffles only offsets.
    """
    span = F.struct("kind", "start", "end", "linked").alias("span")
    spans = F.sort_array(F.collect_list(F.struct("start", "part", span)))["span"]
    candidates = _find_reportable_candidates(documents, max_distance)
    if with_names:
        candidates = candidates.withColumn(
            "start", F.expr("IF(strong, match_start, start)")
        )
    findings = candidates.groupBy("document").agg(spans.alias("spans"))
    return unwrap_columns(
        _join_findings(documents, findings), spans=F.coalesce("spans", F.array())
    )


def redact_secrets(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``marker`` and add ``n_redactions``.

    Adjacent or overlapping spans are merged. Texts with no findings, including nulls, are unchanged.
    """
    window = Window.partitionBy("document").orderBy("byte_start", "part")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = _find_reportable_candidates(documents, max_distance).withColumn(
        "covered", prev_max_end
    )
    gap = F.struct(
        *alias_columns(start=F.coalesce("covered", F.lit(0)), end=F.col("byte_start"))
    )
    follows_gap = F.col("covered").isNull() | (F.col("byte_start") > F.col("covered"))
    redactions = candidates.groupBy("document").agg(
        F.sort_array(F.collect_list(F.when(follows_gap, gap))).alias("gaps"),
        F.max("byte_end").alias("tail"),
    )

    def apply_redactions(data: Column) -> Column:
        # Byte offsets resolve in constant time, whereas each string slice rescans from the start.
        def slice_bytes(start: Column, end: Column) -> Column:
            position = (start + 1).cast("int")
            size = (end - start).cast("int")
            return F.substring(data, position, size).cast("string")

        segments = F.transform(
            "gaps", lambda gap: slice_bytes(gap["start"], gap["end"])
        )
        return F.concat_ws(marker, segments, slice_bytes(F.col("tail"), F.length(data)))

    redacted = let(F.make_valid_utf8("row.text").cast("binary"), apply_redactions)
    return unwrap_columns(
        _join_findings(documents, redactions),
        text=F.when(F.col("gaps").isNull(), F.col("row.text")).otherwise(redacted),
        n_redactions=F.coalesce(F.array_size("gaps"), F.lit(0)).cast("long"),
    )


def _join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join findings onto their documents.

    Findings are materialized first, so Spark knows their size and can broadcast them instead of
    shuffling the texts.
    """
    return wrap_columns(documents, document=document_key()).join(
        materialize_table(findings), "document", "left"
    )


def _find_reportable_candidates(documents: DataFrame, max_distance: int) -> DataFrame:
    candidates = materialize_table(_find_candidates(documents))
    flagged = candidates.join(
        _find_linked_candidates(candidates, max_distance),
        ["document", "part", "start"],
        "left",
    )
    return flagged.fillna({"linked": False}).where("strong OR linked")


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its offsets and paragraph index (``scope``)."""
    text = F.col("text")
    prefilters = [
        rule
        for rule in CREDENTIAL_PATTERNS
        if rule.role == "secret" or rule.strong_from
    ]
    filtered = documents.where(
        reduce(or_, [text.rlike(rule.pattern) for rule in prefilters])
    )
    matches = F.concat(
        *[_matches(text, index) for index in range(len(CREDENTIAL_PATTERNS))]
    )
    # Project the key first: selecting it with the generator would copy and hash the text per match.
    keyed = filtered.select(document_key().alias("document"), text)
    exploded = keyed.select("document", F.inline(matches))
    exploded = exploded.where("chars IS NOT NULL").distinct().repartition("document")

    def get_pattern_field(field: str) -> Column:
        return F.get(
            F.lit([getattr(rule, field) for rule in CREDENTIAL_PATTERNS]), "part"
        )

    window = Window.partitionBy("document", "part").orderBy("ordinal")
    end_offsets = {
        "end": F.sum("step").over(window),
        "byte_end": F.sum("byte_step").over(window),
    }
    with_offsets = exploded.withColumns(end_offsets).select(
        "document",
        "part",
        *end_offsets,
        *alias_columns(
            start=F.col("end") - F.col("chars"),
            match_start=F.col("end") - F.col("match_chars"),
            byte_start=F.col("byte_end") - F.col("bytes"),
            kind=get_pattern_field("kind"),
            role=get_pattern_field("role"),
            strong=F.col("chars") >= get_pattern_field("strong_from"),
        ),
    )
    candidates = with_offsets.where("strong IS NOT FALSE").fillna({"strong": False})
    break_count = F.count_if(F.col("role") == "scope")
    scoped = candidates.withColumns(
        {
            "scope": break_count.over(Window.partitionBy("document").orderBy("start")),
            "claim": F.rank().over(
                Window.partitionBy("document", "start", "end").orderBy("part")
            ),
        }
    )
    # A weak match is redundant if an earlier pattern matched exactly the same span.
    return scoped.where("role != 'scope' AND (strong OR claim = 1)").drop("claim")


def _matches(text: Column, pattern_index: int) -> Column:
    """Return each match's value length and its end offset relative to the previous match's end."""
    pattern = F.lit(CREDENTIAL_PATTERNS[pattern_index].pattern)
    match_arrays = alias_columns(
        gap=F.split(text, pattern),
        whole=F.regexp_extract_all(text, pattern, 0),
        value=F.regexp_extract_all(text, pattern, 1),
    )

    def measure_match(match: Column, ordinal: Column) -> Column:
        lengths = alias_columns(
            step=F.length(match["gap"]) + F.length(match["whole"]),
            byte_step=F.octet_length(match["gap"]) + F.octet_length(match["whole"]),
            match_chars=F.length(match["whole"]),
            chars=F.length(match["value"]),
            bytes=F.octet_length(match["value"]),
        )
        return F.struct(
            *alias_columns(part=F.lit(pattern_index), ordinal=ordinal), *lengths
        )

    return F.transform(F.arrays_zip(*match_arrays), measure_match)


def _find_linked_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Find candidates with a nearby complementary match, using a binned range join.

    Each bin spans ``max_distance`` characters and holds a bounded number of candidates, so the join
    is linear in the number of candidates per text.
    """

    def explode_bins(margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        first_bin, last_bin = (
            F.floor(bound / max(max_distance, 1)) for bound in bounds
        )
        return candidates.withColumn(
            "stretch", F.explode(F.sequence(first_bin, last_bin))
        )

    is_secret = F.col("role") == "secret"
    left = explode_bins(max_distance).withColumn("side", ~is_secret).alias("own")
    right = explode_bins(0).withColumn("side", is_secret).alias("other")
    join_keys = ["document", "scope", "stretch", "side"]
    key_conditions = [F.col(f"own.{key}") == F.col(f"other.{key}") for key in join_keys]
    in_range = (
        F.expr("greatest(other.start - own.end, own.start - other.end)") <= max_distance
    )
    linked = left.join(right, [*key_conditions, in_range], "left_semi")
    return linked.select(
        "document", "part", "start", F.lit(True).alias("linked")
    ).distinct()

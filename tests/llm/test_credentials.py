"""Test secret scanning against Python regexes and brute-force pairwise candidate linking.

All keys, passwords, accounts and hosts in this file are fake test data.
"""

import hashlib
import random
import re

import pytest

from starsift.llm import credentials, jobs
from starsift.llm.credentials import CREDENTIAL_PATTERNS, find_secrets, redact_secrets
from tests.llm.corpora import (
    collect_by_id,
    documents,
    collect_ordered_column,
    make_document_rows,
    read_texts,
    write_documents,
)

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_SECRET_KEY = "MadeUp/Key" * 4
HEX = "0123456789abcdef"

UNCONDITIONAL_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]

FRAGMENTS = [
    *[
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:17],
        BARE_SECRET_KEY,
        HEX,
        HEX[1:],
        "token=",
        "Api_Key' : '",
        "password: ",
        "pwd=",
    ],
    *["user=ann", "host=db.example", "https://ann:pw12@db.example:5/", "hunter22"],
    *["toKen", "ſecret=", "é😀", " ", " ", " ", "\n", "\n \n", "." * 90, "=", '"'],
]


def generate_random_texts() -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def jumbled_dir(tmp_path_factory) -> str:
    return write_documents(
        tmp_path_factory.mktemp("jumbled"), make_document_rows(generate_random_texts())
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus_dir", "jumbled_dir"])
def test_unconditional_findings_match_reference_regexes(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = collect_by_id(jobs.secret_findings(spark, data_dir))
    texts = read_texts(data_dir)
    assert set(rows) == set(texts)
    for doc_id, row in rows.items():
        expected_matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(
                UNCONDITIONAL_RULES
            )
            for match in re.finditer(pattern, texts[doc_id] or "")
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in expected_matches)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind, *_ in UNCONDITIONAL_RULES
        )
        assert {span for *_, span in expected_matches} <= set(row["spans"].split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'é😀 Token = "{HEX}" user=ann'
    [row] = jobs.secret_findings(
        spark, write_documents(tmp_path, make_document_rows([text]))
    ).collect()
    assert row["spans"] == "assign:3:28,hex:12:28,account:35:38"
    assert row["base_sha256"] == hashlib.sha256(b"assign:3:28,hex:12:28").hexdigest()


def expected_linked_spans(text: str, max_distance: int) -> list[tuple]:
    candidates, seen_spans = [], set()
    for rule_index, rule in enumerate(CREDENTIAL_PATTERNS):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            is_new = match.span(1) not in seen_spans
            if len(match[1]) >= rule.strong_from if rule.strong_from else is_new:
                candidates.append((match.start(1), rule_index, match.end(1), rule))
                seen_spans.add(match.span(1))
    scope_boundaries = [
        start for start, _, _, rule in candidates if rule.role == "scope"
    ]
    candidates = [
        (*candidate, sum(offset < candidate[0] for offset in scope_boundaries))
        for candidate in sorted(candidates)
    ]
    candidates = [candidate for candidate in candidates if candidate[3].role != "scope"]
    spans = []
    for start, _, end, rule, scope in candidates:
        is_linked = any(
            (scope, rule.role == "secret") == (other_scope, other_rule.role != "secret")
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other_rule, other_scope in candidates
        )
        if is_linked or rule.strong_from:
            spans.append((rule.kind, start, end, is_linked))
    return spans


@pytest.mark.parametrize("reach", [7, 200])
def test_interval_join_matches_brute_force_linking(spark, reach):
    findings = collect_ordered_column(
        find_secrets(documents(spark, generate_random_texts()), reach), "spans"
    )
    spans = [[tuple(span.values()) for span in spans] for spans in findings]
    assert spans == [
        expected_linked_spans(text, reach) for text in generate_random_texts()
    ]


def test_weak_matches_are_redacted_only_when_linked(spark):
    unchanged = [
        None,
        "pwd=hunter22 pass=another",
        f"user=ann at https://db.example\n\n{BARE_SECRET_KEY}",
        "pwd=hunter22 " + "word " * 50 + "user=ann",
    ]
    expected_redactions = {
        "é😀 user=ann pwd=hunter22 é": "é😀 user=# pwd=# é",
        f"{ACCESS_KEY_ID}\n{BARE_SECRET_KEY}": "#\n#",
        "postgres://ann:pw@db.example:5432/shop": "postgres://#:#@#/shop",
        f'token = "x{HEX}y{HEX}" for https://api.example.': 'token = "#" for https://#.',
        ACCESS_KEY_ID + HEX: "#",
    }
    redacted_df = redact_secrets(
        documents(spark, [*unchanged, *expected_redactions]), marker="#"
    )
    assert collect_ordered_column(redacted_df, "text") == [
        *unchanged,
        *expected_redactions.values(),
    ]
    assert collect_ordered_column(redacted_df, "n_redactions") == [
        0,
        0,
        0,
        0,
        2,
        2,
        3,
        2,
        1,
    ]


def test_redacts_document_with_many_credentials(spark):
    redacted_df = redact_secrets(
        documents(spark, ["é user=ann pwd=hunter22 " * 20_000]), marker="#"
    )
    assert collect_ordered_column(redacted_df, "text") == ["é user=# pwd=# " * 20_000]


def test_text_is_hashed_per_document_not_per_match(spark, sample_dir, capsys):
    credentials._find_candidates(jobs.read_documents(spark, sample_dir)).explain()
    per_match_plan, _, per_document_plan = capsys.readouterr().out.partition("Generate")
    assert "text#" not in per_match_plan and "xxhash64(text#" in per_document_plan

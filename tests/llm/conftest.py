"""Shared corpus fixtures for the LLM operator tests."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    make_document_rows,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write an edge-case corpus and return its directory.

    Covers unusual texts, duplicates, a boilerplate line, a long document, positive and negative
    IDs, and null metadata.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"Site menu\n{prose(seed % 25)}" for seed in range(30)],
    ]
    texts += [
        apply_random_edits(prose(0), num_edits, num_edits) for num_edits in range(1, 12)
    ] + [prose(99, 30_000)]
    rows = [
        row | {"doc_id": (row["doc_id"] - 9) * 10**15 + 1}
        for row in make_document_rows(texts)
    ]
    for row in rows[::7]:
        row.update(lang=None, source=None, n_chars=None)
    return write_documents(tmp_path_factory.mktemp("odd-corpus"), rows)


@pytest.fixture(scope="module", params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)

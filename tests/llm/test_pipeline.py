"""Test the corpus pipeline end to end and stage by stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import jobs
from starsift.workspace import materialize_table
from tests.llm.corpora import (
    SCHEMA,
    apply_random_edits,
    prose,
    make_document_rows,
    write_documents,
)
from tests.support import create_dataframe, to_tuples

BOILERPLATE = "Home and news of the shop with all the offers of the week"

# The secret token below is fake test data.
TEXTS = [
    *[f"{BOILERPLATE}\n{prose(seed, 300)}" for seed in range(40)],
    "too short",
    None,
    " | ".join(prose(50).split()),
    BOILERPLATE,
    prose(0, 300),
    apply_random_edits(prose(1, 300), 2, 0),
    f'{prose(60)} token = "made-up-0123456789" {prose(61, 2000)}',
]
EXPECTED = {seed: prose(seed, 300) for seed in range(40)}
EXPECTED[46] = TEXTS[46].replace("made-up-0123456789", "[REDACTED]")


def test_only_clean_text_is_packed(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, make_document_rows(TEXTS))
    )
    ids_by_doc = {}
    for doc_id, _, ids in sorted(to_tuples(chunks_df.select("doc_id", "start", "ids"))):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in EXPECTED.items()
    }


@pytest.mark.parametrize("empty", [False, True])
def test_stages_preserve_schema_for_edge_case_inputs(spark, empty):
    rows = [
        *make_document_rows(TEXTS),
        *make_document_rows(TEXTS[:3]),
        {},
        {"text": prose(70)},
    ]
    extra_columns = {
        name: F.lit("mine")
        for name in ("row", "kept", "n_removed_lines", "n_redactions")
    }
    docs_df = create_dataframe(spark, SCHEMA, [] if empty else rows).withColumns(
        extra_columns
    )
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, ""))
        assert docs_df.dtypes == expected_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == ([0] * 4 if empty else [48, 47, 42, 42])
    assert docs_df.where("n_chars != length(text)").isEmpty()
    assert set(to_tuples(docs_df.select(*extra_columns))) <= {("mine",) * 4}
    assert (
        corpus_pipeline.pack(spark, docs_df, "").where("start = 0").count()
        == row_counts[-1]
    )

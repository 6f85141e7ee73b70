"""Test boilerplate removal through per-host line deduplication."""

from starsift.llm import jobs
from starsift.llm.boilerplate import remove_boilerplate, extract_url_host
from starsift.llm.jobs_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.corpora import documents, collect_ordered_column
from tests.support import assert_same_rows, create_dataframe, run_sql, settings


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, TEXTS_WITHOUT_BOILERPLATE)
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(jobs.texts_without_boilerplate(spark, corpus_dir), expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(jobs.texts_without_boilerplate(spark, corpus_dir), expected)


def test_line_frequency_threshold_applies_per_host(spark):
    def make_pages(host: str, num_pages: int, num_with_menu: int) -> list[tuple]:
        menus = [" Menu\r\nMenu"] * num_with_menu + [""] * (num_pages - num_with_menu)
        return [(f"{host}/{n}", f"{n}\n\n{menu}") for n, menu in enumerate(menus)]

    above_threshold = make_pages("https://WWW.a.example", 3, 2) + make_pages(
        "http://a.example", 9, 3
    )
    unchanged = (
        make_pages("//at-ratio", 12, 3)
        + make_pages("http://small.example", 2, 2)
        + make_pages("no host", 4, 4)
    )
    rows = [(doc_id, *page) for doc_id, page in enumerate(above_threshold + unchanged)]
    pages_df = create_dataframe(spark, "doc_id long, url string, text string", rows)
    expected = [
        text.partition(" ")[0].removesuffix("\n" * ("Menu" in text))
        for _, text in above_threshold
    ]
    cleaned_df = remove_boilerplate(pages_df, extract_url_host("url"), ratio=0.25)
    assert collect_ordered_column(cleaned_df, "text") == expected + [
        text for _, text in unchanged
    ]


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    texts = ["much\ncopied"] * 10 + ["other", "third"]
    assert (
        collect_ordered_column(remove_boilerplate(documents(spark, texts)), "text")
        == texts
    )


def test_handles_pages_with_many_boilerplate_lines(spark):
    boilerplate = "".join(f"line {i}\n" for i in range(50_000))
    cleaned_df = remove_boilerplate(
        documents(spark, [boilerplate + body for body in "abc"])
    )
    assert collect_ordered_column(cleaned_df, "text") == ["a", "b", "c"]

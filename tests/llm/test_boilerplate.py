from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, get_physical_plan, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tractwise.llm import queries, queries_sql
from tractwise.llm.boilerplate import drop_boilerplate, extract_host


def test_detects_boilerplate_per_host(spark):
    pages = {
        "https://A.example/1": "Menu\none\n\nHalf",
        "http://a.example/2?q": " Menu\r\ntwo\nMenu\n\nHalf",
        "https://a.example:80/3": "Menu",
        "https://a.example/4": "four\nfour\nfour\n",
        **{
            f"https://b.example/{n}": f"{n}\nMenu" if n < 2 else f"{n}"
            for n in range(5)
        },
        "https://c.example/": "Menu",
    }
    docs = documents(spark, pages.values(), source=list(pages))
    docs_with_host = docs.withColumn("host", extract_host(F.col("source")))
    cleaned_rows = rows(
        drop_boilerplate(docs_with_host, "host", max_ratio=0.5, min_pages=2),
        "doc_id",
        "text",
    )
    expected = ["one\n\nHalf", "two\n\nHalf", "", *list(pages.values())[3:]]
    assert [text for _, text in cleaned_rows] == expected


def test_handles_duplicates_null_hosts_and_long_pages(spark, either_size):
    long_text = "\n".join(f"Footer\n{n}" for n in range(30_000))
    texts = [None, "", "a\nFooter", long_text, *["copied\npage"] * 6]
    docs = documents(spark, texts, source=[None] * 10, doc_id=[None, 1, 2, 3] + [4] * 6)
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(docs, "N_Lines"), max_ratio=0.3, min_pages=2
    )
    assert [
        row[1:]
        for row in rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped_lines")
    ] == [
        (None, 0, 0),
        ("", 1, 0),
        ("a", 2, 1),
        (long_text.replace("Footer\n", ""), 60_000, 30_000),
        *[("copied\npage", 2, 0)] * 6,
    ]
    assert_conflicting_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_boilerplate(documents(spark, []))) == []


def test_sample_corpus_matches_sql_without_python_udfs(spark, medium_dir):
    cleaned_df = queries.texts_without_boilerplate(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and "Arrow" not in get_physical_plan(cleaned_df)
    assert_matches_sql(cleaned_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, medium_dir)

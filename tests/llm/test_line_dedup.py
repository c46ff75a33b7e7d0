from collections import Counter

import pytest
from pyspark.sql.functions import col

from loadloom.llm import queries, queries_sql
from loadloom.llm.line_dedup import drop_boilerplate_lines, extract_host
from loadloom.session import BROADCAST_ROWS, create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# (host, input text, expected text, expected number of dropped lines) for ratio=0.5.
PAGES = [
    ("a", "Menu\nhalf\n\nfirst\nMenu", "half\n\nfirst", 2),
    ("a", " Menu\r\nhalf\n\n", "half\n\n", 1),
    ("a", "Menu\nhalf\n\nmenu", "half\n\nmenu", 1),
    ("a", "Menu", "", 1),
    ("a", "own\n\nown\nown\nown\nown", "own\n\nown\nown\nown\nown", 0),
    ("a", None, None, 0),
    ("small", "Menu\nshared", "Menu\nshared", 0),
    ("small", "Menu\nshared", "Menu\nshared", 0),
    *[(None, "Menu", "Menu", 0)] * 3,
    *[("", "copy", "", 1)] * 3,
    *[("odd", text, text, 0) for text in EDGE_CASE_TEXTS],
]


@pytest.mark.parametrize("broadcast_rows", [0, BROADCAST_ROWS.default])
@pytest.mark.parametrize(
    "ids", [None, [None, 1] * len(PAGES)], ids=["unique ids", "null and repeated ids"]
)
def test_drops_lines_on_more_than_half_of_host_pages(
    spark, with_settings, broadcast_rows, ids
):
    with_settings({BROADCAST_ROWS.name: broadcast_rows})
    hosts, texts, _, _ = zip(*PAGES)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids and ids[: len(texts)], source=hosts)
    )
    cleaned_df = drop_boilerplate_lines(docs_df, col("source"), ratio=0.5)
    assert cleaned_df.columns == [*docs_df.columns, "lines_dropped"]
    actual = Counter(
        (row.source, row.text, row.lines_dropped, row.host)
        for row in cleaned_df.collect()
    )
    assert actual == Counter(
        (host, text, num_dropped, "extra") for host, _, text, num_dropped in PAGES
    )


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(50_000))
    docs_df = documents(
        spark, [f"{boilerplate}\nend {i}" for i in range(3)], source="aaa"
    )
    cleaned_rows = (
        drop_boilerplate_lines(docs_df, col("source")).orderBy("doc_id").collect()
    )
    assert [(row.text, row.lines_dropped) for row in cleaned_rows] == [
        (f"end {i}", 50_000) for i in range(3)
    ]


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(documents(spark, []), col("source")).count() == 0


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://WWW.Example.org:8080/a?b=//c": "example.org",
        "http://someone@blog.example.org#top": "blog.example.org",
        "//[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = create_local_df(spark, list(zip(expected_hosts)), "url string")
    assert (
        dict(urls_df.select("url", extract_host(col("url"))).collect())
        == expected_hosts
    )


def test_query_matches_reference_sql_without_python_udfs(spark, medium_tables, capsys):
    cleaned_df = queries.line_dedup(spark, medium_tables)
    assert_same_rows(cleaned_df, run_sql(queries_sql.LINE_DEDUP_SQL, medium_tables))
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "Exchange hashpartitioning" not in plan
    )

"""Columns handed on by the url rules keep their values, whatever their names."""

from cadenza.llm import url_rules


def test_columns_with_names_of_inner_ones(spark):
    names = ["component", "root", "alias_node", "alias_verdict", "node", "host"]
    rows = [(1, "http://a.example.org/x", *names), (2, "http://b.example.net/y", *names), (3, None, *names)]
    pages = spark.createDataFrame(rows, "page_id long, url string, " + ", ".join(f"{n} string" for n in names))
    links = spark.createDataFrame([("http://a.example.org/x", "http://b.example.net/y")], "source string, target string")
    out = url_rules.judge_urls(spark, pages, links, [url_rules.Rule("block", "example.org", "/")]).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in out) == [(1, "block"), (2, "block"), (3, "allow")]
    assert all([r[n] for n in names] == names for r in out)

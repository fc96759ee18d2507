"""Main texts of pages; the layouts and texts are made up for the test."""

import html
import random
import re

import pytest

from cadenza.llm import queries
from cadenza.llm.page_text import main_text
from cadenza.llm.page_trees import nodes_in_order, parse_page

SCHEMA = "page_id long, url string, html string, host string, text string, wrapper string"


def layouts(rng, site, blocks):
    """Pages of three layouts around the given blocks."""
    word = lambda n: " ".join(rng.choice(["blue", "tree", "walk", "stone", "river"]) + str(rng.randrange(99)) for _ in range(n))
    menu = "".join(f'<li><a href="/{i}">{word(1)}</a>' for i in range(rng.randrange(3, 9)))
    body = "".join(f"<p>{html.escape(b)}" for b in blocks[1:])
    title = html.escape(blocks[0])
    return {
        "plain": f"<html><head><title>x</title></head><body><div>Our site since 1999</div><div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div>All rights kept</div><script>if (a<b) c()</script></body>",
        "article": f"<header><h2>{word(2)}</h2></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}</article><section id=comments><p>{word(9)}</p></section></main><aside>{word(20)}</aside><footer>{word(3)}",
        "classes": f'<div class="cookie-notice">{word(5)}</div><div class="top menu"><ul>{menu}</ul></div><DIV CLASS="post body"><h1>{title}</h1>{body}<form><p>{word(3)}<input></form></DIV><div class="comments"><p>{word(30)}</p></div><div class="ads">{word(6)}</div>',
    }[site]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    pages = {}
    for n in range(120):
        blocks = [f"Title {n} & more"] + [" ".join(rng.choices(["é<b>", "a&b", "lorem", "ipsum", "dolor"], k=rng.randrange(5, 60))) for _ in range(rng.choice([1, 2, 7, 30]))] + ["The same licence line"]
        site = ["plain", "article", "classes"][n % 3]
        pages[n] = (f"http://{site}.example.org/{n}", layouts(rng, site, blocks), "\n\n".join(blocks))
    return pages


def test_texts_of_three_layouts(spark, made_up):
    odd = [(900, None, None), (901, "nonsense", ""), (902, "http://one.example.org", "<p>Only &lt;one&gt;  page <b>here"), (903, None, "plain text < 3 words"), (904, "http://plain.example.org", None)]
    rows = [(i, url, source, "h", "t", None) for i, (url, source, _) in made_up.items()] + [(i, url, source, None, None, None) for i, url, source in odd]
    rows += [rows[0]]
    out = [r.asDict() for r in main_text(spark, spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert len(out) == len(rows)
    found = {r["page_id"]: r["_text"] for r in out}
    assert {i: found[i] for i in made_up} == {i: text for i, (*_, text) in made_up.items()}
    assert {i: found[i] for i, *_ in odd} == {900: "", 901: "", 902: "Only <one> page here", 903: "plain text < 3 words", 904: ""}
    assert all(r["n_chars"] == len(r["_text"]) and (r["text"] is None) == (r["page_id"] >= 900) for r in out)


def test_empty_table(spark):
    assert main_text(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("source, texts", [("<p>a<p>b</div>c", ["a", "bc"]), ("<ul><li>a<li>b</ul>c", ["a", "b", "c"]), ("a<br>b<hr>c<!-- <p>d -->", ["a b", "c"]), ('<a title="x > y">z</a> <p "', ["z <p \""]), ("<script>a", [])])
def test_broken_markup(source, texts):
    found = sorted(t for node in nodes_in_order(parse_page(source)) for t in node.texts)
    assert " ".join(t for _, t, _ in found) == " ".join(texts)


def test_page_texts_of_a_folder(spark, data_root):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in queries.page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"<article>(.*?)</article>", pages[row["page_id"]], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row["text"] == "\n\n".join(b for b in blocks if b)

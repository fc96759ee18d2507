"""The main text of web pages by wrapper induction.

Pages of one host share a layout.  Their trees are aligned by simple tree
matching and merged into the host's *wrapper*, a tree of slots.  A slot whose
text is the same on nearly all pages is template, and so is one that consists of
links; slots whose text varies are content.  Elements that say themselves that
they are beside the main text (menus, footers, adverts, comments ...) never
count, and where most content lies in article elements, only these do.

Trees of one shape are merged once with their number, so a host with very many
pages costs little more than one with few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import free_name, text_or_empty
from cadenza.llm.page_trees import MAIN_TAGS, Node, merge, nodes_in_order, pack, parse_page, slots, unpack
from cadenza.session import stored

# A slot is template if this share of a host's pages agree on its text,
# and the host has this many pages with different content.
CONSTANT_SHARE = 0.8
CONSTANT_PAGES = 10
LINK_SHARE = 0.5
# Slots on fewer of a host's pages than this share leave the wrapper; such a page's text belongs to the slot around.
RARE_SHARE = 0.01
# Trees of a host merge in this many lots before the lots merge.
LOTS = 32
REMEMBERED = 10_000

STATS_SCHEMA = "host string, tree string, main long, node array<int>, value array<long>, chars array<long>, links array<long>"


def host_of(url: str = "url"):
    """The host of a url in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1), F.lit("")))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def page_stats(pages: DataFrame) -> DataFrame:
    """Each page's tree, and for its nodes with text a digest, the length and the characters in links.

    ``pages`` has ``host`` and ``html``.  ``main`` is the digest of the longest
    text, by which copies of a page are told.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source in batch.column(1).to_pylist():
                tree = parse_page(source)
                own = [(i, "\n".join(t for _, t, _ in node.texts), sum(n for *_, n in node.texts)) for i, node in enumerate(nodes_in_order(tree)) if node.texts]
                longest = max((text for _, text, _ in own), key=len, default="")
                rows.append((pack(tree), _digest(longest), [i for i, *_ in own], [_digest(t) for _, t, _ in own], [len(t) for _, t, _ in own], [n for *_, n in own]))
            if rows:
                kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["host", "tree", "main", "node", "value", "chars", "links"])

    return pages.select("host", "html").mapInArrow(run, STATS_SCHEMA)


def _prune(node: Node, least: float) -> None:
    node.children = [c for c in node.children if c.count >= least]
    for child in node.children:
        _prune(child, least)


def _merge_trees(rows: pd.DataFrame) -> pd.DataFrame:
    """One tree from all of a group, the commonest first."""
    whole = None
    for tree, pages in rows.sort_values(["pages", "tree"], ascending=[False, True])[["tree", "pages"]].itertuples(index=False):
        node = unpack(tree)
        if node.count == 1:
            for x in nodes_in_order(node):
                x.count = int(pages)
        if whole is None:
            whole = node
        else:
            merge(whole, node)
            if len(nodes_in_order(whole)) > 1 / RARE_SHARE:
                _prune(whole, whole.count * RARE_SHARE)
    out = rows.head(1).copy()
    out["tree"], out["pages"] = pack(whole), whole.count
    return out


def induce_wrappers(stats: DataFrame) -> DataFrame:
    """``(host, tree, pages)``: the merged tree of each host's pages."""
    trees = stats.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("pages")).withColumn("lot", F.pmod(F.xxhash64("tree"), F.lit(LOTS)).cast("int"))
    schema = "host string, tree string, pages long, lot int"
    return trees.groupBy("host", "lot").applyInPandas(_merge_trees, schema).groupBy("host").applyInPandas(_merge_trees, schema).drop("lot")


class _Places:
    """Slots of page trees in wrappers, remembered by the packed trees."""

    def __init__(self):
        self.known: dict[tuple[str, str], list[int]] = {}

    def __call__(self, wrapper: str, tree: str) -> list[int]:
        if (wrapper, tree) not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[wrapper, tree] = slots(unpack(wrapper), unpack(tree))
        return self.known[wrapper, tree]


def slot_stats(stats: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``(host, slot, most, chars, links)`` over a host's pages; copies of a page count once.

    ``most`` is on how many pages the slot has its commonest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places()
        for batch in batches:
            hosts, slot, sums = [], [], [[], [], []]
            for host, tree, wrapper, node, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = places(wrapper, tree)
                hosts += [host] * len(node)
                slot += [at[i] for i in node]
                for column, new in zip(sums, values, strict=True):
                    column += new
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(slot, pa.int32()), *(pa.array(c, pa.int64()) for c in sums)], ["host", "slot", "value", "chars", "links"])

    once = stats.dropDuplicates(["host", "main"])
    joined = once.join(wrappers.select("host", F.col("tree").alias("wrapper")), "host").select("host", "tree", "wrapper", "node", "value", "chars", "links")
    values = joined.mapInArrow(run, "host string, slot int, value long, chars long, links long")
    values = values.groupBy("host", "slot", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    return values.groupBy("host", "slot").agg(F.max("n").alias("most"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))


def _judge(rows: pd.DataFrame) -> pd.DataFrame:
    """Which slots of one host's wrapper hold content, and which of these lie in its articles."""
    wrapper = unpack(rows["wrapper"].iloc[0])
    nodes = nodes_in_order(wrapper)
    keep, chars = np.ones(len(nodes), bool), np.zeros(len(nodes))
    different = rows["different"].iloc[0]
    for slot, most, size, links in rows[["slot", "most", "chars", "links"]].dropna().astype("int64").itertuples(index=False):
        constant = different >= CONSTANT_PAGES and most >= CONSTANT_SHARE * different
        keep[slot] = not constant and links < LINK_SHARE * size
        chars[slot] = size if keep[slot] else 0
    central = keep
    for tag in sorted(MAIN_TAGS):
        inside, at = np.zeros(len(nodes), bool), 0
        while at < len(nodes):
            size = len(nodes_in_order(nodes[at])) if nodes[at].label.split(".")[0] == tag else 0
            inside[at : at + size] = True
            at += max(size, 1)
        if chars.sum() and chars[inside].sum() >= chars.sum() / 2:
            central = keep & inside
            break
    return pd.DataFrame({"host": rows["host"].head(1), "wrapper": pack(wrapper), "keep": [keep.tolist()], "central": [central.tolist()]})


def fit_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(host, wrapper, keep, central)`` for every host of ``pages`` (``host``, ``html``)."""
    stats = stored(spark, page_stats(pages), "page-trees")
    wrappers = stored(spark, induce_wrappers(stats), "page-wrappers")
    different = stats.groupBy("host").agg(F.approx_count_distinct("main", 0.01).alias("different"))
    judged = wrappers.select("host", F.col("tree").alias("wrapper")).join(different, "host").join(slot_stats(stats, wrappers), "host", "left")
    return stored(spark, judged.groupBy("host").applyInPandas(_judge, "host string, wrapper string, keep array<boolean>, central array<boolean>"), "page-slots")


def main_text(spark: SparkSession, pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the page's source.

    Blocks stand in page order with an empty line between them; character
    references are decoded and white space within a block is one space.  A page
    without html, or without text beyond its template, has the empty text.
    Pages without a url are taken as one host.  Where ``pages`` has such columns
    already, the new ones get an underscore in front.
    """
    host, source = free_name(pages, "page_host"), free_name(pages, "page_source")
    hosted = pages.withColumn(host, host_of(url_col)).withColumn(source, text_or_empty(html_col)).drop(html_col)
    wrappers = fit_wrappers(spark, hosted.select(F.col(host).alias("host"), F.col(source).alias("html")))
    columns = [c for c in pages.columns if c != html_col]
    rest = pages.drop(html_col)
    added = [free_name(rest, "text"), free_name(rest, "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places()
        for batch in batches:
            texts = []
            for html, wrapper, keep, central in zip(*(c.to_pylist() for c in batch.columns[len(columns) :]), strict=True):
                tree = parse_page(html)
                found = [(text, slot) for node, slot in zip(nodes_in_order(tree), places(wrapper, pack(tree)), strict=True) for text in node.texts]
                kept = [text for text, slot in found if central[slot]] or [text for text, slot in found if keep[slot]]
                texts.append("\n\n".join(text for _, text, _ in sorted(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*columns, *added])

    # Spark sends the wrappers to all tasks if they are small; else it joins by host and splits large ones.
    names = [free_name(hosted, f"fitted_{c}") for c in wrappers.columns]
    joined = hosted.join(wrappers.toDF(*names), F.col(host) == F.col(names[0])).select(*(f"`{c}`" for c in columns), source, *names[1:])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [f"`{added[0]}` string", f"`{added[1]}` long"]
    return joined.mapInArrow(run, ", ".join(fields))

"""Judge urls by host and path rules, and carry blocks over to their aliases.

Urls that redirect to each other or name each other as canonical address show
the same page.  They are connected by distributed connected components; a url
that no rule fits takes the verdict of its component: blocked if a rule blocks
an alias, unless a rule explicitly allows one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import free_name
from cadenza.llm.components import connected_components


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``; null if none does.

    Of equally long rules, allow goes before block.
    """
    out = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out


def page_address(url: Column) -> Column:
    """One address for the usual variants of a url.

    Scheme, a leading ``www.`` or ``m.``, query, fragment, a final slash and a
    final ``.html`` do not count: servers redirect these to each other.  Null
    for a url without ``://``.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(\.html?|/)$", "")
    return F.when(url.contains("://"), F.concat(host, path))


def _node(url: Column) -> Column:
    return F.xxhash64(page_address(url))


def _absolute(link: Column, base: Column) -> Column:
    """A link as absolute url; relative paths are read from the base's host."""
    link = F.trim(F.replace(link, F.lit("&amp;"), F.lit("&")))
    scheme, host = F.substring_index(base, "://", 1), url_host(base)
    return (
        F.when(link.isNull() | (link == ""), None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(scheme, F.lit("://"), host, link))
        .otherwise(F.concat(scheme, F.lit("://"), host, F.regexp_replace(url_path(base), r"[^/]*$", ""), link))
    )


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)`` for canonical links and refresh redirects in pages."""
    html, url = F.col(html_col), F.col(url_col)
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    targets = F.explode(F.array(canonical, refresh))
    return pages.where(html.isNotNull() & url.contains("://")).select(url.alias("source"), targets.alias("link")).where("link <> ''").select("source", _absolute(F.col("link"), F.col("source")).alias("target"))


def judge_urls(spark: SparkSession, pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``links`` has ``(source, target)`` urls that lead to the same page; their
    urls need not be in ``pages``.  Where a rule fits a url, the longest one
    decides.  Otherwise its aliases do: an alias with an allow rule allows it,
    else one with a block rule blocks it, else the verdict is ``default``.
    ``rule`` is null there.

    A null url, or one without ``://``, has an empty host and path, no rule and
    no aliases.  Names that ``pages`` already uses get an underscore in front.
    """
    url = F.col(url_col)
    ends = links.select(F.col("source").cast("string"), F.col("target").cast("string")).where(F.col("source").contains("://") & F.col("target").contains("://"))
    edges = ends.select(_node(F.col("source")).alias("u"), _node(F.col("target")).alias("v"))
    components = connected_components(spark, edges)
    seen = pages.select(url.alias("url")).union(ends.select("source")).union(ends.select("target")).where(F.col("url").contains("://"))
    own = fitting_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"]
    verdicts = seen.select(_node(F.col("url")).alias("node"), own.alias("own")).where("own is not null").distinct()
    root = F.coalesce("component", "node")
    # "allow" sorts before "block", so the least verdict gives allow precedence.
    by_root = verdicts.join(components, "node", "left").groupBy(root.alias("root")).agg(F.min("own").alias("alias_verdict"))

    names = {n: free_name(pages, n) for n in ("host", "path", "rule", "verdict")}
    host, path = url_host(url), url_path(url)
    key, found = free_name(pages, "url_node"), free_name(pages, "url_rule")
    judged = pages.withColumns({key: F.when(url.contains("://"), _node(url)), found: fitting_rule(host, path, rules)})
    node, component, top, shared = (free_name(judged, n) for n in ("alias_node", "component", "root", "alias_verdict"))
    placed = judged.join(components.toDF(node, component), F.col(key) == F.col(node), "left")
    placed = placed.withColumn(key, F.coalesce(component, key)).drop(node, component)
    out = placed.join(by_root.toDF(top, shared), F.col(key) == F.col(top), "left")
    return out.select(
        *pages.columns,
        host.alias(names["host"]),
        path.alias(names["path"]),
        F.col(found)["rule"].alias(names["rule"]),
        F.coalesce(F.col(found)["verdict"], F.col(shared), F.lit(default)).alias(names["verdict"]),
    )

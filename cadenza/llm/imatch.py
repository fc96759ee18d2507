"""I-Match fingerprints from randomised lexicon subsets, in column expressions.

The lexicon holds all terms in a band of document frequency: rarer terms are
noise, commoner ones say nothing.  A document's lexicon terms are hashed
together once, and once per random subset of the lexicon; an edit changes only
the hashes of subsets that hold a changed term.  The subsets come in several
densities, so that short and long documents alike have some with one or a few
terms.

The band is a share of all documents, so the lexicon has at most (mean terms
per document / lower share) terms, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import SPACE_CLASS
from cadenza.session import stored

# Least and greatest share of the documents that hold a lexicon term.
BAND = (0.0005, 0.2)
# Subsets of the lexicon: how many there are with one term in so many.  The
# first is the whole lexicon.
SUBSETS = {1: 1, 8: 4, 32: 4, 128: 8, 256: 8, 512: 16}


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    words = F.array_distinct(F.split(F.lower(text), SPACE_CLASS + "+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def build_lexicon(spark: SparkSession, docs: DataFrame, text: Column, band: tuple[float, float] = BAND) -> DataFrame:
    """``(term)`` for the terms in the band of document frequency.

    In a small corpus, a term must still be in two documents.  Rows with a
    null text count as documents without terms.
    """
    counted = docs.select(F.explode(terms(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    total = docs.count()
    within = F.col("docs").between(max(2.0, band[0] * total), max(2.0, band[1] * total))
    return stored(spark, counted.where(within).select("term"), "lexicon")


def _tagged(own: Column, column: int) -> Column:
    own = F.coalesce(own, F.array().cast("array<long>"))
    return F.transform(own, lambda t: F.struct(t.alias("term"), F.lit(column).alias("column")))


def subset_hashes(term: Column) -> Column:
    """Aggregate: one hash for each lexicon subset over a group's distinct terms.

    Null where the group has no term of the subset.
    """
    hashes = []
    for one_in, count in SUBSETS.items():
        # Subsets of one density have no term in common.
        subset = F.pmod(F.xxhash64(term, F.lit(one_in)), F.lit(one_in))
        hashes += [F.bit_xor(F.when(subset == n, term)).bitwiseAND(0xFFFFFFFF) for n in range(count)]
    return F.array(*hashes)


def fingerprints(rows: DataFrame, key: str, term_columns: Sequence[str], lexicon: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """``(key, others, ...)`` with the subset hashes for each column of :func:`terms`.

    Keys must be unique.  ``others`` are columns to hand on.  All hashes are
    null where a column has no lexicon term.
    """
    # An entry without a term keeps rows that have no lexicon term.
    alone = F.array(F.struct(F.lit(None).cast("long").alias("term"), F.lit(None).cast("int").alias("column")))
    tagged = [_tagged(F.col(c), i) for i, c in enumerate(term_columns)]
    each = rows.select(key, *others, F.inline(F.flatten(F.array(alone, *tagged))))
    # The band bounds the size of the lexicon.  A row's terms stand together in
    # one task, so they are regrouped before anything is shuffled.
    known = each.join(F.broadcast(lexicon.withColumn("known", F.lit(True))), "term", "left").where("known or term is null")
    return known.groupBy(key, *others).agg(*[subset_hashes(F.when(F.col("column") == i, F.col("term"))).alias(c) for i, c in enumerate(term_columns)])


def fingerprint_text(hashes: Column) -> Column:
    """The fingerprint as text: eight hexadecimal digits a subset, or a dash."""
    empty = F.array_repeat(F.lit(None).cast("long"), sum(SUBSETS.values()))
    return F.concat_ws(".", F.transform(F.coalesce(hashes, empty), lambda h: F.coalesce(F.lpad(F.hex(h), 8, "0"), F.lit("-"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets with terms in either document that hash alike.

    Two documents without lexicon terms are alike (1), one without and one
    with are not (0).
    """
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    none = lambda x: x.isNull() | F.forall(x, lambda h: h.isNull())
    return F.when(none(a) & none(b), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same / either)

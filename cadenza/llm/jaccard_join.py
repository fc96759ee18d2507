"""Exact Jaccard join of word-shingle sets by a size-aware heavy-light join.

Two sets link when their Jaccard similarity reaches the threshold; documents
get the component their links form.  The steps:

1. Equal sets count once.  Shingles that a fixed share of the sets contain are
   found on the way; there can only be a bounded number of them.
2. The sets of every shingle meet by ranges of shingle hashes.  A shingle in
   one set only can never be shared, so a set with too many of those has no
   partner and leaves here: the bulk of any corpus.
3. Linked sets overlap so much that they share elements among their rarest
   ones.  *Light* (small) sets look for partners by all subsets of two
   elements of that rare prefix, *heavy* (large) sets, and those that a single
   common element can link, by the inverted list of each element.  The size
   that parts the two is where the summed cost of subsets and of list entries,
   both counted from the data, is least.
4. Sets that meet under a key form a candidate cluster, linked to one member
   per key, not pairwise.  Clusters are compared in blocks of bounded size.
   One block is compared with all the others first; then only sets outside the
   cluster's main component still have to meet the whole cluster.

Every step holds blocks of bounded size in a task, whatever the size of a
group of near copies.  Sets are named by 64-bit hashes: among ten billion
different sets, a few false matches are to be expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bpe import text_blocks
from cadenza.llm.common import text_or_empty
from cadenza.llm.components import connected_components
from cadenza.llm.shingles import BLOCK_CHARS, shingle_sets
from cadenza.session import stored

FREQUENT_SHARE = 0.002
FREQUENT_LIMIT = 100_000
SHINGLES_PER_TASK = 500_000
SETS_PER_BLOCK = 1024
CHARS_PER_PACK = 4_000_000

PACK_SCHEMA = "part int, sets binary, counts binary, tokens binary, freq binary"


def _set_name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _need(n, share: tuple[int, int]):
    """Fewest elements that a set of ``n`` shares with any partner."""
    return -(-n * share[0] // share[1])


def _batch_sets(texts: list[str], size: int) -> list[np.ndarray]:
    return [s for block in text_blocks(texts, BLOCK_CHARS) for s in shingle_sets(block, size)]


def document_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(id, n, set, often, times)``: each document's set size and set name.

    The first row of a block also lists the shingles that are frequent in it,
    with the number of its different sets that hold them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1).to_pylist(), CHARS_PER_PACK):
                sets = _batch_sets(block, size)
                names = [_set_name(s) if len(s) else None for s in sets]
                distinct = dict(zip(names, sets, strict=True))
                distinct.pop(None, None)
                tokens, times = np.unique(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]), return_counts=True)
                often = times >= max(3, FREQUENT_SHARE * len(distinct))
                rest = [None] * (len(sets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(names, pa.int64()),
                        pa.array([tokens[often].view(np.int64).tolist(), *rest], pa.list_(pa.int64())),
                        pa.array([times[often].tolist(), *rest], pa.list_(pa.int64())),
                    ],
                    ["id", "n", "set", "often", "times"],
                )
                at += len(sets)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col)).mapInArrow(run, f"id {kind}, n long, set long, often array<long>, times array<long>")


def frequent_shingles(sets: DataFrame, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles held by a fixed share of the sets, and in how many they are.

    A shingle with that share overall has it in some block, so none is missed;
    there are at most (mean set size / share) of them, and no more than
    ``FREQUENT_LIMIT`` are used.  They only set the order of elements, so the
    result does not depend on them.
    """
    pairs = sets.where("often is not null").select(F.explode(F.arrays_zip("often", "times")).alias("p"))
    total = pairs.groupBy(F.col("p.often").alias("token")).agg(F.sum("p.times").alias("freq"))
    rows = total.where(F.col("freq") >= FREQUENT_SHARE * n_sets).orderBy(F.desc("freq"), "token").limit(FREQUENT_LIMIT).collect()
    tokens = np.array([r["token"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.array([r["freq"] for r in rows], np.int64)[order]


def _pack(part: np.ndarray, owner: np.ndarray, tokens: np.ndarray, freq: np.ndarray) -> list[tuple]:
    """Rows of :data:`PACK_SCHEMA`, one for each part, from one entry per token."""
    order = np.lexsort((owner, part))
    part, owner, tokens, freq = part[order], owner[order], tokens[order], freq[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.empty(0, np.int64)
    rows = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        names = owner[a:b]
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        counts = np.diff(np.append(first, b - a)).astype(np.int32)
        rows.append((int(part[a]), names[first].tobytes(), counts.tobytes(), tokens[a:b].tobytes(), b"" if not freq[a:b].any() else freq[a:b].tobytes()))
    return rows


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set name, token and frequency (0: not known) per entry."""
    owner, tokens, freq = [], [], []
    for s, c, t, f in zip(rows["sets"], rows["counts"], rows["tokens"], rows["freq"], strict=True):
        owner.append(np.repeat(np.frombuffer(s, np.int64), np.frombuffer(c, np.int32)))
        tokens.append(np.frombuffer(t, np.uint64))
        freq.append(np.frombuffer(f, np.int64) if f else np.zeros(len(tokens[-1]), np.int64))
    return np.concatenate(owner), np.concatenate(tokens), np.concatenate(freq)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "sets", "counts", "tokens", "freq"]).astype({"part": "int32"})


def shared_elements(spark: SparkSession, docs: DataFrame, text_col: str, size: int, parts: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Every set's elements that other sets hold too, packed by ranges of sets.

    Entries first meet by ranges of shingles, where their frequency is
    counted and single ones go.  Frequent shingles are known already and go
    straight to their set's range, together with an entry for the set's size.
    """
    sent = spark.sparkContext.broadcast(frequent)
    packed_rows = pa.schema([("part", pa.int32()), ("sets", pa.binary()), ("counts", pa.binary()), ("tokens", pa.binary()), ("freq", pa.binary())])

    def set_part(owner: np.ndarray) -> np.ndarray:
        return (owner.view(np.uint64) % np.uint64(parts)).astype(np.int64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, times = sent.value
        for batch in batches:
            for block in text_blocks(batch.column(0).to_pylist(), CHARS_PER_PACK):
                sets = {_set_name(s): s for s in _batch_sets(block, size) if len(s)}
                if not sets:
                    continue
                lengths = np.array([len(s) for s in sets.values()], np.int64)
                names = np.array(list(sets), np.int64)
                owner, tokens = np.repeat(names, lengths), np.concatenate(list(sets.values()))
                freq = np.zeros(len(tokens), np.int64)
                if len(often):
                    at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
                    freq = np.where(often[at] == tokens, times[at], 0)
                by_token = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                part = np.where(freq > 0, set_part(owner), by_token)
                # A frequency of -1 marks the entry that holds the size of the set.
                rows = _pack(
                    np.concatenate([part, set_part(names)]),
                    np.concatenate([owner, names]),
                    np.concatenate([tokens, lengths.astype(np.uint64)]),
                    np.concatenate([freq, np.full(len(names), -1, np.int64)]),
                )
                yield pa.RecordBatch.from_pandas(_frame(rows), schema=packed_rows, preserve_index=False)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        owner, tokens, freq = _unpack(rows)
        known = freq != 0
        o, t = owner[~known], tokens[~known]
        order = np.lexsort((o, t))
        o, t = o[order], t[order]
        new = np.concatenate([[True], (t[1:] != t[:-1]) | (o[1:] != o[:-1])]) if len(t) else np.zeros(0, bool)
        o, t = o[new], t[new]
        _, back, times = np.unique(t, return_inverse=True, return_counts=True)
        times = times[back] if len(t) else np.zeros(0, np.int64)
        again = times > 1
        o, t, times = np.concatenate([o[again], owner[known]]), np.concatenate([t[again], tokens[known]]), np.concatenate([times[again], freq[known]])
        return _frame(_pack(set_part(o), o, t, times))

    packed = docs.select(text_or_empty(text_col)).mapInArrow(scatter, PACK_SCHEMA)
    return packed.groupBy("part").applyInPandas(count, PACK_SCHEMA)


def candidate_sets(shared: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Sets that can have a partner, with their rarest shared elements.

    ``(set, n, shared, rare, singles)``: ``shared`` holds all elements that
    other sets hold too, ``rare`` the rarest of them in a common order, enough
    for subsets of two; the first ``singles`` of these are enough for single
    elements.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        owner, tokens, freq = _unpack(rows)
        order = np.lexsort((tokens, freq, owner))
        owner, tokens, freq = owner[order], tokens[order], freq[order]
        edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            t, f = tokens[a:b], freq[a:b]
            n = int(t[0])
            keep = f > 0
            keep[1:] &= (t[1:] != t[:-1]) | (f[1:] != f[:-1])
            t, f = t[keep], f[keep]
            need = _need(n, share)
            if len(t) < need or (need == n and n * share[1] // share[0] == n):
                continue
            singles = len(t) - need + 1
            rare = t[: singles + 1].view(np.int64)
            out.append((int(owner[a]), n, np.sort(t).tobytes(), rare.tolist(), singles))
        return pd.DataFrame(out, columns=["set", "n", "shared", "rare", "singles"])

    return shared.groupBy("part").applyInPandas(run, "set long, n long, shared binary, rare array<long>, singles int")


def light_limit(candidates: DataFrame) -> int:
    """The set size from which list entries cost less than subsets.

    A light set writes a row for every subset of two of its rare elements.  A
    heavy one writes a row for every single element and is compared with the
    head of that element's list, which one common element alone may have
    brought together: two units an entry.  Both grow with the number of sets,
    not with the length of the lists.
    """
    width = F.size("rare").cast("double")
    # Sizes are summed in steps of a quarter of a doubling: a few dozen rows.
    step = F.floor(F.log2("n") * 4)
    rows = candidates.groupBy(step.alias("step")).agg(F.sum(width * (width - 1) / 2).alias("subsets"), F.sum(F.col("singles") * 2).alias("entries")).orderBy("step").collect()
    best = cost = sum(r["entries"] for r in rows)
    limit = 0
    for r in rows:
        cost += r["subsets"] - r["entries"]
        if cost < best:
            best, limit = cost, r["step"] + 1
    return int(np.ceil(2 ** (limit / 4))) if limit else 0


def candidate_clusters(spark: SparkSession, candidates: DataFrame, share: tuple[int, int]) -> DataFrame:
    """``(set, cluster)``: candidates connected by keys they share."""
    limit = light_limit(candidates)
    light = F.col("n") < limit
    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(x, y))))
    subsets = candidates.where(light).select("set", F.lit(2).alias("kind"), F.explode(pairs).alias("key"), F.lit(True).alias("heavy"))
    # Small sets just under the limit can still be partners of large ones.
    near = F.col("n") * share[1] >= F.lit(limit) * share[0]
    # Sets so small that one common element can link them have no subset of two in common.
    tiny = F.col("n") * share[0] <= share[1]
    lists = candidates.where(near | tiny).select("set", F.lit(1).alias("kind"), F.explode(F.slice("rare", F.lit(1), F.col("singles"))).alias("key"), (~light | tiny).alias("heavy"))
    keys = stored(spark, subsets.union(lists), "jaccard-keys")
    heads = keys.groupBy("kind", "key").agg(F.min("set").alias("head"), F.max("set").alias("last"), F.max("heavy").alias("heavy")).where("head < last and heavy").select("kind", "key", "head")
    links = keys.join(heads, ["kind", "key"]).select("set", "head").distinct()
    return connected_components(spark, links).select(F.col("node").alias("set"), F.col("component").alias("cluster"))


def _links(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join the components of a block; pairs need one side in ``asks``.

    Pairs whose components are joined already are not compared.
    """
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    flags = np.zeros(len(dense), np.int64)
    group = np.arange(len(sets))
    out = []
    # Sets with few elements of their own are the most central ones.
    for i in np.lexsort((names, sizes - lengths)):
        if not asks[i] or (group == group[i]).all():
            continue
        own = dense[starts[i] : starts[i] + lengths[i]]
        flags[own] = 1
        common = np.add.reduceat(flags[dense], starts)
        flags[own] = 0
        linked = (common * share[1] >= share[0] * (sizes + sizes[i] - common)) & (group != group[i])
        for j in np.flatnonzero(linked):
            if group[j] != group[i]:
                out.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return out


def _compare(cells: DataFrame, share: tuple[int, int], spread: int) -> DataFrame:
    """Links within every cell ``(cluster, a, b)``, several cells to a task."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        for _, cell in rows.groupby(["cluster", "a", "b"], sort=False):
            cell = cell.sort_values(["set", "asks"], ascending=[True, False]).drop_duplicates("set")
            sets = [np.frombuffer(s, np.uint64) for s in cell["shared"]]
            out += _links(cell["set"].to_numpy(), cell["n"].to_numpy(), sets, cell["asks"].to_numpy(), share)
        return pd.DataFrame(out, columns=["u", "v"], dtype="int64")

    task = F.pmod(F.xxhash64("cluster", "a", "b"), F.lit(spread))
    return cells.groupBy(task.alias("task")).applyInPandas(run, "u long, v long")


def cluster_links(spark: SparkSession, clusters: DataFrame, share: tuple[int, int], block: int) -> DataFrame:
    """Links that connect exactly the sets of a cluster that links connect.

    ``clusters`` has ``(set, n, shared, cluster)``.
    """
    counts = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"))
    blocks = F.ceil(F.col("sets") / block).cast("int")
    members = stored(spark, clusters.join(counts, "cluster").withColumn("blocks", blocks).withColumn("b", F.pmod(F.xxhash64("set"), "blocks").cast("int")), "jaccard-clusters")
    total = members.agg(F.count(F.lit(1)), F.max("blocks")).first()
    spread = max(1, -(-total[0] // block)) * 2
    asks = F.lit(True).alias("asks")
    # The first block meets every block of its cluster.
    meet = F.when(F.col("b") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("b"))
    first = members.select("cluster", F.lit(0).alias("a"), F.explode(meet).alias("b"), "set", "n", "shared", asks)
    links = stored(spark, _compare(first, share, spread), "jaccard-links")
    if (total[1] or 0) < 2:
        return links
    large = members.where("blocks > 1")
    joined = large.select("cluster", "set").join(connected_components(spark, links), F.col("node") == F.col("set"), "left").select("cluster", "set", F.coalesce("component", "set").alias("component"))
    sizes = joined.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    outside = joined.join(main, "cluster").where("component <> main").select("cluster", "set")
    outside = stored(spark, outside.join(large, ["cluster", "set"]), "jaccard-outside")
    groups = outside.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("groups"))
    left = outside.join(groups, "cluster").select("cluster", F.pmod(F.xxhash64("set", F.lit(1)), "groups").cast("int").alias("a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("b"), "set", "n", "shared", asks)
    right = large.join(groups, "cluster").select("cluster", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("a"), "b", "set", "n", "shared", F.lit(False).alias("asks"))
    cells = left.union(right)
    return links.union(stored(spark, _compare(cells, share, spread), "jaccard-links"))


def jaccard_components(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    share: tuple[int, int] = (80, 100),
    block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    A document's set holds its distinct shingles of ``words`` words (A-Z in
    lower case, words parted by ASCII white space), or its whole word sequence
    if it has fewer.  Two documents link when their sets' Jaccard similarity is
    at least ``share[0] / share[1]``; ``component_id`` is the smallest id that
    links reach, the own id included.

    A document without words (null, empty or white space) links with nothing
    and is its own component.  Rows that repeat an id are documents of their
    own.
    """
    docs = docs.select(id_col, text_col)
    sets = stored(spark, document_sets(docs, id_col, text_col, words), "jaccard-sets")
    named = sets.where("set is not null")
    n_sets, total = named.agg(F.approx_count_distinct("set"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = max(spark.sparkContext.defaultParallelism * 2, -(-total // SHINGLES_PER_TASK))
    shared = shared_elements(spark, docs, text_col, words, parts, frequent_shingles(sets, n_sets))
    candidates = stored(spark, candidate_sets(shared, share), "jaccard-candidates")
    clusters = candidate_clusters(spark, candidates, share)
    links = cluster_links(spark, candidates.select("set", "n", "shared").join(clusters, "set"), share, block)
    components = connected_components(spark, links)
    placed = named.select("id", "n", "set").join(components, F.col("node") == F.col("set"), "left").select("id", "n", F.coalesce("component", "set").alias("root"))
    placed = stored(spark, placed, "jaccard-placed")
    least = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    out = placed.join(least, "root").select("id", "n", "component_id")
    alone = sets.where("set is null").select("id", "n", F.col("id").alias("component_id"))
    return out.union(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")

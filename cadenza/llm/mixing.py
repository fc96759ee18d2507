"""Mix overlapping sources to target weights as a min-cost flow.

Documents are first summed by membership pattern (the set of sources they
belong to), so the flow problem has one supply per pattern and one quota per
source, however many documents there are.  Taking a pattern a first, second
or third time costs more each time, so the flow repeats text only where a
quota cannot be met otherwise.  The words a pattern has to give are then
taken from its documents in an order set by a seeded hash: whole passes first,
and for the rest the documents up to a cut in that order.  The cut is found
from histograms over hash ranges, never by sorting one source in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cadenza.llm.common import free_name
from cadenza.session import stored

HASH_BITS = 60
LEVEL_BITS = 12


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int) -> list[float]:
    """Split ``total`` by weight, no share above ``max_repeats`` times its size.

    What a capped source cannot take is shared again by weight among the
    others until none is above its cap.
    """
    caps = [max_repeats * s for s in sizes]
    out = [0.0] * len(sizes)
    open_, left = {i for i in range(len(sizes)) if weights[i] > 0}, float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > caps[i]}
        if not full:
            for i in open_:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = float(caps[i])
            left -= caps[i]
        open_ -= full
    return out


def route_flow(supply: Mapping[tuple, int], quotas: Mapping[object, int], max_repeats: int) -> dict[tuple, dict]:
    """Words each pattern gives each source, at the least total repetition cost.

    Every step sends words to a source from the reachable pattern whose next
    copy is cheapest; a pattern that already serves another source can be
    reached by rerouting what that source gets.  Such steps along cheapest
    paths keep the flow optimal.
    """
    serves: dict[object, list[tuple]] = {}
    for pattern in supply:
        for source in pattern:
            serves.setdefault(source, []).append(pattern)
    flow: dict[tuple, dict] = {p: {} for p in supply}
    used = dict.fromkeys(supply, 0)
    for source, quota in quotas.items():
        need = quota
        while need > 0:
            came: dict[tuple, tuple | None] = {}
            through: dict[tuple, object] = {}
            queue: list[tuple[object, tuple | None]] = [(source, None)]
            reached = {source}
            for at, after in queue:
                for p in serves.get(at, []):
                    if p in came:
                        continue
                    came[p], through[p] = after, at
                    for other, words in flow[p].items():
                        if words > 0 and other not in reached:
                            reached.add(other)
                            queue.append((other, p))
            spare = [p for p in came if supply[p] and used[p] < max_repeats * supply[p]]
            if not spare:
                break
            start = min(spare, key=lambda p: used[p] // supply[p])
            step = min(need, supply[start] - used[start] % supply[start])
            p = start
            while (back := came[p]) is not None:
                step = min(step, flow[back][through[p]])
                p = back
            used[start] += step
            p = start
            while p is not None:
                flow[p][through[p]] = flow[p].get(through[p], 0) + step
                if (back := came[p]) is not None:
                    flow[back][through[p]] -= step
                p = back
            need -= step
    return flow


def _cut(spark: SparkSession, sized: DataFrame, rest: DataFrame) -> DataFrame:
    """Per pattern, which documents give the words in ``rest``.

    These are the documents whose hash is below ``cut``, as many as fit, and
    the one at hash ``extra`` whose size fits best what is then still missing.
    Narrows the range of hashes holding the cut by 12 bits a level; the last
    range holds a handful of documents, which are then ranked one by one.
    """
    zero = F.lit(0).cast("long")
    found = rest.select("pattern", F.col("rest").cast("double").alias("rest"), zero.alias("low"))
    for level in range(1, 3):
        width = 1 << (HASH_BITS - LEVEL_BITS * level)
        inside = sized.join(F.broadcast(found), "pattern").where((F.col("order") >= F.col("low")) & (F.col("order") - F.col("low") < width << LEVEL_BITS))
        slot = F.floor((F.col("order") - F.col("low")) / width).cast("long")
        slots = inside.groupBy("pattern", "low", "rest", slot.alias("slot")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("pattern").orderBy("slot")) - F.col("words")
        at = slots.withColumn("before", before).where("before < rest").groupBy("pattern", "low", "rest").agg(F.max(F.struct("slot", "before")).alias("at"))
        found = at.select("pattern", (F.col("rest") - F.col("at.before")).alias("rest"), (F.col("low") + F.col("at.slot") * width).alias("low"))
        found = stored(spark, found, "mix-cut")
    width = 1 << (HASH_BITS - LEVEL_BITS * 2)
    last = sized.join(F.broadcast(found), "pattern").where((F.col("order") >= F.col("low")) & (F.col("order") - F.col("low") < width))
    last = last.groupBy("pattern", "low", "rest", "order").agg(F.sum("size").alias("size"))
    last = last.withColumn("upto", F.sum("size").over(Window.partitionBy("pattern").orderBy("order")))
    fits = F.col("upto") <= F.col("rest")
    cuts = last.groupBy("pattern", "low", "rest").agg(F.max(F.when(fits, F.col("order") + 1)).alias("up"), F.max(F.when(fits, F.col("upto"))).alias("got"))
    cuts = stored(spark, cuts.select("pattern", F.coalesce("up", "low").alias("cut"), (F.col("rest") - F.coalesce("got", F.lit(0))).alias("gap")), "mix-cut")
    miss = F.abs(F.col("size") - F.col("gap"))
    left = sized.join(F.broadcast(cuts), "pattern").where((F.col("order") >= F.col("cut")) & (miss < F.col("gap")))
    best = left.groupBy("pattern").agg(F.min(F.struct(miss.alias("miss"), "order"))["order"].alias("extra"))
    return cuts.join(best, "pattern", "left").select("pattern", "cut", "extra")


def source_weights(names: Sequence[str | None], cycle: Sequence[float] = (5, 2, 1)) -> dict:
    """Weights dealt to the sources in code-point order, null last, in a cycle."""
    ranked = sorted((n for n in names if n is not None), key=lambda n: n.encode("utf-8"))
    ranked += [None] if any(n is None for n in names) else []
    return {n: cycle[i % len(cycle)] for i, n in enumerate(ranked)}


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    size: str,
    sources: str,
    id_col: str = "doc_id",
    cycle: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``size`` names the column with a document's words, ``sources`` the column
    with its source, or an array of all sources it belongs to.  Returns
    ``(id, size, pattern, source_size, target, repeats, taken)``, one row per
    input row; ``source_size`` and ``target`` are those of the source (of all
    its sources together, for a document in several).  Null is a source of its
    own; an empty or null array counts as the null source.  A null size is 0,
    and documents of size 0 are never taken.  Rows that share an id are taken
    or left together.  Equal input and seed give an equal mix.  The table of
    patterns is solved on Spark's driver: it has one row per distinct set of
    sources.
    """
    kind = docs.schema[sources].dataType
    pattern = F.col(sources) if isinstance(kind, T.ArrayType) else F.array(F.col(sources).cast("string"))
    pattern = F.array_sort(F.array_distinct(F.coalesce(pattern, F.array(F.lit(None).cast("string")))))
    pattern = F.when(F.size(pattern) == 0, F.array(F.lit(None).cast("string"))).otherwise(pattern)
    order = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 64 - HASH_BITS)
    sized = stored(
        spark,
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), F.to_json(pattern, {"ignoreNullFields": "false"}).alias("pattern"), pattern.alias("names"), order.alias("order")),
        "mix-sizes",
    )
    rows = sized.groupBy("pattern", "names").agg(F.sum("size").alias("words")).orderBy("pattern").collect()
    supply = {tuple(r.names): int(r.words) for r in rows}
    by_source: dict = {}
    for names, words in supply.items():
        for name in names:
            by_source[name] = by_source.get(name, 0) + words
    weights = source_weights(list(by_source), cycle)
    ranked = list(weights)
    targets = dict(zip(ranked, share_targets([by_source[s] for s in ranked], [weights[s] for s in ranked], sum(supply.values()), max_repeats), strict=True))
    flow = route_flow(supply, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = []
    for r in rows:
        names, words = tuple(r.names), int(r.words)
        give = sum(flow[names].values())
        passes = give // words if words else 0
        plan.append((r.pattern, sum(by_source[n] for n in names), float(sum(targets[n] for n in names)), int(passes), int(give - passes * words)))
    schema = "pattern string, source_size long, target double, passes long, rest long"
    table = spark.createDataFrame(plan, schema)
    # One row per pattern, already held on the driver for the flow: small enough to send to every task.
    cuts = stored(spark, _cut(spark, sized, table.where("rest > 0")), "mix-cut")
    table = table.join(cuts, "pattern", "left")
    more = F.when((F.col("order") < F.col("cut")) | (F.col("order") == F.col("extra")), 1).otherwise(0)
    out = sized.join(F.broadcast(table), "pattern").withColumn("repeats", F.when(F.col("size") > 0, F.col("passes") + more).otherwise(0).cast("long"))
    return out.select(F.col("id").alias(id_col), "size", F.col("names").alias("pattern"), "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))


def take_copies(spark: SparkSession, docs: DataFrame, size: str, sources: str, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    Rows keep the columns of ``docs``.  Documents that the mix leaves out are
    absent; rows sharing an id get the same number of copies.
    """
    mixed = mix_sources(spark, docs, size, sources, id_col, **options)
    key, n = free_name(docs, "mix_id"), free_name(docs, "mix_copies")
    counts = mixed.where("repeats > 0").groupBy(F.col(id_col).alias(key)).agg(F.max("repeats").alias(n))
    joined = docs.join(counts, docs[id_col].eqNullSafe(F.col(key)))
    return joined.withColumn(n, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n)))).select(*docs.columns)

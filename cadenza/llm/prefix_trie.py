"""A trie of conversation prefixes with totals over subtrees.

Conversations that start with the same turns share the work on these turns.
The trie says how many share each prefix, and what sharing saves below it.

1. Each turn becomes a fixed-size code: a digest of role and text and the number
   of words.  A conversation is the codes of its turns in a row, so prefixes of
   conversations are prefixes of byte strings; equal conversations are counted
   once with their number.
2. Conversations are range-partitioned and sorted by their codes.  Each shard
   then holds a stretch of the trie and walks it with one path in memory.  A
   shard's first and last path may go on in other shards: their nodes, one for
   each turn, are *open*, all others are complete.
3. Time-forward processing: a shard's nodes, sorted by Spark in reverse level
   order, pass their subtree totals to their parents through a priority queue
   that spills.  Totals for open nodes leave the shard, are added up over the
   shards, and pass through the same processing once more.

Neither a prefix that a third of all conversations share nor a conversation
that many repeat is a problem: shards part at any point of the trie.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import text_or_empty, word_count
from cadenza.session import stored

# Bytes of a turn's code: 16 of the digest, 8 of the number of words.
CODE = 24
ROWS_PER_BATCH = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE_SCHEMA = (
    "shard int, ref long, parent_ref long, depth long, key binary, parent_key binary, conv_id {kind}, "
    "n_convs long, words long, ends_sha256 string, children long, leaves long, saved long"
)


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` new ones in memory.

    When it is full, its entries go as one sorted run to an unnamed file, which
    only this task can see and which ends with it.
    """

    def __init__(self, limit: int = 200_000):
        self.limit = limit
        self.inner: list[tuple] = []
        # The next entry of every run, with the run's number and file.
        self.runs: list[tuple] = []
        self.spilled = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.inner, entry)
        if len(self.inner) > self.limit:
            run = tempfile.TemporaryFile()
            for entry in sorted(self.inner):
                pickle.dump(entry, run)
            run.seek(0)
            self.inner, self.spilled = [], self.spilled + 1
            heapq.heappush(self.runs, (pickle.load(run), self.spilled, run))

    def _pop(self) -> tuple:
        if not self.runs or self.inner and self.inner[0] <= self.runs[0][0]:
            return heapq.heappop(self.inner)
        entry, number, run = self.runs[0]
        try:
            heapq.heapreplace(self.runs, (pickle.load(run), number, run))
        except EOFError:
            heapq.heappop(self.runs)
            run.close()
        return entry

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and give all entries that start with ``key``, the least there is."""
        while (self.inner and self.inner[0][: len(key)] == key) or (self.runs and self.runs[0][0][: len(key)] == key):
            yield self._pop()


def coded_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, code)`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    The code stands for role and text, null read as empty, and holds the number
    of words.  Rows without a ``conv_id`` go.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    # The role's length parts role and text.
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    code = F.concat(F.md5(whole.cast("binary")), F.lpad(F.hex(word_count(text)), 16, "0"))
    return turns.where("conv_id is not null").select("conv_id", "turn", code.alias("code"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, least id and digest of the ids of each run of equal ``seq``."""
    names = ["seq", "conv_id", "n", "ends_sha256"]
    seq, least, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for now, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if now != seq:
                if n:
                    done.append((seq, least, n, digest.hexdigest()))
                seq, least, n, digest = now, conv, 1, hashlib.sha256(str(conv).encode())
            else:
                n += 1
                digest.update(f",{conv}".encode())
        kind = batch.schema.field(1).type
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True) if done else [[]] * 4, [pa.binary(), kind, pa.int64(), pa.string()], strict=True)], names)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([seq], pa.binary()), pa.array([least], kind), pa.array([n], pa.int64()), pa.array([digest.hexdigest()])], names)


def distinct_sequences(spark: SparkSession, coded: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(path, conv_id, n, ends_sha256)`` for every different sequence of turns.

    Only a digest and the id of each conversation meet its equals, so many
    copies of one conversation make a long run of small rows, read as a stream.
    """
    codes = F.array_sort(F.collect_list(F.struct("turn", "code")))["code"]
    paths = coded.groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))
    bare = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
    paths = paths.union(bare.select("conv_id", F.lit("").cast("binary")))
    paths = stored(spark, paths.withColumn("seq", F.unhex(F.sha2("path", 256))), "trie-paths")
    kind = paths.schema["conv_id"].dataType.simpleString()
    ends = paths.select("seq", "conv_id").repartition("seq").sortWithinPartitions("seq", "conv_id").mapInArrow(_ends, f"seq binary, conv_id {kind}, n long, ends_sha256 string")
    first = ends.join(paths.select("conv_id", "path"), "conv_id")
    return stored(spark, first.select("path", "conv_id", "n", "ends_sha256"), "trie-sequences")


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths start with in common."""
    low, high = 0, min(len(a), len(b)) // CODE
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * CODE] == b[: middle * CODE]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a path, the empty one first."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for at in range(0, len(path), CODE):
        digest.update(path[at : at + CODE])
        keys.append(digest.digest())
    return keys


class _Node:
    __slots__ = ("conv", "depth", "ends", "key", "n", "parent", "parent_key", "ref", "words")

    def __init__(self, ref: int, parent: int | None, depth: int, words: int):
        self.ref, self.parent, self.depth, self.words = ref, parent, depth, words
        self.conv, self.n, self.ends, self.key, self.parent_key = None, 0, None, None, None

    def add(self, conv: int, n: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.n += n


def _stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard from its sorted sequences, children before parents.

    Nodes on the first and on the last path get a key: other shards may hold
    more of them.
    """
    shard = TaskContext.get().partitionId()
    stack: list[_Node] = []
    done: list[_Node] = []
    last, refs = None, 0

    def close() -> None:
        node = stack.pop()
        if stack:
            stack[-1].add(node.conv, node.n)
        done.append(node)

    def open_path(path: bytes) -> None:
        keys = _prefix_keys(path)
        for node in stack:
            node.key, node.parent_key = keys[node.depth], keys[node.depth - 1] if node.depth else None

    def batch() -> pa.RecordBatch:
        columns = {
            "shard": pa.array([shard] * len(done), pa.int32()),
            "ref": pa.array([x.ref for x in done], pa.int64()),
            "parent_ref": pa.array([x.parent for x in done], pa.int64()),
            "depth": pa.array([x.depth for x in done], pa.int64()),
            "key": pa.array([x.key for x in done], pa.binary()),
            "parent_key": pa.array([x.parent_key for x in done], pa.binary()),
            "conv_id": pa.array([x.conv for x in done], kind),
            "n_convs": pa.array([x.n for x in done], pa.int64()),
            "words": pa.array([x.words for x in done], pa.int64()),
            "ends_sha256": pa.array([x.ends for x in done], pa.string()),
        }
        columns |= dict.fromkeys(["children", "leaves", "saved"], pa.array([0] * len(done), pa.int64()))
        done.clear()
        return pa.RecordBatch.from_pydict(columns)

    for rows in batches:
        kind = rows.schema.field(1).type
        for path, conv, n, ends in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            shared = -1 if last is None else _shared_turns(last, path)
            while len(stack) > shared + 1:
                close()
            for depth in range(shared + 1, len(path) // CODE + 1):
                words = int.from_bytes(path[depth * CODE - 8 : depth * CODE], "big") if depth else 0
                stack.append(_Node(refs, stack[-1].ref if stack else None, depth, words))
                refs += 1
            if last is None:
                open_path(path)
            stack[-1].add(conv, n)
            stack[-1].ends = ends
            last = path
            if len(done) >= ROWS_PER_BATCH:
                yield batch()
    if last is not None:
        open_path(last)
        while stack:
            close()
        yield batch()


def pass_totals(nodes: DataFrame, ref: str, parent: str, keep_open: bool) -> DataFrame:
    """Add every node's subtree to its parent, within each partition.

    Partitions must be sorted in reverse level order: by falling ``depth``,
    then ``ref``.  Each node takes its children's totals from the queue and
    sends its own on.  With ``keep_open``, nodes with a key only collect what
    their complete children send.
    """
    names = nodes.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            columns = [batch.column(names.index(c)).to_pylist() for c in (ref, parent, "depth", "key", "n_convs", "words", "children", "leaves", "saved")]
            totals = []
            for own, above, depth, key, n, words, children, leaves, saved in zip(*columns, strict=True):
                for sent in queue.take((-depth, own)):
                    children, leaves, saved = children + 1, leaves + sent[2], saved + sent[3]
                if key is None or not keep_open:
                    leaves, saved = leaves if children else 1, saved + (n - 1) * words
                    if above is not None:
                        queue.push((1 - depth, above, leaves, saved))
                totals.append((children, leaves, saved))
            fresh = dict(zip(("children", "leaves", "saved"), (pa.array(c, pa.int64()) for c in (zip(*totals, strict=True) if totals else [[]] * 3)), strict=True))
            yield pa.RecordBatch.from_arrays([fresh.get(c, batch.column(i)) for i, c in enumerate(names)], names)

    return nodes.mapInArrow(run, nodes.schema)


def prefix_trie(spark: SparkSession, coded: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different start of a conversation.

    ``coded`` comes from :func:`coded_turns`; turns are ordered by ``turn``
    (null first), those with equal numbers by their code.  ``conversations``
    may name more ids in ``conv_id``: they have no turns and end at the root.

    Returns ``conv_id`` (the smallest id with this start; together with
    ``depth`` it names the node), ``depth`` in turns, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` over the subtree (words not processed again if every
    shared turn is processed once), and ``ends_sha256`` (digest of the ids of
    conversations that end here, ascending, with commas between).  Without
    conversations there is no row.
    """
    sequences = distinct_sequences(spark, coded, coded if conversations is None else conversations)
    schema = NODE_SCHEMA.format(kind=sequences.schema["conv_id"].dataType.simpleString())
    shards = sequences.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_stretch, schema)
    nodes = stored(spark, pass_totals(shards.sortWithinPartitions(F.desc("depth"), "ref"), "ref", "parent_ref", True), "trie-nodes")

    # The nodes that shards may share: twice the length of a path for each shard.
    parts = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "children", "leaves", "saved")]
    merged = parts.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"), *sums)
    merged = merged.repartition(1).sortWithinPartitions(F.desc("depth"), "key")
    shared = stored(spark, pass_totals(merged, "key", "parent_key", False), "trie-shared")

    whole = nodes.where("key is null")
    homes = parts.select("shard", "ref", "key").join(shared.select("key", "conv_id"), "key").select("shard", "ref", "conv_id")
    homes = whole.select("shard", "ref", "conv_id").union(homes).select("shard", F.col("ref").alias("parent_ref"), F.col("conv_id").alias("parent_conv_id"))
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    ]
    return whole.join(homes, ["shard", "parent_ref"]).select(*columns).union(shared.join(above, "parent_key", "left").select(*columns))

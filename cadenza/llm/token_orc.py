"""Token ids in ORC files, sorted by document id.

Each file holds a range of document ids in ascending order.  The ids are an
integer column, which ORC stores run-length encoded; row indexes and Bloom
filters on the document id let a reader skip stripes and row groups, and
stripes are read in parallel.  Every row also keeps its offset within its
file, so a document's place in the whole token stream follows from one sum per
file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.bpe import SPLIT_PATTERN, PieceCache, text_blocks
from cadenza.llm.common import text_or_empty

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}

# Pre-tokens encoded in one call.
PARTS_AT_ONCE = 1000
# Words of Latin letters, digits and signs, with line feeds inside at most: all
# versions of Unicode agree on what a letter is among them.
LATIN_WORD = r"[!-~\u00a1-\u024f](?:[\n!-~\u00a1-\u024f]*[!-~\u00a1-\u024f])?"

# Words a worker remembers: about two hundred megabytes.
REMEMBERED_WORDS = 1_000_000

_workers: dict[bytes, PieceCache] = {}


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level pieces."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable, strict=True)) | {b: 256 + i for i, b in enumerate(others)}


def _encoder(definition: bytes) -> PieceCache:
    """The worker's tokenizer, kept between tasks."""
    if definition not in _workers:
        _workers.clear()
        tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        tokenizer.encode_special_tokens = True
        # The same model for words that are cut into pre-tokens already.
        bare = json.loads(definition) | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        parts_tokenizer = Tokenizer.from_str(json.dumps(bare))
        split, latin, characters = regex.compile(SPLIT_PATTERN), regex.compile(LATIN_WORD).fullmatch, _byte_characters()

        def encode(texts: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        starts_word = np.zeros(tokenizer.get_vocab_size(), bool)
        starts_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith(chr(characters[32]))]] = True

        def encode_words(words: list[str]) -> list[bytes]:
            # These words come apart again at the tokens that start with a space;
            # the others are encoded one by one.
            plain = [w for w in words if w.isascii() and w.isalpha() or latin(w)]
            parts = []
            for word in plain:
                if word.isalpha():
                    parts.append(" " + word)
                else:
                    parts += split.findall(" " + word)
            parts = "\0".join(parts).encode("utf-8").decode("latin-1").translate(characters).split(chr(characters[0])) if parts else []
            ids = [np.array(parts_tokenizer.encode_batch_fast([parts[i : i + PARTS_AT_ONCE]], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4") for i in range(0, len(parts), PARTS_AT_ONCE)]
            flat = np.concatenate([np.empty(0, "<u4"), *ids])
            data, edges = flat.tobytes(), [*(4 * np.flatnonzero(starts_word[flat])).tolist(), 4 * len(flat)]
            out = dict(zip(plain, (data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)), strict=True))
            odd = [w for w in words if w not in out]
            out.update(zip(odd, encode([" " + w for w in odd]), strict=True))
            return [out[w] for w in words]

        _workers[definition] = PieceCache(encode, REMEMBERED_WORDS, encode_words)
    return _workers[definition]


def write_tokens(spark: SparkSession, docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path``.

    Files follow each other in ascending document id, and so do the rows in
    each.  Columns: ``doc_id``, ``file_offset`` (ids before the document in
    its file), ``n_tokens`` (with the end id) and ``ids``.  A null or empty
    text has the end id alone.  Strings that look like special tokens are
    ordinary text.  Rows with a null id come first; rows sharing an id follow
    each other, ordered by their text.  The tokenizer must be a byte-level BPE
    that splits words at spaces.
    """
    with open(tokenizer_path, "rb") as f:
        sent = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(sent.value)
        end, offset = np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1).to_pylist()):
                ids = [x + end for x in encode(block)]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(counts)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), pa.array(offset + ends - counts), pa.array(counts), lists], ["doc_id", "file_offset", "n_tokens", "ids"])
                at += len(ids)
                offset += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    out = ordered.mapInArrow(run, f"doc_id {kind}, file_offset long, n_tokens long, ids array<int>")
    out.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from files of :func:`write_tokens`.

    ``start`` counts the ids of all documents before this one.  A filter on
    ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    tokens = spark.read.orc(path).withColumn("file", F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long"))
    # One row per file.
    sizes = tokens.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    starts = np.concatenate([[0], np.cumsum([r["n"] for r in sizes])]).tolist()
    files = spark.createDataFrame([(r["file"], int(s)) for r, s in zip(sizes, starts, strict=False)], "file long, file_start long")
    return tokens.join(F.broadcast(files), "file").select("doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids")

"""Byte-level BPE encoding and decoding with a generated sentencepiece model.

A rank file lists byte strings in merge order.  :func:`serialise_model` turns
it into a sentencepiece BPE model: every byte becomes one printable character,
every piece is scored by its negative rank, and text is not normalised.  The
split pattern's matches (pre-tokens) are encoded one by one, as the ranks
prescribe; decoding maps the ids back to their bytes.

Text repeats its words, so each Python worker remembers the ids of pieces of
text that stand between single spaces and looks most of them up.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cadenza.llm.common import free_name, text_or_empty

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space after white space and before more of it or the end of the
# text: only there can a pre-token reach across a space that starts a piece.
_RUN = regex.compile(r"\s (?:\s|\Z)")
# Pieces a worker remembers: about a hundred megabytes.
REMEMBERED_PIECES = 500_000
_CHARACTERS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a file with a base64 token and its rank a line."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[i] for i in range(len(tokens))]


def _as_characters(data: bytes) -> str:
    """One character per byte, none of them white space."""
    return data.decode("latin-1").translate(_CHARACTERS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with the given tokens as ids 0, 1, ..."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_characters(token), score=-float(rank), type=model.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PieceCache:
    """Encodes texts by remembered pieces between single spaces.

    ``encode`` takes a list of strings and gives their ids as little-endian
    32-bit integers.  A text is cut before every single space; the piece keeps
    that space in front.  The split pattern starts a new pre-token at each
    such space, so the ids of the pieces joined are the ids of the text.
    Texts where a space stands between two other white-space characters, or
    after one at the end, are encoded whole.  ``encode_words``, where given, encodes words each with a
    space in front.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = REMEMBERED_PIECES, encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.encode, self.limit = encode, limit
        self.encode_words = encode_words or (lambda words: encode([" " + w for w in words]))
        self.inner: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [None if _RUN.search(text) else text.split(" ") for text in texts]
        unseen: set[str] = set()
        for words in split:
            unseen.update(words[1:] if words else ())
        known = self.inner
        missing = list(unseen.difference(known))
        fresh = dict(zip(missing, self.encode_words(missing), strict=True))
        if len(known) < self.limit:
            known.update(fresh)
        elif fresh:
            # The common words came early and are remembered; the rest serves this call only.
            known = {w: known[w] for w in unseen.difference(fresh)} | fresh
        heads = self.encode([text if words is None else words[0] for text, words in zip(texts, split, strict=True)])
        return [head if words is None else head + b"".join([known[w] for w in words[1:]]) for head, words in zip(heads, split, strict=True)]


def text_blocks(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


_workers: dict[bytes, PieceCache] = {}


def _encoder(model: bytes, tokens: list[bytes], pattern: str) -> PieceCache:
    """The worker's encoder for a model, kept between tasks."""
    if model not in _workers:
        _workers.clear()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = {token: i.to_bytes(4, "little") for i, token in enumerate(tokens)}
        split = regex.compile(pattern)

        def encode(texts: list[str]) -> list[bytes]:
            found = [[match.encode("utf-8") for match in split.findall(text)] for text in texts]
            parted = list({match for matches in found for match in matches if match not in known})
            ids = processor.encode([_as_characters(match) for match in parted], num_threads=1)
            fresh = {match: np.array(x, "<u4").tobytes() for match, x in zip(parted, ids, strict=True)}
            return [b"".join([known.get(match) or fresh[match] for match in matches]) for matches in found]

        _workers[model] = PieceCache(encode)
    return _workers[model]


def encode_texts(spark: SparkSession, docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` added.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.  A
    null or empty text has no tokens.  No special tokens are added or
    recognised.  Where ``docs`` already has such a column, the new one gets an
    underscore in front.  The vocabulary is read on Spark's driver and sent to
    the tasks.
    """
    tokens = read_ranks(ranks_path)
    sent = spark.sparkContext.broadcast((serialise_model(tokens), tokens))
    columns = docs.columns
    text, added = free_name(docs, "bpe_text"), [free_name(docs, "n_tokens"), free_name(docs, "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*sent.value, pattern)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(len(columns)).to_pylist()):
                ids = encode(block)
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                kept = [column.slice(at, len(ids)) for column in batch.columns[: len(columns)]]
                yield pa.RecordBatch.from_arrays([*kept, counts, pa.array(ids, pa.binary())], [*columns, *added])
                at += len(ids)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{added[0]}` long", f"`{added[1]}` binary"]
    return docs.select("*", text_or_empty(text_col).alias(text)).mapInArrow(run, ", ".join(fields))


def decode_tokens(spark: SparkSession, encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded`` added: the bytes the ids stand for.

    ``decoded`` replaces ``ids_col``'s text exactly when the ids encode whole
    texts.  Null ids give null.
    """
    sent = spark.sparkContext.broadcast(read_ranks(ranks_path))
    columns = encoded.columns
    place, added = columns.index(ids_col), free_name(encoded, "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sent.value
        for batch in batches:
            data = [None if ids is None else b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*columns, added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema] + [f"`{added}` binary"]
    return encoded.mapInArrow(run, ", ".join(fields))

"""Corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import bpe, exact_dedup, jaccard_join, line_dedup, mixing, page_text, quality, token_orc, url_rules, whitening
from cadenza.llm.common import read_documents, text_or_empty, tokenizer_file, word_count
from cadenza.session import work_dir

END_ID = 2


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document.

    Sources weigh 5, 2, 1 in turn and share as many words as the corpus has;
    no document is taken more than three times.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    mixed = mixing.mix_sources(spark, docs, "size", "source")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(spark, docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of their decoding."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    encoded = bpe.encode_texts(spark, docs, ranks).drop("text")
    decoded = bpe.decode_tokens(spark, encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _list_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        data = lists.values.to_numpy().astype("<i4", copy=False)
        ends = lists.offsets.to_numpy()
        crc = [zlib.crc32(np.ascontiguousarray(data[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC and read places and checksums back."""
    path = work_dir(spark, "token-ids")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    token_orc.write_tokens(spark, docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_orc.read_tokens(spark, path).mapInArrow(_list_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return jaccard_join.jaccard_components(spark, docs, words=4, share=(85, 100))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return exact_dedup.mark_copies(spark, docs)


# Which sites a crawl may use: hosts with their subdomains, and paths in them.
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by the url rules, its own or that of its aliases."""
    pages = read_documents(spark, tables_dir, "pages")
    judged = url_rules.judge_urls(spark, pages.select("page_id", "url"), url_rules.declared_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality scores from the co-trained classifier."""
    docs = read_documents(spark, tables_dir)
    model = quality.fit_quality(spark, docs, read_documents(spark, tables_dir, "labels"))
    return quality.score_quality(spark, docs, model).select("doc_id", "text_score", "page_score", "score", "keep")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the sixteen strongest components, whitened."""
    return whitening.whiten(spark, read_documents(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without its host's template."""
    pages = read_documents(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.main_text(spark, pages).select("page_id", "url", "text", "n_chars")

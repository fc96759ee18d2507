"""From raw documents to token ids: five stages, each one corpus operator.

Every stage takes the documents its predecessor kept and the folder of tables,
and returns documents with the same columns; the last one adds token ids.
Between stages the documents are written as Parquet in the shared work folder
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import bpe, jaccard_join, line_dedup, mixing, quality
from cadenza.llm.common import free_name, read_documents, text_or_empty, tokenizer_file, word_count
from cadenza.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier does not reject."""
    model = quality.fit_quality(spark, docs, read_documents(spark, sf_dir, "labels"))
    scored = quality.score_quality(spark, docs, model)
    return scored.where(F.col(scored.columns[-1])).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    The first document with such a line keeps it, so that one of many copies
    stays whole.  A document of nothing but dropped lines is dropped.
    ``n_chars`` follows the text.
    """
    kept = line_dedup.drop_repeated_lines(spark, docs, keep_first=True)
    bare = F.col(kept.columns[-1]) > 0
    out = kept.where(~bare | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return out.withColumn("n_chars", F.when(bare, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Documents are near-duplicates when they share 80% of their five-word
    shingles.
    """
    groups = jaccard_join.jaccard_components(spark, docs)
    key = free_name(docs, "first_id")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col(key)), "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    size = free_name(docs, "mix_size")
    sized = docs.withColumn(size, word_count(text_or_empty()))
    return mixing.take_copies(spark, sized, size, "source").drop(size)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their byte-level BPE token ids."""
    return bpe.encode_texts(spark, docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

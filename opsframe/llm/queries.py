"""The operators of this package applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import bpe, html, licenses, lm, packing, ranking, simhash, substrings, topk, warc
from opsframe.session import job_output_dir
from opsframe.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"),
                          tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"), F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as read back from the WARC archives that they are written to."""
    path = job_output_dir(spark, "pages")
    warc.write_pages(read_table(spark, root, "pages"), path)
    number = lambda uri: F.regexp_extract(uri, r"(-?\d+)>$", 1).cast("long")
    return warc.read_records(spark, path).select(
        number("record").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), number("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document or line already has."""
    return substrings.remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "text", "removed_spans", "kept_in")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = lm.score(read_table(spark, root, "documents"), held_out)
    return found.withColumnRenamed("id", "doc_id")


def tokenized_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's BPE tokens and of the text that they decode to."""
    ranks_path = ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read_table(spark, root, "documents"), ranks_path), ranks_path)
    return decoded.select(F.col("id").alias("doc_id"), F.expr("length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return topk.nearest(vectors, vectors.where("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = read_table(spark, root, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return html.main_text(pages, "page").select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices inside documents."""
    return licenses.find_licenses(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, common words counting less."""
    found = ranking.rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

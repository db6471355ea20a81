"""WARC archives of web pages, written and read in parallel.

A WARC file can only be read record by record from its start, since a payload
may hold what looks like the start of a record. Tasks therefore read the file in
splits and note for every possible record where the next one would begin.
Pointer jumping from the file's start then finds the real ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.session import job_output_dir, shared_dir

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html", min_revisit_bytes: int = 1000,
                date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record for each page to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    of largest id is stored and the others are revisits of it. A null payload is
    empty. Pages without an id are stored in full.
    """
    spark = pages.sparkSession
    page = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("about:blank")), r"\s", "%20").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    page = page.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    stored = (page.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    # Written first, so that the planner knows how few they mostly are and need not move the payloads.
    copies_path = job_output_dir(spark, "stored-payloads")
    stored.write.parquet(copies_path)
    page = page.join(spark.read.parquet(copies_path), "digest", "left").withColumn("revisit", F.coalesce(F.expr("id <> stored_id"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    "size", F.lit(BREAK), F.when(~F.col("revisit"), F.col("payload")).otherwise(""))
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:page:"),
                                          "stored_id", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http")))
    records = page.withColumn("http", http).select(F.concat(F.lit(MAGIC), fields, F.lit(BREAK), "http").alias("value"))
    records.write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between the magic words, with the ``file``, the ``block`` it starts in and its bytes."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?mi)^" + name + rb": *(.*?)\r?$", head)
    return found and found[1].decode(errors="replace")


def _candidate(piece: bytes) -> dict:
    """What a piece says as the start of a record; ``length`` is null if it can't be one."""
    head, gap, body = piece.partition(BREAK.encode())
    size = _field(head, rb"Content-Length")
    if not gap or not size or not size.isdigit():
        return {}
    length = len(head) + len(gap) + int(size) + len(BREAK)
    http, _, payload = body.partition(BREAK.encode())
    kind = _field(head, rb"WARC-Type")
    found = {"length": length, "kind": kind, "record": _field(head, rb"WARC-Record-ID"),
             "refers_to": _field(head, rb"WARC-Refers-To"), "http_start": len(head) + len(gap) + len(http) + len(BREAK)}
    if kind == "revisit":  # its payload is told, not stored
        digest, told = _field(head, rb"WARC-Payload-Digest"), _field(http, rb"Content-Length")
        found |= {"digest": digest and digest.removeprefix("sha1:"), "payload_bytes": told and int(told)}
    elif length == len(piece):
        payload = payload[:-len(BREAK)]
        found |= {"digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload)}
    return found


def _scan(batches: Iterator[pa.RecordBatch], look: bool) -> Iterator[pa.RecordBatch]:
    """Number the bytes of each block's pieces; with ``look`` say what they may be, else return them."""
    place, at = None, 0
    for batch in batches:
        files, blocks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for file, block, piece in zip(files, blocks, batch.column(2).to_pylist()):
            if place != (file, block):
                place, at = (file, block), 0
            rows.append({"file": file, "block": block, "inner": at, "size": len(piece) + len(MAGIC)}
                        | (_candidate(piece) if look else {"value": piece}))
            at += len(piece) + len(MAGIC)
        yield pa.RecordBatch.from_pylist(rows, CANDIDATE if look else PIECE)


PLACE = [("file", pa.string()), ("block", pa.int64()), ("inner", pa.int64()), ("size", pa.int64())]
PIECE = pa.schema([*PLACE, ("value", pa.binary())])
CANDIDATE = pa.schema([*PLACE, ("length", pa.int64()), ("kind", pa.string()), ("record", pa.string()),
                       ("refers_to", pa.string()), ("http_start", pa.int64()), ("digest", pa.string()),
                       ("payload_bytes", pa.int64())])


def reachable(candidates: DataFrame) -> DataFrame:
    """Those (``file``, ``at``) that following ``next`` from the file's first candidate leads to.

    Each step doubles the length of the jumps. A task holds two numbers for each
    candidate of a file; WARC files are split at about 1 GB by convention.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        at, ahead = (table[name].to_numpy() for name in ("at", "next"))
        order = np.argsort(at)
        at = at[order]
        # The end of the chain, and all that leads nowhere, jumps to the last place.
        jump = np.searchsorted(at, ahead[order])
        jump[np.append(at, -1)[jump] != ahead[order]] = len(at)
        jump = np.append(jump, len(at))
        reached = np.zeros(len(jump), bool)
        reached[0] = True
        while (jump[reached] < len(at)).any():
            reached[jump[reached]] = True
            jump = jump[jump]
        return pa.table({"file": pa.array([key[0].as_py()] * int(reached[:-1].sum())), "at": at[reached[:-1]]})

    return candidates.select("file", "at", "next").groupBy("file").applyInArrow(run, "file string, at long")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed WARC files in ``path``.

    Columns: ``record`` (its URI), ``kind``, ``refers_to``, ``payload_bytes`` and
    ``digest`` (SHA-1 in hex) of the full payload, which revisits only refer to.
    """
    shared_dir(spark)
    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in CANDIDATE)
    found = _pieces(spark, path).mapInArrow(lambda b: _scan(b, look=True), kinds).checkpoint()
    # A block's pieces follow those of the blocks before it.
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("total"))
    ahead = blocks.select("file", "block", (F.sum("total").over(
        Window.partitionBy("file").orderBy("block")) - F.col("total")).alias("ahead"))
    placed = found.join(ahead, ["file", "block"]).withColumn("at", F.col("ahead") + F.col("inner"))
    possible = placed.where("length is not null").withColumn("next", F.expr(f"at + length + {len(MAGIC)}"))
    real = possible.join(reachable(possible), ["file", "at"]).checkpoint()
    whole = real.where("digest is not null")
    # Payloads that hold the magic word lie in several pieces; only those are read again.
    parted = real.where("digest is null").select("file", F.col("at").alias("start"), "next", "http_start",
                                                 "record", "kind", "refers_to")
    starts = real.select("file", "at", F.col("at").alias("start"))
    owner = F.last("start", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    members = (placed.select("file", "block", "inner", "at").join(starts, ["file", "at"], "left")
               .withColumn("start", owner).join(parted, ["file", "start"]))
    # Written first, so that the planner knows its size: mostly it is empty.
    parted_path = job_output_dir(spark, "parted-payloads")
    members.write.parquet(parted_path)
    members = spark.read.parquet(parted_path)
    values = _pieces(spark, path).mapInArrow(
        lambda b: _scan(b, look=False), "file string, block long, inner long, size long, value binary")
    joined = values.join(members, ["file", "block", "inner"]).groupBy(
        "file", "start", "http_start", "record", "kind", "refers_to").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    magic = f"X'{MAGIC.encode().hex()}'"
    payload = joined.withColumn("all", F.expr(
        f"aggregate(slice(parts, 2, size(parts)), parts[0].value, (whole, p) -> whole || {magic} || p.value)")).withColumn(
        "payload", F.expr(f"substring(all, int(http_start + 1), int(length(all) - http_start - {len(BREAK)}))"))
    columns = ["record", "kind", "refers_to", "payload_bytes", "digest"]
    return whole.select(columns).union(payload.select(
        "record", "kind", "refers_to", F.length("payload").cast("long"), F.sha1("payload")))

"""Web pages as sharded WARC archives, written the same way on every run.

Pages are sorted by id and dealt to shards whose limits come from the ids
alone; within a shard a new file begins when the compressed size reaches its
bound.  Headers and digests are made anew.  Files go through Spark's own text
writer, which writes under temporary names and publishes whole files only, on
any file system that Spark can reach; a manifest, written last, lists them.

The text writer puts a separator after every row.  A compressed record ends
with its length in four bytes, low byte first, so its last byte is zero for
any record below 16 MiB: the separator is that zero, and larger records are
followed by an empty compressed member, which readers skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.sources.tables import read_table

#: Bytes of payload for each shard, which one task writes, and compressed bytes
#: at which it begins a new file.
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Shard limits are quantiles of about so many ids for each shard, drawn by hash.
IDS_PER_SHARD = 200
CREATED = "2024-01-01T00:00:00Z"


#: Header field of a record whose page has no id.
NO_ID = "X-Page-Without-ID"


def _record_id(page_id: int | None, digest: bytes) -> str:
    """A URN that holds the start of the payload's digest and the page's id, or zero."""
    text = digest[:8].hex() + ((page_id or 0) % 2**64).to_bytes(8, "big").hex()
    return f"<urn:uuid:{text[:8]}-{text[8:12]}-{text[12:16]}-{text[16:20]}-{text[20:]}>"


def _page_id(record_id: str) -> int:
    value = int(record_id[10:-1].replace("-", "")[16:], 16)
    return value - 2**64 if value >= 2**63 else value


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, created: str = CREATED) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    digest = hashlib.sha1(payload).digest()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id, digest)}", f"WARC-Date: {created}",
            "WARC-Target-URI: " + (quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank")]
    if page_id is None:
        head.append(f"{NO_ID}: 1")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
    head += ["Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member that ends with a zero byte, without that byte."""
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]


def _shard_limits(pages: DataFrame, shards: int) -> np.ndarray:
    """Ids at which a new shard begins."""
    total = pages.count()
    every = max(1, total // (IDS_PER_SHARD * shards))
    ids = pages.select("page_id").filter("page_id IS NOT NULL").filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).toArrow().column(0).to_numpy()
    return np.unique(np.quantile(ids, np.arange(1, shards) / shards, method="lower")) if shards > 1 and len(ids) else np.zeros(0, np.int64)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page (page_id, url, html) below the new folder
    ``folder`` and return the manifest (path, length).

    A null html is an empty payload.  Of pages with the same payload of at
    least ``min_revisit_bytes`` bytes, the one with the largest id is a
    response and the others refer to it; repeated rows of that id are
    responses too, and so are pages without an id.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    size = F.octet_length("html").cast("long")
    digests = pages.select("page_id", size.alias("size"), F.sha1("html").alias("digest"))
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    same = digests.filter(F.col("size") >= min_revisit_bytes)
    largest = same.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = same.join(largest, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    total = digests.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    limits = spark.sparkContext.broadcast(_shard_limits(digests, shards))

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits.value, ids.to_numpy(), side="right").astype(np.int32))

    nothing = F.lit(None)
    rows = pages.select("page_id", F.sha1("html").alias("digest"), F.lit(1).alias("kind"), nothing.cast("long").alias("refers_to"), "url", "html").unionByName(
        revisits.select("page_id", "digest", F.lit(0).alias("kind"), "refers_to", nothing.cast("string").alias("url"), nothing.cast("binary").alias("html")))
    rows = rows.withColumn("shard", shard(F.coalesce("page_id", F.lit(-(2**63))))).repartition(int(shards), "shard").sortWithinPartitions("shard", "page_id", "digest", "kind", "url")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refers, number, written, current, place = (None, None, None), 0, 0, None, 0
        for batch in batches:
            out, names = [], []
            for page_id, digest, kind, refers_to, url, html, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:  # stands before the rows of the page that it is about
                    refers = (page_id, digest, refers_to)
                    continue
                if own != current or written >= FILE_BYTES:
                    number, written, current = number + 1 if own == current else 0, 0, own
                packed = _member(warc_record(page_id, url, html, refers[2] if refers[:2] == (page_id, digest) else None))
                written += len(packed) + 1
                out.append(packed)
                names.append(f"pages-{own:06d}-{number:04d}")
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(names, pa.string()), pa.array(range(place, place + len(out)), pa.int64())], ["record", "archive", "place"])
            place += len(out)

    packed = rows.mapInArrow(pack, "record binary, archive string, place long").sortWithinPartitions("archive", "place")
    packed.select(F.col("record").cast("string").alias("value"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(f"{folder}/archives")
    manifest = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/archives").select("path", "length", F.regexp_extract("path", "archive=([^/]+)", 1).alias("archive"))
    manifest.write.json(f"{folder}/manifest")
    return manifest


def _records(packed: bytes) -> Iterator[bytes]:
    """The records of a file, unpacked a step at a time: what follows a member
    comes back as a copy, which must not be the whole rest of the file."""
    at, step = 0, 1 << 14
    while at < len(packed):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(packed):
                raise ValueError("the last record of the file is cut off")
            parts.append(member.decompress(packed[at : at + step]))
            at += step
        at = min(at, len(packed)) - len(member.unused_data)
        if data := b"".join(parts):
            yield data


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record below a folder that write_archives has made.
    A record whose payload does not match its digest raises an error."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("content"):
                out = []
                for record in _records(packed.as_py()):
                    head, _, block = record.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = block[:-4].partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    out.append((None if NO_ID in fields else _page_id(fields["WARC-Record-ID"]), int(http.rsplit(b": ", 1)[1]), digest, fields["WARC-Type"],
                                _page_id(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None, fields["WARC-Target-URI"], payload if fields["WARC-Type"] == "response" else None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/archives").select("content")
    return files.mapInArrow(parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def page_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as archives below the shared checkpoint folder and
    read back what was written."""
    target = new_scratch_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

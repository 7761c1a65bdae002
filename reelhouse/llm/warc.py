"""Write pages as WARC files that come out the same in every run, and read them back.

Pages are ordered by page_id and cut into ranges of about equal size.  Each range has a task of its
own, which writes it into files of limited compressed size, under temporary names, and renames each file
when it is complete.  A manifest, written last, lists the finished files; readers open only
those, so what a failed attempt leaves behind is never read.  Reading takes a task per range too.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

FILE_BYTES = 16 << 20
RANGE_BYTES = 64 << 20
ROWS_PER_PART = 100_000
LEAST_REVISIT_BYTES = 1000
#: What the format demands as a date where nobody knows when a page was fetched.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "range int, file string, first_page long, records long, bytes long"


def store_address(folder: str) -> str:
    """``folder`` as Arrow names it: Spark also writes file:/x for file:///x and s3a: for s3:."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", folder))


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path there."""
    return fs.FileSystem.from_uri(store_address(folder))


def range_starts(sizes: DataFrame) -> list[int]:
    """The smallest page_id of every range but the first, from page_id and size.

    The running size decides, not how the rows happen to be distributed: the same pages always
    give the same ranges.  The list takes 8 bytes for each ``RANGE_BYTES`` of pages, 12 MB for 100 TB.
    """
    parts = written(sizes.repartitionByRange(sizes.count() // ROWS_PER_PART + 1, "page_id")
                    .withColumn("part", F.spark_partition_id()), "page-sizes")
    before = F.sum("of_part").over(Window.orderBy("part")) - F.col("of_part")
    starts = (parts.groupBy("part").agg(F.sum("size").alias("of_part"))
              .select("part", before.alias("start")))
    upto = F.col("start") + F.sum("size").over(Window.partitionBy("part").orderBy("page_id"))
    firsts = (parts.join(starts, "part").withColumn("range", F.floor(upto / RANGE_BYTES))
              .where("page_id is not null").groupBy("range").agg(F.min("page_id").alias("first")))
    return sorted(r["first"] for r in firsts.where("range > 0").collect())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           copy: int = 0, date: str = UNKNOWN_DATE) -> bytes:
    """A response record, or a revisit, which names another page and leaves the payload out.

    ``copy`` tells records of the same page_id apart.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}{f':{copy}' if copy else ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class RollingFiles:
    """Files of one range: a new one begins when the current one reaches ``FILE_BYTES``."""

    def __init__(self, folder: str, number: int):
        self.store, self.folder = open_store(folder)
        self.number, self.file, self.done = number, None, []
        self.last, self.copy = None, 0

    def copies_before(self, page_id: int | None) -> int:
        """How many records of this page_id came right before; those of a page are neighbours."""
        self.copy = self.copy + 1 if self.last == (page_id,) else 0
        self.last = (page_id,)
        return self.copy

    def add(self, page_id: int | None, content: bytes) -> None:
        if self.file is None:
            self.name = f"pages-{self.number:05d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.file = self.store.open_output_stream(self.temporary, compression=None)
            self.first, self.records = page_id, 0
        self.file.write(gzip.compress(content, 6, mtime=0))
        self.records += 1
        if self.file.tell() >= FILE_BYTES:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            size = self.file.tell()
            self.file.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.number, self.name, self.first, self.records, size))
            self.file = None


def with_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html and refers_to: the largest page_id with the same, not too short html."""
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha2(F.encode("html", "UTF-8"), 256), F.octet_length("html")
    originals = written(
        full.where(size >= LEAST_REVISIT_BYTES).groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "original"), "originals")
    again = F.when((size >= LEAST_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("original")),
                   F.col("original"))
    return full.join(originals, digest == originals["digest"], "left").select(
        "page_id", "url", F.col("html"), again.alias("refers_to"))


def write_warc(pages: DataFrame, folder: str, date: str = UNKNOWN_DATE) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the manifest.

    Null html is an empty payload.  Of pages with equal html of at least 1000 bytes, the one
    with the largest page_id holds it and the others revisit that one.  Pages without page_id
    come first.  Rows that repeat a page_id are all written, as records with ids of their own.
    ``date`` is when the pages were fetched.
    """
    starts = range_starts(pages.select("page_id", (F.coalesce(F.octet_length("html"), F.lit(0))
                                                   + 500).cast("long").alias("size")))
    store, path = open_store(folder)
    store.create_dir(path)
    limits = pages.sparkSession.sparkContext.broadcast(np.array(starts, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(
            limits.value, ids.fillna(0).to_numpy(np.int64), "right")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = None
        for batch in batches:
            for number, page_id, url, html, refers_to in batch.itertuples(index=False):
                if files is None or number != files.number:
                    if files:
                        yield finished(files)
                    files = RollingFiles(folder, number)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                files.add(page_id, record(page_id, url, html.encode(), refers_to,
                                          files.copies_before(page_id), date))
        if files:
            yield finished(files)

    def finished(files: RollingFiles) -> pd.DataFrame:
        files.close()
        rows = pd.DataFrame(files.done, columns=["range", "file", "first_page", "records", "bytes"])
        return rows.astype({"first_page": "Int64"})
    rows = with_revisits(pages).select(range_of("page_id").alias("range"), "page_id", "url", "html",
                                       F.col("refers_to").cast("string").alias("refers_to"))
    manifest = (rows.repartitionById(len(starts) + 1, F.col("range"))
                .sortWithinPartitions("page_id", "url", "html").mapInPandas(write, MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one at a time."""
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record that the manifest's files hold.

    Returns page_id, url, payload_bytes, payload_digest (SHA-1, lower-case hex), record_type,
    refers_to and html (null for revisits).  Size and digest are those of the full payload,
    for revisits as their headers give them; for responses they are taken from the payload.
    """
    def page(uri: str) -> int | None:
        number = uri.strip("<>").split(":")[2]
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for name in (name for batch in batches for name in batch["file"]):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw:
                for fields, block in read_records(gzip.GzipFile(fileobj=raw)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(http.rpartition(b": ")[2]) if revisit else len(payload)
                    digest = (b32decode(fields["WARC-Payload-Digest"][5:]) if revisit
                              else sha1(payload).digest())
                    rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size,
                                 digest.hex(), fields["WARC-Type"],
                                 page(fields["WARC-Refers-To"]) if revisit else None,
                                 None if revisit else payload.decode()))
                    held += len(block)
                    if held >= FILE_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [part.split()[0] for part in columns.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    columns = ("page_id long, url string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long, html string")
    ranges = (manifest.agg(F.max("range")).first()[0] or 0) + 1
    return (manifest.repartitionById(ranges, F.col("range")).select("file")
            .mapInPandas(read, columns))

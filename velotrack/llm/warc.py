"""Writing and reading web archives with an index of their records.

Tasks write gzip-compressed WARC files, one member per record, and return where each record lies.
That index is what readers start from: records are selected there, and only their byte ranges are
read, neighbouring ones together.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.llm.shared import small_side
from velotrack.workspace import checkpointed

#: Payloads below this many bytes are always stored in full.
SMALLEST_REVISIT = 100
#: Ranges at most this far apart are read at once, up to that many bytes.
GAP, LARGEST_READ = 1 << 16, 1 << 23
#: Bytes of an archive that one task reads at a time.
SECTION = 1 << 24
INDEX = ("file string, offset long, length long, page_id long, url string, payload_digest string, "
         "record_type string")
RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
          "refers_to long, payload binary")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _filesystem(folder: str) -> tuple[FileSystem, str]:
    """Arrow's file system for ``folder``, whose address may have Spark's names for S3."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record: an HTTP response, or its header alone if an equal payload is stored elsewhere."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id),
            "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    if revisit:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile":
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` but the URL; a payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    response = warc["warc-type"] == "response"
    if response and sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {warc['warc-record-id']}")
    return {"page_id": _page_of(warc["warc-record-id"]), "record_type": warc["warc-type"],
            "payload_digest": digest, "payload_bytes": int(_headers(http)["content-length"]),
            "refers_to": _page_of(warc.get("warc-refers-to")), "payload": payload if response else None}


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return the index of the records.

    ``folder`` must be reachable from every executor, by a path or a URI that Arrow knows. Of rows
    with equal payloads of at least 100 bytes, those with the smallest id are responses and the
    others revisits of it. A NULL page is an empty payload, and a NULL id is never the smallest.

    Each task attempt writes a file of its own, so the index only names files that are complete.
    Files of failed attempts stay behind unnamed.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    stored = checkpointed(
        rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 AND first IS NOT NULL").select("digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        filesystem, path = _filesystem(folder)
        filesystem.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        offset = 0
        with filesystem.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index: dict[str, list] = {field.split()[0]: [] for field in INDEX.split(", ")}
                for page_id, url, content, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                    revisit = first is not None and page_id != first
                    member = gzip.compress(record(page_id, url, content, digest, first, revisit, date), 5,
                                           mtime=0)
                    out.write(member)
                    kind = "revisit" if revisit else "response"
                    for column, value in zip(index.values(), (name, offset, len(member), page_id, url,
                                                              digest, kind)):
                        column.append(value)
                    offset += len(member)
                yield pa.RecordBatch.from_pydict(index, schema=_arrow(INDEX))

    placed = rows.join(small_side(stored), "digest", "left")
    return checkpointed(placed.select("page_id", "url", "payload", "digest", "first")
                        .mapInArrow(write, INDEX))


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in groups that are read at once."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[0]["file"]
                      or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP
                      or row["offset"] + row["length"] > group[0]["offset"] + LARGEST_READ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, with their payloads; revisits have none.

    Filter the index first to read only a selection. Files are spread over the tasks in sections of
    ``SECTION`` bytes, and a task holds one range of at most a few megabytes, or one record, at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _filesystem(folder)
        for group in _ranges(row for batch in batches for row in batch.to_pylist()):
            start = group[0]["offset"]
            with filesystem.open_input_file(f"{path}/{group[0]['file']}") as file:
                data = file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            found = []
            for row in group:
                at = row["offset"] - start
                found.append(parse_record(gzip.decompress(data[at:at + row["length"]]))
                             | {"url": row["url"]})
            yield pa.RecordBatch.from_pylist(found, schema=_arrow(RECORD))

    # The index is far smaller than the archives, so the number of tasks follows from the bytes to read.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // SECTION + index.sparkSession.sparkContext.defaultParallelism
    ordered = index.select("file", "offset", "length", "url").repartition(
        tasks, "file", F.floor(F.col("offset") / SECTION))
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)

"""Byte-level BPE: texts to token ids and back, with very long texts spread over tasks.

A long text is cut into overlapping chunks, which are split into pre-tokens in parallel. Where the
splits of two neighbouring chunks first share a boundary in their overlap, they agree from there on,
so the text can be cut there. The pieces between the cuts are encoded in parallel and give the same
ids as the whole text. Token ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.workspace import checkpointed

#: The split pattern that belongs to the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of a chunk, and of its overlap with the next one. Shorter texts are one chunk.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: From this length on, white space is split here: the tokenizer's own pattern matcher runs out of stack on it.
LONG_SPACE = 100_000


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})


def load_ranks(df: DataFrame, path: str) -> Broadcast:
    """The rank file at ``path``, read by the driver and sent to the executors (about a megabyte)."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``. Names of special tokens are ordinary text."""
    if len(text) < LONG_SPACE or not regex.search(rf"\s{{{LONG_SPACE}}}", text):
        return encoding.encode_ordinary(text)
    return [i for piece in regex.finditer(SPLIT, text) for i in encoding._encode_single_piece(piece.group())]


def _slices(batches: Iterator[pa.RecordBatch], cuts_of, size_of) -> Iterator[pa.RecordBatch]:
    """One row ``(key, at, text)`` for each part of each text, one at a time."""
    for batch in batches:
        for row in batch.to_pylist():
            for at, end in zip(cuts := cuts_of(row), [*cuts[1:], None]):
                text = row["text"][at:size_of(at, end)]
                yield pa.RecordBatch.from_pydict({"key": [row["key"]], "at": [at], "text": [text]})


def boundaries(text: str, start: int, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where the chunk ``text`` at ``start`` may be cut, within the overlaps at its start and its end.

    A cut lies behind a pre-token that does not end in white space, since the pattern looks ahead
    from white space. A pre-token within two characters of the end of ``text`` may be cut short.
    """
    head, tail = [], []
    for match in regex.finditer(SPLIT, text):
        end = match.end()
        if end + 2 <= len(text) and not text[end - 1].isspace():
            if end <= overlap:
                head.append(start + end)
            elif end > chunk:
                tail.append(start + end)
    return head, tail


def _cuts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``key, cuts``: where each long text is cut, its start first.

    Past an overlap without a common boundary no later chunk is known to be split like the whole text,
    so the rest of such a text stays in one piece.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _slices(batches, lambda row: list(range(0, len(row["text"]), chunk)),
                       lambda at, _: at + chunk + overlap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [boundaries(text, at, chunk, overlap) for at, text in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["key", "at", "head", "tail"])

    chunks = (texts.mapInArrow(slices, "key long, at long, text string").repartition("key", "at")
              .mapInArrow(scan, "key long, at long, head array<long>, tail array<long>"))
    in_text = Window.partitionBy("key").orderBy("at")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    cut = F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(shared)
    agreed = F.max(F.col("cut").isNull()).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    return (chunks.select("key", "at", cut.alias("cut")).select("key", "cut", (~agreed).alias("agreed"))
            .where("agreed").groupBy("key").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))


def _encode_long(texts: DataFrame, encode_column, chunk: int, overlap: int) -> DataFrame:
    """``key, ids`` of the long texts ``(key, text)``."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _slices(batches, lambda row: row["cuts"], lambda _, end: end)

    pieces = (texts.join(_cuts(texts, chunk, overlap), "key")
              .mapInArrow(slices, "key long, at long, text string").repartition("key", "at"))
    ids = pieces.select("key", "at", F.hex(encode_column("text")).alias("ids"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "ids"))), lambda piece: piece["ids"])
    return ids.groupBy("key").agg(F.unhex(F.array_join(in_order, "")).alias("ids"))


def encode_texts(docs: DataFrame, ranks: Broadcast, text_col: str = "text", ids_col: str = "token_ids",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the packed token ids of each text in a new binary column ``ids_col``.

    A NULL text is encoded like an empty one, to no ids. Rows and their other columns stay as they
    are, repeated rows included. Texts of more than ``chunk`` characters are spread over tasks.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([np.array(token_ids(encoding, text or ""), "<u4").tobytes()
                         for text in texts.to_pylist()], pa.binary())

    is_long = F.coalesce(F.char_length(text_col) > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn(ids_col, encoded(F.col(text_col)))
    long = checkpointed(docs.where(is_long).select(F.struct("*").alias("row"), F.col(text_col).alias("text"),
                                                   F.monotonically_increasing_id().alias("key")))
    if long.isEmpty():
        return short
    ids = _encode_long(long.select("key", "text"), encoded, chunk, overlap)
    return short.unionByName(long.join(ids, "key").select("row.*", F.col("ids").alias(ids_col)))


def decoded_bytes(ids: Column | str, ranks: Broadcast) -> Column:
    """The bytes that packed ``ids`` stand for, one token after the other. NULL stays NULL."""

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([None if p is None else encoding.decode_bytes(np.frombuffer(p, "<u4").tolist())
                         for p in packed.to_pylist()], pa.binary())

    return decoded(ids)

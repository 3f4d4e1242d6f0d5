"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SequenceLengths:
    """The permitted sequence lengths in UTF-8 bytes, and what a sequence of a length costs.

    A sequence costs its length, padding included, plus ``quadratic`` times the squared length for
    attention. Each piece takes ``separator`` bytes more than its text.
    """

    permitted: tuple[int, ...] = (2048, 4096, 8192, 16384, 32768)
    quadratic: float = 1 / 131072
    separator: int = 1

    def cost(self, length: int) -> float:
        return length + self.quadratic * length * length

    def smallest(self, used: int) -> int:
        return min(length for length in self.permitted if length >= used)


@dataclass
class Bin:
    capacity: int
    used: int = 0
    pieces: list[int] = field(default_factory=list)


def cut(text: bytes, longest: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the pieces of ``text``, none over ``longest`` bytes or inside a character."""
    pieces, start = [], 0
    while start < len(text):
        end = min(start + longest, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append((start, end))
        start = end
    return pieces


def pack(sizes: list[int], lengths: SequenceLengths) -> list[Bin]:
    """Put pieces of the given sizes into bins: largest first, each where the least space is left.

    A piece that fits nowhere opens the bin size with the least cost per byte that the pieces still
    to come can fill. At the end each bin shrinks to the smallest permitted length that holds it.
    """
    bins: list[Bin] = []
    spaces: list[tuple[int, int]] = []  # free bytes and number of every open bin, sorted
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest, least = sum(sizes), min(sizes, default=0)
    for i in order:
        size = sizes[i]
        rest -= size
        at = bisect_left(spaces, (size, -1))
        if at < len(spaces):
            free, number = spaces.pop(at)
        else:
            def cost_per_byte(length: int) -> float:
                free = length - size
                return lengths.cost(length) / (size + (min(free, rest) if free >= least else 0))

            free = min((c for c in lengths.permitted if c >= size), key=cost_per_byte)
            number = len(bins)
            bins.append(Bin(free))
        bins[number].pieces.append(i)
        bins[number].used += size
        if free - size >= least:
            insort(spaces, (free - size, number))
    for packed in bins:
        packed.capacity = lengths.smallest(packed.used)
    return bins


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lengths: SequenceLengths = SequenceLengths()) -> DataFrame:
    """One row per piece of a document, with the training sequence it belongs to.

    ``sequence_id`` and ``sequence_length`` name the sequence, ``position`` is the piece's first
    byte in it, and ``start`` its first byte in the document. ``text`` is the piece. A document
    longer than the longest sequence is cut between characters; all others stay whole. A NULL or
    empty text has no piece, and a repeated row is packed as often as it occurs.

    Each task packs its rows one Arrow batch at a time, so its memory is bounded and no text is
    shuffled. Only the last sequences of a batch can be partly empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, sequence_id long, sequence_length int, position int, "
              "start long, n_bytes int, text string")
    longest = max(lengths.permitted) - lengths.separator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            pieces = [(row, *span) for row, text in enumerate(texts) for span in cut(text, longest)]
            bins = pack([end - start + lengths.separator for _, start, end in pieces], lengths)
            rows, places = [], []
            for packed in bins:
                position = 0
                for i in packed.pieces:
                    row, start, end = pieces[i]
                    rows.append(row)
                    places.append((number, packed.capacity, position, start, end - start,
                                   texts[row][start:end].decode("utf-8", "surrogatepass")))
                    position += end - start + lengths.separator
                number += 1
            columns = list(zip(*places)) or [()] * 6
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                names=[id_col, "sequence_id", "sequence_length", "position", "start", "n_bytes", "text"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)

"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers split the same bytes. Where a token of each ends at the same byte, the tokens since
the last such place form a group, and all tokens of a group are linked. Texts are tokenised as a
whole. Shared ends that lie before a token with a leading space on both sides then split a text into
short windows. The same windows return again and again, so the groups and links of a window are
worked out once and remembered by its token ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.llm import shared
from velotrack.llm.byte_bpe import SPLIT, token_ids
from velotrack.workspace import checkpointed, new_work_dir

#: Windows that a task remembers at most; then it begins anew.
WINDOWS = 200_000
#: Characters of the texts that are aligned at once.
BLOCK_CHARS = 1 << 20
#: A pair of ids is one number: the first id shifted by this many bits, plus the second.
ID_BITS = 20
ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Tokenizer:
    """A tokenizer's ids for a text, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens])
        self.spaced = np.array([token[:1] == b" " for token in tokens])


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Visible characters of Latin-1 stand for themselves, all other bytes for the characters from
    U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_tokenizer(vocabulary: bytes) -> Tokenizer:
    """The tokenizer of a byte-level BPE vocabulary in JSON, for texts with a space put before them.

    The ids of such a vocabulary rise in merge order, so they serve as ranks. Special tokens are
    ordinary text.
    """
    content = json.loads(vocabulary)
    special = {token["content"] for token in content["added_tokens"]}
    as_byte = byte_characters()
    ranks = {bytes(map(as_byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Tokenizer(lambda text: token_ids(encoding, " " + text), tokens)


@lru_cache(maxsize=2)
def piece_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer of a SentencePiece model, which puts a space before a text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
              for i in range(pieces.vocab_size()) for piece in [pieces.id_to_piece(i)]]
    return Tokenizer(pieces.encode, tokens)


def common_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rising numbers ``a`` are in ``b``, and the other way round."""
    in_a, in_b = np.zeros((2, max(a.max(initial=0), b.max(initial=0)) + 1), bool)
    in_a[a] = in_b[b] = True
    return in_b[a], in_a[b]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


def interleave(a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The first part of ``a``, the first part of ``b``, the second part of ``a`` and so on."""
    mixed = np.empty(len(a) + len(b), a.dtype)
    starts = (sizes_a + sizes_b).cumsum() - sizes_a - sizes_b
    mixed[ranges(starts, sizes_a)] = a
    mixed[ranges(starts + sizes_a, sizes_b)] = b
    return mixed


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


class Aligner:
    """Aligns texts under two tokenizers and remembers the windows it has seen.

    Texts are handled in blocks. As both sides hold the same bytes, the tokens of a block are one long
    sequence on each side, and every text begins with a window of its own.
    """

    def __init__(self, first: Tokenizer, second: Tokenizer) -> None:
        self.first, self.second = first, second
        # How a token is written: followed by a comma, or by what ends its side of a group.
        self.written = [f"{i}{end}" for side, last in ((first, "|"), (second, ";"))
                        for end in (",", last) for i in range(len(side.tokens))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        # Groups and links of each window, and the linked pairs of all windows one after the other.
        self.sizes, self.links = array("q"), array("q", [0])
        self.pairs, self.times = array("q"), array("q")

    def learn(self, a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> None:
        """Align new windows, given by their ids on both sides, and remember them."""
        last_a, last_b = common_places(self.first.lengths[a].cumsum(), self.second.lengths[b].cumsum())
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        groups = np.add.reduceat(last_a, starts_of(sizes_a), dtype=np.int64)
        written = interleave(a + last_a * len(self.first.tokens), in_a,
                             b + last_b * len(self.second.tokens) + 2 * len(self.first.tokens), in_b)
        words = list(map(self.written.__getitem__, written.tolist()))
        ends = (sizes_a + sizes_b).cumsum().tolist()
        self.groups += ["".join(words[i:end]) for i, end in zip([0, *ends], ends)]
        # Each distinct id of a group's one side is linked with each of the other.
        left, m = np.unique(group_a << ID_BITS | a, return_counts=True)
        right, n = np.unique(group_b << ID_BITS | b, return_counts=True)
        group = left >> ID_BITS
        per_group = np.bincount(right >> ID_BITS)
        others = ranges(starts_of(per_group)[group], per_group[group])
        mask = (1 << ID_BITS) - 1
        pairs = np.repeat(left & mask, per_group[group]) << ID_BITS | right[others] & mask
        links = np.add.reduceat(np.bincount(group) * per_group, starts_of(groups))
        self.pairs.frombytes(pairs.tobytes())
        self.times.frombytes((np.repeat(m, per_group[group]) * n[others]).tobytes())
        self.links.frombytes((links.cumsum() + self.links[-1]).tobytes())
        self.sizes.frombytes(groups.tobytes())

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the windows that ``a`` and ``b`` consist of, and the tokens of ``a`` where they begin."""
        spaced_a, spaced_b = np.flatnonzero(self.first.spaced[a]), np.flatnonzero(self.second.spaced[b])
        lengths_a, lengths_b = self.first.lengths[a], self.second.lengths[b]
        in_a, in_b = common_places(starts_of(lengths_a)[spaced_a], starts_of(lengths_b)[spaced_b])
        from_a, from_b = spaced_a[in_a], spaced_b[in_b]
        sizes_a, sizes_b = np.diff(from_a, append=len(a)), np.diff(from_b, append=len(b))
        # A window's key is the tuple of its ids, those of b as negative numbers, packed to bytes.
        ids = interleave(a.astype(np.int32), sizes_a, ~b.astype(np.int32), sizes_b).tobytes()
        ends = (4 * (sizes_a + sizes_b).cumsum()).tolist()
        keys = [ids[i:end] for i, end in zip([0, *ends], ends)]
        known, new = self.known, []
        numbers = list(map(known.get, keys))
        for place, number in enumerate(numbers):
            if number is None:
                key = keys[place]
                if key not in known:
                    known[key] = len(known)
                    new.append(place)
                numbers[place] = known[key]
        if new:
            self.learn(a[ranges(from_a[new], sizes_a[new])], sizes_a[new],
                       b[ranges(from_b[new], sizes_b[new])], sizes_b[new])
        return np.array(numbers), from_a

    def linked(self, numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct ``(text, pair)`` that windows link, and how often."""
        links = np.frombuffer(self.links, np.int64)
        sizes = links[numbers + 1] - links[numbers]
        places = ranges(links[numbers], sizes)
        keys = np.repeat(text, sizes) << 2 * ID_BITS | np.frombuffer(self.pairs, np.int64)[places]
        order = keys.argsort()
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(np.frombuffer(self.times, np.int64)[places[order]], firsts)
        return keys[firsts] >> 2 * ID_BITS, keys[firsts] & ((1 << 2 * ID_BITS) - 1), times

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The columns of ``ALIGNMENT`` for a block of texts."""
        if len(self.known) > WINDOWS:
            self.forget()
        tokens: tuple[list, list] = ([], [])
        counts = np.zeros((2, len(texts)), np.int64)
        for i, text in enumerate(texts):
            if text:
                # The byte-level side alters nothing, so only the other one's bytes are compared.
                ids = self.first.encode(text), self.second.encode(text)
                if b"".join(map(self.second.tokens.__getitem__, ids[1])) == b" " + text.encode():
                    for side in (0, 1):
                        tokens[side].append(np.array(ids[side]))
                        counts[side, i] = len(ids[side])
        used = np.flatnonzero(counts[0])
        written = [""] * len(texts)
        groups, links, sizes = np.zeros((3, len(texts)), np.int64)
        pairs = times = np.zeros(0, np.int64)
        if len(used):
            numbers, begins = self.windows(*map(np.concatenate, tokens))
            starts = np.searchsorted(begins, starts_of(counts[0, used]))
            groups[used] = np.add.reduceat(np.frombuffer(self.sizes, np.int64)[numbers], starts)
            words = list(map(self.groups.__getitem__, numbers.tolist()))
            for i, start, end in zip(used.tolist(), starts.tolist(), [*starts[1:].tolist(), None]):
                written[i] = "".join(words[start:end])[:-1]
            text, pairs, times = self.linked(numbers, np.repeat(used, np.diff(starts, append=len(numbers))))
            sizes = np.bincount(text, minlength=len(texts))
            links[used] = np.add.reduceat(times, starts_of(sizes)[used])
        offsets = pa.array(np.append(starts_of(sizes), len(pairs)), pa.int32())
        return pa.StructArray.from_arrays(
            [*map(pa.array, (*counts, groups, links, written)),
             pa.ListArray.from_arrays(offsets, pairs), pa.ListArray.from_arrays(offsets, times)],
            [field.split()[0] for field in ALIGNMENT.split(", ")])


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """``texts`` in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@lru_cache(maxsize=2)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(byte_level_tokenizer(vocabulary), piece_tokenizer(model))


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The aligned tokens of every text under a byte-level vocabulary (a) and a SentencePiece model (b).

    Returns ``id_col`` and, for each row: the numbers of tokens, groups and links; ``groups``, written
    ``a1,a2|b1;a3|b2,b3``; the linked ``pairs`` of ids (see ``ID_BITS``) and how many ``times`` each is
    linked. A NULL or empty text has no tokens, nor has one that either tokenizer alters, so that the
    bytes of its tokens are not a space and the text.

    Both files are read by the driver and sent to the executors; they take about two megabytes.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_path, "rb") as vocabulary, open(model_path, "rb") as model:
        files = context.broadcast((vocabulary.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            start = 0
            for block in _blocks(batch.column(1)):
                ids = batch.column(0).slice(start, len(block))
                yield pa.RecordBatch.from_arrays([ids, *aligner.align(block).flatten()], names)
                start += len(block)

    schema = T.StructType([docs.select(id_col).schema[0], *T.StructType.fromDDL(ALIGNMENT)])
    names = schema.names
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _scored(links: DataFrame, scores: DataFrame) -> DataFrame:
    """``links`` with the score of their pair.

    The most frequent pairs are sent to all executors, up to a fixed number. What remains is joined
    by a shuffle; each of those pairs is rare.
    """
    if scores.count() <= shared.BROADCAST_ROWS:
        return links.join(F.broadcast(scores), "pair", "left")
    frequent = scores.orderBy(F.desc("docs"), "pair").limit(shared.BROADCAST_ROWS)
    found = links.join(F.broadcast(frequent), "pair", "left")
    missing = F.col("docs").isNull() & F.col("pair").isNotNull()
    return found.where(~missing).unionByName(found.where(missing).select(links.columns).join(scores, "pair"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge the links of :func:`align_tokens` by how many rows of ``aligned`` have the same pair linked.

    ``pairs`` and ``times`` are replaced by ``n_best``, the links whose pair is in the most rows of all
    pairs with the same first id, ties included, and ``count_sum``, those numbers of rows summed over
    the links. The alignment is stored once below the checkpoint folder.
    """
    folder = new_work_dir(aligned.sparkSession, "token-alignment")
    (aligned.select(F.struct(*(c for c in aligned.columns if c not in ("pairs", "times"))).alias("row"),
                    F.monotonically_increasing_id().alias("key"), "pairs", "times").write.parquet(folder))
    stored = aligned.sparkSession.read.parquet(folder)
    counts = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    of_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    scores = checkpointed(counts.withColumn("best", F.col("docs") == F.max("docs").over(of_first)))
    links = stored.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = _scored(links, scores).groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return stored.select("row", "key").join(sums, "key", "left").select(
        "row.*", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")))

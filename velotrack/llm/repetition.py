"""Quality rules on repetition inside a document.

A suffix array over the words of a text brings equal passages side by side. The longest
common prefixes of its neighbours are the maximal repeated passages. The rules limit the share
of the text that such passages cover and the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velotrack.llm.shared import map_batches, words

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "repeated_words long, longest_repeat long")
#: Words whose suffixes are sorted together; a longer text is sorted alone.
BATCH_WORDS = 100_000


@dataclass(frozen=True)
class RepetitionLimits:
    """When a text counts as repetitive.

    ``passage_words``: the shortest repeated passage that counts as covered text.
    ``covered``: the largest allowed share of words inside such passages.
    ``longest``: the most words a single repeated passage may have.
    ``min_words`` and ``window_share``: a text needs that many words, and at most that share of
    them may lie in three-word windows that occur twice or more.
    """

    passage_words: int = 10
    covered: float = 0.3
    longest: int = 200
    min_words: int = 50
    window_share: float = 0.5


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring from there that also starts elsewhere.

    ``symbols`` holds dense integers. Suffixes are ranked by prefix doubling: each round sorts only
    the suffixes that still share their first ``width`` symbols with another. The ranks of each
    round then give the common prefix of neighbours in the suffix array, from wide to narrow.
    """
    n = len(symbols)
    lengths = np.zeros(n, np.int64)
    if n < 2:
        return lengths
    counts = np.bincount(symbols)
    rank = (np.cumsum(counts) - counts)[symbols].astype(np.int32)
    rounds, width = [rank], 1
    active = np.flatnonzero(counts[symbols] > 1)
    while active.size:
        follow = active + width
        after = np.where(follow < n, rank[np.minimum(follow, n - 1)].astype(np.int64) + 1, 0)
        key = rank[active].astype(np.int64) * (n + 1) + after
        order = np.argsort(key)
        active, key = active[order], key[order]
        parent = rank[active]
        group = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        whole = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        sizes = np.diff(np.append(group, len(key)))
        rank = rank.copy()
        rank[active] = (parent + np.repeat(group, sizes)
                        - np.repeat(whole, np.diff(np.append(whole, len(key)))))
        rounds.append(rank)
        active = active[np.repeat(sizes > 1, sizes)]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    near = np.flatnonzero(rounds[0][suffixes[:-1]] == rounds[0][suffixes[1:]])
    left, right = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[rounds[level][a[inside]] == rounds[level][b[inside]]]
        common[same] += 1 << level
    np.maximum.at(lengths, left, common)
    np.maximum.at(lengths, right, common)
    return lengths


def covered_positions(lengths: np.ndarray, shortest: int) -> np.ndarray:
    """Which positions lie in the union of the repeated passages of ``shortest`` symbols or more."""
    at = np.arange(len(lengths))
    ends = np.where(lengths >= shortest, at + lengths, 0)
    return np.maximum.accumulate(ends) > at if len(at) else np.zeros(0, bool)


def _repeats(texts: list[list[bytes]], passage_words: int) -> list[tuple[int, int, int]]:
    """Words in repeated three-word windows, words in repeated passages and the longest passage.

    Words of different texts get different symbols, so no passage reaches across texts.
    """
    symbols, used, bounds = [], 0, [0]
    for text in texts:
        number = dict(zip(distinct := dict.fromkeys(text), range(used, used + len(distinct))))
        symbols.extend(map(number.__getitem__, text))
        used += len(distinct)
        bounds.append(len(symbols))
    if not symbols:
        return [(0, 0, 0)] * len(texts)
    lengths = repeat_lengths(np.array(symbols, np.int64))
    windows = np.append(0, np.cumsum(covered_positions(lengths, 3)))
    passages = np.append(0, np.cumsum(covered_positions(lengths, passage_words)))
    return [(int(windows[b] - windows[a]), int(passages[b] - passages[a]),
             int(lengths[a:b].max()) if b > a else 0)
            for a, b in zip(bounds, bounds[1:])]


def _measure(texts: list[str | None], passage_words: int) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {name.split()[0]: [] for name in MEASURES.split(", ")}
    waiting: list[list[bytes]] = []
    size = 0

    def flush() -> None:
        for window, passage, longest in _repeats(waiting, passage_words):
            out["n_repeat_words"].append(window)
            out["repeated_words"].append(passage)
            out["longest_repeat"].append(longest)
        waiting.clear()

    for text in texts:
        found = words(text)
        out["n_words"].append(len(found))
        out["word_chars"].append(len(b"".join(found).decode("utf-8", "surrogatepass")))
        out["n_symbols"].append(sum(map((text or "").count, SYMBOLS)))
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        if size + len(found) > BATCH_WORDS:
            flush()
            size = 0
        waiting.append(found)
        size += len(found)
    flush()
    return out


def judge(texts: list[str | None], limits: RepetitionLimits) -> dict[str, list]:
    """The measures of every text, whether it fails the basic rules, and whether it is kept.

    A NULL or empty text has no words and fails.
    """
    found = _measure(texts, limits.passage_words)
    at = {name: np.array(values, np.int64) for name, values in found.items()}
    failed = ((at["n_words"] < limits.min_words)
              | (at["n_repeat_words"] > limits.window_share * at["n_words"]))
    repetitive = ((at["repeated_words"] > limits.covered * at["n_words"])
                  | (at["longest_repeat"] > limits.longest))
    return found | {"base_failed": failed, "kept": ~failed & ~repetitive}


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per row of ``docs``: its id and what ``judge`` finds in its text.

    Repeated rows get equal results. Other columns are not read, so their names cannot clash.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    measured = map_batches(
        docs.select(id_col, text_col),
        f"id {id_type}, {MEASURES}, base_failed boolean, kept boolean",
        lambda ids, texts: {"id": ids} | judge(texts, limits))
    return measured.withColumnRenamed("id", id_col)


def drop_repetitive(docs: DataFrame, text_col: str = "text",
                    limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(text_col).to_pylist(), limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)

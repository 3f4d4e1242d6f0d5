"""A quality classifier on averaged subword vectors.

A text is the average of learned vectors, one for each of its words, of the character n-grams
inside them and of direct word repeats, all hashed into a fixed number of buckets. A softmax layer turns the average into a
probability. Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.llm.shared import map_batches, words
from velotrack.workspace import checkpointed

BUCKETS = 1 << 16
_BASE = np.uint64(0x100000001B3)
#: The feature of a word that repeats the one before it.
_AGAIN = np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the labelled rows that the model is fitted on, ``sample_bytes`` their features."""

    sample: int = 6000
    sample_bytes: int = 1 << 28
    dimensions: int = 8
    epochs: int = 12
    rate: float = 4.0
    seed: int = 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words, 3- and 4-byte n-grams and repeats, and each bucket's share."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint16), np.zeros(0, np.float32)
    line = np.frombuffer(b" " + b" ".join(found) + b" ", np.uint8).astype(np.uint64)
    space = line == 32
    starts = np.flatnonzero(space)[:-1]
    place = np.arange(len(line)) - np.repeat(starts, np.diff(np.append(starts, len(line))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, np.uint64))
    word = np.add.reduceat(line * powers[place], starts)
    keys = [word, np.full(np.count_nonzero(word[1:] == word[:-1]), _AGAIN)]
    for n in (3, 4):
        if len(line) >= n:
            parts = [line[k:len(line) - n + 1 + k] for k in range(n)]
            inside = ~np.logical_or.reduce([space[k:len(line) - n + 1 + k] for k in range(1, n - 1)])
            key = np.full(inside.sum(), n, np.uint64)
            for part in parts:
                key = key * _BASE + part[inside]
            keys.append(key)
    buckets = (np.concatenate(keys) * _MIX) >> np.uint64(48)
    counts = np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used.astype(np.uint16), (counts[used] / len(buckets)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """What each bucket and the bias add to the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        used, shares = features(text)
        return float(1 / (1 + np.exp(-(shares @ self.weights[used] + self.bias))))


def _descend(rows: list[tuple[np.ndarray, np.ndarray, int]], how: Training) -> QualityModel:
    """Train on ``(buckets, shares, label)`` rows, one at a time in random order."""
    rng = np.random.default_rng(how.seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, how.dimensions)).astype(np.float32) / how.dimensions
    layer, bias = np.zeros((2, how.dimensions), np.float32), np.zeros(2, np.float32)
    steps, done = how.epochs * len(rows), 0
    for _ in range(how.epochs):
        for i in rng.permutation(len(rows)):
            used, shares, label = rows[i]
            rate = how.rate * (1 - done / steps)
            average = shares @ vectors[used]
            odds = np.exp((z := layer @ average + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            vectors[used] -= rate * np.outer(shares, error @ layer)
            layer -= 0.1 * rate * np.outer(error, average)
            bias -= 0.1 * rate * error
            done += 1
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", how: Training = Training()) -> QualityModel:
    """Fit a model to the labelled documents; labels other than 0 and 1 are ignored.

    At most ``how.sample`` labelled documents are used, chosen by a hash of their id, and of those only
    as many as have ``how.sample_bytes`` of features together. Tasks turn their whole texts into
    features, and only those reach the driver. Without labelled documents
    every score is 0.5.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = labelled.orderBy(F.xxhash64("_id"), "_id", "_label").limit(how.sample)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("_label", "text")

    def extract(found: list[int], texts: list[str | None]) -> dict[str, list]:
        made = [features(text) for text in texts]
        return {"label": found, "used": [u.tobytes() for u, _ in made],
                "shares": [s.tobytes() for _, s in made]}

    made = checkpointed(map_batches(rows, "label int, used binary, shares binary", extract))
    size = F.octet_length("used") + F.octet_length("shares")
    # Features are tried in the order of a hash until they fill the space; one row per document decides.
    places = made.select(F.xxhash64("used", "shares", "label").alias("place"), size.alias("size"))
    filled = F.sum("size").over(Window.orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    first_out = places.withColumn("filled", filled).where(F.col("filled") > how.sample_bytes).agg(
        F.min("place")).first()[0]
    if first_out is not None:
        made = made.where(F.xxhash64("used", "shares", "label") < first_out)
    sample = made.toPandas()
    sample = sample.sort_values(["used", "shares", "label"])  # the same order in every run
    return _descend([(np.frombuffer(u, np.uint16), np.frombuffer(s, np.float32), label)
                     for label, u, s in sample.itertuples(index=False)], how)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of label 1.

    A NULL or empty text has no features and gets the score of the bias alone.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"id {id_type}, score double",
                       lambda ids, texts: {"id": ids, "score": [model.score(t) for t in texts]}
                       ).withColumnRenamed("id", id_col)

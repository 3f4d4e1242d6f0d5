"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Permuting the vectors by their position
and multiplying them binds three letters into one vector, and adding up the vectors of a text's
letter triples bundles them into its profile. A language's prototype is the sum of its documents'
profiles. A text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.llm.shared import map_batches

DIMENSIONS = 512
#: Letters outside a to z share the vectors above 26 by code point; 0 is the gap between words.
LETTERS = 128
UNDETERMINED = "und"
#: Distinct letter triples whose vectors are held at once.
CHUNK = 4096


@cache
def _letter_numbers() -> np.ndarray:
    """For every code point, the number of its lower-case letter, or 0 if it is no letter."""
    numbers = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            code_of_lower = ord(letter.lower()[0])
            ascii_letter = code_of_lower - 96
            numbers[code] = ascii_letter if 1 <= ascii_letter <= 26 else 27 + code_of_lower % 101
    return numbers


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors for the first, second and third place of a triple."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def profile(text: str | None) -> np.ndarray | None:
    """The bundled letter triples of ``text``, or None if it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letter_numbers()[codes]
    if not letters.any():
        return None
    letters = np.concatenate(([0], letters, [0])).astype(np.int64)
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]  # one gap between words
    triples, counts = np.unique((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:],
                                return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(triples), CHUNK):
        some = triples[at:at + CHUNK]
        bound = (first[some // LETTERS ** 2] * second[some // LETTERS % LETTERS]
                 * third[some % LETTERS])
        total += counts[at:at + CHUNK].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_prototypes(docs: DataFrame, lang_col: str = "lang",
                     text_col: str = "text") -> dict[str, np.ndarray]:
    """The prototype of every language of ``docs``; rows without language or letters are ignored.

    Each task sends one sum of profiles per language, so the driver gets one short vector for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = profile(text)
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "total": [np.rint(v).astype(np.int64) for v in sums.values()]},
            schema=pa.schema([("lang", pa.string()), ("total", pa.list_(pa.int64()))]))

    sums = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
            .mapInArrow(run, "lang string, total array<long>")
            .select("lang", F.posexplode("total").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value")))
    rows = (sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())
    return {row["lang"]: np.array(row["value"], float) for row in rows}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, and the cosine as ``score`` from 0 to 1.

    A NULL text, one without letters, and every text if there are no prototypes, is ``und`` with
    score 0. Of equally close languages the first by name wins. Only the text is looked at.
    """
    names = sorted(prototypes)
    table = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-12) for n in names])

    def predict(ids: list, texts: list[str | None]) -> dict[str, list]:
        langs, scores = [], []
        for text in texts:
            found = profile(text) if names else None
            near = None if found is None else table @ found / max(np.linalg.norm(found), 1e-12)
            langs.append(UNDETERMINED if near is None else names[int(near.argmax())])
            scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
        return {"id": ids, "lang_pred": langs, "score": scores}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"id {id_type}, lang_pred string, score double",
                       predict).withColumnRenamed("id", id_col)

from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from velotrack.llm import shared
from velotrack.llm.mixing import _draws, mix_sources, repetition_rates


def test_cumulative_distribution_and_large_rates(spark):
    rates = spark.createDataFrame([("a", 0.5), ("b", 20.0), ("c", 0.0)], "source string, rate double")
    found = {r.source: r for r in _draws(rates).collect()}
    assert [found[s].draws for s in "abc"] == [1, 3, 1]
    assert abs(found["a"].cumulative[1] - 0.9097959895689501) < 1e-12
    assert found["c"].cumulative[0] == 1.0 and abs(found["b"].cumulative[-1] - 1) < 1e-12


def test_shares_reach_the_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.expr("id % 10 < 8"), "big").when(
            F.expr("id % 10 < 9"), "small").alias("source"), F.lit("x" * 9).alias("text"),
        F.lit(1).alias("copy"), F.lit(2).alias("doc"))
    weight = F.when(F.col("source") == "big", 1.0).when(F.col("source") == "small", 2.0).otherwise(1.0)
    rates = {r.source: r.rate for r in repetition_rates(docs, weight, 2.0).collect()}
    assert rates == {"big": 0.625, "small": 10.0, None: 5.0}
    mixed = mix_sources(docs, weight, 2.0)
    assert mixed.columns == docs.columns
    rows = mixed.select("doc_id", "source").collect()
    n = Counter(r.source for r in rows)
    assert abs(n["big"] - 20_000) < 600 and abs(n["small"] - 40_000) < 900 and abs(n[None] - 20_000) < 700
    per_doc = Counter(r.doc_id for r in rows if r.source == "small")
    mean = sum(per_doc.values()) / 4000
    spread = sum((per_doc[i * 10 + 8] - mean) ** 2 for i in range(4000)) / 4000
    assert 0.9 < spread / mean < 1.1  # a Poisson variable's variance equals its mean
    assert Counter(r.doc_id for r in mix_sources(docs, weight, 2.0).collect()) == Counter(
        r.doc_id for r in rows)
    ids = [r.doc_id for r in rows]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.55 * len(ids)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "s"), (2, "t", "s"), (2, "t", "s")],
                                 "doc_id long, text string, source string")
    assert mix_sources(docs, F.lit(1.0), 50.0).distinct().count() == 3
    assert mix_sources(docs, F.lit(None)).count() == 0
    assert mix_sources(docs.limit(0), F.lit(1.0)).count() == 0


def plain_count(doc_id, rate, seed):
    """Counts up through a Poisson distribution until it passes a uniform number hashed from the id."""
    draws, total = max(1, math.ceil(rate / 8)), 0
    for draw in range(1, draws + 1):
        number = 42
        for value in (struct.pack("<i", seed), struct.pack("<i", draw), struct.pack("<q", doc_id)):
            number = xxh64_intdigest(value, number)
        uniform = (number >> 11) / 2 ** 53
        chance = reached = math.exp(-rate / draws)
        k = 0
        while reached <= uniform:
            k += 1
            chance *= rate / draws / k
            reached += chance
        total += k
    return total


@pytest.mark.parametrize("broadcast_rows", [1, 1_000_000])
def test_equals_counting_up_each_distribution(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(shared, "BROADCAST_ROWS", broadcast_rows)
    rows = [(i, "abc"[i % 3], "x" * (i % 7)) for i in range(-50, 550)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    size = Counter()
    for _, source, text in rows:
        size[source] += len(text) + 1
    weights = {"a": 1.0, "b": 12.0, "c": 0.25}
    rates = {s: weights[s] / sum(weights.values()) * 4 * sum(size.values()) / size[s] for s in weights}
    weight = F.when(F.col("source") == "a", 1.0).when(F.col("source") == "b", 12.0).otherwise(0.25)
    found = Counter(r.doc_id for r in mix_sources(docs, weight, epochs=4.0, seed=5).collect())
    expected = {i: plain_count(i, rates[source], 5) for i, source, _ in rows}
    assert found == {i: n for i, n in expected.items() if n}
    assert max(rates.values()) > 8

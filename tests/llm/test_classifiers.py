from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from velotrack.llm.language import identify_language, learn_prototypes
from velotrack.llm.quality_model import Training, features, score_quality, train_quality


def texts(rng, syllables, n):
    return [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(40))
            for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    made = {"aa": ["ka", "to", "mi"], "bb": ["ßen", "ich", "ge"], "cc": ["да", "не", "ко"]}
    rows = [(i, text, lang) for lang, syl in made.items() for i, text in enumerate(texts(rng, syl, 40))]
    docs = spark.createDataFrame(rows + [(99, None, "aa"), (98, "12 34 !", "bb"), (97, "kato", None)],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    prototypes = learn_prototypes(docs.where("doc_id < 20 OR doc_id > 90"))
    assert sorted(prototypes) == ["aa", "bb", "cc"]
    found = identify_language(docs, prototypes)
    assert found.columns == ["doc_id", "lang_pred", "score"] and found.count() == len(rows) + 3
    langs = [r.lang_pred for r in identify_language(docs.orderBy("lang", "doc_id"), prototypes).collect()]
    assert langs.count("aa") == 41 and langs.count("bb") == 40 and langs.count("und") == 2
    assert all(0 <= r.score <= 1 for r in found.collect())
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert learn_prototypes(docs.limit(0)) == {}


def test_features_are_shares():
    for text in ["a", "one two two", "é" * 50, "x " * 300]:
        used, shares = features(text)
        assert len(set(used.tolist())) == len(used) and abs(shares.sum() - 1) < 1e-5
    assert len(features(None)[0]) == len(features(" \n")[0]) == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = texts(rng, ["re", "an", "ti", "on", "the"], 150)
    bad = [t.replace(" ", "$$ ") for t in texts(rng, ["re", "an", "ti", "on", "the"], 40)]
    bad += [" ".join(w for w in t.split() for _ in range(4)) for t in texts(rng, ["re", "an", "ti"], 40)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)] + [(900, None, 0), (901, "", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn(
        "score", F.lit(1))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (3, None)],
                                   "doc_id long, quality int")
    model = train_quality(docs, labels.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(rows) and 0 <= scores[900] == scores[901] <= 1
    held_out = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows[:-2] if i % 3 == 0]
    assert np.mean(held_out) > 0.95
    again = train_quality(docs.repartition(3), labels.where("doc_id % 3 > 0"))
    assert np.array_equal(again.weights, model.weights)
    none = train_quality(docs, labels.limit(0), how=Training(sample=10))
    assert none.score("text") == 0.5


def test_features_of_the_sample_are_bounded(spark):
    rng = random.Random(3)
    rows = [(i, text, i % 2) for i, text in enumerate(texts(rng, ["re", "an", "ti", "on"], 40))]
    docs = spark.createDataFrame(rows, "_id long, text string, _label int")
    sizes = [6 * len(features(text)[0]) for _, text, _ in rows]
    labels = docs.select("_id", F.col("_label").alias("quality"))

    def train(most):
        return train_quality(docs, labels, id_col="_id", how=Training(sample_bytes=most, epochs=1))

    assert np.array_equal(train(sum(sizes)).weights, train_quality(docs, labels, "_id", how=Training(epochs=1)).weights)
    assert not np.array_equal(train(sum(sizes) // 2).weights, train(sum(sizes)).weights)
    assert train(1).score("re an") == 0.5

from __future__ import annotations

import numpy as np

from velotrack.llm.repetition import (RepetitionLimits, drop_repetitive, measure_repetition,
                                      repeat_lengths)


def plain_lengths(s):
    def common(i, j):
        k = 0
        while max(i, j) + k < len(s) and s[i + k] == s[j + k]:
            k += 1
        return k
    return [max([common(i, j) for j in range(len(s)) if j != i], default=0) for i in range(len(s))]


def test_repeat_lengths_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(150):
        drawn = rng.integers(0, rng.integers(1, 6), rng.integers(0, 35))
        symbols = np.unique(drawn, return_inverse=True)[1]
        assert repeat_lengths(symbols).tolist() == plain_lengths(symbols.tolist())


def plain_window_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures_and_verdicts(spark):
    plain = [f"w{i}" for i in range(100)]
    passage = [f"p{i}" for i in range(12)]
    texts = {
        1: " ".join(plain),
        2: " ".join(plain + passage * 8),
        3: "a b c a b c x\n\nline one\nline one\n \nline one <b>*",
        4: None, 5: "", 6: " ".join(["same"] * 5000), 7: "é ü " * 60,
        8: " ".join(plain + passage + plain[:3] + passage),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.selectExpr("*", "true as kept", "1 as n_words")
    found = {r.doc_id: r for r in measure_repetition(docs).collect()}
    for key, text in texts.items():
        words = (text or "").encode().split()
        assert found[key].n_words == len(words)
        if len(words) < 1000:
            assert found[key].n_repeat_words == plain_window_words(words)
    assert [k for k in sorted(found) if found[k].kept] == [1, 8]
    assert not found[8].base_failed and found[8].longest_repeat == 12
    assert (found[3].n_dup_lines, found[3].n_symbols, found[7].word_chars) == (1 + 0, 3, 180)
    assert found[6].longest_repeat == 4999
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 8}
    strict = drop_repetitive(docs, limits=RepetitionLimits(longest=11))
    assert {r.doc_id for r in strict.collect()} == {1}
    assert measure_repetition(docs.limit(0)).count() == 0

from __future__ import annotations

import random

import xxhash

from velotrack.llm.simhash import (drop_near_duplicates, fingerprint, fingerprint_links,
                                   near_duplicate_classes)
from velotrack.operators.components import connected_components


def plain_fingerprint(text, n):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = ([b" ".join(found[i:i + n]) for i in range(len(found) - n + 1)]
                or ([b" ".join(found)] if found else []))
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(values, close):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and close(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprints_equal_the_definition():
    for text in ["", None, "one", "One two", "a b c d a b c d", "É é x\tY\nz " * 30, " \n "]:
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_links_connect_what_all_close_pairs_connect(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= 1 << rng.randrange(64)
            prints.add(base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    expected = components_of(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for group_rows in (4096, 1):
        links = fingerprint_links(table, 2, group_rows)
        found = dict(connected_components(links).collect())
        assert {p: found.get(p, p) for p in signed} == expected


def test_the_sign_bit_counts_as_one_bit(spark):
    def linked(*bits):
        other = 12345 ^ sum(1 << bit for bit in bits)
        prints = spark.createDataFrame([(12345,), (other - (other >> 63 << 64),)], "fp long")
        return fingerprint_links(prints, 2).count() > 0

    assert linked(63, 5) and linked(63, 62)
    assert not linked(63, 62, 61)


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, None), (8, ""), (1, "other text"),
            (1, "other text"), (None, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp",
                                                                              "2 as component_id")
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[5].component_id == by_id[3].component_id == 3
    assert by_id[4].component_id == by_id[8].component_id == 4
    assert by_id[4].fingerprint == "0" * 16
    assert by_id[None].component_id == 1
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted({r.component_id for r in found})
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_an_id_or_with_one_id_are_separate(spark):
    near, first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(300)) for name in "abcde")
    rows = [(1, near), (None, near.upper()), (None, first), (None, second), (None, second), (7, third),
            (7, fourth), (7, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, near), (None, first), (None, second), (7, third), (7, fourth)], key=str)

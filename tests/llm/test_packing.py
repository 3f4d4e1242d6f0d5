from __future__ import annotations

import random
from collections import defaultdict

from velotrack.llm.packing import SequenceLengths, pack, pack_documents

SMALL = SequenceLengths((16, 32, 64))


def test_bins_hold_their_pieces_and_are_well_filled():
    rng = random.Random(2)
    sizes = [min(64, int(rng.expovariate(1 / 12)) + 1) for _ in range(3000)]
    bins = pack(sizes, SMALL)
    assert sorted(i for b in bins for i in b.pieces) == list(range(3000))
    assert all(b.used == sum(sizes[i] for i in b.pieces) <= b.capacity for b in bins)
    assert all(b.capacity == SMALL.smallest(b.used) for b in bins)
    assert sum(sizes) / sum(b.capacity for b in bins) > 0.98
    single = sum(SMALL.cost(b.capacity) for b in pack(sizes, SequenceLengths((64,))))
    assert sum(SMALL.cost(b.capacity) for b in bins) <= single
    assert pack([], SMALL) == [] and pack([20], SMALL)[0].capacity == 32


def plain_pack(sizes, lengths):
    """The same choices by looking at every open bin for each piece."""
    bins = []
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    for n, i in enumerate(order):
        to_come = [sizes[j] for j in order[n + 1:]]
        fitting = [(free - sizes[i], number) for number, (free, _) in enumerate(bins) if free >= sizes[i]]
        if fitting:
            number = min(fitting)[1]
        else:
            def cost_per_byte(length):
                free = length - sizes[i]
                filled = min(free, sum(to_come)) if free >= min(sizes) else 0
                return lengths.cost(length) / (sizes[i] + filled)

            number = len(bins)
            bins.append((min((c for c in lengths.permitted if c >= sizes[i]), key=cost_per_byte), []))
        free, pieces = bins[number]
        bins[number] = (free - sizes[i], [*pieces, i])
    return [(lengths.smallest(sum(sizes[i] for i in pieces)), pieces) for _, pieces in bins]


def test_equals_looking_at_every_open_bin():
    rng = random.Random(4)
    for n in (1, 2, 7, 60, 300):
        sizes = [rng.choice([1, 5, 16, 17, 31, 40, 64, rng.randrange(1, 65)]) for _ in range(n)]
        assert [(b.capacity, b.pieces) for b in pack(sizes, SMALL)] == plain_pack(sizes, SMALL)


def test_documents_round_trip(spark):
    texts = ["short", "é" * 200, None, "", "x" * 63, "a\nb", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as position", "2 as sequence_id")
    rows = pack_documents(docs, lengths=SMALL).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.text))
        by_sequence[r.sequence_id].append(r)
    expected = {i: t for i, t in enumerate(texts) if t} | {None: "no id"}
    assert {k: "".join(t for _, t in sorted(v)) for k, v in by_doc.items()} == expected
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.position):
            assert r.position == at and r.n_bytes == len(r.text.encode())
            at += r.n_bytes + 1
        assert at <= pieces[0].sequence_length
    assert pack_documents(docs.limit(0)).count() == 0

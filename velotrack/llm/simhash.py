"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``k`` of 64 bits agree in two or more of ``k + 2`` blocks
of bits. Fingerprints therefore meet in groups keyed by two blocks and are compared there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from velotrack.llm.shared import map_batches, small_side, words
from velotrack.operators.components import connected_components
from velotrack.workspace import checkpointed

#: The seed of the shingle hash; Spark's xxhash64 function uses the same.
SEED = 42
#: Shingles whose bits are counted together.
CHUNK = 1 << 16
#: The largest group of fingerprints that one task compares.
GROUP_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number; zero for a text without words.

    Words are lower-cased from A to Z only. Every shingle counts, repeats included, and a text of
    fewer words is one shingle. A bit is set if it is set in over half of the shingle hashes.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found).lower()
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(shingle_words, len(found)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b
                           in zip(first[at:at + CHUNK], last[at:at + CHUNK])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_bits > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def _block_masks(max_distance: int) -> list[int]:
    """For each pair of the ``max_distance + 2`` blocks, the mask of their bits."""
    edges = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _group_links(members: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the close members of one group as all their close pairs would."""
    left = np.array(members, np.int64)
    links = []
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            # Of a negative number, bitwise_count counts the bits of its absolute value.
            near = np.bitwise_count((left ^ np.int64(reached.pop())).view(np.uint64)) <= max_distance
            found = left[near].tolist()
            links += [(other, root) for other in found]
            reached += found
            left = left[~near]
    return links


def _crowded_links(crowded: DataFrame, masks: Column, max_distance: int) -> DataFrame:
    """Links inside groups that are too large for one task.

    For every choice of ``max_distance`` bits outside the group's blocks, members that agree in all
    other bits are close to each other, so each is linked to the smallest of them.
    """
    blocks = F.get(masks, F.col("part"))
    free = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(blocks, i) == 0)
    rest = crowded.select("fp", free.alias("free"), F.lit(0).cast("long").alias("bits"))
    for _ in range(max_distance):
        rest = (rest.select("fp", "free", "bits", F.explode("free").alias("bit"))
                .select("fp", F.expr("filter(free, other -> other > bit)").alias("free"),
                        F.expr("bits | shiftleft(1L, bit)").alias("bits")))
    rest = rest.select("fp", "bits", F.expr("fp & ~bits").alias("others"))
    least = rest.groupBy("bits", "others").agg(F.min("fp").alias("b"))
    return (rest.join(least, ["bits", "others"]).where("fp <> b")
            .select(F.col("fp").alias("a"), "b"))


def fingerprint_links(prints: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of column ``fp`` within ``max_distance`` bits.

    Not every close pair is listed, but the links connect exactly what all close pairs connect.
    """
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in _block_masks(max_distance)))
    keyed = (prints.select("fp", F.posexplode(masks).alias("part", "mask"))
             .select("fp", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))
    sizes = checkpointed(keyed.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1"))
    grouped = keyed.join(sizes, ["part", "key"])
    lists = (grouped.where(F.col("size") <= group_rows)
             .groupBy("part", "key").agg(F.collect_list("fp").alias("members")))

    def link(groups: list, _: list) -> dict[str, list]:
        found = [pair for members in groups for pair in _group_links(members, max_distance)]
        return {"a": [a for a, _ in found], "b": [b for _, b in found]}

    links = map_batches(lists.select("members", "part"), "a long, b long", link)
    if sizes.where(F.col("size") > group_rows).isEmpty():
        return links
    return links.union(_crowded_links(grouped.where(F.col("size") > group_rows), masks, max_distance))


def _placed(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
            max_distance: int) -> DataFrame:
    """``(id, print, fp, first)`` of every row of ``docs``.

    ``print`` is a hash of the text. ``first`` names the document of the component that has the
    smallest id, a NULL id last, and of several the smallest ``print``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    marked = checkpointed(map_batches(
        docs.select(key.alias("key"), text_col), f"key struct<id: {id_type}, print: long>, fp long",
        lambda keys, texts: {"key": keys, "fp": [fingerprint(t, shingle_words) for t in texts]})
        .select("key.*", "fp"))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "print")
    prints = checkpointed(marked.groupBy("fp").agg(F.min(place).alias("first")))
    parts = checkpointed(connected_components(fingerprint_links(prints, max_distance)))
    placed = (prints.join(parts, F.col("fp") == F.col("node"), "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    least = placed.groupBy("component").agg(F.min("first").alias("first"))
    classes = checkpointed(placed.drop("first").join(least, "component").select("fp", "first"))
    return marked.join(classes, "fp").select("id", "print", "fp", "first")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits reach, the
    document's own included. Texts without words share fingerprint zero and are linked like any
    other. A NULL id is never the smallest unless all ids of its component are NULL. Repeated rows
    stay, and other columns are not read.
    """
    return _placed(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: that of the smallest id.

    A NULL id counts as the largest. Rows are told apart by id and text, so different texts with one
    id, or without one, are separate documents. Of repeated rows one stays.
    """
    placed = _placed(docs, id_col, text_col, shingle_words, max_distance)
    keys = checkpointed(placed.select(
        F.col("id").alias("_id"), F.col("print").alias("_print"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("print") == F.col("first.print"))).alias("_stays")))
    removed = checkpointed(keys.where(~F.col("_stays")).select("_id", "_print").distinct())
    # The whole row is one column here, so that names of its fields cannot clash with the keys.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    kept = rows.join(small_side(removed), F.col("id").eqNullSafe(F.col("_id"))
                     & (F.col("print") == F.col("_print")), "left_anti")
    repeated = keys.where("_stays").groupBy("_id", "_print").count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["id", "print"])).select("row.*")

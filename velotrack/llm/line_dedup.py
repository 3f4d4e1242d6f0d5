"""Removing lines that repeat an earlier line of the corpus exactly or nearly.

This is an exact set-similarity join. A line is the set of its five-word shingles, ordered by
rarity. A line of fewer words is one shingle, so only exact repeats match it. Two sets can only reach the wanted Jaccard similarity if they share one of their rarest
shingles, so only lines that meet in such a prefix are compared. Sizes and positions rule out
further pairs before the sets themselves are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.llm.shared import small_side
from velotrack.workspace import checkpointed

#: Word frequencies are counted in this many buckets, which bounds the table for any corpus.
BUCKETS = 1 << 18
#: Lines that share a token are compared with each other up to this group size. In a larger group a
#: line first meets only the earliest line of each of so many parts.
CROWDED = 32
PARTS = 8
#: What identifies a document, and a line in it. Lines are ordered by these columns.
DOC = ("id", "print")
PLACE = (*DOC, "pos")
#: A character of a word.
LETTER = r"[^ \t\r\n\x0B\f]"


def _spaced(text: str) -> Column:
    """The text in lower case, with a space for every other white space but line feeds."""
    spaced = F.lower(text)
    for space in "\t\r\v\f":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return spaced


def _lines(docs: DataFrame) -> DataFrame:
    """``(id, print, pos, words)`` of every line that has a word.

    The pattern stops at a line's first word. A filter on the number of split words would make
    Spark split every line twice.
    """
    lines = docs.select(*DOC, F.posexplode_outer(F.split("text", "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(LETTER)).select(
        *PLACE, F.array_remove(F.split(_spaced("line"), " "), "").alias("words"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _word_levels(docs: DataFrame) -> Column:
    """A binary literal with one byte per bucket: the frequency of its words on a log scale."""
    words = F.split(F.replace(_spaced("text"), F.lit("\n"), F.lit(" ")), " ")
    counts = (docs.select(F.explode_outer(words).alias("word")).where("word <> ''")
              .groupBy(_bucket(F.col("word")).alias("bucket")).count().toPandas())
    levels = bytearray(BUCKETS)
    for bucket, count in zip(counts["bucket"], counts["count"]):
        levels[bucket] = min(127, int(3 * math.log2(count + 1)))
    return F.lit(bytes(levels))


def _ranked(level: Column, number: Column) -> Column:
    """The upper eight bits of ``level`` before the upper 56 bits of ``number``."""
    return level.bitwiseAND(F.lit(-1 << 56)).bitwiseOR(F.shiftrightunsigned(number, 8))


def _shingle_sets(lines: DataFrame, levels: Column, shingle_words: int) -> DataFrame:
    """Each line's distinct shingles as sorted numbers, rarest first, and a hash of that set.

    A shingle is at most as frequent as its rarest word. That word's frequency level fills the
    upper bits of the number, and the hash of the shingle the others. In the only shingle of a
    shorter line the missing words are NULL, which neither the minimum nor the hash counts.
    """

    def word_number(word: Column) -> Column:
        level = F.ascii(F.substring(levels, _bucket(word) + 1, F.lit(1)).cast("string"))
        return _ranked(F.shiftleft(level.cast("long"), 56), F.xxhash64(word))

    names = [f"word{i}" for i in range(shingle_words)]
    count = F.greatest(F.size("numbers") - shingle_words + 1, F.lit(1))
    shifted = [F.slice("numbers", F.lit(i + 1), count).alias(name) for i, name in enumerate(names)]
    shingles = (lines.select(*PLACE, F.transform("words", word_number).alias("numbers"))
                .select(*PLACE, *shifted).select(*PLACE, F.arrays_zip(*names).alias("shingles")))
    number = F.transform("shingles", lambda shingle: _ranked(
        F.least(*(shingle.getField(name) for name in names)), F.xxhash64(shingle)))
    return (shingles.select(*PLACE, F.sort_array(F.array_distinct(number)).alias("tokens"))
            .select(*PLACE, "tokens", F.xxhash64("tokens").alias("line")))


def _earlier(a: str, b: str) -> Column:
    """Whether the line of ``a`` stands before that of ``b``."""
    return F.struct(*(f"{a}.{c}" for c in PLACE)) < F.struct(*(f"{b}.{c}" for c in PLACE))


def _may_match(similarity: float) -> Column:
    """The length filter, and the positional filter for the first shared token of ``x`` and ``y``."""
    needed = F.ceil((F.col("x.n") + F.col("y.n")) * similarity / (1 + similarity) - 1e-9)
    left = F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank"))
    return ((F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n") - 1e-9)
            & (left >= needed))


def _similar(x: str, y: str, similarity: float) -> Column:
    """Whether the sets in two columns reach the similarity."""
    shared = F.size(F.array_intersect(x, y))
    return shared >= similarity * (F.size(x) + F.size(y) - shared) - 1e-9


def _near_repeats(shared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The lines of ``shared`` that are similar to an earlier one.

    Only the existence of an earlier match counts. In a crowded group nearly all lines match one of
    a few early members, so those are tried first. Only lines that match none of them are then
    compared with all earlier members.
    """
    place = F.struct(*PLACE, "line", "n", "rank")
    x, y = shared.select("token", "members", place.alias("x")), shared.select("token", place.alias("y"))
    crowded = F.col("members") > CROWDED
    pairs = (x.where(~crowded).join(y, "token").where(_earlier("x", "y") & _may_match(similarity))
             .select(F.col("x.line").alias("x"), F.col("y.line").alias("y")))

    crowd = checkpointed(shared.where(crowded))
    early = (crowd.groupBy("token", F.pmod("line", F.lit(PARTS)).alias("part"))
             .agg(F.min(place).alias("x")).select("token", "x"))
    tried = (crowd.groupBy("line").agg(F.max(F.struct("members", "token", place.alias("y"))).alias("best"))
             .select("best.token", "best.y"))
    first_tries = early.join(tried, "token").where(_earlier("x", "y")).select("x.line", "y.line")
    tokens = [sets.select(F.col("line").alias(c), F.col("tokens").alias(f"{c}_tokens")) for c in "xy"]
    found = checkpointed(
        pairs.union(first_tries).distinct().join(tokens[0], "x").join(tokens[1], "y")
        .where(_similar("x_tokens", "y_tokens", similarity)).select(F.col("y").alias("line")).distinct())

    # The sets are part of this join's condition, so pairs that do not match are never written out.
    crowd_lines = small_side(checkpointed(crowd.select("line").distinct()))
    crowd = crowd.join(sets.join(crowd_lines, "line", "left_semi"), "line")
    rest = crowd.join(found, "line", "left_anti")
    late = (crowd.select("token", place.alias("x"), F.col("tokens").alias("x_tokens"))
            .join(rest.select("token", place.alias("y"), F.col("tokens").alias("y_tokens")), "token")
            .where(_earlier("x", "y") & _may_match(similarity) & _similar("x_tokens", "y_tokens", similarity)))
    return found.union(late.select("y.line").distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(id, print, pos)`` of each line that is at least so similar to an earlier line of ``docs``.

    ``print`` is a hash of the document's text and ``pos`` counts its lines from 0. Lines are
    compared in lower case. Lines of fewer than ``shingle_words`` words only repeat lines of the same
    words, and lines without words are never repeats. Documents are ordered by id, a NULL id first, and then by ``print``.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                       F.col(text_col).alias("text"))
    levels = _word_levels(docs)
    n = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), n - F.ceil(n * similarity - 1e-9).cast("int") + 1)
    lines = checkpointed(_shingle_sets(_lines(docs), levels, shingle_words)
                         .select(*PLACE, "line", n.alias("n"), prefix.alias("prefix")))
    firsts = checkpointed(lines.groupBy("line").agg(F.min(F.struct(*PLACE, "n")).alias("first"))
                          .select("line", "first.*"))

    tokens = lines.select("line", F.posexplode_outer("prefix").alias("rank", "token"))
    met = checkpointed(tokens.groupBy("token").agg(F.min("line").alias("a"), F.max("line").alias("b"))
                       .where("a <> b").select("token"))
    entries = checkpointed(tokens.join(small_side(met), "token").distinct())
    members = entries.groupBy("token").agg(F.count("*").alias("members"))
    shared = checkpointed(entries.join(members, "token").join(firsts, "line"))

    wanted = checkpointed(shared.select(*PLACE).distinct())
    some = _lines(docs).alias("l").join(small_side(wanted).alias("w"), F.expr(
        "l.id <=> w.id AND l.print = w.print AND l.pos = w.pos"), "left_semi")
    sets = checkpointed(_shingle_sets(some, levels, shingle_words).select("line", "tokens"))

    near = _near_repeats(shared, sets, similarity).withColumn("near", F.lit(True))
    decided = checkpointed(firsts.select("line", F.struct(*PLACE).alias("first"))
                           .join(near, "line", "left"))
    return (lines.join(decided, "line")
            .where(F.col("near").isNotNull() | ~F.struct(*PLACE).eqNullSafe(F.col("first")))
            .select(*PLACE))


def _kept_lines(text: Column, removed: Column) -> Column:
    """The lines of ``text`` without those at the positions ``removed``.

    The lines are bound to a lambda variable, so that the text is not split again for each of them.
    """
    whole = F.array(F.struct(F.split(text, "\n").alias("lines"), removed.alias("removed")))

    def kept(doc: Column) -> Column:
        lines = doc.getField("lines")
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), doc.getField("removed"))
        return F.transform(places, lambda i: F.get(lines, i))

    return F.get(F.transform(whole, kept), F.lit(0))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, all other columns unchanged.

    A document that loses lines and has no word left is dropped. Documents without repeats, NULL and empty texts
    included, stay as they are. Repeated rows count as one document and get equal results.
    """
    found = repeated_lines(docs, id_col, text_col, shingle_words, similarity)
    removed = checkpointed(found.groupBy(*DOC).agg(F.collect_set("pos").alias("removed")))
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc").getField(text_col)
    joined = rows.join(small_side(removed, F.size("removed")),
                       F.col("doc").getField(id_col).eqNullSafe(F.col("id"))
                       & (F.xxhash64(text) == F.col("print")), "left")
    whole, kept = F.col("removed").isNull(), _kept_lines(text, F.col("removed"))
    return (joined.where(whole | F.exists(kept, lambda line: line.rlike(LETTER)))
            .select(F.when(whole, F.col("doc"))
                    .otherwise(F.col("doc").withField(text_col, F.array_join(kept, "\n"))).alias("doc"))
            .select("doc.*"))

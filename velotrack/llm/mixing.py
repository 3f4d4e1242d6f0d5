"""Mixing the sources of a corpus to target weights by Poisson replication.

Every document is repeated a random number of times. The mean is the repetition rate that brings
its source to the target share, and the randomness is a hash of the document's id, so a lost task
is recomputed to the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.llm.shared import small_side
from velotrack.workspace import checkpointed

#: A rate above this is drawn as a sum of independent draws with smaller means.
LARGEST_MEAN = 8
#: Terms of each cumulative distribution; the rest is below the resolution of a uniform draw.
TERMS = 64


def repetition_rates(docs: DataFrame, weight: Column, epochs: float = 1.0,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, documents, size, rate)``: how often each source's documents repeat on average.

    ``size`` counts characters, and one more for each document. ``weight`` is an expression over
    ``source``, ``documents`` and ``size``; only the ratio between sources matters. The mix has
    ``epochs`` times the size of ``docs``. A NULL source is a source of its own, and a NULL or
    negative weight counts as zero.
    """
    characters = F.coalesce(F.char_length(text_col), F.lit(0)).cast("long") + 1
    sizes = checkpointed(docs.groupBy(F.col(source_col).alias("source"))
                         .agg(F.count("*").alias("documents"), F.sum(characters).alias("size"))
                         .withColumn("weight", F.greatest(F.lit(0.0), weight.cast("double"))))
    size, weights = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / (weights or 1.0) * epochs * (size or 0) / F.col("size")
    return sizes.select("source", "documents", "size", rate.alias("rate"))


def _draws(rates: DataFrame) -> DataFrame:
    """For each source, how many draws make up a count, and their cumulative distribution."""
    split = rates.select("source", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN))
                         .cast("int").alias("draws"), "rate").withColumn("mean", F.expr("rate / draws"))
    return split.select("source", "draws", F.expr(f"""
        aggregate(sequence(1, {TERMS}),
                  named_struct('term', exp(-mean), 'sums', array(exp(-mean))),
                  (at, k) -> named_struct(
                      'term', at.term * mean / k,
                      'sums', array_append(at.sums, element_at(at.sums, -1) + at.term * mean / k)),
                  at -> at.sums)""").alias("cumulative"))


def mix_sources(docs: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """``docs`` with its rows repeated to the target weights and shuffled over all partitions.

    See ``repetition_rates`` for the weights. The columns stay as they are; a document drawn zero
    times is absent. Rows with equal ids, NULL included, are drawn alike.
    """
    draws = checkpointed(_draws(repetition_rates(docs, weight, epochs, source_col, text_col)))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(small_side(draws), F.col(f"doc.`{source_col}`").eqNullSafe(F.col("source")))
    counted = joined.select("doc", F.col(f"doc.`{id_col}`").alias("id"), F.expr(f"""
        aggregate(sequence(1, draws), 0, (total, draw) -> total + size(filter(cumulative, p ->
            p <= shiftrightunsigned(xxhash64({seed}, draw, doc.`{id_col}`), 11) * power(2D, -53))))
        """).alias("count"))
    copies = (counted.where("count > 0")
              .select("doc", "id", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
              .select("doc", F.xxhash64(F.lit(seed), F.lit("order"), "copy", "id").alias("place")))
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*")

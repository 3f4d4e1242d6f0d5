"""The corpus operators applied to the tables of a data folder.

Every function takes the session and a folder that holds ``documents``, ``pages``, ``embeddings``
and ``labels`` as Parquet tables, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.llm.byte_bpe import decoded_bytes, encode_texts, load_ranks
from velotrack.llm.clustering import cluster_vectors
from velotrack.llm.html_text import extract_text
from velotrack.llm.language import identify_language, learn_prototypes
from velotrack.llm.line_dedup import drop_repeated_lines
from velotrack.llm.mixing import mix_sources
from velotrack.llm.packing import pack_documents
from velotrack.llm.quality_model import score_quality, train_quality
from velotrack.llm.repetition import measure_repetition
from velotrack.llm.simhash import near_duplicate_classes
from velotrack.llm.token_alignment import align_tokens, score_links
from velotrack.llm.vector_search import top_k
from velotrack.llm.warc import read_records, write_archives
from velotrack.tables import load
from velotrack.workspace import new_work_dir


def tempered_weight() -> Column:
    """Target weights that lift small sources: a source's size to the power of 0.7."""
    return F.pow("size", F.lit(0.7))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated and shuffled to tempered source weights."""
    return mix_sources(load(spark, data_dir, "documents"), tempered_weight())


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of every document, and whether it is kept."""
    return measure_repetition(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "repeated_words", "longest_repeat")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate class."""
    return near_duplicate_classes(load(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents packed into training sequences."""
    return pack_documents(load(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that exactly or nearly repeat an earlier line."""
    return drop_repeated_lines(load(spark, data_dir, "documents"))


def _id_checksum(parts: int) -> Column:
    """A document's part of a split by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents.

    ``held_out`` marks the quarter that the prototypes have not seen.
    """
    docs = load(spark, data_dir, "documents")
    held_out = _id_checksum(4) == 2
    found = identify_language(docs, learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of the ids.

    ``held_out`` marks the other ids. ``predicted`` is 1 from a score of 0.3.
    """
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = _id_checksum(5) == 0
    found = score_quality(docs, train_quality(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _is_finite() -> Column:
    """Whether an embedding has no NULL, NaN or infinite component."""
    return F.expr("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, on components scaled by 1024."""
    vectors = load(spark, data_dir, "embeddings").where(_is_finite()).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("weights"))
    return top_k(vectors, vectors.where("id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written to web archives and read back, without their payloads."""
    folder = new_work_dir(spark, "archives")
    index = write_archives(load(spark, data_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(load(spark, data_dir, "pages"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components, scaled by 64, in 16 clusters after three rounds."""
    vectors = load(spark, data_dir, "embeddings").where(_is_finite() & (F.size("embedding") == 64)).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("weights"))
    return cluster_vectors(vectors, k=16, rounds=3).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def _tokenizer_file(name: str, folder: str | None) -> str:
    """A vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    docs = load(spark, data_dir, "documents")
    ranks = load_ranks(docs, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    found = encode_texts(docs.select("doc_id", "text"), ranks).withColumn("decoded", decoded_bytes("token_ids", ranks))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    aligned = align_tokens(load(spark, data_dir, "documents"),
                           _tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                           _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")

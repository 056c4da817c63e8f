"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.llm.exact_dedup import exact_duplicates
from listenchurn.llm.groups import broadcast_if_small
from listenchurn.llm.main_text import extract_main_text
from listenchurn.llm.mixing import mix_documents
from listenchurn.llm.near_dedup import near_duplicates
from listenchurn.llm.packing import assign_sequences, token_pieces
from listenchurn.llm.quality import judge_quality
from listenchurn.llm.sharding import shard_documents
from listenchurn.llm.token_counts import count_tokens
from listenchurn.llm.toxicity import learn_lexicon, score_texts
from listenchurn.llm.warc import read_archives, write_archives
from listenchurn.llm.whole_packing import pack_whole, whole_pieces
from listenchurn.session import fresh_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_weights(sources: list[str | None]) -> list[float]:
    """The house mix: sources in order weigh 5, 2 and 1, repeating."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    mixed = mix_documents(table(spark, folder, "documents"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target",
                        F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c.words).alias("taken"))


#: A text of more tokens than this doesn't fit one training window.
TOKEN_LIMIT = 4096


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def pack(docs: DataFrame) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training windows of all documents."""
    return pack(table(spark, folder, "documents"))


def whole_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows that hold whole documents, with a checksum of each piece's ids."""
    pieces = whole_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack_whole(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts, the newest one."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


SHARDS = 16


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of every document, with a checksum of its text."""
    return shard_documents(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is fit for training."""
    return judge_quality(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, each payload once, and list what the archives hold."""
    path = fresh_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).filter("last").select(
        F.col("record").cast("long").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the oldest of each stays."""
    return near_duplicates(table(spark, folder, "documents"), shingle=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


#: A text is taken for toxic from this score on.
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside a held-out quarter of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    labels = broadcast_if_small(labels.filter(~held_out & F.col("toxic").isNotNull())
                                .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

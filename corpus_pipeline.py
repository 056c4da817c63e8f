"""From raw documents to packed training windows, in five stages.

Each stage takes all documents that its predecessor kept and returns a table
with the same columns; the last returns the windows. `run` writes every stage
as Parquet and reads it again, so a stage that fails is the only one repeated.

Documents are told apart by `doc_id`, and those without one count as a single
document. Where a table holds rows with equal ids, all go if one is rejected;
what is left of them becomes one row when exact copies are removed. Null and
empty texts are rejected by the quality rules. An empty table gives no windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.llm.exact_dedup import exact_duplicates
from listenchurn.llm.groups import broadcast_if_small
from listenchurn.llm.jobs import pack, source_weights
from listenchurn.llm.mixing import mix_documents
from listenchurn.llm.near_dedup import near_duplicates
from listenchurn.llm.quality import judge_quality
from listenchurn.session import durable, fresh_path


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't in `dropped`; a null id counts as an id."""
    dropped = broadcast_if_small(durable(dropped.select(F.col("doc_id").alias("_dropped"))))
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return without(docs, judge_quality(docs).filter("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the newest of each group of equal texts, once."""
    docs = without(docs, exact_duplicates(docs).filter("doc_id != keep_id"))
    repeated = docs.groupBy("doc_id").count().filter("count > 1")
    once = docs.join(broadcast_if_small(durable(repeated.select(F.col("doc_id").alias("_id")))), F.col("doc_id").eqNullSafe(F.col("_id")))
    return without(docs, repeated).unionByName(once.drop("_id").dropDuplicates(["doc_id"]))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the oldest of each group of documents linked by runs of five words."""
    return without(docs, near_duplicates(docs).filter("doc_id != component_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document that the mix takes in part, at the edge of its source's share,
    is kept whole if at least half of it is taken.
    """
    uses = F.size(F.filter("copies", lambda c: 2 * c.words >= F.col("size")))
    taken = durable(mix_documents(docs, source_weights).groupBy(F.col("doc_id").alias("_id")).agg(F.max(uses).alias("_uses"))
                    .filter("_uses > 0"))
    return (docs.join(broadcast_if_small(taken), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses"))).select(*docs.columns))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training window."""
    return pack(docs)


STAGES = [("quality rules", good_documents), ("exact copies", distinct_documents), ("near copies", dissimilar_documents),
          ("source mix", mixed_documents), ("packing", packed_documents)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed windows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs

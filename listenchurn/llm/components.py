"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.session import durable

#: Edges that one task contracts.
EDGES = 500_000


def _contracted(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges (u, v) from each node to the smallest one that the edges of its task lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(node):
            while (up := parent.get(node, node)) != node:
                parent[node] = parent.get(up, up)
                node = up
            return node

        schema = None
        for batch in batches:
            schema = batch.schema
            for u, v in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = root(u), root(v)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        if parent:
            links = [(n, r) for n in list(parent) if (r := root(n)) != n]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*links), schema)], schema.names)

    return durable(edges.select("u", "v").coalesce(tasks).mapInArrow(run, edges.select("u", "v").schema))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (u, v) can reach: (id, root), without the roots.

    `edges` is read twice, so it should be stored. Every task first contracts
    its own edges. If there are several tasks, two steps alternate until
    nothing changes: each node links its larger neighbours, then its smaller
    ones, to the smallest node around it. Chains halve each time, so few
    rounds are needed.
    """
    edges = edges.filter("u != v")
    tasks = max(1, -(-edges.count() // EDGES))
    edges = _contracted(edges, tasks)
    before = None
    while tasks > 1:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").filter("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = durable(smaller.unionByName(least.withColumnRenamed("least", "v")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))

"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The mix is as large as the corpus and is dealt as blocks of BLOCK words. Each
block goes to the source with the highest quotient target / (2 * blocks so far
+ 1). The method is house-monotone: the blocks of the first k shards are a
subset of those of the first k + 1, so cutting the sequence into equal lengths
gives every shard an integer quota of each source. A source's documents lie in
an order drawn from the seed, and its blocks are taken from there, starting
over when the source is used up.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.functions.ranking import running_sums
from listenchurn.llm.text import words
from listenchurn.session import durable

BLOCK = 16
SHARDS = 16
MOST_REPEATS = 3
#: Sources are configuration: their totals are handled on the driver, up to this many.
MOST_SOURCES = 100_000


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Words each source should give: all of them together, shared by weight.

    A share stops at `most_repeats` times the source's own size; the excess is
    shared again by weight among the others until no share is above.
    """
    out, left, free = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * per_weight > most_repeats * sizes[i]]
        for i in full or free:
            out[i] = float(most_repeats * sizes[i]) if full else weights[i] * per_weight
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return out


def apportion(seats: int, shares: list[float], caps: list[int]) -> list[int]:
    """Sainte-Laguë: `seats` dealt by highest quotient, nobody above their cap.

    Equal quotients go to the earlier source. The count starts from what any
    source is sure to get, so only a few seats per source are dealt one by one.
    """
    total = sum(shares)
    if not total:
        return [0] * len(shares)
    sure = max(0, seats - len(shares)) / total
    got = [min(cap, max(0, int(s * sure) - 1)) for s, cap in zip(shares, caps)]
    queue = [(-s / (2 * g + 1), i) for i, (s, g, cap) in enumerate(zip(shares, got, caps)) if g < cap and s > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(got)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < caps[i]:
            heapq.heappush(queue, (-shares[i] / (2 * got[i] + 1), i))
    return got


def shard_quotas(sizes: list[int], shares: list[float], block: int, shards: int, most_repeats: int) -> list[list[int]]:
    """For each source, the blocks that the first 1, 2, ... shards hold together."""
    seats, caps = round(sum(shares) / block), [most_repeats * s // block for s in sizes]
    return [list(q) for q in zip(*[apportion(seats * (k + 1) // shards, shares, caps) for k in range(shards)])]


def mix_documents(docs: DataFrame, weigh, *, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", shards: int = SHARDS, block: int = BLOCK,
                  most_repeats: int = MOST_REPEATS, seed: int = 16) -> DataFrame:
    """One row per document: its id, `source`, `size`, `source_size`, `target`, `copies`.

    `weigh` takes the list of sources, by code point with null last, and
    returns their weights. `copies` lists every use of the document in the mix
    as (words taken, shard); it is empty where the mix leaves the document
    out. Only documents at the edge of a source's share are taken in part.
    A null or empty text has size 0 and no copies; documents without a source
    form a source of their own. Rows with equal ids are kept apart. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    # A prefix keeps the null source apart from every name, and lets it take part in joins.
    sized = durable(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("key"),
        F.size(words(text_col)).cast("long").alias("size")))
    totals = {r.key: r.size for r in
              sized.groupBy("key").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()}
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; mix by a coarser column")
    keys = sorted(totals, key=lambda k: (k == "", k))
    sizes = [totals[k] for k in keys]
    shares = targets(sizes, weigh([k[1:] if k else None for k in keys]), most_repeats)
    quotas = shard_quotas(sizes, shares, block, shards, most_repeats)
    plan = spark.createDataFrame(
        [(k, s, t, [b * block for b in q]) for k, s, t, q in zip(keys, sizes, shares, quotas)],
        "key string, source_size long, target double, ends array<long>")
    laid = running_sums(sized, ["key"], [F.xxhash64(F.lit(seed), "id"), "id", "size"], ["size"], ["end"])
    # Use p of a document starts p times the source's size further along the source's blocks.
    start = F.col("end") - F.col("size")
    share = F.element_at("ends", -1)

    def use(p):
        at = start + p * F.col("source_size")
        return F.struct(F.greatest(F.lit(0), F.least(at + F.col("size"), share) - at).cast("long").alias("words"),
                        F.size(F.filter("ends", lambda e: e <= at)).alias("shard"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats)), use), lambda c: c.words > 0)
    return laid.join(F.broadcast(plan), "key").select(
        F.col("id").alias(id_col), F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source"),
        "size", "source_size", "target", copies.alias("copies"))

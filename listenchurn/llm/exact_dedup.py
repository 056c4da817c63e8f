"""Exact duplicates by exchanging Golomb-coded fingerprints.

Every partition sorts the fingerprints of its texts and sends each owner (a
range of the fingerprint space) the gaps between them in Golomb-Rice code, a
couple of bytes per text. An owner answers each partition with a bitmap of the
fingerprints that it has seen more than once. Only the texts so marked, the
suspects, are shuffled to be compared; a text without a copy never leaves its
partition. Suspects are compared by the SHA-256 digest of all their bytes,
which the first pass has taken, so the texts themselves aren't moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.llm.groups import join_groups
from listenchurn.session import durable

#: The fingerprint space has this many times as many values as there are texts; more means fewer false suspects.
SPREAD = 256
#: Fingerprints that one owner handles, on average.
PER_OWNER = 1_000_000


def fingerprint_texts(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Replace the text by `digest`: SHA-256 of its UTF-8 bytes with A-Z in lower case; null counts as empty."""
    others = [c for c in docs.columns if c not in (text_col, "digest")]
    schema = docs.select(*others, F.lit(b"").alias("digest")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes ASCII letters only.
            found = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column("_bytes")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), pa.array(found, pa.binary())],
                                             [*others, "digest"])

    return docs.select(*others, F.col(text_col).cast("binary").alias("_bytes")).mapInArrow(run, schema)


def rice_encode(gaps: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Golomb-Rice code: the gaps' high parts in unary, and their low bits side by side."""
    ones = np.cumsum(gaps >> low_bits) + np.arange(len(gaps))
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    unary[ones] = 1
    low = (gaps[:, None] >> np.arange(low_bits)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def rice_decode(high: bytes, low: bytes, count: int, low_bits: int) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:count]
    gaps = np.diff(ones, prepend=-1) - 1 << low_bits
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=count * low_bits).reshape(count, low_bits)
    return gaps + bits.astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64))


def suspects(prints: DataFrame, owners: int, space: int) -> DataFrame:
    """The (part, print) pairs whose print occurs more than once, in one part or in several.

    `prints` has a part and a print (0 to space - 1) in every row.
    """
    width = -(-space // owners)

    def encode(part: pd.DataFrame) -> pd.DataFrame:
        # A print is sent once; a mark says whether its own part has it again.
        values, counts = np.unique(part["print"].to_numpy(), return_counts=True)
        owner, rows = values // width, []
        for o in np.unique(owner):
            own = values[owner == o] - o * width
            gaps = np.diff(own, prepend=0)
            low_bits = int(max(1.0, gaps.mean())).bit_length() - 1
            rows.append((part["part"].iloc[0], o, len(own), low_bits, *rice_encode(gaps, low_bits),
                         np.packbits(counts[owner == o] > 1).tobytes()))
        return pd.DataFrame(rows, columns=["part", "owner", "count", "low_bits", "high", "low", "again"])

    def decode(row) -> np.ndarray:
        return np.cumsum(rice_decode(row.high, row.low, row.count_, row.low_bits))

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        sent = sent.rename(columns={"count": "count_"})
        lists = [decode(r) for r in sent.itertuples()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        sent["again"] = [
            np.packbits(np.unpackbits(np.frombuffer(r.again, np.uint8), count=r.count_).astype(bool)
                        | np.isin(own, shared, assume_unique=True)).tobytes()
            for r, own in zip(sent.itertuples(), lists)]
        return sent.rename(columns={"count_": "count"})

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.rename(columns={"count": "count_"}).itertuples():
                own = decode(r)[np.unpackbits(np.frombuffer(r.again, np.uint8), count=r.count_).astype(bool)]
                yield pd.DataFrame({"part": r.part, "print": own + r.owner * width})

    layout = "part int, owner long, count long, low_bits int, high binary, low binary, again binary"
    return (prints.groupBy("part").applyInPandas(encode, layout)
            .groupBy("owner").applyInPandas(answer, layout)
            .mapInPandas(mark, "part int, print long"))


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `digest`, `keep_id`, `group_size`.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one. `keep_id` is the largest id among equal texts. Rows
    with equal ids and texts count as separate members of their group. An
    empty table gives no rows.
    """
    prints = durable(fingerprint_texts(docs.select(id_col, text_col), text_col=text_col)
                     .withColumn("part", F.spark_partition_id()))
    total = prints.count()
    space = 1 << max(1, total * SPREAD - 1).bit_length()
    prints = prints.withColumn("print", F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long") % space)
    found = suspects(prints.select("part", "print"), -(-total // PER_OWNER) or 1, space)
    marked = durable(prints.join(found.withColumn("_suspect", F.lit(True)), ["part", "print"], "left")
                     .select(id_col, "digest", F.col("_suspect").isNotNull().alias("_suspect")))
    copies = marked.filter("_suspect").drop("_suspect")
    groups = copies.groupBy("digest").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = marked.filter("not _suspect").select(
        id_col, "digest", F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return join_groups(copies, groups, "digest", "group_size", total).select(*alone.columns).unionByName(alone)

"""Split a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a key: the hash of the text, then that of the id,
both in hexadecimal digits. To find where the shards are cut in that order,
every partition counts the exact bytes under the key's first digits. Only the
prefixes in which a cut falls are counted again by more digits, until every
cut is within its tolerance. These small histograms are all that reaches the
driver. The documents themselves are exchanged once, when all cuts are known.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.session import durable

#: Digits of a key, those of its text's hash, and how many more each round looks at.
KEY_DIGITS, TEXT_DIGITS, MORE_DIGITS = 32, 16, 3
#: How far a cut may lie from its goal, as a share of a shard, and how far to keep equal texts together.
TOLERANCE, TOGETHER_TOLERANCE = 0.002, 0.02
#: Bytes of the runs that a shard's documents are numbered in.
RUN_BYTES = 8 << 20
#: Sorts after every hexadecimal digit.
AFTER = "g"


def find_cuts(sized: DataFrame, total: int, shards: int) -> list[str]:
    """The smallest keys of all shards but the first; `sized` has a `_key` and its `size` in every row."""
    each = total / shards
    cuts: dict[int, str] = {}
    open_at = {"": (0, list(range(1, shards)))} if total else {}  # prefix: bytes before it, cuts that fall in it
    digits = 0
    while open_at:
        rows = sized.filter(F.substring("_key", 1, digits).isin([*open_at])) if digits else sized
        digits += MORE_DIGITS if digits + MORE_DIGITS <= TEXT_DIGITS or digits >= TEXT_DIGITS else TEXT_DIGITS - digits
        digits = min(digits, KEY_DIGITS)
        counts = sorted(tuple(r) for r in rows.groupBy(F.substring("_key", 1, digits))
                        .agg(F.sum("size"), F.count(F.lit(1))).collect())
        next_open: dict[str, tuple[int, list[int]]] = {}
        for parent, (before, inside) in open_at.items():
            left = list(inside)
            for prefix, size, n in (c for c in counts if c[0].startswith(parent)):
                while left and each * left[0] <= before + size:
                    k = left.pop(0)
                    low, high = each * k - before, before + size - each * k
                    slack = TOGETHER_TOLERANCE if digits == TEXT_DIGITS else TOLERANCE
                    if min(low, high) <= slack * each or n == 1 or digits == KEY_DIGITS:
                        cuts[k] = prefix if low < high else prefix + AFTER
                    else:
                        next_open.setdefault(prefix, (before, []))[1].append(k)
                before += size
        open_at = next_open
    return [cuts[k] for k in sorted(cuts)]


def shard_documents(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (gapless from 0 in each shard) to every row.

    A row's size is its text's UTF-8 bytes plus 1 for the separator; a null
    text has none. The shards' sizes differ from each other by about the
    tolerance, or by one document where documents are large. Equal texts share
    a shard unless that would make it uneven. All columns of the table are
    kept, except that those named size, shard and slot are replaced. Rows with
    equal ids are separate rows. An empty table gives no rows.
    """
    key = F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(shards), c)), 16, "0")
                             for c in (F.coalesce(text_col, F.lit("")), F.col(id_col))]))
    docs = docs.withColumns({"size": (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long"), "_key": key})
    sized = durable(docs.select("_key", "size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    cuts = find_cuts(sized, total, shards)
    runs = -(-total // (shards * RUN_BYTES)) or 1
    place = {"shard": reduce(add, [(F.col("_key") >= c).cast("int") for c in cuts], F.lit(0)),
             "_run": F.pmod(F.conv(F.substring("_key", TEXT_DIGITS + 1, 12), 16, 10).cast("long"), F.lit(runs))}
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.withColumns(place).groupBy("shard", "_run").count()
               .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    in_run = Window.partitionBy("shard", "_run").orderBy("_key")
    return (docs.withColumns(place).withColumn("slot", F.row_number().over(in_run))
            .join(offsets, ["shard", "_run"])
            .withColumn("slot", F.col("_before") + F.col("slot") - 1)
            .drop("_run", "_before", "_key"))

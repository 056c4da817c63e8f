"""Near duplicates by MinHash with tensored banding.

Tables of MinHash keys find pairs of similar documents. Here a table's key
joins one entry of a first collection of short keys with one of a second, so
COLLECTION entries in each give COLLECTION squared tables, from about the
square root of the hashes that separate tables would need. With the settings
below, a pair of similarity 0.8 shares a table with probability 0.998, one of
0.9 always.

Candidates are compared by two bits of each of their hashes, and confirmed on
their full shingle sets. There are two passes, whatever the data. First every
document is compared with the first one of its table entries. Entries that
still hold several groups then have stragglers, the documents outside their
largest group. Blocks of stragglers are compared with all that share an entry
with them, inside tasks that write only the links they find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.llm.components import connected_components
from listenchurn.llm.groups import broadcast_if_small, join_groups
from listenchurn.session import durable

SHINGLE = 5
#: Least similarity of a link, in hundredths.
SIMILAR = 80
#: Entries of each of the two collections, and the hashes joined in an entry.
COLLECTION, JOINED = 10, 3
#: Hashes of two documents that may differ in their two bits. At the least similarity, 9 of 60 do, and over 20 in 1 of 10,000.
DIFFERENT = 20
#: Shingles, on average, of the stragglers that are compared together.
BLOCK = 2_000_000
#: Members of a large group that one task compares with a block of stragglers.
MEMBERS = 20_000
#: Distinct words whose hashes a task remembers.
REMEMBERED = 1_000_000

_ODD = np.random.default_rng(8).integers(1 << 63, size=(2, 2 * COLLECTION * JOINED), dtype=np.uint64) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: bytes, length: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of `length` words, A-Z in lower case; a shorter text is one run."""
    # bytes.split() and bytes.lower() know ASCII spaces and letters only.
    tokens = text.lower().split()
    n = min(length, len(tokens))
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    runs = np.full(len(tokens) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        runs = _mixed(runs + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(runs)


def sketch(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a set of shingles: the entries of both collections, and two bits of every hash as two numbers."""
    least = np.min([(found[i:i + 4096, None] * _ODD[0] ^ _ODD[1]).min(0) for i in range(0, len(found), 4096)], 0)
    entries = np.zeros(2 * COLLECTION, np.uint64)
    for part in least.reshape(JOINED, -1):
        entries = _mixed(entries + part)
    bits = _mixed(least)[None, :] >> np.arange(2, dtype=np.uint64)[:, None] & np.uint64(1)
    return entries.view(np.int64), (bits << np.arange(len(least), dtype=np.uint64)).sum(1).view(np.int64)


def _of_texts(docs: DataFrame, text_col: str, length: int, schema: str, make: Callable[[np.ndarray], tuple],
              types: list[pa.DataType]) -> DataFrame:
    """`make` applied to the shingles of every text, beside its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            made = [make(shingles(t.as_py() or b"", length, known)) for t in batch.column(1)]
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*made), types)], names)

    names = ["id", *[c.split()[0] for c in schema.split(", ")]]
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col(text_col).cast("binary")).mapInArrow(run, f"id {id_type}, {schema}")


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                shared = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * shared >= similar * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))

    sides = (sets.select(F.col("id").alias("v"), F.col("found").alias("b")).join(broadcast_if_small(pairs), "v")
             .join(sets.select(F.col("id").alias("u"), F.col("found").alias("a")), "u"))
    return durable(sides.select("u", "v", "a", "b").mapInArrow(run, pairs.select("u", "v").schema))


def _alike(a: str, b: str) -> Column:
    """Whether the bits of two sketches leave it open that their sets are similar."""
    differ = (F.col(a)[0].bitwiseXOR(F.col(b)[0])).bitwiseOR(F.col(a)[1].bitwiseXOR(F.col(b)[1]))
    return F.bit_count(differ) <= DIFFERENT


def _blocks(rows: DataFrame, schema: str, match: Callable[[list[pa.RecordBatch], pa.RecordBatch, dict], pa.RecordBatch]) -> DataFrame:
    """For each `block` of rows, `match` of its stragglers and every batch of its other rows.

    The dict is the same for all batches of a block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stragglers, state = None, [], {}
        for batch in batches:
            block, other = batch.column("block").to_numpy(), batch.column("other").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (other[1:] != other[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start == end:
                    continue
                if block[start] != current:
                    current, stragglers, state = block[start], [], {}
                part = batch.slice(start, end - start)
                if other[start]:
                    yield match(stragglers, part, state)
                else:
                    stragglers.append(part)

    return rows.repartition("block").sortWithinPartitions("block", "other", "id").mapInArrow(run, schema)


def _pairs(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, 2)


def _close(stragglers: list[pa.RecordBatch], others: pa.RecordBatch, state: dict) -> pa.RecordBatch:
    """Which of `others` may be similar to a straggler of another group, and to which; rows of both kinds."""
    if not state:
        table = pa.Table.from_batches(stragglers).combine_chunks()
        state.update(table=table, bits=_pairs(table["bits"].combine_chunks()), root=np.array(table["root"].to_pylist(), object), met=set())
    bits, root = _pairs(others.column("bits")), np.array(others.column("root").to_pylist(), object)
    near, met = np.zeros(len(others), bool), np.zeros(len(state["root"]), bool)
    for i, (b, r) in enumerate(zip(bits, root)):
        alike = np.bitwise_count((state["bits"][:, 0] ^ b[0]) | (state["bits"][:, 1] ^ b[1])) <= DIFFERENT
        alike &= state["root"] != r
        near[i] = alike.any()
        met |= alike
    new = [i for i in np.flatnonzero(met).tolist() if i not in state["met"]]
    state["met"].update(new)
    kept = pa.concat_tables([state["table"].take(pa.array(new, pa.int64())), pa.Table.from_batches([others.filter(pa.array(near))])])
    return kept.select(["block", "other", "id", "root"]).combine_chunks().to_batches()[0] if len(kept) else others.slice(0, 0).select(
        ["block", "other", "id", "root"])


def _linker(similar: int) -> Callable[[list[pa.RecordBatch], pa.RecordBatch, dict], pa.RecordBatch]:
    def match(stragglers: list[pa.RecordBatch], others: pa.RecordBatch, state: dict) -> pa.RecordBatch:
        """Links that join groups, as far as this block has seen them."""
        if not state:
            table = pa.Table.from_batches(stragglers)
            sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["found"]]
            sizes = np.array([len(x) for x in sets])
            shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingle, kind="stable")
            state.update(ids=table["id"].to_pylist(), root=table["root"].to_pylist(), sizes=sizes,
                         shingle=shingle[order], owner=owner[order], joined={})

        def group(root):
            while root in state["joined"]:
                root = state["joined"][root]
            return root

        links = []
        for v, root, found in zip(others.column("id").to_pylist(), others.column("root").to_pylist(), others.column("found")):
            found = np.frombuffer(found.as_buffer(), np.uint32)
            low, high = (np.searchsorted(state["shingle"], found, side) for side in ("left", "right"))
            many = high - low
            at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            shared = np.bincount(state["owner"][at], minlength=len(state["ids"]))
            for i in np.flatnonzero(100 * shared >= similar * (state["sizes"] + len(found) - shared)).tolist():
                a, b = group(state["root"][i]), group(root)
                if a != b:
                    state["joined"][max(a, b)] = min(a, b)
                    links.append((state["ids"][i], v))
        u, v = zip(*links) if links else ((), ())
        kind = others.schema.field("id").type
        return pa.RecordBatch.from_arrays([pa.array(u, kind), pa.array(v, kind)], ["u", "v"])

    return match


def _straggler_links(entries: DataFrame, roots: DataFrame, about: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Links between the groups `roots` that share a table entry; no similar pair is left out, but groups are linked once.

    `about` has the `bits` and `n_shingles` of every id in `entries`.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    about = (about.join(roots.join(sizes, "root"), "id", "left")
             .select("id", "bits", "n_shingles", F.coalesce("root", "id").alias("root"), F.coalesce("size", F.lit(0)).alias("size")))
    members = entries.select("entry", "id").join(about, "id")
    mixed = (members.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.max(F.struct("size", "root")).alias("largest"))
             .filter("low < high").select("entry", "largest"))
    members = durable(members.drop("size").join(mixed, "entry"))
    # Stragglers around the same large group share blocks, so that its members are compared with few of them.
    stragglers = members.filter("root != largest.root").groupBy("id", "root", "bits", "n_shingles").agg(
        F.max("largest").alias("home"))
    blocks = stragglers.groupBy("home").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    stragglers = durable(stragglers.join(blocks, "home").select(
        "id", "root", "bits", F.xxhash64("home", F.pmod(F.xxhash64("id"), "blocks")).alias("around"),
        F.ceil((F.col("home.size") + 1) / MEMBERS).alias("parts")))
    met = members.filter("root != largest.root").select("entry", "id").join(
        stragglers.select("id", "around", "parts"), "id").select("entry", "around", "parts")

    def rows(of: DataFrame, part: Column, other: bool) -> DataFrame:
        return (of.withColumn("part", part).select(F.xxhash64("around", "part").alias("block"), F.lit(other).alias("other"),
                                                   "id", "root", "bits"))

    others = rows(members.join(met.distinct(), "entry"), F.pmod(F.xxhash64("id"), "parts"), True).distinct()
    rows = rows(stragglers, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), False).unionByName(others)
    kind = about.schema["id"].dataType.simpleString()
    close = durable(_blocks(rows, f"block long, other boolean, id {kind}, root {kind}", _close))
    return durable(_blocks(close.join(sets, "id"), f"u {kind}, v {kind}", _linker(similar)))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    similar: int = SIMILAR) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Documents are linked when their sets of word shingles have a Jaccard
    similarity of at least `similar` hundredths; `component_id` is the
    smallest id that links lead to. A document with fewer words than a shingle
    is one shingle; one without words, or a null text, has none and stays
    alone. Rows with equal ids count as one document in links. An empty table
    gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), text_col)
    longs = pa.list_(pa.int64())
    sketches = durable(_of_texts(
        docs, text_col, shingle, "n_shingles long, same binary, keys array<long>, bits array<long>",
        lambda found: (len(found), hashlib.sha256(found.tobytes()).digest(), *(sketch(found) if len(found) else (None, None))),
        [pa.int64(), pa.binary(), longs, longs]))
    # Documents with the same set are linked at once; the first of them stands for all.
    groups = durable(sketches.filter("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value(F.struct("keys", "bits", "n_shingles")).alias("s"))
        .select("same", "copies", "first", "s.*"))
    firsts = groups.select(F.col("first").alias("id"), F.posexplode(F.slice("keys", 1, COLLECTION)).alias("i", "a"), "keys")
    entries = (firsts.select("id", "i", "a", F.posexplode(F.slice("keys", COLLECTION + 1, COLLECTION)).alias("j", "b"))
               .select("id", F.xxhash64("i", "j", "a", "b").alias("entry")))
    # However large a group is, its rows here are spread over as many entries as there are tables.
    entry = Window.partitionBy("entry")
    entries = durable(entries.withColumns({"lead": F.min("id").over(entry), "last": F.max("id").over(entry)})
                      .filter("lead != last").drop("last"))

    wanted = durable(entries.select("id").distinct())
    about = durable(groups.select(F.col("first").alias("id"), "bits", "n_shingles").join(broadcast_if_small(wanted), "id", "left_semi"))
    pairs = entries.filter("id != lead").select(F.col("id").alias("u"), F.col("lead").alias("v")).distinct()
    pairs = durable(pairs.join(about.select(F.col("id").alias("u"), F.col("bits").alias("a")), "u")
                    .join(about.select(F.col("id").alias("v"), F.col("bits").alias("b")), "v").filter(_alike("a", "b")).select("u", "v"))
    sets = durable(_of_texts(docs.join(broadcast_if_small(wanted), "id", "left_semi").dropDuplicates(["id"]), text_col, shingle,
                             "found binary", lambda found: (np.unique((found >> np.uint64(32)).astype(np.uint32)).tobytes(),),
                             [pa.binary()]))
    roots = connected_components(_confirmed(pairs, sets, similar))
    # The groups so far stand for the links that made them.
    more = _straggler_links(entries, roots, about, sets, similar)
    roots = connected_components(roots.select(F.col("id").alias("u"), F.col("root").alias("v")).unionByName(more))

    roots = groups.select("same", "copies", F.col("first").alias("id")).join(roots, "id", "left").select(
        "same", "copies", F.coalesce("root", "id").alias("component_id"))
    total = sketches.count()
    linked = join_groups(sketches.filter("n_shingles > 0").drop("keys"), durable(roots), "same", "copies", total)
    alone = sketches.filter("n_shingles = 0").withColumn("component_id", F.col("id"))
    return (linked.select("id", "n_shingles", "component_id").unionByName(alone.select("id", "n_shingles", "component_id"))
            .withColumnRenamed("id", id_col))

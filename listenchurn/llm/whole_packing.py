"""Pack whole documents into windows by best-fit decreasing, certified by lower bounds.

Documents aren't cut unless they are longer than a window, so this is bin
packing. Every partition of documents is packed on its own, and dual feasible
functions bound from below how many windows its lengths need. A partition that
needs no more is certified. The others, and the emptiest few windows of each
certified one, hand their documents in windows with room on to a new and
smaller set of partitions, which is packed again while that saves windows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.session import durable

WINDOW = 1024
END_OF_DOCUMENT = 2

#: Documents that are packed together.
TOGETHER = 50_000
#: How often documents may be exchanged, and how many windows a certified partition gives for it.
EXCHANGES, GIVEN = 5, 4
#: Most parts into which a dual feasible function counts a window.
PARTS = 20
#: Bytes of ids that a task hands on at a time.
BATCH = 16 << 20

#: How byte-level tokenizers split a text before they look for merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Ids of whole texts, from a byte-level BPE tokenizer file.

    The merges are run by tiktoken, several times faster than by the
    tokenizers library, which takes over where tiktoken gives up, as on a
    million spaces in a row.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        kind = json.loads(self.tokenizer.to_str())
        if kind["normalizer"] or kind["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a plain byte-level tokenizer")
        # Vocabularies spell bytes that can't be printed as the letters from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte.__getitem__, w)): i for w, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if w not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """The encoder of this Python worker, which outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    return ByteEncoder(tokenizer_file)


def whole_pieces(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """The token ids of every document with an end mark, cut only where they exceed `window`.

    One row per piece: the document's id, `piece` from 0, `start` (its ids
    before the piece), `length` and `ids` (little-endian unsigned 32-bit). All
    pieces but the first fill a window. A null or empty text is the end mark
    alone, repeated rows are encoded each, an empty table gives no rows.
    """
    schema = docs.select(F.col(id_col), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                         F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        for batch in batches:
            of, rows, held = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                ends = range(len(ids) % window or window, len(ids) + 1, window)
                for piece, end in enumerate(ends):
                    start = max(0, end - window) if piece else 0
                    of.append(i)
                    rows.append((piece, start, end - start, ids[start:end].tobytes()))
                held += ids.nbytes
                if held > BATCH or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of)),
                         *map(pa.array, zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], schema.names)
                    of, rows, held = [], [], 0

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def fewest_windows(lengths: np.ndarray, window: int) -> int:
    """A lower bound on the windows that hold `lengths`, each from 1 to `window`.

    Functions of a length that add up to at most 1 in any full window: those
    that round lengths within `t` of a window up to 1 and lengths below `t`
    down to 0, and those that count whole parts of a window.
    """
    count = np.bincount(lengths, minlength=window + 1).astype(np.int64)
    size = np.arange(window + 1)
    upto, tokens = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, window // 2 + 1)
    sums = window * (upto[-1] - upto[window - t]) + tokens[window - t] - tokens[t - 1]
    bound = -(-int(sums.max(initial=tokens[-1])) // window)
    for parts in range(1, PARTS + 1):
        whole, rest = np.divmod((parts + 1) * size, window)
        value = np.where(rest == 0, parts * size, whole * window)  # in units of 1 / (parts * window)
        bound = max(bound, -(-int(count @ value) // (parts * window)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset there of each length: longest first, each into the fullest bin with room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Bins by the room they have left, and a bit for every room that some bin has.
    with_room: list[list[int]] = [[] for _ in range(window + 1)]
    rooms = used = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room, used = used, window, used + 1
        bins[i], offsets[i] = at, window - room
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets


def _packed(pieces: DataFrame, partitions: int, first: int, window: int) -> DataFrame:
    """`pieces` dealt over partitions and packed there, with `sequence_id`, `offset` and whether their window is `_open`.

    `first` numbers the first partition, so that windows of different exchanges have different ids.
    """
    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, window)
        filled = np.bincount(bins, lengths).astype(np.int64)
        certified = len(filled) == fewest_windows(lengths, window)
        going = filled <= np.sort(filled)[:GIVEN][-1] if certified else np.ones(len(filled), bool)
        sequence = 2 * ((table["_part"][0].as_py() << 32) + bins)
        for name, values in (("sequence_id", sequence), ("offset", offsets), ("_open", (going & (filled < window))[bins])):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
        return table

    dealt = pieces.withColumn("_part", F.lit(first) + F.pmod(F.xxhash64("_row", F.lit(first)), F.lit(partitions)))
    return durable(dealt.groupBy("_part").applyInArrow(pack, dealt.schema))


def pack_whole(pieces: DataFrame, *, window: int = WINDOW, together: int = TOGETHER) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` of 1 to `window`.

    Pieces of one sequence lie side by side from offset 0 and together are at
    most `window` long. Other columns are kept and travel along, so leave out
    long ones; columns named like the two new ones are replaced. An empty
    table gives no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = durable(pieces.select(*columns)).withColumns({
        "_row": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "_open": F.lit(True), "_part": F.lit(0).cast("long")})
    # A piece as long as a window has one to itself; those have odd numbers.
    done = [stored.filter(F.col("length") == window).withColumn("sequence_id", 2 * F.col("_row") + 1)]
    going = stored.filter(F.col("length") < window).withColumn("sequence_id", F.lit(0).cast("long"))
    rows, first, windows = going.count(), 0, None
    for _ in range(EXCHANGES + 1):
        partitions = max(1, -(-rows // together))
        packed = _packed(going, partitions, first, window)
        now = packed.filter("offset = 0").count()
        if windows is not None and now >= windows:
            break  # the exchange saved nothing, so what was there stays
        first += partitions
        done.append(packed.filter("not _open"))
        going = packed.filter("_open")
        rows, windows = going.count(), going.filter("offset = 0").count()
        if partitions == 1 or not rows:
            break
    done.append(going)
    out = done[0].select(*columns, "sequence_id", "offset")
    for part in done[1:]:
        out = out.unionByName(part.select(*columns, "sequence_id", "offset"))
    return out

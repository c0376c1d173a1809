"""Pack tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces; what is left over
is packed by hierarchical best fit. Every task packs its own pieces, longest
first, each into the open sequence with the least room that still holds it,
and emits the sequences that are nearly full. The others travel on as single
items, several tasks' worth to one, and are packed again, until one task
merges the last few.

After best fit, a task holds one sequence at most that is half full or less, and
two fuller ones can never be joined. So the sequences that later rounds can still
save are no more than the tasks, and each needs one other to take it in. A task
thus passes on its emptiest sequences, as many as there are tasks or ``CARRIED`` if
that is more, and closes the others: none of them could have saved a sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.llm.tokens import byte_level_encoder
from tidings.session import materialize

FAN_IN = 8  # tasks whose open sequences are merged into one
CARRIED = 2048
BLOCK = 100_000  # items packed at once within a task

PIECES = T.StructType(
    [T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("crcs", T.ArrayType(T.LongType()))]
)
MEMBER = np.dtype(
    [("known", "u1"), ("doc_id", "<i8"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"), ("crc", "<u4")]
)
BINS = "members binary, used int, done boolean"
PLACED = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, bin bigint, offset bigint"
)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and ``end_id``. Only documents longer than
    ``capacity`` are cut, into pieces of ``capacity``; the first piece holds the
    remainder. NULL texts count as empty and give one piece with ``end_id``."""

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, last = byte_level_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for texts in batches:
            lengths, crcs = [], []
            for text in texts:
                ids = encoder.ids(text or "") + last
                first = 4 * ((len(ids) // 4 - 1) % capacity + 1)
                parts = [ids[:first], *(ids[i : i + 4 * capacity] for i in range(first, len(ids), 4 * capacity))]
                lengths.append([len(p) // 4 for p in parts])
                crcs.append([zlib.crc32(p) for p in parts])
            yield pd.DataFrame({"lengths": lengths, "crcs": crcs})

    cut = docs.select("doc_id", pieces("text").alias("cut")).select(
        "doc_id", "cut.lengths", F.posexplode(F.arrays_zip("cut.lengths", "cut.crcs")).alias("piece", "one")
    )
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("lengths")[0] + (F.col("piece") - 1) * capacity)
    return cut.select(
        "doc_id",
        "piece",
        start.cast("long").alias("start"),
        F.col("one.lengths").alias("length"),
        F.col("one.crcs").alias("ids_crc32"),
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[list[list[int]], list[int]]:
    """Items of each bin and the room left in it, by best fit, largest item first."""
    order = np.argsort(-sizes, kind="stable")
    bins: list[list[int]] = []
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels = 0  # bit r is set while some bin has room r
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := levels >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            k = with_room[left].pop()
            if not with_room[left]:
                levels ^= 1 << left
        else:
            k, left = len(bins), capacity
            bins.append([])
            room.append(0)
        bins[k].append(item)
        room[k] = left = left - size
        if left:
            with_room[left].append(k)
            levels |= 1 << left
    return bins, room


def _pack_round(capacity: int, slack: int, tasks: int):
    carried, last = max(CARRIED, tasks), tasks == 1

    def merged(members: list[bytes], used: list[int], final: bool) -> tuple[pd.DataFrame, list[bytes], list[int]]:
        bins, room = best_fit(np.asarray(used, np.int64), capacity)
        rows = [b"".join([members[i] for i in b]) for b in bins]
        free = np.asarray(room)
        still_open = np.zeros(len(rows), bool)
        if not final:
            emptiest = np.argsort(-free, kind="stable")[:carried]
            still_open[emptiest[free[emptiest] > slack]] = True
        out = pd.DataFrame({"members": rows, "used": capacity - free, "done": True})
        kept = np.flatnonzero(still_open)
        return out[~still_open], [rows[i] for i in kept], (capacity - free[kept]).tolist()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members: list[bytes] = []
        used: list[int] = []
        for batch in batches:
            members += batch["members"].tolist()
            used += batch["used"].tolist()
            if len(used) >= BLOCK:
                done, members, used = merged(members, used, False)
                yield done
        if used:
            done, members, used = merged(members, used, last)
            yield done
            if used:
                yield pd.DataFrame({"members": members, "used": used, "done": False})

    return pack


def _as_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = np.zeros(len(batch), MEMBER)
        rows["known"] = batch["doc_id"].notna()
        for column in ("doc_id", "piece", "start", "length"):
            rows[column] = batch[column].fillna(0)
        rows["crc"] = batch["ids_crc32"]
        raw, n = rows.tobytes(), MEMBER.itemsize
        yield pd.DataFrame(
            {"members": [raw[i : i + n] for i in range(0, len(raw), n)], "used": rows["length"], "done": False}
        )


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["members"].map(len).to_numpy() // MEMBER.itemsize
        rows = np.frombuffer(b"".join(batch["members"]), MEMBER)
        ends = np.cumsum(rows["length"])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield pd.DataFrame(
            {
                "doc_id": pd.array(rows["doc_id"].astype("int64"), "Int64").copy()
                if rows["known"].all()
                else pd.Series(rows["doc_id"].astype("int64")).astype("Int64").where(rows["known"] == 1),
                "piece": rows["piece"],
                "start": rows["start"],
                "length": rows["length"],
                "ids_crc32": rows["crc"].astype("int64"),
                "bin": np.repeat(batch["bin"].to_numpy(), sizes),
                "offset": ends - rows["length"] - (ends - rows["length"])[first],
            }
        )


def pack_pieces(pieces: DataFrame, capacity: int, slack: int = 8) -> DataFrame:
    """``pieces`` with the sequence and offset of each: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``.

    Every piece is placed exactly once, without gaps; repeated rows are placed
    one by one. Sequences with at most ``slack`` free tokens count as full before
    the last round. No pieces, no sequences."""
    pieces = materialize(pieces)
    full = pieces.filter(F.col("length") == capacity)
    rest = pieces.filter(F.col("length") < capacity)
    # Dealt out evenly, so that every task has pieces of all lengths and one block of them at most.
    tasks = max(1, math.ceil(rest.count() / BLOCK * 4))
    bins = rest.repartition(tasks)
    finished = []
    while True:
        pack = _pack_round(capacity, slack, tasks)
        # One step for both, as each would keep a Python process of its own.
        packed = materialize(bins.mapInPandas(pack if finished else lambda pieces, pack=pack: pack(_as_bins(pieces)), BINS))
        finished.append(packed.filter("done"))
        if tasks == 1:
            break
        tasks = math.ceil(tasks / FAN_IN)
        bins = packed.filter("NOT done").repartition(tasks)
    done = finished[0]
    for more in finished[1:]:
        done = done.unionByName(more)
    shared = done.select("members", F.monotonically_increasing_id().alias("bin")).mapInPandas(_placed, PLACED)
    # Even numbers for shared sequences, odd ones for sequences of one full piece.
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return shared.select(*columns, (F.col("bin") * 2).alias("sequence_id"), "offset").unionByName(
        full.select(
            *columns,
            (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, slack: int = 8
) -> DataFrame:
    """Cut ``docs`` (``doc_id, text``) into pieces and pack them."""
    return pack_pieces(cut_pieces(docs, tokenizer_path, capacity, end_id), capacity, slack)

"""Remove passages that repeat an earlier document, byte by byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id. Comparing all strings would multiply the data, so:

1. Each string is marked by the smallest hash among the short strings in it. Equal
   strings have equal marks, and neighbouring strings mostly share one, so that a text
   becomes a list of stretches, each with its mark and a hash of its content.
2. Stretches meet by mark. Those with equal content are settled at once: their marks,
   lengths and 64-bit content hashes agree, which different ones do by chance once in
   2**64 pairs.
3. Stretches with equal marks but different content may still share strings. Their
   bytes are sent to shards by mark; each shard sorts them in suffix arrays, and the
   arrays of a shard are merged by binary search. A mark with very many different
   stretches, such as that of a line with another text after it in each document, would
   fill a task's memory: its strings are dealt out one by one, by their own bytes.
4. The findings are joined with the texts.

NULL texts count as empty. A NULL id counts as larger than any other. Rows with
the same id never repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.suffixes import common_prefixes, suffix_order
from tidings.operators.joins import broadcast_if_small
from tidings.session import materialize

LENGTH = 50
SHORT = 20  # bytes of the short strings whose hashes mark a longer one
SLICE = 1 << 20  # bytes handled at once
TOGETHER = 1 << 22  # characters of text whose stretches a task holds at once, about
SHARD = 1 << 21  # bytes in one suffix array, about
CROWD = 20_000  # different stretches of one mark that are compared in one task, at most
STRINGS = 1 << 17  # single strings handled at once, about
PART = 16_000_000  # bytes of text whose stretches or rows meet in one group, about

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
NO_ID = np.iinfo(np.int64).max
PRIME, SPREAD = 2**31 - 1, 742_938_285  # deal rows to groups
REPEATED_IDS = 1_000_000  # sent to every task, at most

STRETCH = np.dtype([("mark", "<u8"), ("content", "<u8"), ("row", "<i8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i4")])
PLACE = np.dtype([("row", "<i8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i4")])  # strings to remove
CROWDED = -1  # the part of stretches that are still to be dealt out as single strings
CHUNK = "part int, kind string, body binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * BASE
    return x ^ (x >> np.uint64(29))


def _row_part(parts: int) -> Column:
    """The group that a row belongs to, by its id and the hash that tells rows of equal id apart."""
    both = F.pmod("doc", F.lit(PRIME)) + F.pmod("row", F.lit(PRIME))
    return F.pmod(F.pmod(both * SPREAD, F.lit(PRIME)), F.lit(parts)).cast("int")


def _row_parts(table: np.ndarray, parts: int) -> np.ndarray:
    """:func:`_row_part` of each place in ``table``."""
    return (table["doc"] % PRIME + table["row"] % PRIME) * SPREAD % PRIME % parts


class Stretches:
    """Cuts byte strings into stretches of equally marked strings."""

    def __init__(self):
        self.up = np.cumprod(np.full(SLICE + LENGTH, BASE))
        self.down = np.cumprod(np.full(SLICE + LENGTH + 1, BASE_INVERSE))

    def of(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """``text, start, count, mark, content`` of the stretches of texts that lie at
        ``begins:ends`` in ``data``, at most ``SLICE + LENGTH`` bytes in all."""
        n = len(data)
        if n < LENGTH:
            return tuple(np.zeros(0, t) for t in ("i8", "i8", "i8", "u8", "u8"))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:n], out=sums[1:])
        low = _mixed((sums[SHORT:] - sums[:-SHORT]) * self.down[: n + 1 - SHORT])
        wide, width = LENGTH - SHORT + 1, 1
        while 2 * width <= wide:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if wide > width:
            low = np.minimum(low[: len(low) - (wide - width)], low[wide - width :])
        held = np.zeros(n + 1, np.int64)  # whether a whole string of one text starts here
        some = ends - begins >= LENGTH
        np.add.at(held, begins[some], 1)
        np.add.at(held, ends[some] - LENGTH + 1, -1)
        valid = np.cumsum(held)[: len(low)] > 0
        first = valid.copy()
        first[1:] &= (low[1:] != low[:-1]) | ~valid[:-1]
        first[begins[some]] = True
        start = np.flatnonzero(first)
        stop = np.flatnonzero(valid & np.append(first[1:] | ~valid[1:], True)) + LENGTH
        content = _mixed((sums[stop] - sums[start]) * self.down[start])
        text = np.searchsorted(begins, start, side="right") - 1
        return text, start - begins[text], stop - start - LENGTH + 1, low[start], content


def _slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts, or overlapping slices of long ones: row, offset in it, bytes, ends."""
    rows, offsets, parts, size = [], [], [], 0

    def group():
        ends = np.cumsum([len(p) for p in parts])
        return np.array(rows), np.array(offsets), np.frombuffer(b"".join(parts), np.uint8), ends

    for row, text in enumerate(texts):
        for low in range(0, max(1, len(text) - LENGTH + 1), SLICE):
            part = text[low : low + SLICE + LENGTH - 1]
            if size + len(part) > SLICE + LENGTH - 1:
                yield group()
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row)
            offsets.append(low)
            parts.append(part)
            size += len(part)
    if parts:
        yield group()


def _dealt(table: np.ndarray, parts: np.ndarray, kind: str) -> pd.DataFrame:
    """Rows of a structured array, one chunk for each part that they go to. Fields, and
    within them first bytes, second bytes and so on, are stored together: so they
    compress several times better."""
    order = np.argsort(parts, kind="stable")
    table, parts = table[order], parts[order]
    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
    bodies = []
    for block in np.split(table, cuts[1:]) if len(table) else []:
        fields = (np.ascontiguousarray(block[f]).view(np.uint8).reshape(len(block), -1) for f in table.dtype.names)
        bodies.append(b"".join(f.T.tobytes() for f in fields))
    return pd.DataFrame({"part": parts[cuts].astype("int32"), "kind": kind, "body": bodies})


def _gathered(bodies: pd.Series, dtype: np.dtype) -> np.ndarray:
    tables = [np.zeros(0, dtype)]
    for body in bodies:
        table, at = np.empty(len(body) // dtype.itemsize, dtype), 0
        for f in dtype.names:
            width = dtype[f].itemsize
            planes = np.frombuffer(body, np.uint8, width * len(table), at).reshape(width, len(table))
            table[f] = np.ascontiguousarray(planes.T).view(dtype[f]).ravel()
            at += width * len(table)
        tables.append(table)
    return np.concatenate(tables)


def _places(table: np.ndarray) -> np.ndarray:
    places = np.empty(len(table), PLACE)
    for f in PLACE.names:
        places[f] = table[f]
    return places


def _groups(table: np.ndarray, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal ``keys`` together, the groups' starts in it, and the group
    of each place."""
    order = np.lexsort([table[k] for k in reversed(keys)])
    new = np.zeros(len(table), bool)
    new[:1] = True
    for k in keys:
        held = table[k][order]
        new[1:] |= held[1:] != held[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _repeats(table: np.ndarray) -> np.ndarray:
    """For each stretch, whether a smaller document has one of equal content."""
    found = np.zeros(len(table), bool)
    if len(table):
        order, starts, group = _groups(table, ["mark", "content", "count"])
        docs = table["doc"][order]
        found[order] = docs > np.minimum.reduceat(docs, starts)[group]
    return found


def _find_stretches(parts: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Stretches()
        for batch in (some for b in batches for _, some in b.groupby(b["text"].str.len().cumsum() // TOGETHER)):
            ids, keys = batch["doc"].to_numpy(), batch["row"].to_numpy()
            found = []
            for rows, offsets, data, ends in _slices([t.encode() for t in batch["text"]]):
                text, start, count, mark, content = cutter.of(data, np.concatenate([[0], ends[:-1]]), ends)
                table = np.empty(len(text), STRETCH)
                row = rows[text]
                table["mark"], table["content"], table["count"] = mark, content, count
                table["row"], table["doc"], table["start"] = keys[row], ids[row], start + offsets[text]
                found.append(table)
            # What a document here repeats from another one here needs no meeting: so a
            # passage in very many documents sends one stretch per batch to its mark.
            table = np.concatenate(found)
            known = _repeats(table)
            yield _dealt(table[~known], (table["mark"][~known] % np.uint64(parts)).astype(np.int64), "open")
            yield _dealt(_places(table[known]), _row_parts(table[known], parts), "repeat")

    return find


def _settle(parts: int):
    """Per part of marks: stretches that repeat a smaller document, and those to compare."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        known = _gathered(rows["body"][rows["kind"] == "repeat"], PLACE)
        table = _gathered(rows["body"][rows["kind"] == "open"], STRETCH)
        repeats = _repeats(table)
        known = np.concatenate([known, _places(table[repeats])])
        left = table[~repeats]
        mixed = np.zeros(len(left), bool)
        if len(left):
            order, starts, group = _groups(left, ["mark"])
            docs = left["doc"][order]
            mixed[order] = (np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts))[group]
            crowded = np.zeros(len(left), bool)
            crowded[order] = (np.diff(starts, append=len(left)) > CROWD)[group]
            kinds = {"unclear": left[mixed & ~crowded], "crowded": left[mixed & crowded]}
        else:
            kinds = {}
        found = {"repeat": known} | kinds
        return pd.concat([_dealt(table, _row_parts(table, parts), kind) for kind, table in found.items()])

    return settle


def _cut_out(parts: int):
    """The bytes of unclear stretches, by part of their marks."""

    def cut(docs: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        crowded = _gathered(chunks["body"][chunks["kind"] == "crowded"], STRETCH)
        table = _gathered(chunks["body"][chunks["kind"] == "unclear"], STRETCH)
        texts = {(d, r): t.encode() for d, r, t in zip(docs["doc"], docs["row"], docs["text"])}
        part = (table["mark"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        table, part, out = table[order], part[order], []
        blocks = np.split(table, np.flatnonzero(np.diff(part)) + 1)
        for to, block in [*((int(b["mark"][0] % np.uint64(parts)), b) for b in blocks if len(b)), (CROWDED, crowded)]:
            places = zip(*(block[f].tolist() for f in ("doc", "row", "start", "count")))
            data = b"".join(texts[d, r][s : s + c + LENGTH - 1] for d, r, s, c in places)
            if len(block):
                out.append((to, block.tobytes(), data))
        return pd.DataFrame(out, columns=["part", "body", "data"])

    return cut


def _single_strings(data: np.ndarray, table: np.ndarray, parts: int) -> pd.DataFrame:
    """The strings of ``table``'s stretches, each as a stretch of its own, dealt to the parts
    from ``parts`` on by their bytes. Those that repeat a smaller document of ``table`` are
    findings already and go, without bytes, to the parts from ``2 * parts`` on: so a string
    in very many documents is sent once per table."""
    counts = table["count"].astype(np.int64)
    owner = np.repeat(np.arange(len(table)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = counts + LENGTH - 1
    at = (np.cumsum(sizes) - sizes)[owner] + offset
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    singles = table[owner]
    singles["start"] += offset
    singles["count"] = 1
    _, name = np.unique(strings.view(f"S{LENGTH}").ravel(), return_inverse=True)
    least = np.full(name.max() + 1, NO_ID)
    np.minimum.at(least, name, singles["doc"])
    known = singles["doc"] > least[name]
    found = _joined(_places(singles[known]))
    strings, singles = strings[~known], singles[~known]
    part = (_mixed((strings + np.uint64(1)) @ BASE ** np.arange(LENGTH, dtype=np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, cuts = part[order], np.flatnonzero(np.diff(part[order])) + 1
    blocks = zip(np.split(part, cuts), np.split(singles[order], cuts), np.split(strings[order], cuts))
    out = [(parts + int(p[0]), own.tobytes(), text.tobytes()) for p, own, text in blocks]
    if len(found):
        out.append((2 * parts + int(_row_parts(found[:1], parts)[0]), found.tobytes(), b""))
    return pd.DataFrame(out, columns=["part", "body", "data"])


def _deal_crowded(parts: int):
    """Rows of :func:`_cut_out`, with those of crowded marks dealt out as single strings."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            crowded = batch["part"] == CROWDED
            yield batch[~crowded]
            for body, data in zip(batch["body"][crowded], batch["data"][crowded]):
                table, data = np.frombuffer(body, STRETCH), np.frombuffer(data, np.uint8)
                counts = table["count"].astype(np.int64)
                ends = np.cumsum(counts + LENGTH - 1)
                cuts = np.flatnonzero(np.diff(np.cumsum(counts) // STRINGS, prepend=0)).tolist()
                for low, high in zip([0, *cuts], [*cuts, len(table)]):
                    if low < high:
                        yield _single_strings(data[ends[low - 1] if low else 0 : ends[high - 1]], table[low:high], parts)

    return deal


def _repeated_singles(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Those of the single strings in ``data`` that a smaller document has."""
    _, name = np.unique(data.view(f"S{LENGTH}"), return_inverse=True)
    least = np.full(name.max() + 1, NO_ID)
    np.minimum.at(least, name, table["doc"])
    return table[table["doc"] > least[name]]


def _sorted_strings(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """One suffix array: its distinct strings in order, the smallest document of each, and
    for each string start its place among them, its row of ``table`` and its document."""
    sizes = table["count"].astype(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    owner = np.full(len(data), -1, np.int64)
    counts = table["count"].astype(np.int64)
    starts = np.repeat(begins, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner[starts] = np.repeat(np.arange(len(table)), counts)
    order = suffix_order(data)
    # Suffixes that start near the end of a stretch serve the sorting only.
    group = np.cumsum(common_prefixes(data, order, begins, LENGTH) < LENGTH)
    string = owner[order] >= 0
    order, group = order[string], group[string]
    new = np.ones(len(order), bool)
    new[1:] = group[1:] != group[:-1]
    heads = np.flatnonzero(new)
    docs = table["doc"][owner[order]]
    least = np.minimum.reduceat(docs, heads)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[order[heads]]
    strings = np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel()
    owner = owner[order]
    return strings, least, *(x.astype(np.int32) for x in (np.cumsum(new) - 1, owner, order - begins[owner]))


def _joined(found: np.ndarray) -> np.ndarray:
    """Single strings as stretches: those that start one after another become one."""
    found = found[np.lexsort((found["start"], found["row"], found["doc"]))]
    new = np.ones(len(found), bool)
    new[1:] = found["start"][1:] != found["start"][:-1] + 1
    for f in ("doc", "row"):
        new[1:] |= found[f][1:] != found[f][:-1]
    heads = np.flatnonzero(new)
    counts = np.diff(heads, append=len(found))
    found = found[heads]
    found["count"] = counts
    return found


def _compare(parts: int):
    """Per part of marks: the strings that start in a smaller document, as stretches."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shards = []
        if rows["part"].iloc[0] >= 2 * parts:
            found = np.concatenate([np.frombuffer(b, PLACE) for b in rows["body"]])
            return _dealt(found, _row_parts(found, parts), "repeat")
        table = np.concatenate([np.frombuffer(b, STRETCH) for b in rows["body"]])
        data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        if rows["part"].iloc[0] >= parts:
            found = _joined(_places(_repeated_singles(table, data)))
            return _dealt(found, _row_parts(found, parts), "repeat")
        ends = np.cumsum(table["count"].astype(np.int64) + LENGTH - 1)
        low = 0
        while low < len(table):
            begin = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, begin + SHARD, side="right")))
            shards.append((_places(table[low:high]), *_sorted_strings(data[begin : ends[high - 1]], table[low:high])))
            low = high
        out = []
        for own, strings, least, place, owner, offset in shards:
            least = least.copy()
            for _, others, theirs, *_ in shards:
                if others is not strings:
                    at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                    same = others[at] == strings
                    least[same] = np.minimum(least[same], theirs[at[same]])
            repeated = own["doc"][owner] > least[place]
            found = own[owner[repeated]]
            found["start"] += offset[repeated]
            found["count"] = 1
            out.append(found)
        found = _joined(np.concatenate(out))
        return _dealt(found, _row_parts(found, parts), "repeat")

    return compare


def _remove(docs: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """Documents without their repeated strings."""
    table = _gathered(chunks["body"], PLACE)
    order, heads, _ = _groups(table, ["doc", "row"])
    starts = table["start"][order]
    ends = starts + table["count"][order] + LENGTH - 1
    first = table[order[heads]]
    stops = np.append(heads[1:], len(table)).tolist()
    spans_of = dict(zip(zip(first["doc"].tolist(), first["row"].tolist()), zip(heads.tolist(), stops)))
    out = []
    for doc, row, doc_id, text in zip(docs["doc"], docs["row"], docs["doc_id"], docs["text"]):
        low, high = spans_of.get((doc, row), (0, 0))
        data = text.encode()
        if low == high:
            out.append((doc_id, len(data), 0, 0, hashlib.sha256(data).hexdigest(), data))
            continue
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, starts[low:high], 1)
        np.add.at(edges, ends[low:high], -1)
        gone = np.cumsum(edges)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    found = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return found.astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_bytes, n_removed, n_spans``
    (unbroken runs of removed bytes), ``kept_sha256`` and, ``with_bytes``, ``kept``: the
    remaining bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"))
    # The id names a row, and where it is NULL or repeated also a hash of the text: ids
    # compress, hashes don't. Rows that agree in id and text share their findings.
    repeated = rows.filter(F.col("doc") != NO_ID).groupBy("doc").count().filter("count > 1")
    repeated = broadcast_if_small(materialize(repeated.select("doc", F.lit(True).alias("again"))), REPEATED_IDS)
    hashed = F.col("again").isNotNull() | (F.col("doc") == NO_ID)
    rows = rows.join(repeated, "doc", "left").withColumn("row", F.when(hashed, F.xxhash64("doc", "text")).otherwise(0))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // PART)

    met = rows.select("row", "doc", "text").mapInPandas(_find_stretches(parts), CHUNK)
    settled = materialize(met.groupBy("part").applyInPandas(_settle(parts), CHUNK))
    # Both joins with the texts group them alike, so that Spark moves them once.
    texts = rows.select("row", "doc", "doc_id", "text", _row_part(parts).alias("part")).groupBy("part")
    strings = "part int, body binary, data binary"
    unclear = texts.cogroup(settled.filter("kind != 'repeat'").groupBy("part")).applyInPandas(
        _cut_out(parts), strings
    )
    if not settled.filter("kind = 'crowded'").isEmpty():
        unclear = unclear.mapInPandas(_deal_crowded(parts), strings)
    compared = unclear.groupBy("part").applyInPandas(_compare(parts), CHUNK)
    repeats = settled.filter("kind = 'repeat'").unionByName(compared)
    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    pairs = texts.cogroup(repeats.groupBy("part"))
    if with_bytes:
        return pairs.applyInPandas(_remove, columns + ", kept binary")
    return pairs.applyInPandas(_remove_only_counted, columns)


def _remove_only_counted(docs: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    return _remove(docs, chunks).drop(columns="kept")

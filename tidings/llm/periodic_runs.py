"""Find stretches of words that repeat themselves, as looping generators write them.

A run is a stretch of consecutive words with a smallest period: words that many
places apart are identical, and no neighbouring word continues that.

Positions that are followed by the same words form classes. Uniting them by
descending common length, two positions that become neighbours in the same
class at a distance no longer than what they have in common start a run: the
text repeats itself at that distance. Each run is found once, at its first word,
where the word before breaks the period.

All words of a batch form one string for the suffix sort. Every document has its
own word numbers, so nothing is shared between documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.columns import unused_name

TOGETHER = 200_000  # words of documents that are searched together; a longer document is searched alone
FOUND = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def in_common(least: int, times: int) -> int:
    """Words that a run has at least in common with itself, moved by its period."""
    return least - least // times


def repeated_grams(words: list[list[bytes]], width: int) -> np.ndarray:
    """Numbers of the documents in which some ``width`` consecutive words may occur twice.

    Word hashes decide, so a document can be named without need but none is missed."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((hash(w) for own in words for w in own), np.int64, sizes.sum()).view(np.uint64)
    if len(hashes) < width:
        return np.empty(0, np.int64)
    grams = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    document = np.repeat(np.arange(len(words)), sizes)
    inside = document[: len(grams)] == document[width - 1 :]
    # The document's number in the upper bits, so that one sort finds repeats within it.
    keys = np.sort((document[: len(grams)][inside].astype(np.uint64) << np.uint64(40)) | (grams[inside] >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def suffix_ranks(string: np.ndarray) -> np.ndarray:
    """Each suffix's place in sorted order, by doubling the sorted length and
    sorting only the suffixes that are still equal."""
    n = len(string)
    order = np.argsort(string, kind="stable")
    ranks = np.empty(n, np.int64)
    ranks[order] = np.searchsorted(string[order], string[order])
    equal = np.flatnonzero(np.bincount(ranks, minlength=n)[ranks] > 1)
    length = 1
    while len(equal):
        behind = equal + length
        following = np.where(behind < n, ranks[np.minimum(behind, n - 1)] + 1, 0)
        order = np.argsort(ranks[equal] * (n + 1) + following, kind="stable")
        equal, following = equal[order], following[order]
        old = ranks[equal]
        place = np.arange(len(equal))
        fresh = np.ones(len(equal), bool)
        fresh[1:] = old[1:] != old[:-1]
        within = place - np.maximum.accumulate(np.where(fresh, place, 0))
        split = fresh.copy()
        split[1:] |= following[1:] != following[:-1]
        start = np.maximum.accumulate(np.where(split, place, 0))
        ranks[equal] = old + within[start]
        equal = equal[np.bincount(start, minlength=len(equal))[start] > 1]
        length *= 2
    return ranks


def shared_lengths(string: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the position one place earlier in suffix order (-1: none)
    and how many words the two have in common.

    Where the words before both are equal too, the common length is that of the
    position before, less one; only the others are compared."""
    n = len(string)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks] = np.arange(n)
    earlier = np.where(ranks > 0, suffixes[ranks - 1], -1)
    here = np.arange(n)
    follows = (here > 0) & (earlier > 0)
    follows[follows] = string[here[follows] - 1] == string[earlier[follows] - 1]
    lengths = np.zeros(n, np.int64)
    left = here[~follows & (earlier >= 0)]
    for step in range(32):
        left = left[np.maximum(left, earlier[left]) + step < n]
        left = left[string[left + step] == string[earlier[left] + step]]
        lengths[left] = step + 1
    for i in left.tolist():  # few have more in common
        j, common, ahead = int(earlier[i]), 32, 64
        while True:
            end = min(ahead, n - max(i, j) - common)
            differ = string[i + common : i + common + end] != string[j + common : j + common + end]
            if differ.any() or end < ahead:
                common += int(differ.argmax()) if differ.any() else end
                break
            common, ahead = common + end, ahead * 2
        lengths[i] = common
    compared = np.maximum.accumulate(np.where(follows, 0, here))
    return earlier, np.where(follows, lengths[compared] - (here - compared), lengths)


def runs_of(string: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs of ``string`` as ``start, length, period``: those of at least
    ``least`` words that hold their period at least ``times`` times (2 or more)."""
    earlier, lengths = shared_lengths(string, suffix_ranks(string))
    pairs = np.flatnonzero(lengths >= in_common(least, times))
    pairs = pairs[np.argsort(-lengths[pairs], kind="stable")]
    words = string.tolist()
    home: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(i: int) -> int:
        if i not in home:
            home[i], members[i] = i, [i]
        root = i
        while home[root] != root:
            root = home[root]
        while home[i] != root:
            home[i], i = root, home[i]
        return root

    found = []
    for a, b, common in zip(pairs.tolist(), earlier[pairs].tolist(), lengths[pairs].tolist()):
        large, small = find(a), find(b)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        home[small] = large
        into, moved = members[large], members.pop(small)
        if len(moved) * 8 > len(into):
            into += moved
            into.sort()
        else:
            for i in moved:
                insort(into, i)
        for before, i, after in zip([-1, *moved], moved, [*moved[1:], -1]):
            at = bisect_left(into, i)
            near = []
            if at and into[at - 1] != before:
                near.append((into[at - 1], i))
            if at + 1 < len(into) and into[at + 1] != after:
                near.append((i, into[at + 1]))
            for first, second in near:
                period = second - first
                if common >= (times - 1) * period and common + period >= least:
                    if not first or words[first - 1] != words[second - 1]:
                        found.append((first, common + period, period))
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def _numbered(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The documents' words as numbers that no two documents share, and their starts."""
    numbers: list[int] = []
    starts, first = [], 0
    for own in words:
        starts.append(len(numbers))
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(w, first + len(known)) for w in own]
        first += len(known)
    return np.array(numbers, np.int64), np.array(starts, np.int64)


def _search(texts: list[str | None], least: int, times: int) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    words = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
    likely = repeated_grams(words, in_common(least, times))
    if len(likely):
        string, starts = _numbered([words[i] for i in likely])
        for start, length, period in runs_of(string, least, times):
            at = int(np.searchsorted(starts, start, "right")) - 1
            runs[likely[at]].append((start - int(starts[at]), length, period))
    for own, found in zip(words, runs):
        if found:
            kept = np.ones(len(own), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            collapsed = [own[i] for i in np.flatnonzero(kept)]
        else:
            collapsed = own
        yield len(own), found, b" ".join(collapsed).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame, text: str = "text", least: int = 6, times: int = 4, into: str = "repetition") -> DataFrame:
    """``docs`` with a column ``into`` (under an unused name if that is taken, see
    :func:`unused_name`) that holds

    * ``n_words``: words separated by ASCII white space,
    * ``runs``: every run of at least ``least`` words that repeats its period at least
      ``times`` times, as ``start, length, period`` in words, by start, then period,
    * ``collapsed``: the text without the words that a run repeats, joined by one space.

    NULL and empty texts have no words. Rows are searched one by one, so repeated ids
    or texts don't matter, and a text of any length is searched whole."""
    if times < 2 or least < times:
        raise ValueError("a run must hold its period at least twice")

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        out, together, size = [], [], 0
        for value in texts:
            together.append(value)
            size += len(value or "") // 6
            if size > TOGETHER:
                out += _search(together, least, times)
                together, size = [], 0
        out += _search(together, least, times)
        return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return docs.withColumn(unused_name(docs, into), search(F.col(text).cast("string")))


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def summarise_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, the strongest one (NULL without runs),
    and digests of all runs and of the text without its repetitions."""
    found = find_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    runs, best = F.col("repetition.runs"), F.col("best")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest_run(runs)).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("repetition.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

"""Exact token counts for every prefix of a text, by dynamic programming.

The count of a prefix that ends a word is the count of the prefix before that
word plus the word's own tokens; the count of any other prefix adds the tokens
of the word's head. Inside a word, the last piece of every head is the one that
can follow the last piece of the shorter head before it. One pass over the words therefore answers how long a text
is, whether it fits a budget and where to cut it, without encoding it again.

Each word (with the space before it) is encoded once per task. This is exact
for sentence-piece models whose pieces hold a space only at their start, as
the constructor checks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.llm.tokens import WORDS_KEPT

MARK = "▁"  # stands for a space inside sentence-piece models
LONGEST_KEPT = 64  # characters of the words whose counts are remembered
PAIRS_KEPT = 500_000  # of neighbouring pieces
SPACED_WORD = re.compile(r" +[^ ]*")

TABLE = T.StructType(
    [T.StructField("ends", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))]
)
SUMMARY = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("fitting_chars", T.LongType())])


class PrefixCounter:
    """Counts of one sentence-piece model, without begin or end tokens."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        model = self.model
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
        if any(MARK in p.lstrip(MARK) for p in self.scores):
            raise ValueError("the model has pieces that span words")
        self.longest = max(map(len, self.scores))
        self.bytewise = any(model.is_byte(i) for i in range(model.get_piece_size()))
        self.known: dict[str, int] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def word(self, spaced: str) -> int:
        """Tokens of a word that starts with its space."""
        n = self.known.get(spaced)
        if n is None:
            # The model itself puts one space in front of what it encodes.
            n = len(self.model.encode(spaced[1:], num_threads=1)) if len(spaced) > 1 else 1
            if len(spaced) <= LONGEST_KEPT:
                if len(self.known) > WORDS_KEPT:
                    self.known = {}
                self.known[spaced] = n
        return n

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are joined first."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _can_follow(self, before: str, piece: str) -> bool:
        pair = before, piece
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) > PAIRS_KEPT:
                self.follows = {}
            known = self.follows[pair] = self._merged(before + piece) == [p for p in pair if p]
        return known

    def heads(self, spaced: str, budget: int) -> list[int]:
        """Token counts of a word's heads of 0, 1, 2 ... characters, up to where all longer
        ones exceed ``budget``."""
        text = spaced.replace(" ", MARK)
        counts, last, over = [0], [""], 0
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if (piece in self.scores or start == end - 1) and self._can_follow(last[start], piece):
                    break
            tokens = len(piece.encode()) if self.bytewise and piece not in self.scores else 1
            counts.append(counts[start] + tokens)
            last.append(piece)
            # A longer head has at least as many tokens as one of the ``longest`` before it.
            over = over + 1 if counts[-1] > budget else 0
            if over == self.longest:
                break
        return counts

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Character positions at which words end, and the token count up to each."""
        if not text:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if MARK in text:
            text = text.replace(MARK, " ")
        words = text.split(" ")
        spaced = SPACED_WORD.findall(" " + text) if "" in words else [" " + w for w in words]
        known = self.known
        try:
            counts = [known[w] for w in spaced]
        except KeyError:
            counts = [self.word(w) for w in spaced]
        return np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced))) - 1, np.cumsum(counts)

    def at(self, text: str, table: tuple[np.ndarray, np.ndarray], end: int) -> int:
        """Token count of ``text[:end]``."""
        ends, counts = table
        if not end:
            return 0
        k = int(np.searchsorted(ends, end))
        if ends[k] == end:
            return int(counts[k])
        before, start = (int(counts[k - 1]), int(ends[k - 1])) if k else (0, 0)
        head = text[start:end].replace(MARK, " ")
        return before + self.word(head if k else " " + head)

    def cut(self, text: str, table: tuple[np.ndarray, np.ndarray], budget: int) -> int:
        """Length of the longest prefix of at most ``budget`` tokens."""
        ends, counts = table
        k = int(np.searchsorted(counts, budget, side="right"))
        if k == len(ends):
            return len(text)
        start = int(ends[k - 1]) if k else 0
        # Only a head of the next word can still fit; heads need not grow evenly.
        room = budget - (int(counts[k - 1]) if k else 0)
        first = 0 if k else 1  # the space that the model puts in front of a text
        heads = self.heads(" " * first + text[start : int(ends[k])], room)
        return start + max((i - first for i, n in enumerate(heads) if n <= room and i > first), default=0)


def prefix_counts(text: Column, model_path: str) -> Column:
    """The stored table of a text: ``ends`` (characters, ascending) and ``counts``
    (tokens up to there). NULL and empty texts have empty tables."""

    @F.pandas_udf(TABLE)
    def tables(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model_path)
        for texts in batches:
            found = [counter.table(t or "") for t in texts]
            yield pd.DataFrame({"ends": [a for a, _ in found], "counts": [b for _, b in found]})

    return tables(text)


def count_tokens(docs: DataFrame, model_path: str, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``tokens``: ``n_tokens``, and ``fitting_chars``,
    the length of the longest prefix within ``budget`` tokens.

    NULL texts count as empty (0 tokens). Rows and other columns stay as they
    are; an existing column ``tokens`` is replaced."""

    @F.pandas_udf(SUMMARY)
    def summaries(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model_path)
        for texts in batches:
            totals, fitting = [], []
            for t in texts:
                t = t or ""
                table = counter.table(t)
                totals.append(int(table[1][-1]) if t else 0)
                fitting.append(len(t) if totals[-1] <= budget else counter.cut(t, table, budget))
            yield pd.DataFrame({"n_tokens": totals, "fitting_chars": fitting}, dtype="int64")

    return docs.withColumn("tokens", summaries(F.col(text)))

"""Encode texts word by word, each distinct word once per process.

Neither tokenizer merges across a single space between two words, so a text's
token ids are the concatenation of its words' ids. Natural text repeats its
words, which makes a lookup per word several times cheaper than encoding the
whole text; the ids are the same.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct

# Distinct words remembered per process. Frequent words come early, so those that a full
# memory no longer takes are mostly seen once.
WORDS_KEPT = 200_000

# How this kind of tokenizer splits a text before merging.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _rank_encoder(path: str):
    """A faster encoder for single words, from a rank file of the same vocabulary."""
    import tiktoken

    with open(path) as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding("words", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})


class ByteLevelEncoder:
    """Token ids of a byte-level BPE tokenizer (``tokenizers`` JSON file) as
    little-endian unsigned 32-bit integers.

    A space belongs to the word after it. Where white space touches white
    space, the split is only made between two visible characters."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        self.words = _rank_encoder(ranks) if os.path.exists(ranks) else None
        self.later: dict[str, bytes | None] = {}
        self.uneven: dict[str, bytes] = {}

    def _pack(self, text: str) -> bytes:
        if self.words and "<|" not in text:  # else it may hold a special token
            ids = self.words.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _joined(self, words: list[str], known: dict, regular: bool) -> bytes | None:
        head = self._pack(words[0])
        try:
            rest = [known[w] for w in words[1:]]
        except KeyError:
            rest = []
            for w in words[1:]:
                if w in known:
                    rest.append(known[w])
                    continue
                bad = regular and (not w or w[0].isspace() or w[-1].isspace())
                rest.append(None if bad else self._pack(" " + w))
                if len(known) < WORDS_KEPT:
                    known[w] = rest[-1]
        try:
            return head + b"".join(rest)
        except TypeError:  # white space next to a space
            return None

    def ids(self, text: str) -> bytes:
        words = text.split(" ")
        if not words[0] or not words[0][-1].isspace():
            packed = self._joined(words, self.later, True)
            if packed is not None:
                return packed
        return self._joined(BETWEEN_WORDS.split(text), self.uneven, False)


@functools.lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a Python process, which all its tasks share."""
    return ByteLevelEncoder(path)

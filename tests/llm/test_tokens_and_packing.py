"""Token counts equal the library's at every prefix; packing loses and overlaps nothing."""

import zlib

import numpy as np
import pytest

from tidings.llm import packing
from tidings.llm.packing import best_fit, pack_documents, pack_pieces
from tidings.llm.token_counts import PrefixCounter, count_tokens, prefix_counts
from tidings.llm.tokens import ByteLevelEncoder, tokenizer_path

ODD = [
    "", " ", "  ", " a", "a ", "a  b", "x\n y", "\n\n  x\t y's 's", "é🙂 ñ", "▁a ▁ b", "a▁ b",
    "<s> </s>", "one<|endoftext|> two", "word " * 3000, "a" * 5000,
]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    path = tokenizer_path("byte_bpe_50k.json")
    encoder = ByteLevelEncoder(path)
    for text in ODD:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids


def test_every_prefix_is_counted_exactly():
    counter = PrefixCounter(tokenizer_path("piece_bpe_32k.model"))
    for text in [t for t in ODD if len(t) < 50]:
        counts = [len(counter.model.encode(text[:i])) for i in range(len(text) + 1)]
        table = counter.table(text)
        assert [counter.at(text, table, i) for i in range(len(text) + 1)] == counts
        for budget in (0, 1, 3):
            assert counter.cut(text, table, budget) == max(i for i, n in enumerate(counts) if n <= budget)


def test_long_texts_without_spaces_are_cut_exactly_and_soon():
    counter = PrefixCounter(tokenizer_path("piece_bpe_32k.model"))
    rng = np.random.default_rng(8)
    signs = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/")
    lines = "\n".join(["the", "international", "weather", "🙂é中", "<s>", "\tremains", "unsettled"] * 12)
    for text in ["".join(rng.choice(signs, 600)), lines, "a" * 300, "x " + lines, "  " + "=-" * 150]:
        counts = [len(counter.model.encode(text[:i])) for i in range(len(text) + 1)]
        table = counter.table(text)
        for budget in (1, 2, 17, 60, 111):
            assert counter.cut(text, table, budget) == max(i for i, n in enumerate(counts) if n <= budget)
    long, encode, calls = "".join(rng.choice(signs, 200_000)), counter.model.encode, []
    counter.model.encode = lambda *a, **b: calls.append(1) or (encode(*a, **b) if len(calls) < 10 else pytest.fail("encodes again and again"))
    end = counter.cut(long, counter.table(long), 4096)
    assert len(encode(long[:end])) <= 4096 < len(encode(long[: end + 1]))


def test_counts_keep_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "a b", "y"), (None, "a b", "z")], "doc_id long, text string, tokens string")
    path = tokenizer_path("piece_bpe_32k.model")
    rows = count_tokens(docs, path, 1).collect()
    assert sorted(r.tokens.n_tokens for r in rows) == [0, 2, 2]
    table = docs.select(prefix_counts(docs["text"], path).alias("t")).collect()
    assert sorted(list(r.t.counts) for r in table) == [[], [1, 2], [1, 2]]
    assert count_tokens(docs.limit(0), path, 1).count() == 0


def test_best_fit_fills_bins():
    bins, room = best_fit(np.array([6, 4, 7, 3, 5]), 10)
    assert sorted(map(sorted, bins)) == [[0, 1], [2, 3], [4]]
    assert sorted(room) == [0, 0, 5]


@pytest.mark.parametrize("capacity", [8, 64])
def test_packed_pieces_give_the_documents_back(spark, capacity):
    texts = [*ODD, None, "a b", "a b"]
    docs = spark.createDataFrame([(i if i % 7 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    rows = pack_documents(docs, path, capacity).collect()
    encoder, want = ByteLevelEncoder(path), []
    for i, text in enumerate(texts):
        ids = encoder.ids(text or "") + np.array([2], "<u4").tobytes()
        first = (len(ids) // 4 - 1) % capacity + 1
        cuts = [0, *range(first, len(ids) // 4 + 1, capacity)]
        want += [(i if i % 7 else -1, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert pack_documents(docs.limit(0), path, capacity).count() == 0


def test_pieces_over_half_a_sequence_find_the_short_ones(spark, monkeypatch):
    monkeypatch.setattr(packing, "CARRIED", 2)
    monkeypatch.setattr(packing, "BLOCK", 400)
    # Long pieces come first and short ones last, all with a NULL id.
    lengths = [600] * 1000 + [400] * 1000
    rows = [(None, 0, 0, n, i) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    placed = pack_pieces(pieces, 1000).toPandas()
    assert sorted(placed["ids_crc32"]) == list(range(2000))
    assert placed.groupby("sequence_id")["length"].sum().max() == 1000
    assert placed["sequence_id"].nunique() <= 1020

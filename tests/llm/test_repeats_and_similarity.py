"""Repeated passages and near duplicates equal a brute-force version."""

import hashlib
import random

import numpy as np

from tidings.llm import repeated_passages, similar_texts
from tidings.llm.suffixes import common_prefixes, suffix_order


def brute_force_removal(rows):
    """(id, bytes, removed bytes, digest of the rest) by looking up every 50-byte string."""
    first, out = {}, []
    texts = [(float("inf") if d is None else d, (t or "").encode()) for d, t in rows]
    for d, b in texts:
        for i in range(len(b) - 49):
            first[b[i : i + 50]] = min(d, first.get(b[i : i + 50], d))
    for (given, _), (d, b) in zip(rows, texts):
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i : i + 50]] < d:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((given or -1, len(b), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_suffixes_are_sorted_and_share_what_is_said():
    data = np.frombuffer(b"banana bandana banana" + b"a" * 30, np.uint8)
    order = suffix_order(data)
    suffixes = [data[i:].tobytes() for i in order]
    assert suffixes == sorted(suffixes)
    shared = common_prefixes(data, order, np.array([0, 7]), 10)
    for i in range(1, len(order)):
        same = next((k for k, (a, b) in enumerate(zip(suffixes[i - 1], suffixes[i])) if a != b), min(len(suffixes[i - 1]), len(suffixes[i])))
        assert shared[i] == min(same, 10)


def test_repeats_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(2)
    pool = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randint(30, 120))) for _ in range(20)] + ["ab" * 60, "a" * 200]
    rows = [(rnd.choice([None, *range(1, 90)]), "".join(rnd.choice(pool)[rnd.randint(0, 20) :] for _ in range(rnd.randint(0, 6)))) for _ in range(150)]
    rows += [(5, None), (6, ""), (7, "x" * 49), (8, "x" * 50), (9, "x" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force_removal(rows)
    for part, shard in ((16_000_000, 1 << 21), (10_000, 2_000)):
        monkeypatch.setattr(repeated_passages, "PART", part)
        monkeypatch.setattr(repeated_passages, "SHARD", shard)
        got = repeated_passages.remove_repeats(docs).collect()
        assert sorted((r.doc_id or -1, *r[1:5]) for r in got) == want
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_own_findings(spark):
    # The lower halves of these rows' hashes are equal; the texts are made up.
    passage = " Sign up for our weekly letter and never miss a story again."
    texts = ["-" * (i % 60) + str(i) + passage for i in (70672, 259868)]
    for same_id in (None, 9):
        rows = [(1, passage), *((same_id, t) for t in texts)]
        got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted((r.doc_id or -1, *r[1:5]) for r in got) == brute_force_removal(rows)


def test_strings_of_a_crowded_mark_meet_in_many_groups(spark, monkeypatch):
    rnd = random.Random(6)
    line = "All rights reserved by the owner of this page. "
    tails = ["".join(rnd.choice("abcdefgh") for _ in range(40)) for _ in range(60)]
    rows = [(i, rnd.choice(tails) + line + rnd.choice(tails)[: rnd.randint(10, 40)] + str(i)) for i in range(1, 401)]
    compare = repeated_passages._compare

    def with_few_strings(parts):
        def check(group):
            held = [np.frombuffer(b, repeated_passages.STRETCH)["count"].sum() for b, d in zip(group["body"], group["data"]) if d]
            assert sum(held) < 3000
            return compare(parts)(group)

        return check

    monkeypatch.setattr(repeated_passages, "_compare", with_few_strings)
    monkeypatch.setattr(repeated_passages, "PART", 5_000)
    monkeypatch.setattr(repeated_passages, "CROWD", 50, raising=False)
    monkeypatch.setattr(repeated_passages, "STRINGS", 500, raising=False)
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, *r[1:5]) for r in got) == brute_force_removal(rows)


def test_different_stretches_under_one_mark_differ_in_content():
    cutter, seen, total = repeated_passages.Stretches(), [], 0
    numbers = np.random.default_rng(3).integers(0, 256, (400_000, 8), np.uint8)
    head = np.frombuffer(b"All rights reserved by the owner of this page.", np.uint8)
    texts = np.hstack([np.broadcast_to(head, (len(numbers), len(head))), np.unique(numbers, axis=0)])
    for some in np.array_split(texts, 40):
        begins = np.arange(len(some)) * texts.shape[1]
        text, start, count, mark, content = cutter.of(some.ravel(), begins, begins + texts.shape[1])
        whole = count == texts.shape[1] - 49  # the text is one stretch
        seen.append(np.stack([mark[whole], content[whole]], 1))
        total += whole.sum()
    assert total > 200_000 and len(np.unique(np.concatenate(seen), axis=0)) == total


def test_similar_texts_share_a_class_and_others_do_not(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    rows = []
    for group in range(12):
        text = [rnd.choice(words) for _ in range(200)]
        for _ in range(4):
            text[rnd.randrange(200)] = rnd.choice(words)
            rows.append((len(rows), " ".join(text)))
    rows += [(100, rows[0][1]), (101, None), (102, ""), (None, "alone " * 3)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    got = {r.doc_id: r for r in similar_texts.similar_classes(docs.select("doc_id", "text")).collect()}
    sets = [set(similar_texts.ngram_hashes(similar_texts.WordNumbers().of(t or ""), 5).tolist()) for _, t in rows]
    for i, (a, _) in enumerate(rows[:49]):
        near = [j for j in range(49) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        assert got[a].links == len(near)
        assert {got[rows[j][0]].class_id for j in near} <= {got[a].class_id}
    assert got[101].class_id == got[102].class_id == 101
    kept = similar_texts.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted({-1 if r.class_id is None else r.class_id for r in got.values()})


def test_hardly_any_pair_near_the_threshold_is_missed(spark):
    rows = []
    for pair in range(1500):
        words = [f"w{pair}x{i}" for i in range(200)]
        changed = [f"{w}y" if i % 50 == 25 else w for i, w in enumerate(words)]  # similarity 0.815
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    found = similar_texts.similar_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("links = 1").count() == 3000

"""Personal data, benchmark leaks, classifiers, revisits and neighbours on small rows.

Names, numbers and addresses are made up for the tests."""

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import decontamination, nearest, personal_data, quality, revisits, toxicity

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_is_found_checked_and_masked(spark):
    texts = [
        "ü🙂 a@b.com.x@d.e c@d", "1.2.3.4.5.6.7.8 1.2.3.256", "card 4111 1111 1111 1111, not 4111111111111112",
        "+1 (826) 555-4081", "to GB82WEST12345698765432, call 555 123 4567", None, "", "1 " * 20_000, "a@" + "b." * 20_000,
    ]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts[:4]):
        for kind in ("email", "phone"):
            assert [s[1:] for s in found[i] if s[0] == kind] == [m.span() for m in re.finditer(PLAIN[kind], text)]
    assert found[1] == [("ip", 0, 7), ("ip", 8, 15)]
    assert found[2] == [("card", 5, 24)]
    assert [s[0] for s in found[4]] == ["iban", "local_phone"]
    assert found[5] == found[6] == []
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2].text == "card [card], not 4111111111111112" and masked[5].text is None and masked[2].source == "k"


def test_leaks_are_found_despite_replaced_words(spark):
    item = [f"word{i}" for i in range(30)]
    changed = ["other" if i % 9 == 4 else w for i, w in enumerate(item)]
    texts = ["intro here " + " ".join(changed) + " end", " ".join(reversed(item)), None, "", "word1 word2"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short one")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(0, 7), (5, 7)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, bench).collect()) == [1, 2, 3, 4]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    unnamed = bench.select(F.lit(None).cast("long").alias("item_id"), "text")
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, unnamed).collect()) == [1, 2, 3, 4]


def test_many_findings_in_one_text_and_a_clashing_column(spark):
    """The addresses are made up for the test."""
    text = " ".join(f"name{i}@example.com, 10.0.{i % 256}.1;" for i in range(20_000))
    docs = spark.createDataFrame([(1, text, "own")], "doc_id long, text string, personal_data string")
    found = personal_data.find_personal_data(docs).first()
    spans = [(s.kind, s.start, s.end) for s in found.personal_data_]
    wanted = [(kind, *m.span()) for kind in ("email", "ip") for m in re.finditer(PLAIN[kind], text)]
    assert found.personal_data == "own" and spans == sorted(wanted, key=lambda s: s[1])
    masked = personal_data.mask_personal_data(docs).first()
    assert masked.text == " ".join("[email], [ip];" for _ in range(20_000)) and masked.personal_data == "own"


def longest_equal_stretch(words, item, share=0.6):
    """Most words equal in place, over all shifts, in a stretch of which they make up ``share``."""
    best = 0
    for shift in range(-len(item), len(words)):
        places = [i for i in range(len(item)) if 0 <= i + shift < len(words) and words[i + shift] == item[i]]
        for a in range(len(places)):
            for b in range(a + best, len(places)):
                if b - a + 1 >= share * (places[b] - places[a] + 1):
                    best = b - a + 1
    return best


def test_leaks_equal_a_comparison_at_every_shift(spark):
    """Every third to twelfth word replaced, from each first word, and words replaced at random."""
    rng = np.random.default_rng(8)
    item = [f"word{i}" for i in range(60)]
    texts = []
    for period in range(3, 13):
        texts += [[f"other{i}" if i % period == first else w for i, w in enumerate(item)] for first in range(period)]
    texts += [[w if rng.random() > 0.25 else "other" for w in item[rng.integers(0, 40) :]] for _ in range(60)]
    texts += [[w if rng.random() > 0.8 else "other" for w in item] for _ in range(20)]
    texts += [item[:7], item[:8], item[52:] * 3]
    docs = [(i, "before it, " + " ".join(words) + ".") for i, words in enumerate(texts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.equal_words for r in decontamination.find_leaks(docs, spark.createDataFrame([(1, " ".join(item) + ".")], "item_id long, text string")).collect()}
    wanted = {i: longest_equal_stretch(words, item) for i, words in enumerate(texts)}
    assert found == {i: n for i, n in wanted.items() if n >= 8}


def test_a_second_passage_does_not_hide_the_first(spark):
    item = [f"word{i}" for i in range(59)]
    text = " ".join(w if i < 15 or i > 44 else f"other{i}" for i, w in enumerate(item))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.equal_words, r.first_word, r.last_word) for r in leaks] == [(1, 7, 15, 0, 14)]


def test_classifiers_separate_what_they_learned(spark):
    rows, labels = [], []
    for i in range(400):
        junk, toxic = i % 2, int(i % 8 < 2)
        text = " ".join(f"w{(i * k) % 37}" + ("###" if junk else "") for k in range(1, 40)) + (" vileword" if toxic else "")
        rows.append((i, text))
        labels.append((i, 1 - junk, toxic))
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r.quality_score for r in quality.score_quality(docs, known, docs).collect()}
    assert all((scored[i] >= 0.5) == bool(q) for i, q, _ in labels) and 0 <= scored[900] <= 1
    junk = known.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chained = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, junk, ["junk", "toxic"]).collect()}
    assert all((chained[i].toxic >= 0.5) == bool(t) for i, _, t in labels)
    nothing = quality.score_quality(docs, known.limit(0), docs)
    assert {r.quality_score for r in nothing.collect()} == {0.5}


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)

    rows = [
        (1, "http://A.example:80/p/?b=1&a=2&utm_x=3", at(0), False, {"etag": '"1"', "date": "0"}, "old"),
        (2, "https://a.example/p?a=2&b=1#top", at(5), False, {"etag": 'W/"2"', "date": "5"}, "new"),
        (3, "https://a.example/p?a=2&b=1", at(5), True, {"etag": '"1"', "date": "6", "server": "x"}, None),
        (4, "https://a.example/p?a=2&b=1", at(9), True, {"etag": '"2"'}, None),
        (5, "https://a.example/p?a=2&b=1", at(9), True, {"etag": '"3"'}, None),
        (6, "https://b.example/", at(9), True, None, None),
        (7, None, at(9), True, None, None),
    ]
    schema = "capture_id long, url string, fetched_at timestamp, revisit boolean, headers map<string,string>, body string"
    got = {r.capture_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.source_id, r.outcome, r.body) for k, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "resolved", "new"), 5: (2, "changed", None), 6: (None, "missing", None),
    }
    assert got[3].headers == {"etag": '"1"', "date": "6"}


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=10, list_size=100, searched_ratio=1.4).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        hits += len(set(best) & set(group["vec_id"]))
        assert group.sort_values("rank")["score"].is_monotonic_decreasing and len(group) == 10
    assert hits >= 0.9 * 600
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbours_are_found_with_the_usual_ratio(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12_000, 16)) * rng.uniform(0.5, 2, (12_000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), list_size=100).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(240), np.arange(0, 12_000, 50)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[50 * i] & set(b)) for i, b in enumerate(best)) >= 0.9 * 20 * 240
    few = nearest.nearest_neighbours(table.limit(300), table.filter("vec_id < 50"), list_size=5, searched_ratio=1.0)
    assert {r["count"] for r in few.groupBy("query_id").count().collect()} == {20}


def test_a_walk_widens_until_no_wanted_list_is_left():
    rng = np.random.default_rng(3)
    centroids, queries = rng.normal(size=(1500, 6)), rng.normal(size=(200, 6))
    graph = nearest.CentroidGraph(centroids)
    for ratio, least in ((1.1, 0), (2.5, 0), (1.0, 3000)):
        row, found = nearest.lists_to_search(graph, queries, ratio, 0.0, np.full(1500, 10), least)
        gap = np.sqrt(((queries[:, None] - centroids) ** 2).sum(2))
        wanted = gap <= ratio * gap.min(1, keepdims=True)
        wanted |= gap.argsort(1).argsort(1) * 10 < least
        got = np.zeros_like(wanted)
        got[row, found] = True
        assert (got & wanted).sum() >= 0.98 * wanted.sum() and got.sum() <= 1.05 * wanted.sum()

"""Repeating stretches of words against a search of every period. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tidings.llm.periodic_runs import find_runs, runs_of, summarise_runs


def every_period(words, least=6, times=4):
    runs = []
    for period in range(1, len(words) // times + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, period))
            if length >= max(least, times * period) and not smaller:
                runs.append((start, length, period))
            i += i == start
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_a_search_of_every_period(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randint(1, 70))]
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        assert runs_of(np.array(words), 6, 4) == every_period(words)
        assert runs_of(np.array(words), 4, 2) == every_period(words, 4, 2)


def test_odd_rows_and_clashing_columns(spark):
    texts = [None, "", " \t\n", "a a a a a a", "a a a a a", "x " + "say it again " * 4 + "end", "æ b " * 6, "word " * 50_000]
    docs = spark.createDataFrame([(i % 7, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, repetition string")
    rows = find_runs(docs).collect()
    assert {r.repetition for r in rows} == {"own"}
    found = {r.text: (r.repetition_.n_words, [tuple(run) for run in r.repetition_.runs], r.repetition_.collapsed) for r in rows}
    assert found[None] == found[""] == found[" \t\n"] == (0, [], "")
    assert found["a a a a a a"] == (6, [(0, 6, 1)], "a")
    assert found["a a a a a"] == (5, [], "a a a a a")
    assert found[texts[5]] == (14, [(1, 12, 3)], "x say it again end")
    assert found[texts[6]] == (6, [(0, 6, 1)], "æ b")
    assert found[texts[7]] == (50_000, [(0, 50_000, 1)], "word")
    assert find_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_named(spark):
    text = "a b " * 4 + "c " * 7 + "d " * 7
    rows = summarise_runs(spark.createDataFrame([(1, text), (2, "plain text")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (3, 8, 7, 1, 7000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)

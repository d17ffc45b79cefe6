"""Near duplicates, periodic runs and whitening against brute force on small tables made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from eventlens.llm import linking, near_duplicates, periodic_runs, queries, whitening
from tests.llm.test_corpus_operators import documents, edited, groups_by_brute_force, prose


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    texts = {i: prose(i) for i in range(30)} | {100 + i: edited(prose(0), 40 + 2 * i) for i in range(40)}
    texts |= {200 + i: prose(1).upper() for i in range(5)} | {300: None, 301: " \t", 302: "one two", 303: "One  TWO", 304: "Été one two", 305: "été one two"}
    texts[306] = prose(5, 20000)
    sets = {i: set(near_duplicates.shingles_of(t, 4).tolist()) for i, t in texts.items()}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = documents(spark, [(i, t, "en", "s") for i, t in texts.items()])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs).collect()}
    groups = groups_by_brute_force(texts, pairs)
    assert found == {i: (len(sets[i]), groups[i]) for i in texts}
    assert groups[303] == 302 and groups[305] == 305  # only A to Z lose their case
    without_id = documents(spark, [(None, prose(1), "en", "s"), (3, edited(prose(1), 90), "en", "s"), (3, prose(1), "en", "s"), (None, prose(2), "en", "s")])
    assert sorted(str(r.component_id) for r in near_duplicates.find_near_duplicates(without_id).collect()) == ["3", "3", "3", "None"]
    assert near_duplicates.find_near_duplicates(docs.where("false")).count() == 0


def test_signature_batches_keep_similar_pairs():
    pick = np.random.default_rng(3)
    least = near_duplicates.least_matches(0.8)
    matches = np.cumsum(pick.random((20000, near_duplicates.HASHES)) < 0.8, axis=1)[:, near_duplicates.BATCH - 1 :: near_duplicates.BATCH]
    assert (matches >= least).all(axis=1).mean() > 0.995
    unlike = np.cumsum(pick.random((20000, near_duplicates.BATCH)) < 0.3, axis=1)[:, -1]
    assert (unlike >= least[0]).mean() < 0.01


def runs_by_brute_force(words):
    runs = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(6, 4 * lag):
                runs.setdefault((start, end - start + lag), lag)
            start = max(end, start + 1)
    return sorted((s, q, n) for (s, n), q in runs.items())


def nested(pick, depth=4):
    if depth == 0 or pick.random() < 0.2:
        return [str(pick.randrange(pick.choice([2, 10, 1000]))) for _ in range(pick.randrange(1, 50))]
    if pick.random() < 0.6:
        part = nested(pick, depth - 1)[:300]
        return (part * 9)[: int(len(part) * pick.choice([2.5, 4, 4.3, 8]))][:1500]
    return (nested(pick, depth - 1) + nested(pick, depth - 1))[:1500]


def test_periodic_runs_equal_brute_force(spark):
    pick = random.Random(2)
    texts = {i: " ".join(nested(pick)) for i in range(150)}
    texts |= {200: None, 201: "", 202: " \n", 203: "a " * 5, 204: "a " * 6, 205: "a\tb\x0bc " * 3000, 206: "x y " * 9}
    docs = documents(spark, [(i, t, "en", "s") for i, t in texts.items()] + [(None, "b " * 7, "en", "s")])
    for row in periodic_runs.collapse_runs(docs).where("doc_id IS NOT NULL").collect():
        words = periodic_runs.WORD.findall(texts[row.doc_id] or "")
        runs = runs_by_brute_force(words) if row.doc_id != 205 else [(0, 3, 9000)]
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    digest = {r.doc_id: r for r in queries.repeated_phrases(docs).collect()}
    assert digest[205][1:6] == (1, 0, 9000, 3, 3000000) and digest[200][1:6] == (0, None, None, None, None) and digest[None].n_runs == 1
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def test_whitening_equals_local_result(spark):
    pick = np.random.default_rng(5)
    vectors = (pick.normal(size=(300, 5)) @ pick.normal(size=(5, 5)) * 1000).astype(int)
    vectors[:, 4] = 7  # a dimension without variance
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, [1, 2], "x")]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>, index string").repartition(5).drop("index")
    found = whitening.whiten(table, components=5)
    centred = vectors - vectors.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, :0:-1] / np.sqrt(variance[:0:-1])
    got = np.array([r.whitened for r in found.rows.orderBy("vec_id").collect()])
    assert found.count == 300 and found.sums == vectors.sum(axis=0).tolist() and found.identity_error < 1e-9
    assert all(value is None for value in got[:, 4]) and np.allclose(np.abs(got[:, :4].astype(float)), np.abs(expected), atol=1e-8)
    assert found.explained == pytest.approx((variance[::-1] / variance.sum()).tolist(), abs=1e-9)
    assert whitening.whiten(table.where("false")) is None
    assert [r.whitened for r in whitening.whiten(table.where("vec_id = 900")).rows.collect()] == [[None, None]]
    odd = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0])], "id long, v array<float>")
    assert [r.id for r in odd.where(whitening.usable(odd["v"])).collect()] == [1]

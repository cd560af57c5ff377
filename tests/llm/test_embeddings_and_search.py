"""Whitening, near-duplicate vectors and ranked search against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from viewstore.llm.lexical_search import search
from viewstore.llm.near_vectors import near_vectors
from viewstore.llm.spectrum import Spectrum
from viewstore.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n_links string, component string"
NAN, INF = float("nan"), float("inf")
UNUSABLE = [None, [], [0.5, None, 0.1], [NAN, 0.0, 0.0], [0.1, INF, 0.0]]


def vectors(spark, entries):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in entries], VECTORS)


def exact_components(x):
    """Mean, leading eigenvectors and eigenvalues of the distinct rows."""
    distinct = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return distinct, basis[:, ::-1], values[::-1]


@pytest.mark.parametrize("rank", [6, 3])
def test_spectra_of_parts_merge_into_that_of_all(rank):
    x = np.random.default_rng(1).integers(-90, 90, (60, 6)) * np.array([40, 9, 1, 0, 0, 0] if rank == 3 else [9, 7, 5, 3, 1, 1])
    x[20:25] = x[3]
    one, other = Spectrum.empty(6), Spectrum.empty(6)
    for i, row in enumerate(x):
        (one if i % 3 else other).add(row, rank)
    one.merge(other, rank)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert one.count == 60 and (one.sums == x.sum(0)).all()
    assert np.allclose(one.values[-3:], np.linalg.eigvalsh(scatter)[-3:], rtol=1e-9)
    assert np.allclose(scatter @ one.vectors, one.vectors * one.values, atol=1e-6 * one.values[-1])


def test_whitening_matches_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    entries = (draw.normal(size=(300, 8)) * np.arange(1, 9) / 8).astype(np.float32)
    entries[100:200] = entries[7]
    odd = [(1000 + i, v) for i, v in enumerate([*UNUSABLE, [0.5] * 3])]
    got = whiten(vectors(spark, [*enumerate(entries.tolist()), *odd])).toPandas()
    x = np.floor(entries.astype(float) * 256).astype(int)
    distinct, basis, values = exact_components(x)
    assert len(got) == 4 * 300 and set(got["vec_id"]) == set(range(300)) and set(got["n"]) == {200}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - distinct.mean(0)) @ basis[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-9)
    assert np.allclose(np.abs((table * want).sum(0)), (want**2).sum(0))
    first = got[got["component"] == 1].sort_values("vec_id")
    assert [int(d) for d in first["deviation"]] == ((200 * x - distinct.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(got.sort_values(["vec_id", "component"])["explained"][:4], values[:4] / values.sum())
    assert got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (1, [0.5, 0.25])]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whiten(vectors(spark, rows)).collect() == []


def test_whitening_keeps_only_directions_with_variance(spark):
    got = whiten(vectors(spark, [(i, [i / 256, 1.0, 2.0]) for i in range(5)])).collect()
    assert {r.component for r in got} == {1} and len(got) == 5 and got[0].explained == pytest.approx(1)


def brute_links(entries, similarity):
    """Links and group of each row by comparing all pairs."""
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in entries}
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= similarity] for i in unit}
    group = {}
    for i in sorted(unit):
        reached = [] if i in group else [i]
        while reached:
            j = reached.pop()
            if j not in group:
                group[j] = i
                reached += links[j]
    return {i: (len(links[i]), group[i]) for i in unit}


def test_near_vectors_match_all_pairs(spark):
    """Tight copies, a chain, and a loose group whose members are at the edge of similarity."""
    draw = np.random.default_rng(3)
    single = draw.normal(size=(60, 16))
    tight = single[0] + draw.normal(size=(80, 16)) * 0.05
    loose = single[1] + draw.normal(size=(60, 16)) * 0.22
    turn = np.arange(12) * 0.3
    chain = np.outer(np.cos(turn), np.eye(16)[0]) + np.outer(np.sin(turn), np.eye(16)[1])
    known = list(enumerate(np.concatenate([single, tight, loose, chain, tight[:5] * 7]).astype(np.float32).tolist()))
    known.append((999, [1.0, 2.0]))
    odd = [(2000 + i, v) for i, v in enumerate([*UNUSABLE, [0.0] * 16])]
    got = near_vectors(vectors(spark, known + odd)).collect()
    want = brute_links(known, 0.95) | {i: (0, i) for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(want)


def test_near_vectors_of_repeated_rows_and_missing_ids(spark):
    got = near_vectors(vectors(spark, [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [2.0, 0.0]), (None, None), (3, [0.0, 1.0])]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True), (3, 0, 3, True)], key=str
    )
    assert near_vectors(vectors(spark, [])).collect() == []


TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_ranking(docs, items, top):
    bags = [(i, Counter(terms(text))) for i, text in docs]
    number = sum(bool(bag) for _, bag in bags)
    length = sum(bag.total() for _, bag in bags)
    found = set()
    for item, wanted in items.items():
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in b for _, b in bags) + 1)))
                * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in wanted if t in bag
            )
            scores += [(-score, i)] if score > 0 else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_search_matches_brute_force(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["Ärger", "ärger", "tea", "TEA", "İx", "d'eau", "a_b", "x1", *map(str, range(40))])
    docs = [(i, " ".join(word() for _ in range(draw.randrange(60)))) for i in range(150)]
    docs += [(200 + i, docs[5][1]) for i in range(70)] + [(300, None), (301, ""), (302, " .\n"), (303, "tea " * 30_000)]
    items = [(1, docs[5][1]), (2, "tea 7 8 9"), (3, None), (4, "unknown"), (5, "x1"), (5, "ärger x1"), (5, "x1"), (None, "39")]
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    got = search(
        spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double"),
        spark.createDataFrame(items, "item_id long, text string"), top=20,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == brute_ranking(docs, wanted, 20)


def test_search_in_several_turns(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 3} c") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i} c") for i in range(9)], "item_id long, text string")
    whole = {tuple(r) for r in search(docs, items).collect()}
    monkeypatch.setattr("viewstore.llm.lexical_search.PAIRS_PER_TURN", 10)
    monkeypatch.setattr("viewstore.llm.lexical_search._CELLS", 12)
    assert {tuple(r) for r in search(docs, items).collect()} == whole


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "tea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tea")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []

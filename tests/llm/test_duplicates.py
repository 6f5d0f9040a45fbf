"""Duplicate finders against brute force, on made-up rows with nulls, copies and ties."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from quayload.llm import minhash
from quayload.llm.components import components
from quayload.llm.embeddings import near_duplicate_vectors
from quayload.llm.suffix_array import remove_repeats, repeated_windows, suffix_array
from quayload.llm.suffix_tree import remove_repeated_passages


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            for x, y in ((a, b), (b, a)):
                if low[y] < low[x]:
                    low[x], changed = low[y], True
    return low


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, "one two"), (6, "x" * 5000)]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), rows[-1][1]))
    return rows


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (5, 5), (None, 4), (20, 3), (20, 21)]
    got = {r["vertex"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 20: 1, 21: 1, 7: 7, 8: 7, 9: 7}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, texts, size):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    # Another column with an inner name must not clash.
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts] + [(None, "one two three", 0)], "doc_id long, text string, component long")
    rows = minhash.near_duplicates(docs, words=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows if r["doc_id"] is not None} == {i: (len(sets[i]), low[i], low[i] == i) for i in sets}
    assert [(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None] == [(None, True)]


def test_settled_texts_are_not_compared_again(spark, monkeypatch):
    # One component of 3,000 texts shares its bucket with a single other text.
    def rows_of_a_task(size, percent):
        return lambda table: pa.table({"a": pa.array([len(table)], pa.int64()), "b": pa.array([0], pa.int64())})

    monkeypatch.setattr(minhash, "_compare", rows_of_a_task)
    placed = spark.range(3001).selectExpr("7L AS bucket", "id", "IF(id < 3000, 0L, id) AS component")
    tasks = [r["a"] for r in minhash._rest(spark.range(3001).selectExpr("id", "'text' AS text"), placed, 5, 80).collect()]
    assert 3001 <= sum(tasks) < 3100
    assert max(tasks) < 3000


def test_components_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    component = {i: 0 if i < 30 else 30 if i < 50 else i - i % 3 for i in range(90)}
    placed = spark.createDataFrame([(7, i, c) for i, c in component.items()], "bucket long, id long, component long")
    links = minhash._rest(spark.range(90).selectExpr("id", "'one and the same text' AS text"), placed, 5, 80).collect()
    found = [(component[r["a"]], component[r["b"]]) for r in links]
    assert all(a != b for a, b in found)
    assert set(smallest_reachable(set(component.values()), found).values()) == {0}
    # Each text equals one other, so that no link can stand for another one.
    texts = spark.range(90).selectExpr("id", "concat_ws(' ', id % 45, id % 45 + 100, id % 45 + 200) AS text")
    links = minhash._rest(texts, placed.withColumn("component", placed["id"]), 2, 80).collect()
    assert sorted(tuple(sorted((r["a"], r["b"]))) for r in links) == [(i, i + 45) for i in range(45)]


def test_a_block_of_copies_is_joined_by_few_links():
    n = 40
    table = pa.table({"pair": [1] * n, "side": [0] * n, "component": range(n), "id": range(n), "text": ["some words that all texts share"] * n})
    links = minhash._compare(2, 80)(table).to_pylist()
    assert set(smallest_reachable(range(n), [(r["a"], r["b"]) for r in links]).values()) == {0}
    assert len(links) == n - 1


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + rng.normal(size=8) * 0.12).tolist()) for i in range(120)]
    rows += [(120, rows[0][1]), (121, rows[0][1]), (122, None), (123, [0.0] * 8), (124, [float("nan")] * 8), (125, [None] * 8), (126, [])]
    unit = np.array([r[1] for r in rows[:122]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    low = smallest_reachable(range(127), np.argwhere(linked).tolist())
    want = {i: (int(linked[i].sum()) - 1 if i < 122 else 0, low[i], low[i] == i) for i in range(127)}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want


def test_suffix_array_and_windows():
    rng = random.Random(1)
    for _ in range(100):
        letters = [rng.choice([2, 2, 3, 4]) for _ in range(rng.randint(1, 60))] + [0]
        assert suffix_array(np.array(letters, np.uint16), 10**6).tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
    texts = [b"abcabcabc", b"xxabcabyy", b"aaaaaaa"]
    windows = [t[i : i + 5] for t in texts for i in range(len(t) - 4)]
    found = repeated_windows(pa.array(texts, pa.binary()), np.array([len(t) - 4 for t in texts]), 5)
    assert found.tolist() == [windows.count(w) > 1 for w in windows]


def test_repeats_equal_brute_force(spark, texts):
    length, data = 60, {i: (t or "").encode() for i, t in texts}
    seen: dict[bytes, int] = {}
    for t in data.values():
        for k in range(len(t) - length + 1):
            seen[t[k : k + length]] = seen.get(t[k : k + length], 0) + 1
    want = {}
    for i, t in data.items():
        keep = bytearray(b"\1" * len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                keep[k : k + length] = bytes(length)
        want[i] = (len(t), keep.count(0), bytes(x for x, y in zip(t, keep) if y))
    got = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), length=length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got} == want


def test_passages_equal_brute_force(spark, texts):
    length, first, want = 13, set(), {}
    for i, t in texts:
        w = (t or "").split()
        windows = [tuple(w[k : k + length]) for k in range(len(w) - length + 1)]
        keep = [True] * len(w)
        for k, x in enumerate(windows):
            if x in first:
                keep[k : k + length] = [False] * length
        first.update(windows)
        want[i] = (len(w), keep.count(False), " ".join(x for x, y in zip(w, keep) if y).encode())
    got = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), length=length).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in got} == want

"""Repaired conversations, whitened vectors and n-gram scores against plain versions, on made-up rows."""

import heapq
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayload.llm import language_model
from quayload.llm.conversations import cheapest_edits, conversation_digests, repair_conversations
from quayload.llm.text import word_hashes, words
from quayload.llm.whitening import fit_whitening, usable_vectors, whitened_components


def exhaustive_edits(codes):
    """The least (cost, letters) over all edits, tried in that order."""
    begun, legal = re.compile(r"(s?(ua)*u?)\Z"), re.compile(r"(s?(ua)+)?\Z")
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, roles = heapq.heappop(heap)
        if not begun.match(roles):
            continue
        if i == len(codes) and legal.match(roles):
            return cost, letters
        if i < len(codes):
            role, fault = divmod(codes[i], 3)
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, roles))
            if fault != 1:
                late = cost + (fault == 2)
                heapq.heappush(heap, (late, letters + "K", i + 1, roles + "uasx"[role]))
                for new in "ua":
                    heapq.heappush(heap, (late + 2, letters + "R", i + 1, roles + new))
        for new in "ua":
            heapq.heappush(heap, (cost + 2, letters + "I", i, roles + new))


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(4)
    cases = [bytes(c) for n in range(3) for c in itertools.product(range(12), repeat=n)]
    cases += [bytes(rng.choice([0, 3, 0, 3, 6, 1, 2, 5, 9]) for _ in range(rng.randint(3, 7))) for _ in range(300)]
    assert [cheapest_edits(c) for c in cases] == [exhaustive_edits(c) for c in cases]


def test_long_conversation_is_repaired_in_proportion():
    exchange = bytes([0, 3])
    assert cheapest_edits(bytes([6]) + exchange * 50_000) == (0, "K" * 100_001)
    assert cheapest_edits(exchange * 20_000 + bytes([6]) + exchange * 20_000)[0] == 3


# Made-up chat turns.
TALKS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hello."),
    (2, None, "user", "No number."),
    (2, 4, "user", "It breaks"),
    (2, 7, "assistant", "Yes!"),
    (2, 7, "assistant", "Yes!"),
    (3, 1, None, None),
    (None, 1, "assistant", " \t"),
    (5, 1, "system", "Alone."),
]


def test_conversations_are_reported_and_repaired(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TALKS], "conv_id long, turn long, role string, text string, place int")
    out = repair_conversations(turns, spark.createDataFrame([(1,), (9,)], "conv_id long"))
    reports = {r["conv_id"]: tuple(r["report"]) for r in out.where("place = 0").collect()}
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 6, "KDKD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 3, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    kept = [(r["role"], r["text"], r["edit"]) for r in out.where("conv_id = 1 AND place > 0").orderBy("place").collect()]
    assert kept == [("system", "Be brief.", "K"), ("user", "Hello?", "K"), ("assistant", "Hello.", "K")]
    assert conversation_digests(out).count() == 6
    assert conversation_digests(repair_conversations(turns.limit(0))).count() == 0


def test_whitening_equals_direct_eigenvectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 40)) * np.linspace(1.3, 0.6, 40)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1]), (901, None), (902, []), (903, [None] * 40), (904, [math.inf] * 40), (905, [1.0]), (906, [1e30] * 40)]
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows[:901]])) + 100_000
    sums = x.sum(0)
    centred = x - sums / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    want = np.abs(centred @ directions[:, :8] / np.sqrt(values[:8]))
    assert len(got) == 901 * 8
    for r in got:
        at, k = r["vec_id"], r["component"] - 1
        assert r["n"] == 901 and r["deviation"] == sum(int(901 * a - s) ** 2 for a, s in zip(x[at], sums))
        assert abs(r["whitened"]) == pytest.approx(want[at, k], abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened_components(same).count() == 0 == whitened_components(same.limit(0)).count()
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert len(fit_whitening(usable_vectors(line)).variances) == 1


def plain_scores(texts, training, priors):
    """The model by its formula, with the counts of whole n-grams in one table."""
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts}
    counts = Counter()
    for i in training:
        for size in range(1, len(priors) + 2):
            counts.update((size, tuple(tokens[i][k : k + size])) for k in range(len(tokens[i]) - size + 1))
    single = [g for g, c in counts.items() if g[0] == 1]
    total, once = sum(counts[g] for g in single), sum(counts[g] == 1 for g in single)

    def chance(gram):
        if len(gram) == 1:
            return (counts[1, gram] or once + 1) / (total + once + 1)
        prior = priors[len(gram) - 2]
        return (counts[len(gram), gram] + prior * chance(gram[1:])) / (counts[len(gram) - 1, gram[:-1]] + prior)

    out = {}
    for i, words in tokens.items():
        score = sum(math.log10(chance(tuple(words[max(0, k - len(priors)) : k + 1]))) for k in range(len(words)))
        base = sum(math.log10((counts[1, (w,)] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in words)
        out[i] = (len(words), sum(counts[1, (w,)] > 0 for w in words), total, base, score)
    return out


@pytest.mark.parametrize("priors", [(), (3.0,), (3.0, 0.5), (3.0, 0.5, 0.2)])
def test_scores_equal_the_formula(spark, monkeypatch, priors):
    # Small blocks and shards, so that counts come from several of both.
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 200)
    monkeypatch.setattr(language_model, "SHARD_GRAMS", 700)
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choice("ab c The the dog") for _ in range(rng.randint(0, 40)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\t \n"), (63, "never seen"), (64, "the dog " * 300), (65, texts[3][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, words int").repartition(3)
    want = plain_scores(texts, [i for i, _ in texts if i % 5], priors)
    got = language_model.score_texts(docs, F.col("doc_id") % 5 != 0, priors=priors).collect()
    assert {r["doc_id"]: r["training"] for r in got} == {i: i % 5 != 0 for i, _ in texts}
    for r in got:
        assert tuple(r)[2:5] == want[r["doc_id"]][:3]
        assert (r["base_score"], r["score"]) == pytest.approx(want[r["doc_id"]][3:])


def test_scores_of_texts_without_training(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "three")], "doc_id long, text string")
    assert [r["n_known"] for r in language_model.score_texts(docs, F.lit(None)).collect()] == [0, 0]
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_of_long_texts():
    texts = ["", "word number " * 200_000, None, "x" * 3_000_000 + " end", "a b"]
    hashes, counts = word_hashes(pa.array(texts))
    assert counts.tolist() == [0, 400_000, 0, 2, 2]
    assert len(set(hashes[:400_000].tolist())) == 2
    assert hashes[-4:].tolist() == np.concatenate([w.hashes for w in words(pa.array(texts[3:]))]).tolist()

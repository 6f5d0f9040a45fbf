"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled texts: whole words and word stems that
occur in toxic texts far more often than chance allows.  Its trie is
intersected with a Levenshtein automaton, so one walk over a word's letters
finds every entry within one edit, and most words end the walk after two or
three letters.  A hit counts less when the words around it quote or report it
and more when they address someone.  A logistic regression on what each text's
hits add up to gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.work import saved

LABELLED_ROWS, LEXICON_SIZE = 20_000, 2_000
WINDOW = 5
_TOKEN = re.compile(r"\w+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")
# Words that report or quote what someone else said.
REPORTING = frozenset("said says called calls wrote quote quoted quotes word term sagte nannte zitat wort dit appelé citation mot dijo llamó cita palabra".split())
# Words that address a person.
ADDRESSING = frozenset("you your yours you're du dich dein deine sie ihr tu toi ton ta vous votre tú ti usted ustedes vosotros".split())
_END = "$"
_MEMO = 150_000


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    stem: int = -1  # edits that a word beginning with this entry may have; -1: no entry
    word: int = -1  # the same for a word that is this entry


class LexiconMatcher:
    """``edits(word)``: the fewest edits between the word and an entry, or None.

    Entries that end in ``$`` are whole words, the others stems.  Entries of
    six letters or more allow one edit, shorter ones none.
    """

    def __init__(self, entries: list[str]) -> None:
        self.root, self.states, self.steps = _Node(), {}, {}
        for entry in entries:
            node, letters = self.root, entry.removesuffix(_END)
            for letter in letters:
                node = node.next.setdefault(letter, _Node())
            allowed = int(len(letters) >= 6)
            if entry.endswith(_END):
                node.word = allowed
            else:
                node.stem = allowed
        self.start = self._state({(id(self.root), 0): self.root})
        self.memo: dict[str, int | None] = {}

    def _state(self, active: dict) -> int:
        """The number of a set of (trie node, edits so far), closed over letters left out."""
        for (_, edits), node in list(active.items()):
            if not edits:
                active |= {(id(n), 1): n for n in node.next.values()}
        key = frozenset(active)
        if key not in self.states:
            stems = [e for (_, e), n in active.items() if e <= n.stem]
            whole = [e for (_, e), n in active.items() if e <= n.word]
            self.states[key] = len(self.steps)
            self.steps[len(self.steps)] = ({}, active, min(stems, default=None), min(whole, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict = {}
        for (_, edits), node in self.steps[state][1].items():
            if letter in node.next:
                after[id(node.next[letter]), edits] = node.next[letter]
            if not edits:
                after[id(node), 1] = node
                after |= {(id(n), 1): n for n in node.next.values()}
        return self._state(after)

    def edits(self, word: str) -> int | None:
        if word in self.memo:
            return self.memo[word]
        state, best = self.start, None
        for letter in word:
            known, active, stem, _ = self.steps[state]
            if stem is not None and (best is None or stem < best):
                best = stem
            if not active or best == 0:
                break
            if letter not in known:
                known[letter] = self._step(state, letter)
            state = known[letter]
        else:
            best = min((e for e in (best, *self.steps[state][2:]) if e is not None), default=None)
        if len(self.memo) >= _MEMO:
            self.memo.clear()
        self.memo[word] = best
        return best


def features(text: str | None, matcher: LexiconMatcher) -> tuple[float, float, float, float]:
    """Whether the text has an exact hit, and the weighted exact, misspelled and quoted hits."""
    tokens = _TOKEN.findall((text or "").lower())
    hits = [(i, e) for i, e in enumerate(map(matcher.edits, tokens)) if e is not None]
    exact = misspelled = quoted = 0.0
    for i, e in hits:
        around = tokens[max(0, i - WINDOW) : i + WINDOW + 1]
        reported = not REPORTING.isdisjoint(around) or (not _QUOTES.isdisjoint(tokens[max(0, i - WINDOW) : i]) and not _QUOTES.isdisjoint(tokens[i + 1 : i + WINDOW + 1]))
        weight = 1.0 if ADDRESSING.isdisjoint(around) else 1.5
        if reported:
            quoted += weight
        elif e:
            misspelled += weight
        else:
            exact += weight
    return float(exact > 0), math.log1p(exact), math.log1p(misspelled), math.log1p(quoted)


def _candidates(batches):
    """Texts of each label that hold each word and each stem of four letters or more."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = set(_TOKEN.findall((text or "").lower()))
            entries = {w[:n] for w in found for n in range(4, min(len(w), 12) + 1)}
            counts[label].update(entries | {w + _END for w in found if len(w) > 2})
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)], ["entry", "clean", "toxic"]
        )


def _choose(rows: list, limit: int) -> list[str]:
    """The strongest entries, none of which begins or continues another."""
    chosen: list[str] = []
    for row in sorted(rows, key=lambda r: (-r["strength"], -len(r["entry"]), r["entry"])):
        letters = row["entry"].removesuffix(_END)
        if len(chosen) < limit and not any(letters.startswith(c.removesuffix(_END)) or c.startswith(letters) for c in chosen):
            chosen.append(row["entry"])
    return chosen


def _regress(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small quadratic penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    entries: tuple[str, ...]
    weights: tuple[float, ...]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``labelled_rows`` labelled texts, chosen by a hash of their id.

    Labels that are null or neither 0 nor 1 are ignored; an id with several
    labels takes the highest.  Without labelled texts every score is 0.5, and
    with one label only, the lexicon is empty.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(labelled_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    train = saved(texts.join(F.broadcast(chosen), "id").select("text", "label"), "labelled")
    n, toxic = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    entries: list[str] = []
    if 0 < toxic < n:
        share = toxic / n
        counted = saved(train.mapInArrow(_candidates, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3"), "entries")
        total = F.col("clean") + F.col("toxic")
        # How much likelier these counts are if the entry marks toxic texts than if it doesn't.
        gain = F.col("toxic") * F.log(F.col("toxic") / total / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - share))).otherwise(0)
        strong = counted.withColumn("strength", gain).where((F.col("toxic") > 0.8 * total) & (F.col("strength") > math.log(max(counted.count(), 2))))
        entries = _choose(strong.orderBy(F.desc("strength"), "entry").limit(20 * LEXICON_SIZE).collect(), LEXICON_SIZE)
    seen = train.mapInArrow(_features(entries), "x array<double>, label int").toArrow()
    x = np.array(seen.column("x").to_pylist(), float).reshape(-1, 4)
    return ToxicityModel(tuple(entries), tuple(_regress(x, seen.column("label").to_numpy()).tolist()))


def _features(entries: list[str]):
    def run(batches):
        matcher = LexiconMatcher(entries)
        for batch in batches:
            x = [features(t, matcher) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    return run


def _scores(model: ToxicityModel, at: int):
    def run(batches):
        matcher, weights = LexiconMatcher(list(model.entries)), np.array(model.weights)
        for batch in batches:
            x = np.array([features(t, matcher) for t in batch.column(at).to_pylist()], float).reshape(-1, 4)
            score = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [str(i) for i in range(batch.num_columns + 1)])

    return run


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """The rows of ``docs`` with a score from 0 to 1 as a last column; null texts count as empty.

    Columns pass through by position, so their names may clash with nothing
    but ``score_col``, which is replaced if it exists.
    """
    docs = docs.drop(score_col)
    numbered = docs.toDF(*(str(i) for i in range(len(docs.columns))))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    found = numbered.mapInArrow(_scores(model, docs.columns.index(text_col)), f"{kinds}, `{len(docs.columns)}` double")
    return found.toDF(*docs.columns, score_col)

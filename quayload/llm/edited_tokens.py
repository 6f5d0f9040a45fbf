"""Token counts of edited texts that re-encode only what the edits touch.

A text is cut into segments before single spaces, where no token can cross.
The segments are the leaves of a tree whose nodes hold the characters and
tokens below them.  An edit walks down the tree to its place, changes the
leaves there, encodes just those again, and updates the sums above.  If the
edit put white space next to a cut, the neighbour is taken in as well, since a
token might now cross.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.tokens import encode, load

SEGMENT_CHARS = 512


def segments(text: str) -> list[str]:
    """The text cut before single spaces, about every ``SEGMENT_CHARS`` characters."""
    out, start = [], 0
    while True:
        at = text.find(" ", start + SEGMENT_CHARS)
        while 0 < at < len(text) - 1 and (text[at - 1].isspace() or text[at + 1].isspace()):
            at = text.find(" ", at + 1)
        if at < 0 or at == len(text) - 1:
            out.append(text[start:])
            return out
        out.append(text[start:at])
        start = at


class CountedText:
    """A text's segments under a binary tree of character and token sums."""

    def __init__(self, leaves: list[str], tokens: np.ndarray, path: str) -> None:
        self.leaves, self.path, self.encoded = leaves, path, 0
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, (leaf, n) in enumerate(zip(leaves, tokens.tolist())):
            self.chars[self.size + i], self.tokens[self.size + i] = len(leaf), n
        for i in range(self.size - 1, 0, -1):
            self.chars[i], self.tokens[i] = self.chars[2 * i] + self.chars[2 * i + 1], self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a place, and the place within it."""
        node = 1
        while node < self.size:
            node *= 2
            if place > self.chars[node] or place == self.chars[node] and self.chars[node + 1] and place < self.chars[node // 2]:
                place -= self.chars[node]
                node += 1
        return min(node - self.size, len(self.leaves) - 1), place

    def _set(self, leaf: int, text: str) -> None:
        tokens = 0
        if text:
            self.encoded += len(text)
            tokens = len(load(self.path).encode(text, add_special_tokens=False).ids)
        self.leaves[leaf] = text
        node, chars, tokens = self.size + leaf, len(text) - self.chars[self.size + leaf], tokens - self.tokens[self.size + leaf]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; places past the end mean the end."""
        start = min(max(start, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - start)
        first, place = self._find(start)
        last, end = self._find(start + removed) if removed else (first, place)
        text = self.leaves[first][:place] + inserted + self.leaves[last][end:]
        taken = set(range(first + 1, last + 1))
        before, after = self._neighbour(first, -1), self._neighbour(last, 1)
        # A cut is good if a single space follows a solid character and precedes another.
        while before is not None and not (len(text) > 1 and text[0] == " " and not text[1].isspace() and not self.leaves[before][-1].isspace()):
            text = self.leaves[before] + text
            taken.add(before)
            before = self._neighbour(before, -1)
        while after is not None and text and (text[-1].isspace() or len(self.leaves[after]) < 2 or self.leaves[after][0] != " " or self.leaves[after][1].isspace()):
            text += self.leaves[after]
            taken.add(after)
            after = self._neighbour(after, 1)
        for leaf in taken:
            self._set(leaf, "")
        self._set(first, text)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)


def _count(path: str):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                cut = [segments(t or "") for t in batch.column("text").to_pylist()]
                _, bounds = encode(pa.array([s for leaves in cut for s in leaves], pa.large_string()), path)
                tokens, first, out = np.diff(bounds), 0, []
                for leaves, edits in zip(cut, batch.column("edits").to_pylist()):
                    counted = CountedText(leaves, tokens[first : first + len(leaves)], path)
                    first, before = first + len(leaves), counted.n_tokens
                    edits = [e for e in edits or () if e is not None]
                    for e in edits:
                        counted.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                    out.append((len(edits), before, counted.n_tokens, counted.chars[1], counted.encoded))
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_edits", "tokens_before", "tokens_after", "chars_after", "chars_encoded"]
                )

    return run


def count_edited(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """One row per text: ``n_edits``, ``tokens_before``, ``tokens_after``, ``chars_after`` and ``chars_encoded``.

    ``edits`` is an array of ``(start, removed, inserted)``: from character
    ``start`` on, ``removed`` characters are replaced by the text ``inserted``.
    Each edit sees the text as the ones before it left it.  ``chars_encoded``
    counts the characters that the edits had to encode again.  Null texts count
    as empty, null edits and parts of them as nothing; repeated rows give
    repeated results.
    """
    edits = F.col(edits_col).cast("array<struct<start:bigint,removed:bigint,inserted:string>>")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), edits.alias("edits"))
    kinds = "id long, n_edits long, tokens_before long, tokens_after long, chars_after long, chars_encoded long"
    return rows.mapInArrow(_count(tokenizer), kinds).withColumnRenamed("id", id_col)

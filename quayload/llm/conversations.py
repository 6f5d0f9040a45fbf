"""Repairs chat conversations to an optional system turn and user-assistant exchanges.

Every turn is kept, given another role or deleted, and empty turns may be
inserted, so that the roles read system (at most once, first), then user and
assistant in turn, ending with the assistant; a conversation may also come out
empty.  Among all such edits the cheapest are found, and among those the ones
whose letters come first in ASCII order:

* keep (K) costs 0, and 1 more if the turn breaks off without ``.``, ``!`` or ``?``;
* rerole (R) to user or assistant costs 2, and the same 1 more;
* delete (D) costs 3 and is the only edit for blank turns and repeats;
* insert (I) an empty user or assistant turn costs 2.

The search goes depth first through (turn, state) nodes with a stack of its
own.  What the rest of a conversation costs at least comes from a relaxed
problem, in which a lone system turn may stand alone; its answer is at most 4
too low, which bounds the branches worth following.  A prefix that reaches a
node at no lower cost than an earlier one is dropped.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\v\f\r"
_ENDS = (".", "!", "?")
_LEGAL = {"su", "ua", "au"}
_REROLE, _DELETE, _INSERT = 2, 3, 2
# A turn's code: its role's place in this text (3 for any other role), times 3, plus its fault.
_INITIALS = "uas"
_SOUND, _REMOVED, _TRUNCATED = range(3)
# What the repaired turns so far allow: nothing yet, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _OPEN, _DONE = range(4)
_SPOOL_BYTES = 32 << 20
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20

_REPORT = pa.struct([(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])


def _least_costs(codes: bytes) -> tuple[array, array, array]:
    """The relaxed cost of every suffix from a start, where a user turn is due, and where an assistant is due."""
    n = len(codes)
    start, user, assistant = (array("i", bytes(4 * (n + 1))) for _ in range(3))
    s, u, a = 0, 0, _INSERT
    assistant[n] = a
    for i in range(n - 1, -1, -1):
        role, fault = divmod(codes[i], 3)
        s1, u1, a1 = s + _DELETE, u + _DELETE, a + _DELETE
        if fault != _REMOVED:
            late = fault == _TRUNCATED
            u1 = min(u1, a + late + _REROLE * (role != 0))
            a1 = min(a1, u + late + _REROLE * (role != 1))
            s1 = min(s1, u1, u + late if role == 2 else s1)
        s, u, a = min(s1, a1 + _INSERT), min(u1, a1 + _INSERT), min(a1, u1 + _INSERT)
        start[i], user[i], assistant[i] = s, u, a
    return start, user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a conversation given as turn codes."""
    n = len(codes)
    start, user, assistant = _least_costs(codes)
    rest = (start, user, assistant, user)
    # The relaxed answer fails only by a lone system turn, which one inserted exchange completes.
    limit = start[0] + 2 * _INSERT
    best: tuple[int, str] | None = None
    reached = array("i", [limit + 1]) * (4 * (n + 1))
    letters = bytearray()
    stack = [(0, _START, 0, 0, 0)]
    while stack:
        i, state, cost, depth, letter = stack.pop()
        if cost >= reached[4 * i + state] or cost + rest[state][i] > limit:
            continue
        reached[4 * i + state] = cost
        del letters[max(depth - 1, 0) :]
        if letter:
            letters.append(letter)
        if i == n and state in (_START, _DONE):
            best, limit = (cost, letters.decode()), cost - 1
            continue
        # Children go on the stack in falling order of their letters: R, K, I, D.
        after = _DONE if state == _OPEN else _OPEN
        children = []
        if i < n:
            role, fault = divmod(codes[i], 3)
            if fault != _REMOVED:
                late = cost + (fault == _TRUNCATED)
                children.append((i + 1, after, late + _REROLE, depth + 1, 82))
                if role == (1 if state == _OPEN else 0):
                    children.append((i + 1, after, late, depth + 1, 75))
                elif role == 2 and state == _START:
                    children.append((i + 1, _SYSTEM, late, depth + 1, 75))
        children.append((i, after, cost + _INSERT, depth + 1, 73))
        if i < n:
            children.append((i + 1, state, cost + _DELETE, depth + 1, 68))
        stack += [c for c in children if c[2] + rest[c[1]][c[0]] <= limit]
    return best


_short_edits = lru_cache(1 << 16)(cheapest_edits)


class _Conversation:
    """One conversation's turns as they arrive; its texts go to a temporary file once they are many."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.codes = bytearray()
        self.texts = tempfile.SpooledTemporaryFile(_SPOOL_BYTES)
        self.seen: set[bytes | tuple[str, str]] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.before: str | None = None

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        solid = text.rstrip(_BLANKS)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = _SOUND
        if not solid:
            self.blank, fault = self.blank + 1, _REMOVED
        elif key in self.seen:
            self.duplicate, fault = self.duplicate + 1, _REMOVED
        elif not solid.endswith(_ENDS):
            self.truncated, fault = self.truncated + 1, _TRUNCATED
        self.seen.add(key)
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial
        place = _INITIALS.find(initial) if initial else -1
        self.codes.append(3 * (place if place >= 0 else 3) + fault)
        marshal.dump((role, text), self.texts)

    def rows(self) -> Iterator[tuple]:
        """The report, then the repaired turns with the edit that each comes from."""
        codes = bytes(self.codes)
        cost, audit = _short_edits(codes) if len(codes) <= 64 else cheapest_edits(codes)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        yield self.conv_id, 0, None, None, None, (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit)
        self.texts.seek(0)
        place, due = 0, "user"
        for edit in audit:
            role, text = ("", "") if edit == "I" else marshal.load(self.texts)
            if edit == "D":
                continue
            if edit != "K":
                role = due
            due = "assistant" if role[:1] == "u" else "user"
            place += 1
            yield self.conv_id, place, role, text, edit, None
        self.texts.close()


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""

    def batch(part: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*part))
        return pa.RecordBatch.from_arrays([_column(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[3] or "")
        if len(part) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch(part)
            part, size = [], 0
    if part:
        yield batch(part)


def _column(values: tuple, kind: pa.DataType) -> pa.Array:
    if pa.types.is_struct(kind):
        names = [f.name for f in kind]
        values = [None if v is None else dict(zip(names, v)) for v in values]
    return pa.array(values, kind)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's report and its repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``;
    other columns are ignored.  ``conversations`` may name further ``conv_id``
    that must be reported even without turns.  Turns are read in the order of
    ``turn``, nulls first; equal ones by role, then text.  A turn's first fault
    counts: blank (null text too), a repeat of an earlier role and text, or
    broken off.  A null role is no role.

    Columns: ``conv_id``, ``place``, ``role``, ``text``, ``edit``, ``report``.  Place 0
    holds the report: gaps in the turn numbers, the faults, illegal neighbours,
    cost and audit.  Places from 1 on are the repaired turns.  No turns give no
    rows.  A conversation's texts stream through one task, which keeps some
    hundred bytes a turn in memory.
    """
    fields = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", F.lit(True).alias("real"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        fields = fields.unionByName(named.withColumn("real", F.lit(False)), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    dealt = fields.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows() -> Iterator[tuple]:
            talk = None
            for b in source:
                for conv_id, turn, role, text, real in zip(*(c.to_pylist() for c in b.columns)):
                    if talk is None or talk.conv_id != conv_id:
                        if talk is not None:
                            yield from talk.rows()
                        talk = _Conversation(conv_id)
                    if real:
                        talk.add(turn, role, text)
            if talk is not None:
                yield from talk.rows()

        source = iter(batches)
        head = next(source, None)
        if head is None:
            return
        schema = pa.schema(
            [("conv_id", head.schema.field("conv_id").type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()), ("report", _REPORT)]
        )
        source = _chain(head, source)
        yield from _batches(rows(), schema)

    report = "struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>"
    return dealt.mapInArrow(repair, f"conv_id {kind}, place bigint, role string, text string, edit string, report {report}")


def _chain(head: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield head
    yield from rest


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its report and the SHA-256 of its repaired turns.

    Takes the rows of :func:`repair_conversations` as they come out, each
    conversation's together and in order.  The hash covers ``role:text`` of every
    turn, joined by line feeds.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id = report = total = None
        for b in batches:
            out = []
            for key, place, role, text, facts in zip(*(b.column(c).to_pylist() for c in ("conv_id", "place", "role", "text", "report"))):
                if place == 0:
                    if total is not None:
                        out.append((conv_id, report, total.hexdigest()))
                    conv_id, report, total = key, facts, hashlib.sha256()
                else:
                    total.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            id_type = b.schema.field("conv_id").type
            if out:
                yield _digest_batch(out, id_type)
        if total is not None:
            yield _digest_batch([(conv_id, report, total.hexdigest())], id_type)

    reported = repaired.schema["report"].dataType.simpleString()
    rows = repaired.mapInArrow(digest, f"conv_id {kind}, report {reported}, repaired_sha256 string")
    return rows.select("conv_id", "report.*", "repaired_sha256")


def _digest_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, reports, hashes = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(reports, _REPORT), pa.array(hashes, pa.string())], ["conv_id", "report", "repaired_sha256"])

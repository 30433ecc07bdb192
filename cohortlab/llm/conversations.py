"""Repair of conversations whose turns were lost, emptied, repeated, cut or given a wrong role.

A sound conversation is an optional system turn and then user and assistant turns in pairs. The
cheapest edits that make one are found by weighted interval parsing (CYK). The grammar is in
Chomsky normal form: a symbol (p, q) stands for turns that lead from place p of a sound
conversation to place q, and (p, r) is made of (p, q) and (q, r). Every span of turns has one
cell with the cheapest edits for each symbol, closed under insertions, and spans are combined
bottom-up by length. Every way to cut a span gives the same cell, since a symbol can end at any
turn, so one cut suffices and the work grows with the conversation's length.

A conversation's turns pass through one task as a sorted stream: its edits and its digest are
single values. What a task holds of it is a few bytes a turn; long texts wait in a spill file.
"""

from __future__ import annotations

import tempfile
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# Places of a sound conversation: nothing yet, after the system turn, after a user turn and
# after an assistant turn. It may end at the first and the last.
BEFORE, OPENED, ASKED, ANSWERED = range(4)
STEPS = {"s": ((BEFORE, OPENED),), "u": ((BEFORE, ASKED), (OPENED, ASKED), (ANSWERED, ASKED)), "a": ((ASKED, ANSWERED),)}
ROLES = {ASKED: "user", ANSWERED: "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheaper(cell: Cell, symbol: tuple[int, int], edits: tuple[int, str]) -> None:
    if symbol not in cell or edits < cell[symbol]:
        cell[symbol] = edits


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: cheapest edits first, ties to the least letters."""
    cell: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for r in range(4):
            if (q, r) in right:
                more = right[q, r]
                _cheaper(cell, (p, r), (cost + more[0], edits + more[1]))
    return cell


def _insertions() -> Cell:
    """The cell of an empty span: nothing, or any turns inserted."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    while (longer := combined(cell, one)) != cell:
        cell = longer
    return cell


NO_TURNS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(code: str) -> Cell:
    """The cell of one turn. ``code`` is its role's initial, a capital if its text is truncated,
    or ``-`` if it must go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        for step in STEPS.get(code.lower(), ()):
            _cheaper(cell, step, (extra, "K"))
        for role in "ua":
            for step in STEPS[role]:
                _cheaper(cell, step, (REROLE + extra, "R"))
    return combined(combined(NO_TURNS, cell), NO_TURNS)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters (K keep, R new role, D delete, I insert) that repair a conversation."""
    if not codes:
        return 0, ""
    spans = [turn_cell(c) for c in codes]
    while len(spans) > 1:
        pairs = [combined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][BEFORE, end] for end in (BEFORE, ANSWERED) if (BEFORE, end) in spans[0])


_remembered = lru_cache(maxsize=50_000)(cheapest_edits)


class Conversation:
    """One conversation's turns, added in order. Texts beyond ``held`` bytes wait on disk."""

    def __init__(self, conv_id: int | None, held: int = 32 << 20):
        self.conv_id = conv_id
        self.texts = tempfile.SpooledTemporaryFile(held)
        self.sizes, self.turns, self.marks = array("q"), array("q"), array("Q")
        self.codes, self.roles = bytearray(), bytearray()
        self.unnumbered = 0

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        name, spoken = role.encode(), text.encode()
        self.texts.write(name + spoken)
        self.sizes.extend((len(name), len(spoken)))
        if turn is None:
            self.unnumbered += 1
        else:
            self.turns.append(turn)
        mark = xxhash.xxh3_128_intdigest(len(name).to_bytes(8, "little") + name + spoken)
        self.marks.extend((mark >> 64, mark & (1 << 64) - 1))
        said = text.rstrip(SPACE)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.roles += initial.encode()
        self.codes += b"-" if not said else (initial if said[-1] in ".!?" else initial.upper()).encode()

    def judge(self) -> None:
        """Count the faults and find the cheapest repair."""
        codes = np.frombuffer(bytes(self.codes), np.uint8).copy()
        marks = np.frombuffer(self.marks, np.uint64).reshape(-1, 2)
        order = np.lexsort((np.arange(len(marks)), marks[:, 1], marks[:, 0]))
        again = np.zeros(len(marks), bool)
        again[order[1:]] = (marks[order[1:]] == marks[order[:-1]]).all(axis=1)
        blank = codes == ord("-")
        repeated = again & ~blank
        codes[repeated] = ord("-")
        turns = np.frombuffer(self.turns, np.int64)
        self.gaps = int(turns.max()) - int(turns.min()) + 1 - len(np.unique(turns)) if len(turns) else 0
        self.blank, self.duplicate = int(blank.sum()), int(repeated.sum())
        self.truncated = int(((codes >= ord("A")) & (codes <= ord("Z"))).sum())
        roles = np.frombuffer(bytes(self.roles), np.uint8).astype(np.int32)
        pairs = roles[:-1] << 8 | roles[1:]
        self.illegal = int((~np.isin(pairs, [ord(p[0]) << 8 | ord(p[1]) for p in ("su", "ua", "au")])).sum())
        spelled = codes.tobytes().decode()
        self.cost, self.edits = (_remembered if len(spelled) <= 64 else cheapest_edits)(spelled)

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of each turn of the repaired conversation."""
        self.texts.seek(0)
        at, place = 0, BEFORE
        for edit in self.edits:
            role, text = "", ""
            if edit != "I":
                role, text = (self.texts.read(size).decode() for size in self.sizes[2 * at : 2 * at + 2])
                at += 1
            if edit == "D":
                continue
            if edit == "K" and role[0] == "s":
                place = OPENED
            else:
                place = ANSWERED if place == ASKED else ASKED
                role = role if edit == "K" else ROLES[place]
            yield edit, role, text

    def digest(self) -> str:
        """SHA-256 of the repaired turns as ``role:text`` lines."""
        whole = sha256()
        for i, (_, role, text) in enumerate(self.repaired()):
            whole.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        return whole.hexdigest()


def _reports(conversation: Conversation) -> Iterator[tuple]:
    c = conversation
    yield c.conv_id, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.cost, c.edits, c.digest()


def _turns(conversation: Conversation) -> Iterator[tuple]:
    for place, (edit, role, text) in enumerate(conversation.repaired()):
        yield conversation.conv_id, place, role, text, edit


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, turn long, role string, text string, edit string"


def _stream(rows_of: Callable[[Conversation], Iterator[tuple]], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each conversation of a sorted stream of turns, in batches of bounded size."""
    ready: list[tuple] = []
    size = 0

    def finished(conversation: Conversation) -> Iterator[pa.RecordBatch]:
        nonlocal ready, size
        conversation.judge()
        for row in rows_of(conversation):
            ready.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, str))
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
                ready, size = [], 0
        conversation.texts.close()

    current = None
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield from finished(current)
                    current = Conversation(conv_id)
                current.add(turn, role, text)
    if current is not None:
        yield from finished(current)
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)


def _by_conversation(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], ddl: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    named = turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(partial(_stream, rows_of, to_arrow_schema(StructType.fromDDL(ddl))), ddl)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and the edit that gave it.

    ``turns`` has conv_id, turn, role and text; other columns are left out. A conversation's
    rows are taken by turn, those without one first, then by role and text. Blank and repeated
    turns go; a truncated turn may stay where deleting it costs more. Null roles and texts count
    as empty; rows without a conv_id are one conversation. A conversation of which nothing is
    left has no rows, and an empty table gives an empty result.
    """
    return _by_conversation(turns, _turns, TURNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the cheapest repair and its digest.

    ``gaps`` counts turn numbers missing between the least and the greatest. Each turn counts for
    its first fault: ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (it
    doesn't end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles don't follow
    each other. ``audit`` has one letter per edit, as `cheapest_edits` gives them, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Odd rows are treated
    as in `repaired_turns`.
    """
    return _by_conversation(turns, _reports, REPORT)

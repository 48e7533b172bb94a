"""Find the cheapest edits that give every conversation a legal order of roles.

Legal is an optional system turn, then user and assistant in turns, ending with the
assistant; or nothing at all.  Turns are dealt to tasks by conversation and sorted,
so a task meets each conversation as a stream.  It carries four costs from turn to
turn, one for each role that the repaired turns can end with, and notes for every
turn by which edits these costs came about.  The notes of a conversation that goes
on over several Arrow batches are kept in a file of the task, as Spark does when it
spills, so memory does not grow with a conversation's texts.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice, pairwise
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE = " \t\n\v\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL = {"su", "ua", "au"}

# What the repaired turns end with so far: nothing, or the initial of a role.
ENDS = ("", "s", "u", "a")
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, change the role, delete, insert an empty turn
TRUNCATED_COST = 3
# From any end, the rest of a conversation costs at most this much more than from another one.
MOST_APART = 7

EDITS = [inserted + edit for inserted in ("", "I", "II") for edit in "DKR"]
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
BATCH = 5000  # rows given back at once


def _due(end: str) -> str:
    """The initial that has to follow; a system turn may stand first as well."""
    return "a" if end == "u" else "u"


@cache
def _advance(costs: tuple, initial: str, fault: int) -> tuple[tuple, int, tuple]:
    """Take one turn: the new costs, what all of them have in common, and the edits behind each.

    ``costs`` holds for every end the cost above the least one and the rank of its edits in
    ASCII order, or None.  Edits up to a turn end with that turn's own, so no list of edits
    starts another one and their order stays whatever follows.
    """
    found: dict[str, tuple] = {}
    for end, known in zip(ENDS, costs):
        if known is None:
            continue
        cost, rank = known
        at = end
        for inserted in ("", "I", "II"):
            ways = [("D", at, 0)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                ways.append(("R", _due(at), extra))
                if initial == _due(at) or (initial, at) == ("s", ""):
                    ways.append(("K", initial, extra))
            for edit, to, extra in ways:
                way = (cost + EDIT_COSTS[edit] + extra, rank, inserted + edit, end)
                found[to] = min(found.get(to, way), way)
            at, cost = _due(at), cost + EDIT_COSTS["I"]
    least = min(way[0] for way in found.values())
    found = {end: way for end, way in found.items() if way[0] <= least + MOST_APART}
    order = sorted(found, key=lambda end: found[end][1:3])
    return (tuple((found[end][0] - least, order.index(end)) if end in found else None for end in ENDS), least,
            tuple((ENDS.index(found[end][3]), EDITS.index(found[end][2])) if end in found else None for end in ENDS))


@cache
def _close(costs: tuple) -> tuple[int, int, str]:
    """Cost, end and inserts that complete the conversation after its last turn."""
    ways = []
    for number, (end, known) in enumerate(zip(ENDS, costs)):
        if known is not None:
            inserts = {"": 0, "a": 0, "u": 1, "s": 2}[end]
            ways.append((known[0] + inserts * EDIT_COSTS["I"], known[1], number, "I" * inserts))
    cost, _, end, inserts = min(ways)
    return cost, end, inserts


class _Notes:
    """Edits behind the costs, by number; shared by all conversations of a task."""

    def __init__(self):
        self.all: list[tuple] = []
        self._numbers: dict[tuple, int] = {}

    def number(self, edits: tuple) -> int:
        if edits not in self._numbers:
            self._numbers[edits] = len(self.all)
            self.all.append(edits)
        return self._numbers[edits]


class Conversation:
    """One conversation, added in portions of sorted turns."""

    def __init__(self, notes: _Notes):
        self._notes = notes
        self._costs = ((0, 0), None, None, None)
        self._portion, self._file, self._places = None, None, []
        self._turns = [None, None, 0]  # least, greatest, different ones
        self._last_initial = None
        self.faults = [0] * 4
        self.illegal = self.cost = 0

    def add(self, turns: list[int | None], roles: list[str], texts: list[str], faults: list[int]) -> None:
        if self._portion:
            self._spill()
        notes = array("H")
        initials = [r[:1] for r in roles]
        for initial, fault in zip(initials, faults):
            self._costs, more, edits = _advance(self._costs, initial if initial in ENDS else "", fault)
            self.cost += more
            notes.append(self._notes.number(edits))
        self._portion = notes, (roles, texts)
        for fault in (BLANK, DUPLICATE, TRUNCATED):
            self.faults[fault] += faults.count(fault)
        before = [] if self._last_initial is None else [self._last_initial]
        self.illegal += sum(a + b not in LEGAL for a, b in pairwise(before + initials))
        self._last_initial = initials[-1]
        known = [t for t in turns if t is not None]
        if known:
            least, greatest, different = self._turns
            self._turns = [known[0] if least is None else least, known[-1], different + len(set(known)) - (known[0] == greatest)]

    def _spill(self) -> None:
        self._file = self._file or TemporaryFile()
        for part in self._portion:
            self._places.append(self._file.seek(0, 2))
            pickle.dump(part, self._file)

    def _load(self, place: int):
        self._file.seek(place)
        return pickle.load(self._file)

    @property
    def gaps(self) -> int:
        least, greatest, different = self._turns
        return 0 if least is None else greatest - least + 1 - different

    def close(self) -> None:
        """Settle the edits, from the last turn back to the first."""
        more, end, self._inserts = _close(self._costs)
        self.cost += more
        self._edits = []
        for notes in chain([self._portion[0]], map(self._load, self._places[-2::-2])):
            edits = bytearray()
            for note in reversed(notes):
                end, edit = self._notes.all[note][end]
                edits.append(edit)
            self._edits.append(bytes(reversed(edits)))
        self._edits.reverse()

    @property
    def audit(self) -> str:
        """Initials of all edits in order."""
        return "".join(EDITS[edit] for edits in self._edits for edit in edits) + self._inserts

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Role, text and edit of every turn that the repaired conversation has."""
        end = ""
        rows = (zip(*rows) for rows in chain(map(self._load, self._places[1::2]), [self._portion[1]]))
        for edits, portion in zip(self._edits, rows):
            for edit, (role, text) in zip(edits, portion):
                *inserts, edit = EDITS[edit]
                for _ in inserts:
                    end = _due(end)
                    yield "user" if end == "u" else "assistant", "", "I"
                if edit == "K":
                    end = role[:1]
                    yield role, text, edit
                elif edit == "R":
                    end = _due(end)
                    yield "user" if end == "u" else "assistant", text, edit
        for _ in self._inserts:
            end = _due(end)
            yield "user" if end == "u" else "assistant", "", "I"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation]]:
    """Every conversation of a task, once its last turn has been seen."""
    notes, conversation, current = _Notes(), None, None
    for batch in batches:
        ids, *columns = (column.to_pylist() for column in batch.columns)
        start = 0
        while start < len(ids):
            upto = next((i for i in range(start + 1, len(ids)) if ids[i] != ids[start]), len(ids))
            if conversation is None or ids[start] != current:
                if conversation:
                    conversation.close()
                    yield current, conversation
                conversation, current = Conversation(notes), ids[start]
            conversation.add(*(column[start:upto] for column in columns))
            start = upto
    if conversation:
        conversation.close()
        yield current, conversation


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, dealt by conversation and sorted."""
    text, role = (F.coalesce(name, F.lit(" ")) for name in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "content").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
        ~F.substring(end, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    return rows.withColumn("content", F.sha2(F.concat_ws("\0", "role", "text"), 256)).withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), "copy").sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy").drop("copy")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    A null role or text counts as one space.  Turns are taken in order of ``turn``, null
    first, then role and text.  Of a turn's faults the first one counts: ``blank``,
    ``duplicate`` (its role and text were seen earlier) or ``truncated`` (no final mark).
    ``gaps`` counts numbers missing between the first and the last turn, ``illegal``
    neighbours whose roles must not follow each other.

    ``audit`` lists the edits by their initials: Keep is free, a new role and an inserted
    empty turn cost 3, Delete costs 4, and a truncated turn that stays costs 3 more.  Blank
    turns and duplicates have to go.  Of equally cheap audits the first in ASCII order is
    taken.  ``repaired_sha256`` is the digest of ``role:text`` lines.
    """
    def summary(conversation: Conversation) -> Iterator[tuple]:
        digest, joint = hashlib.sha256(), ""
        for role, text, _ in conversation.repaired():
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        yield (conversation.gaps, *conversation.faults[1:], conversation.illegal, conversation.cost, conversation.audit, digest.hexdigest())

    return _give_back(turns, summary, dict.fromkeys(COUNTS, "long") | {"audit": "string", "repaired_sha256": "string"})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id``, ``position`` (from 1), ``role``, ``text`` and ``edit``.

    ``edit`` is K for a turn that was kept, R for one with a new role and I for an inserted one.
    Rows are treated as in ``audit_conversations``.
    """
    def repaired(conversation: Conversation) -> Iterator[tuple]:
        return ((position, *turn) for position, turn in enumerate(conversation.repaired(), 1))

    return _give_back(turns, repaired, {"position": "long", "role": "string", "text": "string", "edit": "string"})


def _give_back(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Rows made of every conversation, with its id in front."""
    kind = {"long": pa.int64(), "string": pa.string()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *row) for conv_id, conversation in _conversations(batches) for row in rows_of(conversation))
        while some := list(islice(found, BATCH)):
            ids, *values = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *(pa.array(v, kind[t]) for v, t in zip(values, columns.values()))], ["conv_id", *columns])

    id_type = to_arrow_type(turns.schema["conv_id"].dataType)
    schema = {"conv_id": turns.schema["conv_id"].dataType.simpleString()} | columns
    return _in_order(turns).mapInArrow(rows, ", ".join(f"{name} {t}" for name, t in schema.items()))

"""Repairs the structure of conversations with the cheapest edits.

A conversation should read as an optional system message and then turns of user
and assistant. Damaged ones are mended by keeping messages, giving them another
role, deleting them or inserting empty ones. The cheapest edits come from a
Viterbi search over four states: nothing kept yet, and a system, user or
assistant message kept last.

The search reads the messages of a conversation as a stream. The best edits
into each state form a tree of back pointers that counts the references to every node. Once all
states descend from one node, the edits up to it are settled: they are returned
and forgotten. So a task holds a few messages at a time, however long the
conversation is. Only while hardly any message follows the right one does the
first edit stay open, as it depends on how many are still to come. Where edits
cost the same, their complete sequences decide, kept as a rank among the states. Messages seen before are found by a grouped first occurrence that
travels ahead of them in the same sort order, not in the memory of a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that are no text.
BLANKS = " \t\n\v\f\r"
STOPS = (".", "!", "?")
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States: nothing kept yet, and the role kept last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to follow in each state, and the state it leads to.
NEXT = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: States in which a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)
EDITS = "conv_id long, place long, edit string, turn long, old_role string, role string, text string, fault string, cost long"


@dataclass(slots=True)
class Message:
    turn: int | None
    role: str
    text: str
    fault: str | None


@dataclass(slots=True, eq=False)
class Edit:
    """A node of the back-pointer tree; `used` counts the edits after it and the states that end here."""

    before: Edit | None
    kind: str
    role: str | None
    message: Message | None
    cost: int
    used: int = 0


@dataclass(slots=True)
class Survivor:
    """The best edits into a state: their cost and their place in the order of letters.

    Edits up to the last message are ranked among the survivors; `letters` came
    after them. So edits of equal cost compare as their whole sequences would.
    """

    cost: int
    rank: int
    letters: str
    last: Edit

    def order(self) -> tuple[int, int, str]:
        return self.cost, self.rank, self.letters


class Repair:
    """Cheapest edits of one conversation, handed to `settle` in order as soon as no state can change them."""

    def __init__(self, settle: Callable[[Edit], None]):
        self.settle = settle
        self.settled = Edit(None, "", None, None, 0, 1)
        self.best = {NOTHING: Survivor(0, 0, "", self.settled)}
        self._insert(self.best)

    def unsettled(self, last: Edit) -> list[Edit]:
        path = []
        while last is not self.settled:
            path.append(last)
            last = last.before
        return path[::-1]

    def _offer(self, best: dict[int, Survivor], state: int, before: Survivor, kind: str, cost: int, role: str | None, message: Message | None) -> None:
        """Takes an edit as the way into a state if it is cheaper than the one known, or first in order at equal cost."""
        order, held = (before.cost + cost, before.rank, before.letters + kind), best.get(state)
        if held and held.order() <= order:
            return
        before.last.used += 1
        best[state] = Survivor(*order, Edit(before.last, kind, role, message, cost, 1))
        if held:
            self._release(held.last)

    def _release(self, last: Edit) -> None:
        last.used -= 1
        while not last.used and last is not self.settled:
            last = last.before
            last.used -= 1

    def _insert(self, best: dict[int, Survivor]) -> None:
        for state, (role, after) in NEXT.items():
            if state in best:
                self._offer(best, after, best[state], "I", INSERT, role, None)

    def read(self, message: Message) -> None:
        best: dict[int, Survivor] = {}
        extra = CUT_OFF if message.fault == "truncated" else 0
        initial = message.role[:1]
        for state, before in self.best.items():
            self._offer(best, state, before, "D", DELETE, None, message)
            if message.fault in ("blank", "duplicate"):
                continue
            role, after = NEXT[state]
            if initial == role[0]:
                self._offer(best, after, before, "K", extra, message.role, message)
            else:
                self._offer(best, after, before, "R", REROLE + extra, role, message)
            if initial == "s" and state == NOTHING:
                self._offer(best, SYSTEM, before, "K", extra, message.role, message)
        ranks = {order: i for i, order in enumerate(sorted({(s.rank, s.letters) for s in best.values()}))}
        for survivor in best.values():
            survivor.rank, survivor.letters = ranks[survivor.rank, survivor.letters], ""
        self._insert(best)
        old, self.best = self.best, best
        for survivor in old.values():
            self._release(survivor.last)
        # After an assistant message all goes on as before the first one, but for a system message, which can be deleted.
        if ASSISTANT in best:
            for state, lead in ((NOTHING, DELETE), (SYSTEM, 0)):
                if state in best and best[state].cost > best[ASSISTANT].cost + lead:
                    self._release(best.pop(state).last)
        self._settle_shared()

    def _settle_shared(self) -> None:
        ends = {id(survivor.last) for survivor in self.best.values()}
        if self.settled.used != 1 or id(self.settled) in ends:
            return
        for edit in self.unsettled(next(iter(self.best.values())).last):
            self.settle(edit)
            edit.before, self.settled = None, edit
            if edit.used != 1 or id(edit) in ends:
                return

    def end(self) -> None:
        best = min((self.best[state] for state in COMPLETE if state in self.best), key=Survivor.order)
        for edit in self.unsettled(best.last):
            self.settle(edit)


def fault_of(text: str, fresh: bool) -> str | None:
    """The first fault of a message: blank, duplicate (not `fresh`) or truncated."""
    words = text.strip(BLANKS)
    if not words:
        return "blank"
    return "duplicate" if not fresh else None if words.endswith(STOPS) else "truncated"


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of sorted messages; each distinct message is announced right before its first occurrence."""
    rows: list[tuple] = []
    repair: Repair | None = None
    conversation: int | None = None
    announced: tuple | None = None
    place = 0

    def settle(edit: Edit) -> None:
        nonlocal place
        m = edit.message
        own = (m.turn, m.role, edit.role, m.text, m.fault) if m else (None, None, edit.role, "", None)
        rows.append((conversation, place, edit.kind, *own, edit.cost))
        place += 1

    def packed() -> pa.RecordBatch:
        columns = list(zip(*rows))
        rows.clear()
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in EDITS.split(", ")])

    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            for conv_id, turn, role, digest, is_message, text in zip(*(part.column(i).to_pylist() for i in range(6))):
                if repair is None or conv_id != conversation:
                    if repair:
                        repair.end()
                    conversation, place, repair, announced = conv_id, 0, Repair(settle), None
                if not is_message:
                    announced = turn, role, digest
                    continue
                fresh = announced == (turn, role, digest)
                announced = None
                repair.read(Message(turn, role, text, fault_of(text, fresh)))
            if rows:
                yield packed()
    if repair:
        repair.end()
        if rows:
            yield packed()


def repaired(conversations: DataFrame) -> DataFrame:
    """The edits that mend every conversation, one row each: what is not deleted (`edit` other than D) is the repaired conversation.

    `conversations` has conv_id, turn, role and text; messages are read by turn,
    NULL first, and those of one turn by role and digest of the text. A NULL role
    or text counts as one space; other columns are ignored.

    Keeping (K) costs nothing, giving a message the role user or assistant (R) 1, deleting it (D)
    2, inserting an empty user or assistant message (I) 5. Blank messages and
    those whose role and text came before have to go; a text without . ! or ? at
    its end costs 5 unless it is deleted. What remains is empty or an optional system message
    and pairs of user and assistant, told apart by the first letter of the role.
    Of equally cheap repairs the one whose letters come first is taken.

    Columns: conv_id, place (from 0), edit, turn, old_role, role (NULL if
    deleted), text, fault (blank, duplicate, truncated or NULL), cost. Rows are
    sorted by conversation and place within each partition. Messages without a
    conv_id form one conversation. One task reads a conversation as a stream.
    """
    messages = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("digest", F.md5("text"))
    first = messages.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    columns = ["conv_id", "turn", "role", "digest", "is_message", "text"]
    both = messages.withColumn("is_message", F.lit(True)).select(columns).unionByName(
        first.select("conv_id", "first.turn", "role", "digest", F.lit(False).alias("is_message"), F.lit("").alias("text"))
    )
    return both.repartition("conv_id").sortWithinPartitions(*columns[:-1]).mapInArrow(_stream, EDITS)


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass
class Summary:
    """What one conversation lacked and how it was mended, gathered edit by edit."""

    conv_id: int | None
    turns: int = 0
    first: int | None = None
    last: int | None = None
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    initial: str | None = None

    def __post_init__(self) -> None:
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, turn: int | None, old_role: str | None, role: str | None, text: str, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.text.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of `repaired`, which has to come as it is, in its order.

    Columns: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (messages by their first fault), illegal
    (neighbours whose roles can't follow each other), cost, audit (letters of all
    edits) and repaired_sha256 (digest of the lines `role:text` that remain).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Summary | None = None
        names = [c.split()[0] for c in SUMMARY.split(", ")]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            rows = []
            for conv_id, place, *edit in zip(*(batch.column(i).to_pylist() for i in range(9))):
                if not place:
                    if current:
                        rows.append(current.row())
                    current = Summary(conv_id)
                current.add(*edit)
            if rows:
                yield packed(rows)
        if current:
            yield packed([current.row()])

    return edits.mapInArrow(run, SUMMARY)

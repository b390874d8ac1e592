"""Recover who speaks in chat transcripts, and write the turns in one format.

A transcript is a run of lines.  Some carry a speaker marker ("User:", "### Assistant",
a role column), some a wrong or unknown one, most none.  A hidden Markov model over the
lines weighs markers, length, questions and the order of speakers; Viterbi's algorithm
finds the likeliest roles.  A long conversation may span several tasks: each first sums
up its share by the best score between any two roles, and these few numbers settle which
roles the shares start and end with.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow
from newsflow.session import checkpoint_root

ROLES = ("system", "user", "assistant", "tool")
# Names that transcripts give to each role.
SPEAKERS = {
    "system": "system developer",
    "user": "user human prompter",
    "assistant": "assistant ai bot gpt chatgpt",
    "tool": "tool function",
}
ROLE_OF = {name: role for role, names in enumerate(SPEAKERS.values()) for name in names.split()}
MARKER = re.compile(r"\s*(?:<\|\s*(\w+)\s*\|>|\[(\w+)\]:?|#{1,6}\s*(\w+)\s*(?::|$)|\*\*(\w+)\s*:?\*\*:?|(\w+)\s*:)\s*",
                    re.ASCII)
NO_MARKER = len(ROLES)
SIZES = 8
UNLIKELY = -1e9
Line = tuple[int, int, str, int, str]
TURN = "<|{role}|>\n{text}<|end|>\n"


def read_marker(line: str) -> tuple[int, str]:
    """The role that a line's marker names (or NO_MARKER), and the line without it."""
    found = MARKER.match(line)
    role = found and ROLE_OF.get(next(g for g in found.groups() if g).lower())
    return (NO_MARKER, line) if role is None else (role, line[found.end():])


def lines_of(role: str | None, text: str | None) -> list[Line]:
    """The lines of a message: marker, feature number, text, and the role that the text itself
    names with the text after that.  The first line has the message's own role as its marker
    unless the text names one."""
    found = []
    given = ROLE_OF.get((role or "").strip().lower(), NO_MARKER)
    for line in (text or "").split("\n"):
        marker, rest = read_marker(line)
        found.append((given if marker == NO_MARKER else marker,
                      2 * min(SIZES - 1, len(rest).bit_length() * 2 // 3) + ("?" in rest),
                      line, marker, rest))
        given = NO_MARKER
    return found


@dataclass
class SpeakerModel:
    """Log chances.  ``turn`` and ``stay`` move from one line to the next, between messages
    and within one; ``start`` opens a conversation."""

    start: np.ndarray
    turn: np.ndarray
    look: np.ndarray
    trust: float = 0.98

    def __post_init__(self) -> None:
        n = len(ROLES)
        self.stay = np.log(np.full((n, n), 0.02 / (n - 1)) + np.eye(n) * (0.98 - 0.02 / (n - 1)))
        marks = np.full((n, n + 1), (1 - self.trust) / (n - 1))
        marks[np.arange(n), np.arange(n)] = self.trust
        marks[:, n] = 1
        self.marks = np.log(marks)

    def steps(self, messages: list[list[Line]], fresh: bool) -> Iterator[np.ndarray]:
        """For each line, the scores of moving from every role to every role.  ``fresh`` says
        that the first message opens the conversation."""
        for m, lines in enumerate(messages):
            for i, (marker, look, *_) in enumerate(lines):
                move = self.stay if i else self.start[None, :] if fresh and not m else self.turn
                yield move + self.marks[:, marker] + self.look[:, look]

    def summary(self, messages: list, fresh: bool) -> np.ndarray:
        """Best score from every role before to every role at the end."""
        n = len(ROLES)
        total = np.where(np.eye(n, dtype=bool), 0.0, UNLIKELY)
        for step in self.steps(messages, fresh):
            total = (total[:, :, None] + np.broadcast_to(step, (n, n))).max(axis=1)
        return total

    def decode(self, messages: list, fresh: bool, before: int | None, last: int | None) -> list[int]:
        """The likeliest role of each line, given those before and at the end if known."""
        n = len(ROLES)
        best = np.zeros(n)
        if before is not None:
            best = np.where(np.arange(n) == before, 0.0, UNLIKELY)
        came = []
        for step in self.steps(messages, fresh):
            reach = best[:, None] + np.broadcast_to(step, (n, n))
            came.append(reach.argmax(axis=0))
            best = reach.max(axis=0)
        role = int(best.argmax()) if last is None else last
        roles = []
        for back in reversed(came):
            roles.append(role)
            role = int(back[role])
        return roles[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, rows) for each run of equal ids in a sorted partition."""
    held, current, some = [], None, False
    for batch in batches:
        for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if some and conv != current:
                yield current, held
                held = []
            current, some = conv, True
            held.append((turn, role, text))
    if some:
        yield current, held


def _map_parts(df: DataFrame, fn: Callable[[int, Iterator[tuple]], Iterator[tuple]], schema: str,
               kinds: list[pa.DataType]) -> DataFrame:
    """Apply ``fn`` to the conversations of each partition; it yields rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = [c.split()[0] for c in schema.split(", ")], []

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for row in fn(TaskContext.get().partitionId(), _conversations(batches)):
            rows.append(row)
            if len(rows) >= 4096:
                yield out()
                rows = []
        yield out()

    return map_arrow(df, run, schema)


def _learn(ordered: DataFrame) -> SpeakerModel:
    """Count, over all messages with a known role, who opens, who follows whom, and how the
    lines of each role look."""
    n = len(ROLES)

    def count(_: int, conversations: Iterator[tuple]) -> Iterator[tuple]:
        seen = np.zeros((n + 1 + 2 * SIZES, n), np.int64)
        for _, rows in conversations:
            before = n
            for _, role, text in rows:
                own = ROLE_OF.get((role or "").strip().lower())
                if own is not None:
                    if before is not None:
                        seen[before, own] += 1
                    for _, look, *_ in lines_of(None, text):
                        seen[n + 1 + look, own] += 1
                before = own
        yield from ((int(i), int(j), int(seen[i, j])) for i, j in zip(*np.nonzero(seen)))

    # A fixed number of cells, whatever the size of the table.
    cells = _map_parts(ordered, count, "kind int, role int, n long", [pa.int32(), pa.int32(), pa.int64()])
    seen = np.ones((n + 1 + 2 * SIZES, n))
    for r in cells.groupBy("kind", "role").agg(F.sum("n").alias("n")).collect():
        seen[r.kind, r.role] += r.n
    chance = np.log(seen[:n + 1] / seen[:n + 1].sum(axis=1, keepdims=True))
    look = seen[n + 1:].T
    return SpeakerModel(chance[n], chance[:n], np.log(look / look.sum(axis=1, keepdims=True)))


def format_turns(spark: SparkSession, messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its recovered role and its canonical form.

    Returns ``conv_id``, ``turn``, ``part`` (a message whose lines have several speakers
    makes several turns), ``role``, ``text`` without the marker that opens it, and ``rendered``, in which
    turn marks inside the text are escaped by a backslash.  Messages
    are ordered by turn, nulls first, and by their content where turns are equal; repeated
    rows are repeated turns.  A null text is an empty one; messages with a null conversation
    are one conversation.
    """
    slim = messages.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                           F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    order = [F.col("conv_id"), F.col("turn"), F.xxhash64("role", "text")]
    checkpoint_root(spark)
    # The checkpoint keeps the partitions, on which the passes below rely.
    ordered = slim.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    model = _learn(ordered)

    def sum_up(part: int, conversations: Iterator[tuple]) -> Iterator[tuple]:
        """The first and the last conversation of a partition may go on elsewhere."""
        held = None
        for place, (conv, rows) in enumerate(conversations):
            lines = [lines_of(r, t) for _, r, t in rows]
            held = (part, place, conv, *(model.summary(lines, fresh).ravel().tolist() for fresh in (True, False)))
            if place == 0:
                yield held
        if held and held[1]:
            yield held

    numbers = pa.list_(pa.float64())
    ends = _map_parts(ordered, sum_up, "part int, place int, conv long, opening array<double>, going array<double>",
                      [pa.int32(), pa.int32(), pa.int64(), numbers, numbers])
    # At most two rows for each partition.
    known = spark.sparkContext.broadcast(_settle(sorted(tuple(r) for r in ends.select(
        "part", "place", F.coalesce("conv", F.lit(0)), F.col("conv").isNull(), "opening", "going").collect())))

    def render(part: int, conversations: Iterator[tuple]) -> Iterator[tuple]:
        for place, (conv, rows) in enumerate(conversations):
            lines = [lines_of(r, t) for _, r, t in rows]
            fresh, before, last = known.value.get((part, place), (True, None, None))
            roles = iter(model.decode(lines, fresh, before, last))
            for (number, _, _), own in zip(rows, lines):
                turns: list[tuple[int, list[str]]] = []
                for (_, _, line, named, rest), speaker in zip(own, roles):
                    if not turns or turns[-1][0] != speaker:
                        turns.append((speaker, []))
                        line = rest if named == speaker else line
                    turns[-1][1].append(line)
                for n, (speaker, said) in enumerate(turns):
                    name, whole = ROLES[speaker], "\n".join(said).strip()
                    yield conv, number, n, name, whole, TURN.format(role=name, text=whole.replace("<|", "<\\|"))

    return _map_parts(ordered, render, "conv_id long, turn long, part int, role string, text string, rendered string",
                      [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()])


def _settle(ends: list[tuple]) -> dict[tuple[int, int], tuple[bool, int | None, int | None]]:
    """For conversations that span partitions: whether each share opens it, and the roles
    just before and at the end of the share on the best path through all shares."""
    n, found, at = len(ROLES), {}, 0
    while at < len(ends):
        upto = at + 1
        while upto < len(ends) and ends[upto][2:4] == ends[at][2:4]:
            upto += 1
        shares = ends[at:upto]
        if len(shares) > 1:
            best, came = np.zeros(n), []
            for i, share in enumerate(shares):
                reach = best[:, None] + np.array(share[5 if i else 4]).reshape(n, n)
                came.append(reach.argmax(axis=0))
                best = reach.max(axis=0)
            last = int(best.argmax())
            for i in range(len(shares) - 1, -1, -1):
                before = int(came[i][last])
                found[shares[i][:2]] = (i == 0, before if i else None, last)
                last = before
        at = upto
    return found

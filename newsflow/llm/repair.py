"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn.  Turns that are blank, repeated or out of place are deleted, given
another role or completed by an empty turn, whichever is cheapest over the whole
conversation.

Conversations are streamed: one shuffle brings the turns of each together, and Spark sorts
them within the partition.  A pass from the last turn to the first keeps the cheapest cost of
the rest for each of four states, and writes the best edit of every state beside the turn as four
letters.  A pass from the first turn to the last follows these letters.  Both keep only one
state from batch to batch, so a conversation of any length needs no more memory than a
short one; the letters travel with the rows and spill with Spark's sort.  One task reads
a whole conversation, as its digest has to be taken in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsflow.llm.common import map_arrow

WHITE = " \t\n\x0b\f\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# Cost of ending in each state; a lone system turn needs a pair, an open pair an answer.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

EDIT_SCHEMA = ("conv_id {conv_id}, turn {turn}, role string, text string, fault string, "
               "edit string, new_role string, cost int")
REPORT_SCHEMA = ("conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, "
                 "illegal long, cost long, audit string, repaired_sha256 string")


@lru_cache(maxsize=None)
def _step(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Costs from each state on, and the best edit of each state, for a turn that is followed by
    turns of cost ``rest``.  Equal costs go to the first letter in the alphabet.  Costs are
    relative to the smallest, so few different ones occur."""
    broken = fault in ("blank", "duplicate")
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {"D": DELETE_COST + rest[state]}
        if not broken:
            found["R"] = REROLE_COST + extra + rest[NEXT[state]]
            if initial == "s" and state == START:
                found["K"] = extra + rest[SYSTEM]
            elif initial and initial == ROLE_OF[NEXT[state]][0]:
                found["K"] = extra + rest[NEXT[state]]
        options.append(found)
    cost = [min(found.values()) for found in options]
    for _ in range(3):  # inserted turns lead from one state to another before this turn
        cost = [min(c, INSERT_COST + cost[NEXT[state]]) for state, c in enumerate(cost)]
    for state, found in enumerate(options):
        found["I"] = INSERT_COST + cost[NEXT[state]]
    best = "".join(min(letter for letter, c in found.items() if c == cost[state])
                   for state, found in enumerate(options))
    least = min(cost)
    return tuple(c - least for c in cost), best


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last turn to the first: add the best edit of each state as ``plan``."""
    current, rest = object(), AT_END
    for batch in batches:
        plans = []
        for conversation, role, fault in zip(*(batch.column(name).to_pylist()
                                               for name in ("conv_id", "role", "fault"))):
            if conversation != current:
                current, rest = conversation, AT_END
            rest, best = _step(rest, (role or "")[:1], fault)
            plans.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.string())],
                                         [*batch.schema.names, "plan"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first turn to the last: follow the plans, one row for each edit."""
    current, state, begun, types = None, START, False, None

    def closing() -> list[tuple]:
        """The turns that complete the conversation just read."""
        nonlocal state
        rows = []
        while begun and state in (SYSTEM, USER):
            state = NEXT[state]
            rows.append((None, current, "I", ROLE_OF[state], INSERT_COST))
        return rows

    def emitted(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        at, conversations, edits, roles, costs = zip(*rows)
        taken = batch.take(pa.array(at, pa.int64()))
        return pa.RecordBatch.from_arrays([
            pa.array(conversations, types.field("conv_id").type), taken.column("turn"), taken.column("role"),
            pc.fill_null(taken.column("text"), ""),
            taken.column("fault"), pa.array(edits, pa.string()), pa.array(roles, pa.string()),
            pa.array(costs, pa.int32())],
            ["conv_id", "turn", "role", "text", "fault", "edit", "new_role", "cost"])

    for batch in batches:
        types = batch.schema
        rows = []
        for i, (conversation, role, fault, plan) in enumerate(zip(
                *(batch.column(name).to_pylist() for name in ("conv_id", "role", "fault", "plan")))):
            if not begun or conversation != current:
                rows += closing()
                current, state, begun = conversation, START, True
            while plan[state] == "I":
                state = NEXT[state]
                rows.append((None, conversation, "I", ROLE_OF[state], INSERT_COST))
            edit = plan[state]
            if edit == "D":
                rows.append((i, conversation, "D", None, DELETE_COST))
                continue
            state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
            rows.append((i, conversation, edit, role if edit == "K" else ROLE_OF[state],
                         (REROLE_COST if edit == "R" else 0) + (TRUNCATED_COST if fault == "truncated" else 0)))
        if rows:
            yield emitted(batch, rows)
    if begun and (rows := closing()):
        yield emitted(batch, rows)


def edits(spark: SparkSession, turns: DataFrame, conversation_column: str = "conv_id",
          turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation a sound structure, in order.

    One row for each edit: ``edit`` is K (keep), R (give it the role ``new_role``), D (delete) or
    I (insert an empty turn), ``cost`` its cost.  ``fault`` is the first that applies: 'blank' (no
    word), 'duplicate' (role and text seen earlier in the conversation) or 'truncated' (does not
    end in a full stop, question or exclamation mark).  Blank and repeated turns are always
    deleted.  Where several ways cost the same, the one whose letters come first in the alphabet is taken.
    A role counts by its initial.

    Turns without a number come first; equal numbers are ordered by role and text.  Null roles and
    texts count as empty, rows without a conversation id as one conversation.  An empty
    table gives no rows; other columns are ignored.  The rows that lie in a partition
    are whole conversations in order, as long as nothing reshuffles them.
    """
    placed = turns.select(
        F.col(conversation_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).repartition("conv_id")
    same = "row_number() over (partition by conv_id, role, text order by turn nulls first)"
    end = F.rtrim("text", F.lit(WHITE))
    faulty = placed.select("*", F.expr(same).alias("copy")).select(
        "*", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    order = ["role", "text", "copy"]
    backwards = faulty.sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), *[F.col(name).desc() for name in order])
    planned = map_arrow(backwards, _plan, StructType([*backwards.schema, StructField("plan", StringType())]))
    forwards = planned.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *order)
    types = {name: faulty.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return map_arrow(forwards, _apply, EDIT_SCHEMA.format(**types))


class _Report:
    """Running totals of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = role
            if turn is not None and turn != self.last:
                self.distinct += 1
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.digest.update(f"{chr(10) if self.begun else ''}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    for batch in batches:
        done = []
        key = batch.schema.field("conv_id").type
        for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or conversation != report.conversation:
                done += [report] if report else []
                report = _Report(conversation)
            report.add(*edit)
        if done:
            yield _report_batch(done, key)
    if report:
        yield _report_batch([report], key)


def _report_batch(reports: list[_Report], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*(report.row() for report in reports)))
    types = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                                       "cost", "audit", "repaired_sha256"])


def report(spark: SparkSession, turns: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation that has turns: what was wrong with it and what :func:`edits` did.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles cannot follow
    each other, ``blank``, ``duplicate`` and ``truncated`` the faulty turns.  ``cost`` is the cost of
    all edits, ``audit`` their letters, and ``repaired_sha256`` the digest of the repaired
    conversation written as lines of ``role:text``.
    """
    found = edits(spark, turns, **columns)
    return map_arrow(found, _reports, REPORT_SCHEMA.format(
        conv_id=found.schema["conv_id"].dataType.simpleString()))


def repaired(found: DataFrame) -> DataFrame:
    """The turns that are left after ``found``, the result of :func:`edits`."""
    return found.where("edit <> 'D'").select("conv_id", "turn", F.col("new_role").alias("role"), "text")

"""Repair of the turn structure of conversations at the least cost.

A conversation should read: an optional system turn, then user and assistant turns
in alternation, ending with an assistant; or nothing at all.  Turns may be kept,
given the other role, deleted, and empty turns inserted.  The cheapest edits come
from a dynamic program over four states (nothing yet, after a system, user or
assistant turn).

Rows are dealt by conversation and sorted by turn, last turn first.  The program
runs over that stream, carries its four costs from batch to batch and writes on each
row which edit is best from each state, in two bytes.  Spark sorts the rows back, on
disk where they are many, and a second pass follows the choices from the first turn.
So a conversation may be of any length: no task ever holds more than a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # the last: what a truncated turn costs that stays
SPACE = " \t\n\x0b\x0c\r"

# States: 0 nothing yet, 1 after a system turn, 2 after a user's, 3 after an assistant's.
FOLLOWS = (2, 2, 3, 2)  # the state after the user or assistant turn that is due
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = ("", "II", "I", "")  # what completes the conversation from each state
# Edits of one row: up to two turns inserted before it, then Delete, Keep or Rerole.
OPTIONS = ("D", "ID", "IID", "IIK", "IIR", "IK", "IR", "K", "R")

EDITS = "conv_id {id}, turn {turn}, edit string, given_role string, role string, text string, fault string"
REPORT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def best_options(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Cost from each state before a row, given the costs after it, and the best options as one number.

    Of equally cheap edits the alphabetically first are taken.
    """
    before, code = [], 0
    for state in range(4):
        found = []
        for i, option in enumerate(OPTIONS):
            at, cost = state, INSERT * (len(option) - 1)
            for _ in option[:-1]:
                at = FOLLOWS[at]
            if option[-1] == "D":
                cost += DELETE
            elif fault in ("blank", "duplicate"):
                continue
            else:
                cost += TRUNCATED * (fault == "truncated")
                if option[-1] == "R":
                    at, cost = FOLLOWS[at], cost + REROLE
                elif (at, initial) in KEEPS:
                    at = KEEPS[at, initial]
                else:
                    continue
            found.append((cost + after[at], option, i))
        cost, _, i = min(found)
        before.append(cost)
        code = code * len(OPTIONS) + i
    return tuple(before), code


def _with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault, and its number among equal ones of the conversation."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.withColumn("copy", F.row_number().over(equal)).withColumn("fault", fault)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``choice``: what is best at each row from each state.  Conversations arrive last turn first."""
    seen: dict[tuple, tuple] = {}
    done = tuple(INSERT * len(x) for x in ENDS)
    current, costs = object(), done
    for batch in batches:
        choices = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv != current:
                current, costs = conv, done
            key = costs, role[:1], fault
            if key not in seen:
                before, choice = best_options(*key)
                seen[key] = tuple(x - min(before) for x in before), choice  # only differences matter
            costs, choice = seen[key]
            choices.append(choice)
        yield batch.append_column("choice", pa.array(choices, pa.int16()))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation in order; its rows arrive first turn first."""
    current, state, names = object(), 0, ["conv_id", "turn", "edit", "given_role", "role", "text", "fault"]
    kinds: list[pa.DataType] = []

    def inserted(count: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(count):
            state = FOLLOWS[state]
            yield current, None, "I", None, "user" if state == 2 else "assistant", "", None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    for batch in batches:
        kinds = [batch.schema.field(0).type, batch.schema.field(1).type, *[pa.string()] * 5]
        rows = []
        for conv, turn, role, text, fault, choice in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "choice"))):
            if conv != current:
                rows += inserted(len(ENDS[state]))
                current, state = conv, 0
            option = OPTIONS[choice // len(OPTIONS) ** (3 - state) % len(OPTIONS)]
            rows += inserted(len(option) - 1)
            now = None
            if option[-1] == "R":
                state = FOLLOWS[state]
                now = "user" if state == 2 else "assistant"
            elif option[-1] == "K":
                now, state = role, KEEPS[state, role[:1]]
            rows.append((conv, turn, option[-1], role, now, text, fault))
        if rows:
            yield batch_of(rows)
    if ENDS[state]:
        yield batch_of(list(inserted(len(ENDS[state]))))


def conversation_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, given_role, role, text, fault): the cheapest repair of each conversation of ``turns``.

    ``edit`` is K (kept), R (given the role ``role``), D (deleted, ``role`` is null) or I
    (an inserted empty turn, ``given_role`` is null).  The rows of a conversation lie
    together, in order.  ``fault`` is the first that holds of: blank, duplicate (role and text
    occurred earlier), truncated (does not end in ``.``, ``!`` or ``?``).

    Turns are taken in the order of ``turn``, nulls first, ties by role and text.  A null role or
    text counts as empty; rows without a conversation id form one conversation.
    Columns other than conv_id, turn, role and text are ignored.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    order = ["turn", "role", "text", "copy"]
    rows = _with_faults(turns).repartition("conv_id")
    backward = rows.sortWithinPartitions("conv_id", *(F.desc_nulls_last(c) for c in order))
    chosen = backward.mapInArrow(_choose, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, copy int, fault string, choice short")
    forward = chosen.sortWithinPartitions("conv_id", *(F.asc_nulls_first(c) for c in order))
    return forward.mapInArrow(_apply, EDITS.format(id=kinds["conv_id"], turn=kinds["turn"]))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of every turn that the repaired conversations have, in order."""
    return conversation_edits(turns).where("edit <> 'D'").select("conv_id", "turn", "role", "text")


class _Report:
    """What one conversation's edits add up to."""

    def __init__(self, conv) -> None:
        self.conv, self.counts, self.illegal, self.cost, self.audit = conv, {}, 0, 0, []
        self.digest, self.before, self.role = sha256(), b"", None
        self.first, self.last, self.turns = None, None, 0

    def add(self, turn, edit: str, given: str | None, role: str | None, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(self.before + f"{role}:{text}".encode())
            self.before = b"\n"
        if edit == "I":
            return
        self.counts[fault] = self.counts.get(fault, 0) + 1
        self.illegal += self.role is not None and self.role[:1] + given[:1] not in ("su", "ua", "au")
        self.role = given
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = (self.counts.get(x, 0) for x in ("blank", "duplicate", "truncated"))
        return self.conv, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what the cheapest repair does.

    ``gaps`` is the number of turns missing between the first and the last one; ``illegal``
    counts neighbours whose roles may not follow each other, before the repair.  ``audit`` has
    a letter for each edit and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in REPORT.split(", ")]
        report = id_type = None

        def rows(reports: list[_Report]) -> pa.RecordBatch:
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = zip(*(r.row() for r in reports))
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)

        for batch in batches:
            done, id_type = [], batch.schema.field(0).type
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or report.conv != conv:
                    done += [report] if report else []
                    report = _Report(conv)
                report.add(*edit)
            if done:
                yield rows(done)
        if report:
            yield rows([report])

    return conversation_edits(turns).mapInArrow(fold, REPORT.format(id=kind))

"""Repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn. The cheapest edits that make one are found by a dynamic program
over the turns. Its tasks stream: they hold a few numbers for the conversation at
hand, carried from one Arrow batch to the next, so a conversation may have any
length. What the program decides at each turn is one small number, which travels
with the turn through Spark's own sort (and its spills) to the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# What a conversation ends in so far: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)  # the turn to write after each end; only NOTHING also takes a system turn
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"  # of equal cost, the first one wins
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
NO_WAY = 10**6

EDIT_ROWS = "conv_id long, edit string, turn long, fault int, role_before string, role string, text string"
DIGESTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def with_inserts(ways: list[tuple[int, str]]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Best costs and first edits for each end once turns can also be inserted."""
    for _ in NEXT:
        ways = [min(way, (COST[INSERT] + ways[NEXT[end]][0], INSERT)) for end, way in enumerate(ways)]
    return tuple(cost for cost, _ in ways), tuple(edit for _, edit in ways)


# After the last turn: costs of finishing, and the edit that does (or none).
LAST_COSTS, LAST_EDITS = with_inserts([(0, ""), (NO_WAY, ""), (NO_WAY, ""), (0, "")])


@lru_cache(maxsize=100_000)
def decide(costs: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """One step of the program, from the last turn to the first.

    ``costs`` holds what the rest of the conversation costs after each end, less the
    least of them, so there are few different ones. Returns the same from this turn
    on, and the best edit for each end in two bits each.
    """
    ways = []
    for end, after in enumerate(NEXT):
        options = [(COST[DELETE] + costs[end], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            options.append((COST[REROLE] + extra + costs[after], REROLE))
            kept = AFTER.get(initial)
            if kept == after or kept == SYSTEM and end == NOTHING:
                options.append((COST[KEEP] + extra + costs[kept], KEEP))
        ways.append(min(options))
    totals, edits = with_inserts(ways)
    least = min(totals)
    return tuple(cost - least for cost in totals), sum(EDITS.index(edit) << 2 * end for end, edit in enumerate(edits))


def decide_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn its ``place`` from the end and the ``choices`` made there; rows come last turn first."""
    now, costs, place = None, LAST_COSTS, 0
    for batch in batches:
        places, choices = [], []
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
            if conv_id != now or not place:
                now, costs, place = conv_id, LAST_COSTS, 0
            costs, choice = decide(costs, role[:1], fault)
            place += 1
            places.append(place)
            choices.append(choice)
        yield batch.append_column("place", pa.array(places, pa.int64())).append_column("choices", pa.array(choices, pa.int16()))


def edit_forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, following the choices from the first turn to the last."""
    end = NOTHING
    for batch in batches:
        edits, row_of, roles = [], [], []

        def write(edit: str, row: int | None, role: str, edits=edits, row_of=row_of, roles=roles) -> None:
            edits.append(edit)
            row_of.append(row)
            roles.append(role)

        ids = []
        for row, (conv_id, role, place, choices) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "place", "choices")), strict=True)):
            while (edit := EDITS[choices >> 2 * end & 3]) == INSERT:
                end = NEXT[end]
                write(INSERT, None, ROLES[end])
            if edit == KEEP:
                end = AFTER[role[:1]]
            elif edit == REROLE:
                end, role = NEXT[end], ROLES[NEXT[end]]
            write(edit, row, role)
            if place == 1:  # the last turn
                while LAST_EDITS[end] == INSERT:
                    end = NEXT[end]
                    write(INSERT, None, ROLES[end])
                end = NOTHING
            ids += [conv_id] * (len(edits) - len(ids))
        taken = batch.take(pa.array(row_of, pa.int64()))
        texts = taken.column("text").fill_null("")
        columns = [pa.array(ids, pa.int64()), pa.array(edits, pa.string()), taken.column("turn"), taken.column("fault"), taken.column("role"), pa.array(roles, pa.string()), texts]
        yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in EDIT_ROWS.split(", ")])


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, as rows in reading order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows go by turn, null first, and those of one turn by role and text. A
    null role or text is read as one space. Roles count by their first letter.

    The first fault of a turn counts: its text is blank, its role and text stood
    before in the conversation, or its text ends without ``.``, ``!`` or ``?``. Blank
    and duplicate turns must go. Keeping (K) costs 0, another role (R) 1, deletion (D)
    2, an inserted empty turn (I) 5, and a truncated turn that stays 5 more. Of
    equally cheap ways the first in the alphabet is taken.

    Returns ``conv_id, edit, turn, fault, role_before, role, text``; rows other than
    deletions are the repaired conversation. Turns are shuffled once, by
    conversation; each partition is then sorted and streamed twice.
    """
    space = lambda column: F.coalesce(column, F.lit(" ")).alias(column)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~last.isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND)
    judged = rows.withColumn("seen", seen).withColumn("fault", fault)
    backwards = judged.sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("seen")).drop("seen")
    decided = backwards.mapInArrow(decide_backwards, "conv_id long, turn long, role string, text string, fault int, place long, choices short")
    return decided.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(edit_forwards, EDIT_ROWS)


class Report:
    """Counts and checksums of one conversation, fed edit by edit."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.audit, self.text = conv_id, [0] * 4, [], sha256()
        self.illegal = self.cost = self.turns = self.kept = 0
        self.first = self.last = self.initial = None

    def add(self, edit: str, turn: int | None, fault: int | None, before: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if edit != INSERT:
            self.counts[fault] += 1
            self.illegal += self.initial is not None and self.initial + before[:1] not in ("su", "ua", "au")
            self.initial = before[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != DELETE:
            self.text.update(f"{chr(10) * (self.kept > 0)}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def report_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None

    def packed(reports: list[Report]) -> pa.RecordBatch:
        fields = [field.split() for field in DIGESTS.split(", ")]
        columns = zip(*(r.row() for r in reports), strict=True) if reports else [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])

    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                done += [now] if now else []
                now = Report(conv_id)
            now.add(*edit)
        yield packed(done)
    if now:
        yield packed([now])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, costs and checksums of repaired conversations, one row each.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles
    can't follow each other; ``audit`` has the first letters of all edits. Ids that
    only ``conversations`` has get zeros, no edits and the checksum of no text.
    """
    # the report reads the edits in their order, in the same tasks
    report = repair_edits(turns).mapInArrow(report_edits, DIGESTS)
    if conversations is None:
        return report
    without = conversations.select(F.col("conv_id").cast("long")).distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    nothing = dict(zip([field.split()[0] for field in DIGESTS.split(", ")], Report(None).row(), strict=True))
    return report.unionByName(without.select("conv_id", *(F.lit(v).cast("string" if isinstance(v, str) else "long").alias(c) for c, v in nothing.items() if c != "conv_id")))

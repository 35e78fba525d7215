"""Conversation repair against a search through all edits, over made-up turns."""

import hashlib
import heapq
import random
import re

from strata.llm import repair

SOUND = re.compile("(s?(ua)+)?")
PREFIX = re.compile("(s?(ua)*u?)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Costs, edits and repaired turns of the first way that a search by cost, then by edits, completes."""
    kinds = faults(turns)
    queue = [(0, "", 0, ())]
    seen = set()
    while queue:
        cost, audit, at, done = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in done)
        if not PREFIX.fullmatch(initials) or (key := (at, initials[-1:], len(initials) == 0)) in seen:
            continue
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, done
        seen.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, done))
            if kinds[at] in ("", "truncated"):
                more = cost + 5 * (kinds[at] == "truncated")
                heapq.heappush(queue, (more, audit + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, audit + "R", at + 1, (*done, (other, text))))


def test_repair_against_search(spark):
    rng = random.Random(3)
    rows = []
    for c in range(400):
        for turn in range(rng.randint(1, 7)):
            row = (c, rng.choice([turn, turn, turn, None, turn + 3]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(["a.", "b?", "c! \n", "d", "", None, "\t", f"{turn}."]), "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(1000, k, "user" if k % 2 else "assistant", f"turn {k}.", "x") for k in range(2500)]  # more than an Arrow batch
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.conv_id: r for r in repair.repair_report(frame, spark.range(2000, 2001).toDF("conv_id")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 402 and tuple(got[2000])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for c in range(400):
        held = sorted(((t is not None, t or 0), r or " " if r is None else r, x if x is not None else " ") for i, t, r, x, _ in rows if i == c)
        turns = [(r, x) for _, r, x in held]
        numbers = {t for (known, t), _, _ in held if known}
        kinds, initials = faults(turns), [r[:1] for r, _ in turns]
        cost, audit, done = cheapest(turns)
        counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        text = "\n".join(f"{r}:{x}" for r, x in done)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(got[c]) == (c, gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
    assert got[1000].audit == "D" + "K" * 2498 + "D" and got[1000].cost == 4


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(frame, frame).count() == 0

"""The cheapest repair of small conversations against a search of all edits."""

import hashlib
import heapq
import random
import re

from larkspur.llm import turn_repair

ROLES = ["system", "user", "assistant", "tool", ""]


def order(turn):
    return (turn[0] is not None, turn[0] or 0, turn[1] or "", turn[2] or "")


def repaired(turns):
    """By a shortest path over all edits: cost, edits and text, ties to the least edits."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", "")], set()
    while waiting:
        cost, audit, at, initials, said = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, audit, said[1:]
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 5, audit + "I", at, initials + role[0], f"{said}\n{role}:"))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, initials, said))
            if faults[at] in (None, "truncated"):
                late = 5 * (faults[at] is not None)
                heapq.heappush(waiting, (cost + late, audit + "K", at + 1, initials + (role[:1] or "?"), f"{said}\n{role}:{text}"))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + late + 1, audit + "R", at + 1, initials + other[0], f"{said}\n{other}:{text}"))


def test_small_conversations(spark):
    # Made-up conversations with every fault, equal and missing turn numbers and nulls.
    rng = random.Random(4)
    chats = {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES + ["user", "assistant"] * 3 + [None]),
                  rng.choice(["Hi.", "Yes!", "cut", " \n", None, "Why? \t", "a\x0b", "é."])) for _ in range(rng.randrange(9))]
             for c in range(400)}
    rows = [(c, *turn, "x") for c, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    got = {r.conv_id: r for r in turn_repair.repair_reports(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(chats)
    for c, own in chats.items():
        own = [(t, role or "", text or "") for t, role, text in sorted(own, key=order)]
        faults, cost, audit, said = repaired(own)
        r, numbers = got[c], {t for t, *_ in own if t is not None}
        assert (r.cost, r.audit) == (cost, audit), own
        assert r.repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_long_conversation_and_empty_table(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = spark.range(60_000).selectExpr("null as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    report = turn_repair.repair_reports(rows.where("turn != 30000")).collect()
    assert [(r.conv_id, r.cost, r.gaps, r.illegal, len(r.audit)) for r in report] == [(None, 2, 1, 1, 59_999)]
    assert turn_repair.edit_turns(spark.createDataFrame([], kind)).collect() == []
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    none = turn_repair.repair_reports(spark.createDataFrame([], kind), ids).collect()
    assert sorted((r.conv_id or 0, r.audit, r.repaired_sha256) for r in none) == [(i, "", hashlib.sha256(b"").hexdigest()) for i in (0, 1)]

"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cabcast.llm import conversations as C


def searched(turns):
    """Cost and audit found by trying edits in order of cost, then of audit."""
    waiting, done = [(0, "", 0, C.START)], set()
    while True:
        cost, audit, i, last = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in (C.START, C.ASSISTANT):
            return cost, audit
        follows = C.ASSISTANT if last == C.USER else C.USER
        heapq.heappush(waiting, (cost + 3, audit + "I", i, follows))
        if i < len(turns):
            role, fault = turns[i] % 4, turns[i] // 4
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last))
            if fault not in (C.BLANK, C.DUPLICATE):
                extra = 3 * (fault == C.TRUNCATED)
                heapq.heappush(waiting, (cost + extra + 3, audit + "R", i + 1, follows))
                if role == follows or (role == C.SYSTEM and last == C.START):
                    heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, role))


@pytest.mark.parametrize("part", [1, 3, 96])
def test_repairs_equal_an_exhaustive_search(monkeypatch, part):
    monkeypatch.setattr(C, "PART", part)
    chance = random.Random(part)
    for _ in range(1500):
        turns = bytes(chance.choice([0, 1, 2, 2, 3, 3]) + 4 * chance.choice([0, 0, 0, 1, 2, 3]) for _ in range(chance.randrange(11)))
        assert C.cheapest(turns) == searched(turns)


def test_long_conversations_are_repaired_in_parts():
    chance = random.Random(2)
    turns = bytes(chance.choice([2, 2, 3]) + 4 * chance.choice([0] * 9 + [1, 2, 3]) for _ in range(700))
    assert C.cheapest(turns) == searched(turns)


def reports(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("clash"))
    return {r["conv_id"]: r for r in C.repair_report(turns).collect()}


def test_reports_name_faults_and_digest_the_repair(spark):
    found = reports(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),  # sound
        (2, 3, "user", "What now?"), (2, 3, "user", "What now?"), (2, 7, "assistant", "That depends"),  # repeated and cut
        (3, None, None, None), (3, None, "user", "\t\n"),  # nothing visible
        (4, 0, "assistant", "Yes."), (4, 2, "assistant", "No."),
        (None, 0, "user", "Nobody's turn."),
    ])
    assert set(found) == {1, 2, 3, 4}
    assert tuple(found[1])[1:-1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1]["repaired_sha256"] == sha256(b"system:Be kind.\nuser:Hello!\nassistant:Hi.").hexdigest()
    assert tuple(found[2])[1:-1] == (3, 0, 1, 1, 1, 7, "KDK")
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 8, "DD", sha256().hexdigest())
    assert tuple(found[4])[1:-1] == (1, 0, 0, 0, 1, 3, "RK")
    assert found[4]["repaired_sha256"] == sha256(b"user:Yes.\nassistant:No.").hexdigest()


def test_no_turns_give_no_reports(spark):
    assert reports(spark, []) == {}

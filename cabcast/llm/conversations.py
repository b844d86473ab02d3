"""Repair the turns of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns may be kept, given another role, deleted or inserted.

The turns are aligned to alternating target strings of every feasible length
(Wagner and Fischer's edit distance).  The cost of an obvious repair bounds how
far an alignment can stray from the diagonal (Ukkonen's band).  Of the cheapest
repairs the one counts whose audit, read off the table from its start, comes
first by code point.

An alignment needs a turn's first role letter and its fault only, not its text.
So the first pass moves one small number per turn, and the texts are repaired
in a second pass that streams them.  Long conversations are aligned in parts,
from each role that may come before a part to each that may end it; the best
chain of parts is the best repair of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import written

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED_EXTRA = 3
WHITE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
OTHER, SYSTEM, USER, ASSISTANT = 0, 1, 2, 3
START = 0
#: Turns of a conversation that are aligned at once.
PART = 96
ENDLESS = 1 << 60
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string"
DIGEST = "conv_id long, repaired_sha256 string"


def alignments(turns: bytes, before: int) -> dict[int, tuple[int, str]]:
    """For every role that may end the repaired part: the least cost and the first audit of that cost.

    ``turns`` holds ``role letter + 4 * fault`` for each turn, ``before`` is
    the role in front of the part, or ``START``.
    """
    found: dict[int, tuple[int, str]] = {}

    def offer(last: int, cost: int, audit: str) -> None:
        found[last] = min(found.get(last, (ENDLESS, "")), (cost, audit))

    first = USER if before != USER else ASSISTANT
    for last in (USER, ASSISTANT):
        table, lengths = _table(turns, last)
        least = min((table[0].get(r, ENDLESS) for r in lengths if r and _letter(r, last) == first), default=ENDLESS)
        for r in lengths:
            if r and least < ENDLESS and _letter(r, last) == first and table[0].get(r) == least:
                offer(last, least, _audit(turns, table, 0, r, last))
        if before == START:  # the first turn that stays may be a system turn
            for i, turn in enumerate(turns):
                if turn % 4 == SYSTEM and turn // 4 not in (BLANK, DUPLICATE):
                    head = DELETE * i + KEEP + TRUNCATED_EXTRA * (turn // 4 == TRUNCATED)
                    for r in lengths:
                        if r and _letter(r, last) == USER and r in table[i + 1]:
                            cost = head + table[i + 1][r]
                            if cost <= found.get(last, (ENDLESS, ""))[0]:
                                offer(last, cost, "D" * i + "K" + _audit(turns, table, i + 1, r, last))
                    offer(SYSTEM, head + DELETE * (len(turns) - i - 1), "D" * i + "K" + "D" * (len(turns) - i - 1))
    offer(before, DELETE * len(turns), "D" * len(turns))
    return found


def _letter(left: int, last: int) -> int:
    """The role at the place from which ``left`` roles remain in an alternating string that ends in ``last``."""
    return last if left % 2 else USER + ASSISTANT - last


def _stay(turn: int, role: int) -> int:
    """Cost of leaving a turn in place under a role."""
    if turn // 4 in (BLANK, DUPLICATE):
        return ENDLESS
    return (KEEP if turn % 4 == role else REROLE) + TRUNCATED_EXTRA * (turn // 4 == TRUNCATED)


def _table(turns: bytes, last: int) -> tuple[list[dict[int, int]], range]:
    """For each turn i and length r: the cost of aligning the turns from i on to the last r roles.

    Only lengths within the band are filled.  No role is inserted after the
    last turn: that is left to the next part.
    """
    free = [t for t in turns if t // 4 not in (BLANK, DUPLICATE)]
    cut = sum(t // 4 == TRUNCATED for t in free)
    # An obvious repair: delete what must go and give the others alternating roles.  A
    # second start and another last role cost at most one more turn each.
    obvious = [sum(_stay(t, _letter(k + shift, last)) for k, t in enumerate(free)) for shift in (0, 1)]
    spare = min(obvious) - TRUNCATED_EXTRA * cut + 2 * (INSERT + DELETE)
    more, fewer = spare // INSERT, min(spare, (spare + TRUNCATED_EXTRA * cut) // DELETE)
    rows: list[dict[int, int]] = [{0: 0}]
    stays = 0
    for turn in reversed(turns):
        below, row = rows[-1], {}
        may_stay = turn // 4 not in (BLANK, DUPLICATE)
        stays += may_stay
        for r in range(max(0, stays - fewer), stays + more + 1):
            cost = below.get(r, ENDLESS) + DELETE
            if r:
                cost = min(cost, row.get(r - 1, ENDLESS) + INSERT)
                if may_stay:
                    cost = min(cost, below.get(r - 1, ENDLESS) + _stay(turn, _letter(r, last)))
            if cost < ENDLESS:
                row[r] = cost
        rows.append(row)
    rows.reverse()
    return rows, range(max(0, stays - fewer), stays + more + 1)


def _audit(turns: bytes, table: list[dict[int, int]], i: int, r: int, last: int) -> str:
    """The first audit by code point among the cheapest from turn i with r roles left."""
    edits = []
    while i < len(turns):
        cost = table[i][r]
        if table[i + 1].get(r, ENDLESS) + DELETE == cost:
            edits.append("D")
            i += 1
        elif r and table[i].get(r - 1, ENDLESS) + INSERT == cost:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if turns[i] % 4 == _letter(r, last) else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


remembered = lru_cache(50_000)(alignments)


def cheapest(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    best = {START: (0, "")}
    for start in range(0, len(turns), PART):
        part, then = turns[start:start + PART], {}
        for before, (cost, audit) in best.items():
            for last, (more, edits) in remembered(part, before).items():
                then[last] = min(then.get(last, (ENDLESS, "")), (cost + more, audit + edits))
        best = then
    close = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    return min((cost + INSERT * len(close[last]), audit + close[last]) for last, (cost, audit) in best.items())


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each conversation of sorted rows with its rows as they come; the first column is the conversation."""
    rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch)))
    return groupby(rows, key=itemgetter(0))


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in schema.split(", ")]
    while some := list(islice(rows, 2000)):
        yield pd.DataFrame(some, columns=columns)


def _read(turns: DataFrame) -> DataFrame:
    """Turns of named conversations with nulls read as one space, and a key that equal turns share."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), role, text)
    return rows.withColumn("same", F.sha1(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def audit_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for every conversation of ``turns``.

    ``turns`` holds (conv_id, turn, role, text).  Turns are read in their
    order, those without a number first, equal numbers by the hash of role and
    text.  A turn is blank without a visible character, a duplicate if an
    earlier one has the same role and text, and truncated if its last visible
    character ends no sentence; only the first of these counts.  ``gaps`` are
    missing turn numbers, ``illegal`` the neighbours whose roles can't follow
    one another.  A missing role or text is one space.  Rows without a conv_id
    belong to no conversation and are left out.
    """
    visible = F.rtrim(F.col("text"), F.lit(WHITE))
    letters = F.create_map(*[F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT)])
    fault = F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    narrow = _read(turns).select(
        "conv_id", "numbered", "turn", "same", F.coalesce(letters[F.substring("role", 1, 1)], F.lit(OTHER)).alias("letter"), fault.alias("fault"))
    at = F.struct("numbered", "turn")
    first = narrow.groupBy("conv_id", "same").agg(F.min(at).alias("first"))
    marked = narrow.join(first, ["conv_id", "same"]).select(
        "conv_id", "numbered", "turn", "same", "letter", "fault", (at > F.col("first")).alias("again"))

    def audits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, rows in _conversations(batches):
            turns, before, low, high, distinct = bytearray(), None, None, None, 0
            for _, numbered, turn, same, letter, fault, again in rows:
                if fault != BLANK and (again or same == before):
                    fault = DUPLICATE
                if numbered and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
                turns.append(letter + 4 * fault)
                before = same
            faults = [sum(t // 4 == f for t in turns) for f in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = sum((a % 4, b % 4) not in LEGAL for a, b in zip(turns, turns[1:]))
            yield conversation, 0 if low is None else high - low + 1 - distinct, *faults, illegal, *cheapest(bytes(turns))

    return _in_order(marked, "numbered", "turn", "same").mapInPandas(lambda b: _frames(audits(b), REPORT), REPORT)


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired turns, each conversation whole and in order within a partition.

    ``audits`` comes from ``audit_turns`` for the same turns.  An inserted turn
    has an empty text.
    """
    rows = _read(turns).select("conv_id", F.lit(1).alias("kind"), "numbered", "turn", "same", "role", "text")
    plans = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(False).alias("numbered"), F.lit(0).cast("long").alias("turn"),
                          F.lit("").alias("same"), F.lit("").alias("role"), F.col("audit").alias("text"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, rows in _conversations(batches):
            audit = next(rows)[-1]
            own = ["user", "assistant"] if (len(audit) - audit.count("D")) % 2 == 0 else ["assistant", "user"]
            place = 0
            for edit in audit:
                role, text = next(rows)[-2:] if edit != "I" else ("", "")
                if edit != "D":
                    yield conversation, place, role if edit == "K" else own[place % 2], text
                    place += 1

    return _in_order(plans.unionByName(rows), "kind", "numbered", "turn", "same").mapInPandas(
        lambda b: _frames(repaired(b), REPAIRED), REPAIRED)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of repaired turns as ``repair_turns`` gives them: ``role:text`` in lines."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, rows in _conversations(batches):
            total = sha256()
            for _, place, role, text in rows:
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
            yield conversation, total.hexdigest()

    return repaired.mapInPandas(lambda b: _frames(hashes(b), DIGEST), DIGEST)


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with the digest of its repaired turns."""
    audits = written(audit_turns(turns), "conversation-audits")
    return audits.join(digests(repair_turns(turns, audits)), "conv_id", "left").fillna(sha256().hexdigest(), "repaired_sha256")

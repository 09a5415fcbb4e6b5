"""Repair of conversations whose turns do not follow the pattern of a chat.

A chat is an optional system turn and then pairs of a user and an assistant turn, or nothing.
Each conversation is brought to that pattern by the cheapest edits: its turns are aligned, by
Wagner and Fischer's table of edit costs, with the pattern of every feasible length.  All lengths
end alike, so one table, filled from the end, holds them all; a plain repair made first bounds
the cost, and by Ukkonen's rule only cells that can lie within it are filled.

Only a letter per turn goes into the table; texts stay where they are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_BLANKS = " \t\n\x0b\x0c\r"
_FAR = 1 << 29
#: Letters of turns: the role's initial, o for any other role, in capitals if the text is cut short;
#: x is a turn that has to go.
_MUST_GO, _OTHER = "x", "o"
_ROLES = {"u": "user", "a": "assistant"}


def _keep_cost(letter: str, wanted: str) -> int:
    """Cost of turning a turn into one of role ``wanted``."""
    return (TRUNCATED if letter.isupper() else 0) + (0 if letter.lower() == wanted else REROLE)


def _plain_repair(letters: str) -> int:
    """Cost of a repair in one pass: turns keep or get the role that is next, and a missing
    assistant turn is added at the end."""
    cost, system, n = 0, False, 0
    for letter in letters:
        if letter == _MUST_GO:
            cost += DELETE
        elif letter in "sS" and not system and n == 0:
            cost, system = cost + _keep_cost(letter, "s"), True
        else:
            cost, n = cost + _keep_cost(letter, "ua"[n % 2]), n + 1
    missing = 2 if system and n == 0 else n % 2
    return cost + INSERT * missing


class _Table:
    """cost(i, r): least cost of turning the turns from i on into the last r of ...user, assistant."""

    def __init__(self, letters: str, bound: int):
        n = len(letters)
        self.letters, self.low, self.rows = letters, [0] * (n + 1), [np.empty(0, np.int32)] * (n + 1)
        for i in range(n, -1, -1):
            low, high = max(0, n - i - bound // DELETE), n - i + bound // INSERT
            r = np.arange(low, high + 1)
            if i == n:
                row = INSERT * r
            else:
                row = DELETE + self._below(i + 1, r)
                if (letter := letters[i]) != _MUST_GO:
                    kept = np.where(r % 2 == 0, _keep_cost(letter, "u"), _keep_cost(letter, "a"))
                    row = np.minimum(row, np.where(r > 0, kept + self._below(i + 1, r - 1), _FAR))
                row = np.minimum.accumulate(row - INSERT * r) + INSERT * r
            self.low[i], self.rows[i] = low, row.astype(np.int32)

    def _below(self, i: int, r: np.ndarray) -> np.ndarray:
        at, row = r - self.low[i], self.rows[i]
        return np.where((at >= 0) & (at < len(row)), row[np.clip(at, 0, len(row) - 1)], _FAR)

    def cost(self, i: int, r: int) -> int:
        at = r - self.low[i]
        return int(self.rows[i][at]) if 0 <= at < len(self.rows[i]) else _FAR

    def lengths(self, i: int, cost: int, least: int) -> list[int]:
        """Even lengths of at least ``least`` that the turns from i on reach at ``cost``."""
        found = np.flatnonzero(self.rows[i] == cost) + self.low[i]
        return [int(r) for r in found if r % 2 == 0 and r >= least]

    def trace(self, i: int, r: int) -> str:
        """Initials of the cheapest edits from a cell on; the least of them, read as text."""
        edits = []
        while i < len(self.letters) or r:
            left = self.cost(i, r)
            if i < len(self.letters) and left == DELETE + self.cost(i + 1, r):
                edits.append("D")
                i += 1
            elif r and left == INSERT + self.cost(i, r - 1):
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if self.letters[i].lower() == "au"[r % 2 == 0] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)


@lru_cache(100_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits; of equally cheap
    ones those whose initials come first as text."""
    table = _Table(letters, _plain_repair(letters))
    even = table.rows[0][table.low[0] % 2 :: 2]
    best = int(even.min()) if len(even) else _FAR
    # With a system turn: those before it go, and at least one pair follows.
    starts = [(DELETE * i + _keep_cost(x, "s"), i + 1) for i, x in enumerate(letters) if x in "sS"]
    for before, i in starts:
        row = table.rows[i][np.arange(table.low[i], table.low[i] + len(table.rows[i])) >= 2]
        pairs = row[max(table.low[i], 2) % 2 :: 2]
        best = min(best, before + int(pairs.min()) if len(pairs) else _FAR)
    audits = [table.trace(0, r) for r in table.lengths(0, best, 0)]
    for before, i in starts:
        audits += ["D" * (i - 1) + "K" + table.trace(i, r) for r in table.lengths(i, best - before, 2)]
    return best, min(audits)


def _edits(letters: str) -> dict:
    """Cost, audit and the edit of every turn; ``place`` counts the given turns from 1."""
    cost, audit = cheapest_edits(letters)
    left = len(audit) - audit.count("D")
    place, edits = 0, []
    for initial in audit:
        place += initial != "I"
        role = None
        if initial != "D":
            role = _ROLES["au"[left % 2 == 0]] if initial in "RI" else None
            left -= 1
        edits.append({"edit": initial, "place": None if initial == "I" else place, "role": role})
    return {"cost": cost, "audit": audit, "edits": edits}


_EDITS = "struct<cost:bigint,audit:string,edits:array<struct<edit:string,place:int,role:string>>>"


def mark_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place and first fault, stored.

    Turns go by number, null first, and ties by role and text.  Null roles and texts are empty.  The
    faults: ``blank`` (no text), ``duplicate`` (role and text as in an earlier turn), ``truncated``
    (the text does not end a sentence).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(text).alias("hash"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "hash")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy("place")) > 1
    end = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return stored(rows.withColumn("fault", fault).drop("hash"), "marked-turns")


def audit_turns(marked: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of :func:`mark_turns`' result: numbers of faults and of missing
    turn numbers (``gaps``), ``illegal`` neighbours, and the cheapest edits.

    ``conversations`` (conv_id) can name ones without turns: they have nothing to repair.  The
    edit table of a conversation takes 4 bytes for each turn and length within the cost's bound.
    """

    @F.arrow_udf(_EDITS)
    def repair(letters: pa.Array) -> pa.Array:
        return pa.array(
            [_edits(x) for x in letters.to_pylist()],
            pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])))]),
        )

    initial = F.left("role", F.lit(1))
    order = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag(initial).over(order), initial)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(_OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = marked.select(
        "conv_id", "place", "turn", "fault", letter.alias("letter"),
        (~pair.isin("su", "ua", "au")).alias("illegal"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    count = lambda condition: F.count_if(condition).alias
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull()), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"))("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("letters"),
    )
    if conversations is not None:
        found = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    numbers: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    return found.select("conv_id", *numbers, repair(F.coalesce("letters", F.lit(""))).alias("r")).select("conv_id", *numbers, "r.*")


def repaired_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations; inserted turns are empty."""
    edits = audits.select("conv_id", F.posexplode("edits").alias("at", "e")).filter("e.edit <> 'D'").alias("e")
    same = (F.col("e.conv_id") == F.col("m.conv_id")) & (F.col("e.e.place") == F.col("m.place"))
    return edits.join(marked.alias("m"), same, "left").select(
        "e.conv_id", F.col("at").alias("place"), F.coalesce("e.e.role", "m.role").alias("role"), F.coalesce("m.text", F.lit("")).alias("text")
    )

"""Finds the cheapest edits that give conversations a regular order of turns.

A regular conversation has an optional system turn, then user and assistant in turn,
ending with the assistant; an empty one is regular too.  Turns arrive partitioned by
conversation and sorted, so one pass over Arrow batches sees each conversation in
order, however long it is.  The pass carries the cheapest way to each of four
positions (nothing yet, after system, after user, after assistant), and for each a
running digest of the repaired text.  How a turn moves between positions depends
only on their relative costs and on the kind of turn, so moves are computed once and
numbered; two bytes a turn lead back from the end to the edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT, ROLE_CHANGED, DELETED, INSERTED = "K", "R", "D", "I"
CHANGE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Bytes of moves of one conversation that stay in memory; more of them go to a file of the task.
MOVES_IN_MEMORY = 1 << 20
#: Characters that a turn needs others than, and those that a whole turn ends with.
BLANKS, STOPS = " \t\n\x0b\x0c\r", ".!?"

_FINE, _BLANK, _DUPLICATE, _TRUNCATED, _HEADING = range(5)
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_DUE = {_NOTHING: "u", _SYSTEM: "u", _ASSISTANT: "u", _USER: "a"}
_ROLES = {"u": "user", "a": "assistant"}
#: A position that costs this much more than another can never catch up: two inserted turns and a deleted one bring any to any.
_HOPELESS = 2 * INSERT_COST + DELETE_COST + 1
REPORT = "conv_id string, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, has_system boolean, repaired_sha256 string"


def repair(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and a digest of the result.

    A null role or text counts as one space.  Turns are taken by number, null first;
    those with one number by role and text.  A turn is blank, or a duplicate of an earlier one of the
    conversation, or truncated (its last visible character is none of ``.!?``); the
    first that applies counts.  `gaps` are numbers missing between the lowest and
    the highest, `illegal` pairs of neighbours whose roles may not follow each other.

    `audit` has a letter for each edit: K keeps a turn, R changes its role, D deletes
    it (blank and duplicate ones always go), I inserts an empty one.  Of equally cheap
    ones it is the first in ASCII order.  The digest is that of the repaired
    turns as `role:text` lines.  `conversations` names ids that are reported even if
    they have no turns.  Turns without an id form one conversation.  Other columns are
    not read.  An empty table gives an empty result.
    """
    kind = turns.schema[conv_id].dataType
    rows = _described(turns, conv_id, turn, role, text)
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).cast("string").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("kind", F.lit(_HEADING)), allowMissingColumns=True)
    # The faults were found partition by partition; the same partitioning serves the pass over whole conversations.
    rows = rows.repartition("conv_id").withColumn("kind", _fault()).sortWithinPartitions("conv_id", F.col("kind") != _HEADING, "turn", "role", "text")
    rows = rows.select("conv_id", F.col("turn").cast("string"), "role", "text", "kind")
    return rows.mapInPandas(_reports, REPORT).withColumn("conv_id", F.col("conv_id").cast(kind))


def repaired_turns(turns: DataFrame, report: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, position (from 0), role, text.

    `report` is what `repair` found for these turns.  Edits meet turns by conversation
    and number, so a very long conversation spreads over many tasks.
    """
    in_order = Window.partitionBy("conv_id")
    rows = _described(turns, conv_id, turn, role, text).withColumn("n", F.row_number().over(in_order.orderBy("turn", "role", "text")) - 1)
    rows = rows.select(F.col("conv_id").alias("_id"), F.col("n").alias("_n"), "role", "text")
    edits = report.select(F.col(conv_id).cast("string").alias("conv_id"), F.col("has_system").cast("int").alias("system"), F.posexplode(F.split("audit", "(?<=[DKR])")).alias("n", "edits"))
    count = F.length(F.replace("edits", F.lit(DELETED), F.lit("")))
    edits = edits.withColumn("count", count).withColumn("before", F.sum("count").over(in_order.orderBy("n")) - F.col("count")).where("count > 0")
    joined = edits.join(rows, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("n") == F.col("_n")), "left")

    def result(i: Column) -> Column:
        position = F.col("before") + i
        edit = F.substring("edits", i + 1, F.lit(1))
        due = F.when((position - F.col("system")) % 2 == 0, "user").otherwise("assistant")
        return F.struct(position.alias("position"), F.when(edit == KEPT, F.col("role")).otherwise(due).alias("role"), F.when(edit == INSERTED, "").otherwise(F.col("text")).alias("text"))

    results = joined.select("conv_id", F.inline(F.transform(F.sequence(F.lit(0), (F.col("count") - 1).cast("int")), result)))
    return results.withColumn("conv_id", F.col("conv_id").cast(turns.schema[conv_id].dataType))


def _described(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    filled = [F.coalesce(F.col(name), F.lit(" ")).alias(alias) for name, alias in ((role, "role"), (text, "text"))]
    return turns.select(F.col(conv_id).cast("string").alias("conv_id"), F.col(turn).cast("long").alias("turn"), *filled, F.lit(_FINE).alias("kind"))


def _fault() -> Column:
    visible = F.rtrim("text", F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ends_well = F.right(visible, F.lit(1)).isin(*STOPS)
    return F.when(F.col("kind") == _HEADING, _HEADING).when(visible == "", _BLANK).when(earlier, _DUPLICATE).when(~ends_well, _TRUNCATED).otherwise(_FINE)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports of the conversations that end in each batch; the last one goes on in the next."""
    name, current = None, None
    columns = [field.split(" ")[0] for field in REPORT.split(", ")]
    for batch in batches:
        done = []
        for conv, *turn in zip(*(batch[column].tolist() for column in batch.columns)):
            if current is None or conv != name:
                if current:
                    done.append((name, *current.report()))
                name, current = conv, Repair()
            if turn[-1] != _HEADING:
                current.add(*turn)
        yield pd.DataFrame(done, columns=columns)
    if current:
        yield pd.DataFrame([(name, *current.report())], columns=columns)


class Repair:
    """The cheapest repairs of the turns of one conversation so far."""

    def __init__(self):
        self.ways = ((0, 0), None, None, None)
        self.cost = self.turns = self.distinct = self.illegal = 0
        self.faults = [0] * 4
        self.lowest = self.turn = self.initial = None
        self.digests = [hashlib.sha256()] * 4
        self.moves = SpooledTemporaryFile(MOVES_IN_MEMORY)

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        self.turns += 1
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.distinct += 1
            self.turn = turn
            self.lowest = turn if self.lowest is None else self.lowest
        number, self.ways, cost = _moved(self.ways, initial, fault)
        self.cost += cost
        self.moves.write(number.to_bytes(2, "little"))
        self.digests = [move and self._written(*move, role, text) for move in _MOVES[number]]

    def _written(self, position: int, edits: str, role: str, text: str):
        """The digest of what the edits append to the repaired text at a position."""
        digest, lines = self.digests[position], []
        for edit in edits:
            if edit == DELETED:
                continue
            changed = role if edit == KEPT else _ROLES[_DUE[position]]
            lines.append(("\n" if position != _NOTHING else "") + changed + ":" + ("" if edit == INSERTED else text))
            position = _AFTER[position, changed[0]]
        if lines:
            digest = digest.copy()
            digest.update("".join(lines).encode())
        return digest

    def report(self) -> tuple:
        ends = []
        for position, way in enumerate(self.ways):
            end, added = position, ""
            while way and end not in (_NOTHING, _ASSISTANT):
                end, added = _AFTER[end, _DUE[end]], added + INSERTED
            if way:
                ends.append((way[0] + len(added) * INSERT_COST, way[1], position, added))
        cost, _, position, added = min(ends)
        digest = self._written(position, added, "", "").hexdigest()
        audit, has_system = self._audit(position, added)
        gaps = int(self.turn) - int(self.lowest) + 1 - self.distinct if self.distinct else 0
        return self.turns, gaps, *self.faults[1:], self.illegal, self.cost + cost, audit, has_system, digest

    def _audit(self, position: int, added: str) -> tuple[str, bool]:
        """All edits, read from the last move to the first, and whether a system turn stays."""
        letters, has_system = bytearray(added.encode()), position == _SYSTEM
        end = self.moves.tell()
        while end:
            start = max(0, end - MOVES_IN_MEMORY)
            self.moves.seek(start)
            for number in reversed(array("H", self.moves.read(end - start))):
                position, edits = _MOVES[number][position]
                has_system |= position == _SYSTEM
                letters += edits[::-1].encode()
            end = start
        self.moves.close()
        return letters[::-1].decode(), has_system


#: For each number: where each position is best reached from, and by which edits.
_MOVES: list[tuple] = []


@cache
def _number(moves: tuple) -> int:
    _MOVES.append(moves)
    return len(_MOVES) - 1


@cache
def _moved(ways: tuple, initial: str, fault: int) -> tuple[int, tuple, int]:
    """One more turn: the number of the moves, the ways after it, and what all of them cost.

    A way is its relative cost and its rank among the audits of all positions.  Audits
    up to one turn all end with that turn's edit, so none begins another, and what
    follows cannot change their order.
    """
    best: dict[int, tuple] = {}
    for origin, way in enumerate(ways):
        position = origin
        for inserted in range(3 if way else 0):
            choices = [(DELETED, position, DELETE_COST)]
            if fault not in (_BLANK, _DUPLICATE):
                extra = TRUNCATED_COST if fault == _TRUNCATED else 0
                choices.append((ROLE_CHANGED, _AFTER[position, _DUE[position]], CHANGE_COST + extra))
                if (position, initial) in _AFTER:
                    choices.append((KEPT, _AFTER[position, initial], extra))
            for edit, end, cost in choices:
                found = (way[0] + inserted * INSERT_COST + cost, way[1], INSERTED * inserted + edit, origin)
                best[end] = min(best.get(end, found), found)
            position = _AFTER[position, _DUE[position]]
    least = min(found[0] for found in best.values())
    best = {end: found for end, found in best.items() if found[0] < least + _HOPELESS}
    ranked = sorted(best, key=lambda end: best[end][1:3])
    after = tuple((best[p][0] - least, ranked.index(p)) if p in best else None for p in range(4))
    return _number(tuple((best[p][3], best[p][2]) if p in best else None for p in range(4))), after, least

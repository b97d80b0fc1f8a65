"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
The cheapest edits that lead there are found in linear memory: costs of the first half are
carried forward and those of the second half backward, for each of the four states in which the
halves can meet.  The best meeting state splits the problem in two, and so on.

The rows are sorted over the whole cluster and handled in parts of a few thousand turns.  A
conversation that crosses parts first becomes a chain of cost tables, one for each part; the
same search finds the states between them, and the parts are then solved on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# What the last turn was, and which turns may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEGAL = {"su", "ua", "au"}

# A step leads from each of the four states to each of the four: (cost, label) or None.  Labels
# from one state differ and sort like the edits they stand for.
Step = tuple[tuple[tuple[int, object] | None, ...], ...]


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


@lru_cache(None)
def turn_step(initial: str, fault: str) -> Step:
    """The edits of one turn, after up to two inserted turns."""
    table = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            options = [(DELETE_COST, DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                options.append((REROLE_COST + extra, REROLE, FOLLOWS[state][_next_role(state)]))
                if initial in FOLLOWS[state]:
                    options.append((extra, KEEP, FOLLOWS[state][initial]))
            for cost, edit, end in options:
                found = (inserted * INSERT_COST + cost, INSERT * inserted + edit)
                best[end] = min(best.get(end, found), found)
            state = FOLLOWS[state][_next_role(state)]
        table.append(tuple(best.get(end) for end in range(4)))
    return tuple(table)


# Ends a conversation, with the turns that complete its last pair.
FINISH: Step = tuple(
    ((missing * INSERT_COST, INSERT * missing), None, None, None) for missing in (0, 2, 1, 0)
)


def _from(state: int) -> tuple[tuple[float, int], ...]:
    return tuple((0, 0) if own == state else (math.inf, 4) for own in range(4))


@lru_cache(1 << 16)
def forward(reached: tuple, step: Step) -> tuple[float, tuple]:
    """Costs after one more step, as the least one and what each state costs beyond it.

    Beside its cost, each state has the rank of its first edits in ASCII order.
    """
    found = []
    for end in range(4):
        ways = [
            (cost + step[start][end][0], rank, step[start][end][1])
            for start, (cost, rank) in enumerate(reached)
            if cost < math.inf and step[start][end]
        ]
        found.append(min(ways, default=(math.inf, 4, None)))
    order = sorted((way[1:], end) for end, way in enumerate(found) if way[0] < math.inf)
    ranks = {end: rank for rank, (_, end) in enumerate(order)}
    least = min(way[0] for way in found)
    return least, tuple((way[0] - least, ranks.get(end, 4)) for end, way in enumerate(found))


@lru_cache(1 << 16)
def backward(step: Step, ahead: tuple[float, ...]) -> tuple[float, ...]:
    """Costs from each state to the end with one more step before it, less the least one."""
    costs = [min((way[0] + ahead[end] for end, way in enumerate(row) if way), default=math.inf) for row in step]
    least = min(costs)
    return tuple(cost - least for cost in costs)


def states_between(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``.

    Of equally cheap ways it is the one whose edits come first in ASCII order.
    """
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    reached = _from(start)
    for step in steps[:middle]:
        reached = forward(reached, step)[1]
    ahead = tuple(cost for cost, _ in _from(end))
    for step in reversed(steps[middle:]):
        ahead = backward(step, ahead)
    meet = min(range(4), key=lambda state: (reached[state][0] + ahead[state], reached[state][1]))
    return states_between(steps[:middle], start, meet) + states_between(steps[middle:], meet, end)


@lru_cache(1 << 12)
def audit(turns: tuple[tuple[str, str], ...], start: int = START, end: int | None = None) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of turns, each given by its role's initial and fault.

    Without ``end`` the turns finish their conversation.
    """
    steps = [turn_step(*turn) for turn in turns]
    if end is None:
        steps.append(FINISH)
        end = START
    states = states_between(steps, start, end)
    ways = [step[a][b] for step, a, b in zip(steps, [start, *states], states, strict=False)]
    return sum(way[0] for way in ways), "".join(way[1] for way in ways)


def part_step(turns: Sequence[tuple[str, str]]) -> Step:
    """All turns of a part as one step."""
    table = []
    for start in range(4):
        reached, total = _from(start), 0
        for turn in turns:
            least, reached = forward(reached, turn_step(*turn))
            total += least
        table.append(tuple((total + cost, rank) if cost < math.inf else None for cost, rank in reached))
    return tuple(table)


def _faults(conversation: object, rows: Sequence[dict]) -> tuple[list[str], list[bytes]]:
    """The first fault of each turn, and a key of its role and text."""
    faults, keys, seen = [], [], set()
    for row in rows:
        text = row["text"].rstrip(SPACES)
        parts = (str(conversation), row["role"], row["text"])
        key = blake2b("".join(f"{len(part)}:{part}" for part in parts).encode(), digest_size=16).digest()
        if not text:
            faults.append(BLANK)
        elif key in seen:
            faults.append(DUPLICATE)
        else:
            faults.append("" if text[-1] in ".!?" else TRUNCATED)
        seen.add(key)
        keys.append(key)
    return faults, keys


PARTS = (
    "conv_id {id}, part long, crosses boolean, "
    "turns array<struct<turn: long, role: string, text: string>>, faults array<string>, keys array<binary>"
)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of a conversation in a batch; only the outer runs can cross parts."""
    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        rows = batch.select(["turn", "role", "text"])
        turns = rows.to_struct_array()
        ends = [0]
        for _, run in groupby(ids):
            ends.append(ends[-1] + sum(1 for _ in run))
        found = [_faults(ids[a], turns[a:b].to_pylist()) for a, b in zip(ends, ends[1:], strict=False)]
        count = len(found)
        crosses = [n in (0, count - 1) for n in range(count)]
        bounds = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(ends[:-1], pa.int64())),
                pa.array(range(part, part + count), pa.int64()),
                pa.array(crosses, pa.bool_()),
                pa.ListArray.from_arrays(bounds, turns),
                pa.array([faults for faults, _ in found], pa.list_(pa.string())),
                pa.array(
                    [keys if own else None for (_, keys), own in zip(found, crosses, strict=True)],
                    pa.list_(pa.binary()),
                ),
            ],
            names=["conv_id", "part", "crosses", "turns", "faults", "keys"],
        )
        part += count


def _turns(initials: Sequence[str], faults: Sequence[str]) -> tuple[tuple[str, str], ...]:
    return tuple(zip(initials, faults, strict=True))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _part_table(initials: pa.Array, faults: pa.Array) -> pa.Array:
    """A part's step as 16 costs and ranks; -1 stands for no way."""
    tables = []
    for own, wrong in zip(initials.to_pylist(), faults.to_pylist(), strict=True):
        step = part_step(_turns(own, wrong))
        tables.append([list(way or (-1, -1)) for row in step for way in row])
    return pa.array(tables, pa.list_(pa.list_(pa.int64())))


def _meet(table: pa.Table) -> pa.Table:
    """The states between the parts of one conversation."""
    rows = sorted(table.to_pylist(), key=lambda row: row["part"])
    steps = []
    for row in rows:
        ways = [tuple(way) if way[0] >= 0 else None for way in row["step"]]
        steps.append(tuple(tuple(ways[at : at + 4]) for at in range(0, 16, 4)))
    states = states_between([*steps, FINISH], START, START)
    return pa.table(
        {
            "part": pa.array([row["part"] for row in rows], pa.int64()),
            "start": pa.array([START, *states[: len(rows) - 1]], pa.int32()),
            "end": pa.array([*states[: len(rows) - 1], None], pa.int32()),
        }
    )


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("edits", T.StringType())]))
def _edits(initials: pa.Array, faults: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (initials, faults, start, end))
    found = [audit(_turns(own, wrong), a, b) for own, wrong, a, b in zip(*columns, strict=True)]
    return pa.array(
        [{"cost": cost, "edits": edits} for cost, edits in found],
        pa.struct([("cost", pa.int64()), ("edits", pa.string())]),
    )


def repair(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``rows`` (``conv_id, turn, role, text``).

    Turns follow each other by ``turn``, null first, then by role and text.  A null role or text
    counts as one space.  Returns a row for each part of a conversation, ordered by ``part``:
    its ``turns`` with their ``faults``, the ``edits`` (K keep, R change the role, D delete,
    I insert), their ``cost``, the state at its ``start``, and whether it ``crosses`` parts.
    An empty table gives none; columns other than the four are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = (
        rows.select(
            "conv_id",
            F.col("turn").cast("long"),
            F.coalesce("role", F.lit(" ")).alias("role"),
            F.coalesce("text", F.lit(" ")).alias("text"),
        )
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50))
        .sortWithinPartitions(*order)
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    parts = staged(ordered.mapInArrow(_cut, PARTS.format(id=kind)), "conversations")
    initials = F.transform("turns.role", lambda role: F.left(role, F.lit(1)))

    # Keys of earlier parts make later turns duplicates, in conversations that cross parts.
    crossing = parts.where("crosses")
    keys = crossing.select("part", F.explode(F.array_distinct("keys")).alias("key"))
    first = keys.groupBy("key").agg(F.min("part").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = keys.join(first, "key").where("part > first").groupBy("part").agg(F.collect_list("key").alias("again"))
    marked = (
        crossing.join(again, "part", "left")
        .withColumn("again", F.coalesce("again", F.array().cast("array<binary>")))
        .select(
            "conv_id",
            "part",
            initials.alias("initials"),
            F.transform(
                F.arrays_zip("faults", "keys"),
                lambda turn: F.when(
                    (turn["faults"] != BLANK) & F.array_contains("again", turn["keys"]), DUPLICATE
                ).otherwise(turn["faults"]),
            ).alias("marked"),
        )
    )
    marked = staged(marked.withColumn("step", _part_table("initials", "marked")), "conversations")
    met = staged(
        marked.select("conv_id", "part", "step")
        .groupBy("conv_id")
        .applyInArrow(_meet, "part long, start int, end int"),
        "conversations",
    )
    states = marked.select("part", "marked").join(met, "part")
    found = (
        parts.drop("keys")
        .join(states, "part", "left")
        .withColumn("faults", F.coalesce("marked", "faults"))
        .withColumn("start", F.coalesce("start", F.lit(START)))
        .withColumn("found", _edits(initials, F.col("faults"), F.col("start"), F.col("end")))
    )
    return found.select("conv_id", "part", "crosses", "start", "turns", "faults", "found.edits", "found.cost")


def apply_edits(turns: Sequence[dict], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave, from the state before the first."""
    rest = iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = turn["role"] if edit == KEEP else ROLES[_next_role(state)]
        state = FOLLOWS[state][role[0]]
        yield role, turn["text"]


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``place``, ``role`` and ``text`` of all turns after their repair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left = list(apply_edits(row["turns"], row["edits"], row["start"]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["conv_id"]] * len(left), batch.schema.field("conv_id").type),
                        pa.array([row["part"]] * len(left), pa.int64()),
                        pa.array(range(len(left)), pa.int64()),
                        pa.array([role for role, _ in left], pa.string()),
                        pa.array([text for _, text in left], pa.string()),
                    ],
                    names=["conv_id", "part", "place", "role", "text"],
                )

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "part", "start", "turns", "edits").mapInArrow(
        run, f"conv_id {kind}, part long, place long, role string, text string"
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """What is known of a conversation after some of its parts."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.counts = dict.fromkeys(COUNTS, 0)
        self.edits: list[str] = []
        self.content = sha256()
        self.separator = ""
        self.role: str | None = None
        self.turn: int | None = None

    def add(self, part: dict) -> None:
        for fault in filter(None, part["faults"]):
            self.counts[fault] += 1
        for turn in part["turns"]:
            role, number = turn["role"][:1], turn["turn"]
            if self.role is not None and self.role + role not in LEGAL:
                self.counts["illegal"] += 1
            if self.turn is not None and number > self.turn:
                self.counts["gaps"] += number - self.turn - 1
            self.role, self.turn = role, number
        self.counts["cost"] += part["cost"]
        self.edits.append(part["edits"])
        for role, text in apply_edits(part["turns"], part["edits"], part["start"]):
            self.content.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> dict:
        found = {"audit": "".join(self.edits), "repaired_sha256": self.content.hexdigest()}
        return {"conv_id": self.conversation, **self.counts, **found}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` has returned.

    ``gaps`` counts the numbers missing between its turns, ``blank``, ``duplicate`` and
    ``truncated`` its faults, and ``illegal`` the neighbours whose roles cannot follow each
    other.  ``cost`` and ``audit`` are those of the edits, and ``repaired_sha256`` is the digest
    of the repaired ``role:text`` lines.  A task reads the parts of a conversation one after the
    other and keeps none.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{name} long' for name in COUNTS)}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[dict]) -> pa.RecordBatch:
            types = [kept, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
            names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
            return pa.RecordBatch.from_pylist(found, pa.schema(zip(names, types, strict=True)))

        report = None
        for batch in batches:
            kept = batch.schema.field("conv_id").type
            found = []
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if report is None or report.conversation != part["conv_id"]:
                    if report is not None:
                        found.append(report.row())
                    report = _Report(part["conv_id"])
                report.add(part)
            yield rows(found)
        if report is not None:
            yield rows([report.row()])

    whole = repaired.where("NOT crosses").mapInArrow(run, schema)
    crossing = repaired.where("crosses").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.union(crossing.mapInArrow(run, schema))

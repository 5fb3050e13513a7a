"""Mends the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. Blank and repeated turns must go;
others can stay, go or change their role, and empty turns can be put in.

What has been said so far leaves a conversation in one of four states: nothing,
system, user or assistant. Costs by state run forward from one end and backward
from the other. Where they meet, in the middle, the best state to cross in is
known, and both halves are solved alike: no table of all turns is ever held.
Long conversations are cut into pieces, and states are first found between these."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from talentframe.llm.common import Steps, slices

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: A role's first letter, and the states that it may follow.
FOLLOWS = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
#: Where the next turn of a new role leads: to a user's, but to the assistant's after that.
NEXT = (USER, USER, ASSISTANT, USER)
SOUND, TRUNCATED, REPEATED, BLANK = range(4)
RESET, DROP, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Edits of a turn: K(eep), D(elete), U and A (becomes the user's or the assistant's),
#: and before or after it u and a (an empty turn of theirs is put in).
AUDIT = str.maketrans("uaUA", "IIRR")
NEVER = 1 << 60
#: The best way from each state to each: its cost, and its place when the ways
#: from one state are sorted by their edits.
Step = tuple[tuple[tuple[int, int], ...], ...]


def ways(code: int | None) -> list[list[tuple[int, str, str]]]:
    """For a turn, the cheapest edits from each state to each: (cost, audit,
    edits), the first by audit where several are. `code` is 4 times the place of
    its role's letter in "sua", or 3, plus its fault; None stands for the end."""
    best = [[(NEVER, "", "")] * 4 for _ in range(4)]
    for start in range(4):
        here, cost, done = start, 0, ""
        for _ in range(3):
            if code is None:
                options = [(NOTHING, 0, "")] if here in (NOTHING, ASSISTANT) else []
            else:
                role, fault = "sua-"[code // 4], code % 4
                options, more = [(here, DROP, "D")], LEFT_TRUNCATED * (fault == TRUNCATED)
                if fault < REPEATED:
                    options.append((NEXT[here], RESET + more, "UA"[NEXT[here] - USER]))
                    if here in FOLLOWS.get(role, ()):
                        options.append(("-sua".index(role), more, "K"))
            for end, more, edit in options:
                best[start][end] = min(best[start][end], (cost + more, (done + edit).translate(AUDIT), done + edit), key=lambda w: (w[0], w[1]))
            here = NEXT[here]
            cost, done = cost + INSERT, done + "ua"[here - USER]
    return best


def ranked(row: Sequence[tuple]) -> tuple[tuple[int, int], ...]:
    """(cost, rank) of four states, from tuples of a cost and what to rank by."""
    order = sorted(range(4), key=lambda t: row[t][1:])
    return tuple((row[t][0], order.index(t)) for t in range(4))


#: By code, the end last.
WAYS = [ways(code) for code in [*range(16), None]]
TURNS: list[Step] = [tuple(ranked([w[:2] for w in row]) for row in table) for table in WAYS]


def ahead(steps: Sequence[Step], a: int, b: int, start: int) -> tuple[tuple[int, int], ...]:
    """Costs and ranks of all states after steps a to b, from one state."""
    now = tuple((0 if s == start else NEVER, s) for s in range(4))
    for i in range(a, b):
        step = steps[i]
        now = ranked([min((cost + step[s][t][0], rank, step[s][t][1]) for s, (cost, rank) in enumerate(now)) for t in range(4)])
    return now


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states after each step on the cheapest way from `start` to `end`, the
    first by its edits where several are."""
    found = [end] * len(steps)
    open_ = [(0, len(steps), start, end)]
    while open_:
        a, b, start, end = open_.pop()
        if b - a < 2:
            continue
        middle = (a + b) // 2
        back = [0 if t == end else NEVER for t in range(4)]
        for i in range(b - 1, middle - 1, -1):
            back = [min(cost + more for (cost, _), more in zip(row, back)) for row in steps[i]]
        met = ahead(steps, a, middle, start)
        found[middle - 1] = cross = min(range(4), key=lambda t: (met[t][0] + back[t], met[t][1]))
        open_ += [(a, middle, start, cross), (middle, b, cross, end)]
    return found


@lru_cache(1 << 16)
def edits_of(codes: str, start: int = NOTHING, end: int | None = None) -> tuple[str, ...]:
    """The edits of each turn of a piece, "A" standing for code 0. Without a state
    to end in, the piece is its conversation's last, and its last turn also gets
    the edits that close it."""
    numbers = [ord(c) - 65 for c in codes] + ([16] if end is None else [])
    states = crossings([TURNS[n] for n in numbers], start, NOTHING if end is None else end)
    found = [WAYS[n][s][t][2] for n, s, t in zip(numbers, [start, *states], states)]
    return (*found[:-2], found[-2] + found[-1]) if end is None else tuple(found)


@lru_cache(1 << 12)
def whole_step(codes: str) -> Step:
    """A piece as one step."""
    steps = [TURNS[ord(c) - 65] for c in codes]
    return tuple(ahead(steps, 0, len(steps), s) for s in range(4))


SPACE = " \t\n\x0b\x0c\r"


def _code(repeated: Column) -> Column:
    """The letter that stands for a turn's role and first fault."""
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(repeated, REPEATED).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.coalesce(*[F.when(F.startswith("role", F.lit(letter)), i) for i, letter in enumerate("sua")], F.lit(3))
    return F.char(65 + 4 * role + fault)


def plan_edits(turns: DataFrame, steps: Steps, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", piece: int = 12) -> DataFrame:
    """(id, at, turn, role, text, code, edits): every turn with what to do to it,
    in the order of `at`: by turn (nulls first), role and text. A null role or
    text counts as empty. `piece` is how many bits of `at` count turns of one piece,
    which is all that a task holds of a conversation at once.

    A turn is repeated if an earlier one of its conversation has its role and text."""
    rows = turns.select(F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    # By ranges, so that one conversation may fill many tasks. The first letters suffice to split one of equal turns.
    start = F.substring("text", 1, 32)
    rows = rows.repartitionByRange("id", "turn", "role", start).sortWithinPartitions("id", "turn", "role", start, "text")
    rows = steps.keep(rows.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")

    said = rows.select("id", "at", "role", "text", F.xxhash64("id").alias("of"), F.xxhash64("role", "text").alias("said"))
    first = said.groupBy("of", "said").agg(F.min("at").alias("first"), F.count("*").alias("many")).where("many > 1").drop("many")
    coded = said.join(first, ["of", "said"], "left").select("id", "at", _code(F.coalesce(F.col("at") > F.col("first"), F.lit(False))).alias("code"))
    by_place = F.array_sort(F.collect_list(F.struct("at", "code")))
    pieces = coded.groupBy("id", F.shiftright("at", piece).alias("piece")).agg(F.min("at").alias("at"), F.array_join(by_place["code"], "").alias("codes"))
    pieces = steps.keep(pieces, "turn-codes")

    def meet(of: pa.Table) -> pa.Table:
        """The states between the pieces of one conversation."""
        of = of.sort_by("at")
        states = crossings([*map(whole_step, of["codes"].to_pylist()), TURNS[16]], NOTHING, NOTHING)[:-1]
        return pa.table({"at": of["at"], "start": pa.array([NOTHING, *states[:-1]], pa.int32()), "end": pa.array([*states[:-1], None], pa.int32())})

    split = pieces.groupBy("id").agg(F.count("*").alias("many")).where("many > 1").select(F.col("id").alias("of"))
    parts = pieces.join(split, F.col("id").eqNullSafe(F.col("of")), "left_semi")
    states = parts.groupBy("id").applyInArrow(meet, "at long, start int, end int")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at, codes, start, end = (c.to_pylist() for c in batch.columns)
            found = [edits_of(c, s or NOTHING, e) for c, s, e in zip(codes, start, end)]
            yield pa.RecordBatch.from_arrays([pa.array([a + i for a, c in zip(at, codes) for i in range(len(c))], pa.int64()), pa.array([x for c in codes for x in c], pa.string()),
                                              pa.array([x for edits in found for x in edits], pa.string())], names=["at", "code", "edits"])

    edits = pieces.select("at", "codes").join(states, "at", "left").mapInArrow(solve, "at long, code string, edits string")
    return rows.join(steps.keep(edits, "turn-edits"), "at")


def turns_after() -> Column:
    """The turns (role, text) that one turn's edits leave."""
    letter = lambda i: F.substring("edits", i, F.lit(1))
    kept = F.filter(F.sequence(F.lit(1), F.length("edits")), lambda i: letter(i) != "D")
    return F.transform(kept, lambda i: F.struct(
        F.when(F.lower(letter(i)) == "u", "user").when(F.lower(letter(i)) == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(letter(i).isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


def repair_conversations(turns: DataFrame, steps: Steps, id: str = "conv_id", **names) -> DataFrame:
    """The repaired conversations: (id, turn, role, text), turns numbered from 0 by
    place. The numbers ascend within a conversation, but may leave gaps."""
    edited = plan_edits(turns, steps, id, **names).select("id", "at", F.posexplode(turns_after()).alias("i", "new"))
    return edited.select(F.col("id").alias(id), (F.col("at") * 4 + F.col("i")).alias("turn"), "new.role", "new.text")


REPORT = T.StructType([*[T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                       T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


class Tally:
    """Adds up the turns of one conversation as they pass by."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.cost, self.audit, self.digest = [0] * 4, 0, 0, [], hashlib.sha256()
        self.first = self.last = self.role = None
        self.turns = self.said = 0

    def add(self, turn: int | None, role: str, code: str, edits: str, after: list[dict]) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + (turn != self.last), turn
        fault, initial = (ord(code) - 65) % 4, role[:1]
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.cost += sum(INSERT if e in "ua" else {"D": DROP, "K": 0}.get(e, RESET) for e in edits) + LEFT_TRUNCATED * (fault == TRUNCATED and "D" not in edits)
        self.audit.append(edits.translate(AUDIT))
        for new in after:
            self.digest.update(f"{chr(10) * (self.said > 0)}{new['role']}:{new['text']}".encode())
            self.said += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[TRUNCATED], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(turns: DataFrame, steps: Steps, id: str = "conv_id", **names) -> DataFrame:
    """A row for each conversation: `gaps`, the turn numbers missing between the
    first and the last; how many turns are `blank`, `duplicate` or `truncated`, by
    their first fault; `illegal`, how many neighbours' roles don't follow each other;
    the `cost` of the edits, their initials in order (`audit`), and a digest of the
    repaired conversation. Turns stream by in order, none is held."""
    rows = plan_edits(turns, steps, id, **names).select("id", "at", "turn", "role", "code", "edits", turns_after().alias("after"))
    schema = T.StructType([T.StructField(id, turns.schema[id].dataType), *REPORT.fields])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tally = None, None
        for batch in slices(batches):
            done = []
            for of, _, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if tally is None or of != now:
                    done += [(now, *tally.row())] if tally else []
                    now, tally = of, Tally()
                tally.add(*turn)
            yield as_batch(done)
        if tally:
            yield as_batch([(now, *tally.row())])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema=arrow)

    arrow = to_arrow_schema(schema)
    return rows.repartition("id").sortWithinPartitions("id", "at").mapInArrow(report, schema)

"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in pairs, none of them blank or repeated.
The cheapest edits are a shortest path: a backward pass finds what the rest of a conversation costs after each kind of
turn, and a forward trace follows it. Long conversations are cut into chunks that run side by side. A chunk first
guesses the costs that stand at its end; where the next chunk then shows others, a fix-up pass runs it again. Costs that
differ from the guess by a constant leave all choices as they are, and after a few turns they nearly always do.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.sources.storage import stored

#: What stands last in the repaired conversation: nothing, a system, a user or an assistant turn. Only one kind may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
#: A turn's code is its role plus its fault; blank and repeated turns must go.
CUT_OFF, BLANK, REPEATED = 4, 8, 16
DONE = [0, 4, 2, 0]  # costs after the last turn: a pair or its second half is still missing
CHUNK_TURNS = 128
FIXES = 3  # parallel fix-up passes; what they leave open is settled chunk after chunk
WHITE = " \t\n\x0b\x0c\r"
PLACE = ("conv", "turn", "role", "body")  # the order of turns


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_first(c) for c in columns]


def _widened(df: DataFrame, columns: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def _kept(state: int, role: int) -> bool:
    return role == FOLLOWS[state] or (state == NOTHING and role == SYSTEM)


def costs_before(codes: bytes, end: list[int]) -> list[list[int]]:
    """For each turn and at last the end: the least cost of the rest, by what stands before it."""
    out = [end]
    for code in reversed(codes):
        after = out[-1]
        if code >= BLANK:
            out.append([c + DELETE for c in after])
            continue
        extra, role = (TRUNCATED if code & CUT_OFF else 0), code & 3
        here = [min(DELETE + after[s], extra + (after[role] if _kept(s, role) else REROLE + after[FOLLOWS[s]])) for s in range(4)]
        user, assistant = min(here[USER], INSERT + here[ASSISTANT]), min(here[ASSISTANT], INSERT + here[USER])
        out.append([min(here[NOTHING], INSERT + user), min(here[SYSTEM], INSERT + user), user, assistant])
    return out[::-1]


def trace(codes: bytes, costs: list[list[int]], state: int, last: bool) -> tuple[int, str]:
    """What stands last afterwards, and the edits' initials: of the cheapest edits those that sort first."""
    edits = []
    for code, here, after in zip(codes, costs, costs[1:]):
        while True:
            if code >= BLANK or here[state] == DELETE + after[state]:
                edits.append("D")
            elif here[state] == INSERT + here[FOLLOWS[state]]:
                edits.append("I")
                state = FOLLOWS[state]
                continue
            else:
                edits.append("K" if _kept(state, code & 3) else "R")
                state = code & 3 if edits[-1] == "K" else FOLLOWS[state]
            break
    while last and DONE[state]:
        edits.append("I")
        state = FOLLOWS[state]
    return state, "".join(edits)


def _level(costs: list[int]) -> list[int]:
    """Costs that differ by a constant only become equal."""
    return [c - min(costs) for c in costs]


def _coded(turns: DataFrame) -> DataFrame:
    """Each turn's role and faults as a small code, without its text."""
    solid = F.rtrim("text", F.lit(WHITE))
    role = F.coalesce(F.element_at(F.create_map(*map(F.lit, ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.left("role", F.lit(1))), F.lit(NOTHING))
    code = F.when(solid == "", BLANK).otherwise(role + F.when(F.right(solid, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT_OFF))
    return turns.select("conv", "turn", "role", "body", code.alias("code"))


def _chunks(coded: DataFrame, chunk_turns: int) -> DataFrame:
    """Runs of a conversation's turns as codes; each has the place of its first turn and a number that grows along the way."""
    first = coded.groupBy("conv", "role", "body").agg(F.min(F.struct("turn")).alias("first"))
    same = F.expr("own.conv <=> other.conv and own.role = other.role and own.body = other.body")
    marked = coded.alias("own").join(first.alias("other"), same).select("own.*", F.expr("not own.turn <=> other.first.turn").alias("again"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, number = None, 0
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            codes, again = batch.column(4).to_numpy().astype(np.uint8), batch.column(5).to_pylist()
            begins = []
            for i, row in enumerate(rows):
                if codes[i] != BLANK and (again[i] or row == before):  # equal turns stand side by side
                    codes[i] = REPEATED
                if not begins or row[0] != before[0] or i - begins[-1] == chunk_turns:
                    begins.append(i)
                before = row
            parts = [codes[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(rows)])]
            numbers = pa.array(range(number, number + len(begins)), pa.int64())
            number += len(begins)
            yield pa.record_batch([*(batch.column(i).take(pa.array(begins, pa.int64())) for i in range(4)), numbers, pa.array(parts, pa.binary())], names=["conv", "turn", "role", "body", "number", "codes"])

    schema = _widened(coded.select(*PLACE), "number long, codes binary")
    return marked.repartitionByRange(*_ascending(PLACE)).sortWithinPartitions(*_ascending(PLACE)).mapInArrow(pack, schema)


def _backward(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``entry``, the costs at their begin, from those at their ``end``."""

    def run(batches):
        for batch in batches:
            codes, ends = batch["codes"].to_pylist(), batch["end"].to_pylist()
            entry = pa.array([_level(costs_before(c, e)[0]) for c, e in zip(codes, ends)], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, entry], names=[*batch.schema.names, "entry"])

    return chunks.mapInArrow(run, _widened(chunks, "entry array<int>"))


def _settle(chunks: DataFrame) -> DataFrame:
    """Right ``end`` of every chunk, from a conversation's last chunk to its first; memory holds one chunk at a time."""

    def run(batches):
        conv, entry = None, None
        for batch in batches:
            ends = []
            for own, codes, last in zip(batch["conv"].to_pylist(), batch["codes"].to_pylist(), batch["last"].to_pylist()):
                ends.append(DONE if last or own != conv else entry)
                conv, entry = own, _level(costs_before(codes, ends[-1])[0])
            at = batch.schema.get_field_index("end")
            yield batch.set_column(at, "end", pa.array(ends, pa.list_(pa.int32())))

    order = [F.asc_nulls_first("conv"), *(F.desc_nulls_last(c) for c in ("turn", "role", "body", "number"))]
    return chunks.repartition("conv").sortWithinPartitions(*order).mapInArrow(run, chunks.schema)


def plan_edits(turns: DataFrame, chunk_turns: int = CHUNK_TURNS, fixes: int = FIXES) -> DataFrame:
    """(conv, turn, role, body, number, codes, states, edits): for each chunk and each state before it, the state after it and its edits."""
    by_place = Window.partitionBy("conv").orderBy(*_ascending([*PLACE[1:], "number"]))
    chunks = _chunks(_coded(turns), chunk_turns).withColumn("last", F.lead("number").over(by_place).isNull())
    guess = F.when(F.col("last"), F.array(*map(F.lit, DONE))).otherwise(F.array(*[F.lit(0)] * 4))
    chunks = stored(_backward(chunks.withColumn("end", guess)), "turn_chunks")
    for left in range(fixes, -1, -1):
        shown = chunks.withColumn("shown", F.coalesce(F.lead("entry").over(by_place), F.array(*map(F.lit, DONE))))
        level = F.transform("end", lambda c: c - F.array_min("end"))
        if shown.where(F.col("shown") != level).isEmpty():
            break
        if not left:
            chunks = stored(_settle(chunks.drop("entry")), "turn_chunks")
            break
        same = shown.where(F.col("shown") == level).drop("shown")
        again = _backward(shown.where(F.col("shown") != level).withColumn("end", F.col("shown")).drop("shown", "entry"))
        chunks = stored(same.unionByName(again), "turn_chunks")

    def follow(batches):
        for batch in batches:
            states, edits = [], []
            for codes, end, last in zip(*(batch[c].to_pylist() for c in ("codes", "end", "last"))):
                costs = costs_before(codes, end)
                ways = [trace(codes, costs, state, last) for state in range(4)]
                states.append([w[0] for w in ways])
                edits.append([w[1] for w in ways])
            yield pa.record_batch([*(batch[c] for c in names), pa.array(states, pa.list_(pa.int32())), pa.array(edits, pa.list_(pa.string()))], names=[*names, "states", "edits"])

    names = [*PLACE, "number", "codes"]
    return chunks.mapInArrow(follow, _widened(chunks.select(*names), "states array<int>, edits array<string>"))


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn, role before, code, edit, role after, text after) of every edit in order; added turns have no role before."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv, own in groupby(rows, itemgetter(0)):
        before = after = NOTHING  # what stands last: where the plan has got to, and the edits given out
        edits, codes = deque(), deque()
        for _, turn, role, text, plan_codes, states, ways in own:
            if plan_codes is not None:
                edits.extend(ways[before])
                codes.extend(plan_codes)
                before = states[before]
                continue
            while (edit := edits.popleft()) == "I":
                after = FOLLOWS[after]
                yield conv, None, None, None, "I", NAMES[after], ""
            code, new = codes.popleft(), role
            if edit == "R":
                after = FOLLOWS[after]
                new = NAMES[after]
            elif edit == "K":
                after = code & 3
            yield conv, turn, role, code, edit, new, text
        for _ in edits:
            after = FOLLOWS[after]
            yield conv, None, None, None, "I", NAMES[after], ""


def _edited(rows: DataFrame, chunk_turns: int, fixes: int, finish: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Bring each conversation's turns and edits together, in order, and let ``finish`` make result rows of them."""
    conv, turn, role, text = rows.columns[:4]
    turns = rows.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    turns = turns.withColumn("body", F.xxhash64("text", "role"))
    both = turns.unionByName(plan_edits(turns, chunk_turns, fixes), allowMissingColumns=True)
    # The plan of a chunk comes just before its first turn.
    both = both.repartition("conv").sortWithinPartitions(*_ascending(PLACE), F.col("codes").isNull(), "number")
    schema = _widened(turns.select(F.col("conv").alias("conv_id")), schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        results = finish(_events(batches))
        while some := list(islice(results, 1000)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], names=arrow.names)

    return both.select("conv", "turn", "role", "text", "codes", "states", "edits").mapInArrow(run, schema)


def repaired_turns(rows: DataFrame, chunk_turns: int = CHUNK_TURNS, fixes: int = FIXES) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of each conversation in ``rows`` after its repair.

    Places count from 0. ``edit`` is K for a turn that stays, R for one with a new role and I for an added one without text.
    :func:`conversation_audits` has the rules.
    """

    def finish(events):
        for conv, own in groupby(events, itemgetter(0)):
            left = (e for e in own if e[4] != "D")
            yield from ((conv, place, edit, role, text) for place, (*_, edit, role, text) in enumerate(left))

    return _edited(rows, chunk_turns, fixes, finish, "place long, edit string, role string, text string")


def conversation_audits(rows: DataFrame, chunk_turns: int = CHUNK_TURNS, fixes: int = FIXES) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (conversation, turn, role, text) and the cheapest way to repair it.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated (turns
    without text, with role and text of an earlier one, and without a full stop, question or exclamation mark at
    the end; the first fault counts); illegal (neighbours out of order); cost; audit; and repaired_sha256, the
    hash of the repaired ``role:text`` lines.

    Edits cost 2 for a new role, 3 for deleting a turn, which blank and repeated ones need, and 2 for adding an empty one; a
    truncated turn that stays costs 1. ``audit`` has their initials (K: keep); of equally cheap ways it is the one that
    sorts first. Turns are taken by number, null first, then by role and hash of the text. Null roles and texts count as
    empty. Further columns are ignored; an empty table gives an empty one.
    """

    def finish(events):
        for conv, own in groupby(events, itemgetter(0)):
            hashed, audit, faults = hashlib.sha256(), [], Counter()
            cost = illegal = missing = 0
            initial = highest = None
            line = ""
            for _, turn, role, code, edit, new, text in own:
                audit.append(edit)
                cost += COSTS[edit]
                if edit != "D":
                    hashed.update(f"{line}{new}:{text}".encode())
                    line = "\n"
                if edit == "I":
                    continue
                faults[code & (BLANK | REPEATED | CUT_OFF)] += 1
                cost += TRUNCATED if edit != "D" and code & CUT_OFF else 0
                illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                if turn is not None:
                    missing += 0 if highest is None else max(0, turn - highest - 1)
                    highest = turn
            yield conv, missing, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, cost, "".join(audit), hashed.hexdigest()

    return _edited(rows, chunk_turns, fixes, finish, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

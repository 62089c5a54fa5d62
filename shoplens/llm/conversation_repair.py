"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation may open with a system turn, and then user and assistant take turns.  The
cheapest edits that lead there come from a dynamic programme with four states: nothing yet, or who
spoke last.  What a turn costs in each state is a 4 x 4 min-plus matrix that depends only on its role and
fault, so a run of equal turns is advanced by cached binary powers of its matrix.

Conversations are cut into blocks at the bounds of sorted partitions.  Blocks are solved apart
and linked by their matrices, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoplens.llm.tables import stored

INITIALS = "sua"
START, SYSTEM, USER, ASSISTANT = range(4)
# Who speaks next when a turn is inserted or given another role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = float("inf")
# What is still to pay after the last turn: a question needs an answer, a system turn both.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
MARKS = ".!?"

Costs = tuple[float, ...]


def moves(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """Ways to deal with a turn: edit, cost and new state, by edit.

    A symbol is the turn's initial; upper case if the text is cut off, and x if the turn must go.
    """
    yield "D", DELETE_COST, state
    if symbol == "x":
        return
    cost = TRUNCATED_COST * symbol.isupper()
    speaker = INITIALS.find(symbol.lower()) + 1
    if speaker and (speaker == NEXT[state] or (speaker == SYSTEM and state == START)):
        yield "K", cost, speaker
    yield "R", cost + ROLE_COST, NEXT[state]


def before(symbol: str, after: Costs) -> Costs:
    """Least cost from each state before a turn to the end, from the costs after it; turns may be inserted first."""
    costs = [min(cost + after[to] for _, cost, to in moves(symbol, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def product(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(step + rest for step, rest in zip(row, after)) for row in matrix)


@lru_cache(maxsize=None)
def power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Min-plus matrix of 2 ** doublings equal turns: the cost from each state before to each state after."""
    if doublings == 0:
        columns = [before(symbol, tuple(0 if to == end else NEVER for to in range(4))) for end in range(4)]
    else:
        half = power(symbol, doublings - 1)
        columns = [product(half, column) for column in zip(*half)]
    return tuple(zip(*columns))


@lru_cache(maxsize=1 << 16)
def advance(symbol: str, length: int, after: Costs) -> Costs:
    """Costs before a run of equal turns from those after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            after = product(power(symbol, doublings), after)
    return after


@lru_cache(maxsize=1 << 14)
def unroll(symbol: str, length: int, after: Costs, state: int) -> tuple[str, int]:
    """Cheapest edits of a run, the first in alphabetical order among equals, and the state after it."""
    if length > 1:
        rest = length // 2
        first, state = unroll(symbol, length - rest, relative(advance(symbol, rest, after)), state)
        second, state = unroll(symbol, rest, after, state)
        return first + second, state
    costs, edits = before(symbol, after), ""
    while True:
        fitting = {edit: to for edit, cost, to in moves(symbol, state) if cost + after[to] == costs[state]}
        if INSERT_COST + costs[NEXT[state]] == costs[state]:
            fitting["I"] = NEXT[state]
        edit = min(fitting)
        edits, state = edits + edit, fitting[edit]
        if edit != "I":
            return edits, state


def relative(costs: Costs) -> Costs:
    """Costs without what all states share, so that equal decisions meet in the caches."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def runs_of(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def matrix_of(symbols: str) -> list[float]:
    """Min-plus matrix of a block of turns, row by row."""
    columns = []
    for end in range(4):
        costs = tuple(0 if to == end else NEVER for to in range(4))
        for symbol, length in reversed(runs_of(symbols)):
            costs = advance(symbol, length, costs)
        columns.append(costs)
    return [cost for row in zip(*columns) for cost in row]


def cheapest_edits(symbols: str, after: Costs = AT_END, state: int = START, ends: bool = True) -> tuple[str, int, float]:
    """Edits of a block of turns that starts in ``state``, the state after it, and what the edits cost.

    ``after`` are the costs that follow the block; if it ``ends`` the conversation, missing turns are added there.
    """
    runs, following = runs_of(symbols), [after]
    for symbol, length in reversed(runs):
        following.append(advance(symbol, length, following[-1]))
    total = following.pop()[state]
    edits = []
    for (symbol, length), costs in zip(runs, reversed(following)):
        part, state = unroll(symbol, length, relative(costs), state)
        edits.append(part)
    if ends:
        return "".join(edits) + "I" * int(after[state] // INSERT_COST), state, total
    return "".join(edits), state, total - after[state]


def in_order(turns: DataFrame, *others: str) -> DataFrame:
    """Columns by which turns are ordered and compared, without their texts, and the ``others``.

    Nulls in role and text count as one space; turns of equal number are ordered by role, then by digest.
    """
    text = F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     ")), F.lit(1))
    return turns.select(
        F.col("conv_id").cast("string").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.sha2(text, 256).alias("digest"),
        (last == "").alias("blank"),
        (~last.isin(*MARKS)).alias("truncated"),
        *others,
    )


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn in order with its first fault: blank, duplicate (role and text seen earlier) or truncated.

    ``place`` grows along each conversation; its upper bits are the partition that the turn was sorted into.
    """
    order = ["conversation", "turn", "role", "digest", "source"]
    # The source row only splits a great many copies of one turn.
    sources = in_order(turns).withColumn("source", F.monotonically_increasing_id())
    placed = stored(sources.repartitionByRange(*order).sortWithinPartitions(*order).drop("source").withColumn("place", F.monotonically_increasing_id()), "turns")
    same = placed["conversation"].eqNullSafe
    repeated = placed.groupBy("conversation", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Stored by itself, so that the join can split a turn that is repeated very often.
    seen = stored(repeated.drop("n"), "repeated-turns").select(F.struct("*").alias("seen"))
    joined = placed.join(seen, same(F.col("seen.conversation")) & (placed["role"] == F.col("seen.role")) & (placed["digest"] == F.col("seen.digest")), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("seen.first"), "duplicate").when(F.col("truncated"), "truncated")
    return joined.select("conversation", "turn", "role", "place", fault.alias("fault"))


def blocks_of(part: pd.DataFrame) -> Iterator[tuple[str | None, str, str]]:
    """Conversation, symbols and initials of every conversation in a sorted partition, in order."""
    part = part.sort_values("place")
    for conversation, own in groupby(zip(part["conversation"], part["symbol"], part["initial"]), lambda row: row[0]):
        _, symbols, initials = zip(*own)
        yield conversation, "".join(symbols), "".join(initials)


def outer_blocks(part: pd.DataFrame) -> pd.DataFrame:
    """First and last conversation of a partition, which may go on in the neighbouring ones, with their matrices."""
    blocks = list(blocks_of(part))
    outer = blocks[:1] + blocks[1:][-1:]
    rows = [(part["part"].iloc[0], c, i, matrix_of(s), initials[-1]) for i, (c, s, initials) in enumerate(outer)]
    return pd.DataFrame(rows, columns=["part", "conversation", "i", "matrix", "last"])


@dataclass
class Joint:
    """What a block of a conversation that lies in several partitions must know of the others.

    ``after`` are the costs that follow it, ``previous`` is the initial before it, if any.
    """

    after: Costs
    ends: bool
    previous: str


def linked_blocks(outer: list[Row]) -> dict[tuple[int, str | None], Joint]:
    """Joints of the blocks that share their conversation with a neighbouring partition, in order."""
    joints, later, following = {}, None, AT_END
    for row in reversed(outer):
        ends = later is None or later["conversation"] != row["conversation"]
        after = AT_END if ends else following
        following = product(tuple(tuple(row["matrix"][i : i + 4]) for i in range(0, 16, 4)), after)
        if not ends:
            joints[later["part"], later["conversation"]].previous = row["last"]
        joints[row["part"], row["conversation"]] = Joint(after, ends, "")
        later = row
    return {key: joint for key, joint in reversed(joints.items()) if joint.previous or not joint.ends}


OUTER = "part long, conversation string, i int, matrix array<double>, last string"
SOLVED = "part long, conversation string, joined boolean, state int, edits string, end_state int, cost double, illegal long"
FAULTS = ["blank", "duplicate", "truncated"]
LEGAL = ("su", "ua", "au")


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Per conversation: faults, gaps in the numbering, illegal role changes, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text; a null conv_id is a conversation too, and null turns come
    first.  ``audit`` lists the edits in order: K keeps a turn, R gives it the role whose turn it is, D
    deletes it, I inserts an empty one.  Blank and repeated turns must go.  ``cost`` counts 3 per
    deletion, 2 per insertion or new role, and 1 per truncated turn that stays.  An empty table gives no rows.
    """
    spark = turns.sparkSession
    initial = F.coalesce(F.nullif(F.left("role", F.lit(1)), F.lit("")), F.lit(" "))
    known = F.when(initial.isin(*INITIALS), initial).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNull(), known).otherwise("x")
    faults = stored(turn_faults(turns).select("*", F.shiftright("place", 33).alias("part"), initial.alias("initial"), symbol.alias("symbol")), "faults")
    parts = faults.select("part", "place", "conversation", "symbol", "initial").groupBy("part")
    # At most two rows per partition, of which only conversations in several partitions matter.
    joints = linked_blocks(parts.applyInPandas(outer_blocks, OUTER).orderBy("part", "i").collect())
    shared = spark.sparkContext.broadcast(joints)

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        number, rows = int(part["part"].iloc[0]), []
        for conversation, symbols, initials in blocks_of(part):
            joint = shared.value.get((number, conversation))
            own = joint or Joint(AT_END, True, "")
            chain = own.previous + initials
            illegal = sum(a + b not in LEGAL for a, b in zip(chain, chain[1:]))
            # What an earlier block ends in is not known yet, so every state is tried.
            for state in range(4) if own.previous else [START]:
                rows.append((number, conversation, joint is not None, state, *cheapest_edits(symbols, own.after, state, own.ends), illegal))
        return pd.DataFrame(rows, columns=["part", "conversation", "joined", "state", "edits", "end_state", "cost", "illegal"])

    solved = stored(parts.applyInPandas(solve, SOLVED), "solved")
    tried = solved.filter("joined").select("part", "conversation", "state", "end_state").collect() if joints else []
    ways = {(r["part"], r["conversation"], r["state"]): r["end_state"] for r in tried}
    chosen, end_state = [], START
    for (part, conversation), joint in joints.items():
        state = end_state if joint.previous else START
        chosen.append((part, conversation, state))
        end_state = ways[part, conversation, state]
    chosen = spark.createDataFrame(chosen, "part long, conversation string, state int")
    same = chosen["conversation"].eqNullSafe(solved["conversation"]) & (chosen["part"] == solved["part"]) & (chosen["state"] == solved["state"])
    blocks = solved.filter("not joined").unionByName(solved.join(F.broadcast(chosen), same, "left_semi"))
    edits = blocks.groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").cast("long").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "edits")))["edits"], "").alias("audit"),
    )
    count_of = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counted = faults.groupBy(F.col("conversation").alias("id")).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *map(count_of, FAULTS))
    joined = counted.join(edits, F.col("id").eqNullSafe(F.col("conversation")))
    return joined.select(F.col("id").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "gaps", *FAULTS, "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: conv_id, position (from 0), role and text.

    ``edits`` has conv_id and audit, as ``conversation_edits`` returns them for the same ``turns``.  A conversation
    passes through one task as a stream, in order and without being held, and its rows stay together.
    """
    rows = in_order(turns.select("*", F.coalesce("text", F.lit(" ")).alias("said")), "said")
    heads = edits.select(F.col("conv_id").cast("string").alias("conversation"), F.col("audit").alias("said"), F.lit(True).alias("head"))
    order = ["conversation", F.desc("head"), "turn", "role", "digest"]
    sorted_rows = rows.withColumn("head", F.lit(False)).unionByName(heads, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(*order)

    def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, audit, at, state, position = None, "", 0, START, 0
        for batch in batches:
            made = []

            def add(role: str, text: str) -> None:
                nonlocal position
                made.append((conversation, position, role, text))
                position += 1

            def insert() -> None:
                nonlocal at, state
                while audit[at : at + 1] == "I":
                    at, state = at + 1, NEXT[state]
                    add(ROLES[state], "")

            for own, head, role, text in zip(batch["conversation"], batch["head"], batch["role"], batch["said"]):
                if head:
                    conversation, audit, at, state, position = own, text, 0, START, 0
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit == "R":
                    state = NEXT[state]
                    add(ROLES[state], text)
                elif edit == "K":
                    state = INITIALS.index(role[0]) + 1
                    add(role, text)
                insert()
            yield pd.DataFrame(made, columns=["conversation", "position", "role", "text"])

    repaired = sorted_rows.select("conversation", "head", "role", "said").mapInPandas(apply_edits, "conversation string, position long, role string, text string")
    return repaired.select(F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "position", "role", "text")

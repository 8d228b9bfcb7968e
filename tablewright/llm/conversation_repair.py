"""Repair of conversations by their cheapest edits, found by iterative-deepening A*.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, the last by the assistant. Edits work through the turns in order: Delete a turn, Insert an
empty one, Keep a turn, or give it another Role. Depth-first search tries them in this (ASCII) order
under a growing bound on cost plus the least that the remaining turns must cost. States that failed
with as much left to spend are remembered and skipped. The first path that ends soundly is thus the
cheapest, and of the cheapest the first in ASCII order.

Turns are sorted over all tasks, so a conversation of any length may spread over many. A long one is
searched in pieces, each from every state that it may begin in to every state that it may end in; two
passes over these short results, one backwards and one forwards, then choose a path through all pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import staged

#: Most turns that one search covers.
PIECE = 32
#: Costs of edits; keeping or re-roling a truncated turn costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What the choice of a piece's last state can save in later pieces, at most.
MOST_SAVED = 5

# States: nothing yet, after system, after user, after assistant. For each, the states that roles lead to.
_STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_SOUND = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
# Inserts that end a conversation soundly from each state.
_CLOSING = ["", "II", "I", ""]


def wanted(state: int) -> str:
    """Initial of the role that an inserted or re-roled turn has in ``state``."""
    return "a" if state == 2 else "u"


def search(turns: list[tuple[str, str]], start: int, ends: tuple[int, ...], closing: bool, most: int | None = None) -> tuple[int, str, int] | None:
    """Cheapest edits of ``turns`` (role initial, fault) from state ``start`` to one of ``ends``.

    Returns cost, edits and last state, or None if that takes more than ``most``. Only a ``closing`` search
    inserts turns after the last one.
    """
    size = len(turns)
    least = [0] * (size + 1)
    for i in reversed(range(size)):
        fault = turns[i][1]
        least[i] = least[i + 1] + (DELETE if fault in ("blank", "duplicate") else TRUNCATED if fault == "truncated" else 0)
    path: list[str] = []

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < size:
            yield "D", DELETE, i + 1, state
        if i < size or closing:
            yield "I", INSERT, i, _STEPS[state][wanted(state)]
        if i < size and turns[i][1] in ("none", "truncated"):
            role, extra = turns[i][0], TRUNCATED * (turns[i][1] == "truncated")
            if role in _STEPS[state]:
                yield "K", extra, i + 1, _STEPS[state][role]
            yield "R", REROLE + extra, i + 1, _STEPS[state][wanted(state)]

    def walk(i: int, state: int, left: int) -> int | None:
        """The last state of the first path that ``left`` pays for."""
        nonlocal over
        if i == size and state in ends:
            return state
        if failed.get((i, state), -1) >= left:
            return None
        for edit, cost, then, next_state in moves(i, state):
            missing = cost + least[then] - left
            if missing > 0:
                over = min(over, missing)
                continue
            path.append(edit)
            if (end := walk(then, next_state, left - cost)) is not None:
                return end
            path.pop()
        failed[i, state] = left
        return None

    bound = least[0]
    while most is None or bound <= most:
        failed: dict[tuple[int, int], int] = {}
        over = 1 << 30
        if (end := walk(0, start, bound)) is not None:
            return bound, "".join(path), end
        if over == 1 << 30:
            return None
        bound += over
    return None


def paths(turns: list[tuple[str, str]]) -> list[tuple[int, int, int, str]]:
    """The cheapest edits from each state to each other: (start, end, cost, edits), without hopeless ones."""
    found = []
    for start in range(4):
        cost, edits, best = search(turns, start, (0, 1, 2, 3), False)
        found.append((start, best, cost, edits))
        for end in {0, 1, 2, 3} - {best}:
            if other := search(turns, start, (end,), False, cost + MOST_SAVED):
                found.append((start, end, *other[:2]))
    return found


def edited(turns: list[dict], start: int, edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after ``edits``."""
    state, rest = start, iter(turns)
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else _ROLES[wanted(state)]
        state = _STEPS[state][role[:1]]
        yield role, turn["text"]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) with their first ``fault``, if any, in order over all partitions."""
    blank = " "
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(blank)).alias("role"), F.coalesce("text", F.lit(blank)).alias("text")
    )
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "turns")
    # Struct order puts a null turn first, as the sort does.
    place = F.struct("turn", "row")
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first")).select("first.row", F.lit(True).alias("first"))
    gap = " \\t\\n\\x0B\\f\\r"
    last = F.substring(F.regexp_replace("text", f"[{gap}]+\\z", ""), -1, 1)
    fault = (
        F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate").when(last.isin(".", "!", "?"), "none").otherwise("truncated")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64), F.col("digest"), F.col("row")]
    marked = rows.join(firsts, "row", "left").withColumn("fault", fault)
    return marked.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", "fault")


def _pieces(turns: DataFrame) -> DataFrame:
    """Conversations, or pieces of them, with their turns and the paths through them."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = "part int, piece int, whole boolean, turns array<struct<role: string, text: string, fault: string>>"
    schema = f"conv_id {kind}, {columns}, paths array<struct<start: int, end: int, cost: int, edits: string>>"
    fields = ["role", "text", "fault"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[dict] = []
        done: list[dict] = []
        # A conversation at the edge of a partition may go on in the next one.
        number, conversation, edge = 0, None, True

        def finish(last: bool) -> None:
            nonlocal number, held
            found = [(turn["role"][:1], turn["fault"]) for turn in held]
            whole = not (edge or last)
            if whole:
                cost, edits, end = search(found, 0, _SOUND, True)
            options = [(0, end, cost, edits)] if whole else paths(found)
            options = [dict(zip(("start", "end", "cost", "edits"), option)) for option in options]
            done.append({"conv_id": conversation, "part": part, "piece": number, "whole": whole, "turns": held, "paths": options})
            number, held = number + 1, []

        weight = 0
        for batch in batches:
            arrow = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if held and row["conv_id"] != conversation:
                    finish(False)
                    edge = False
                elif len(held) == PIECE:
                    edge = True
                    finish(False)
                conversation = row["conv_id"]
                held.append({name: row[name] for name in fields})
                weight += len(row["text"]) + 100
                if weight > 4 << 20 and done:
                    yield _batch(done, arrow)
                    done, weight = [], 0
        if held:
            finish(True)
            yield _batch(done, arrow)

    return staged(marked_turns(turns).mapInArrow(cut, schema), "conversation-pieces")


def _batch(rows: list[dict], conversation: pa.DataType) -> pa.RecordBatch:
    text = pa.string()
    turn = pa.struct({"role": text, "text": text, "fault": text})
    path = pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int32(), "edits": text})
    kinds = {"conv_id": conversation, "part": pa.int32(), "piece": pa.int32(), "whole": pa.bool_(), "turns": pa.list_(turn), "paths": pa.list_(path)}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _in_order(pieces: DataFrame, backwards: bool = False) -> DataFrame:
    """All pieces of a conversation in one partition, one after the other."""
    order = [F.desc(c) if backwards else F.asc(c) for c in ("part", "piece")]
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _chosen(split: DataFrame) -> DataFrame:
    """The path through each piece of split conversations: conv_id, part, piece, start, cost, edits."""
    key = f"conv_id {split.schema['conv_id'].dataType.simpleString()}, part int, piece int"
    keys = ["conv_id", "part", "piece"]

    def backwards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, ahead = None, []
        for batch in batches:
            steps = []
            for row in batch.to_pylist():
                closing = _CLOSING if row["conv_id"] != conversation else [""] * 4
                if row["conv_id"] != conversation:
                    conversation, ahead = row["conv_id"], [INSERT * len(edits) for edits in _CLOSING]
                best = [
                    min((x["cost"] + ahead[x["end"]], x["edits"], x["end"], x["cost"]) for x in row["paths"] if x["start"] == start)
                    for start in range(4)
                ]
                ahead = [total for total, *_ in best]
                steps.append([{"end": end, "cost": cost + INSERT * len(closing[end]), "edits": edits + closing[end]} for _, edits, end, cost in best])
            kind = pa.list_(pa.struct({"end": pa.int32(), "cost": pa.int32(), "edits": pa.string()}))
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(steps, kind)], [*keys, "steps"])

    def forwards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, 0
        for batch in batches:
            rows = []
            for name, steps in zip(batch["conv_id"].to_pylist(), batch["steps"].to_pylist(), strict=True):
                state = state if name == conversation else 0
                conversation = name
                rows.append((state, steps[state]["cost"], steps[state]["edits"]))
                state = steps[state]["end"]
            kinds = (pa.int32(), pa.int32(), pa.string())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), *columns], [*keys, "start", "cost", "edits"])

    steps = _in_order(split.select(*keys, "paths"), True).mapInArrow(backwards, f"{key}, steps array<struct<end: int, cost: int, edits: string>>")
    return _in_order(steps).mapInArrow(forwards, f"{key}, start int, cost int, edits string")


def planned_edits(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces with their cheapest edits, first those that are whole conversations, then those of split ones.

    Both have conv_id, part, piece, turns, start (the state that the edits start in), cost and edits.
    """
    pieces = _pieces(turns)
    columns = ["conv_id", "part", "piece", "turns", "start", "cost", "edits"]
    whole = pieces.filter("whole").select("*", F.col("paths")[0].alias("path")).select(*columns[:4], "path.start", "path.cost", "path.edits")
    split = pieces.filter("not whole")
    return whole, split.join(_chosen(split), ["conv_id", "part", "piece"]).select(*columns)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: conv_id, place, role, text; ``place`` grows along each.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, those without one first, then by
    role and text. A null role or text counts as one space; rows without conv_id are left out.
    """
    whole, split = planned_edits(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                after = list(edited(row["turns"], row["start"], row["edits"]))
                first = row["part"] << 40 | row["piece"] << 12
                columns = [[row["conv_id"]] * len(after), range(first, first + len(after)), [r for r, _ in after], [t for _, t in after]]
                kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                arrays = [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "place", "role", "text"])

    return whole.unionByName(split).mapInArrow(apply, f"conv_id {kind}, place long, role string, text string")


def conversation_audits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (as in :func:`repaired_turns`), and its repair.

    Returns conv_id, gaps (missing turn numbers between the first and the last), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours whose roles cannot follow each other), cost, audit (the
    edits' initials) and repaired_sha256, the digest of the repaired ``role:text`` lines. Each conv_id of
    ``conversations`` gets a row, also without turns.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        digest, previous = None, ""
        for batch in batches:
            arrow = batch.schema.field("conv_id").type
            fields = {"conv_id": arrow} | dict.fromkeys(counts, pa.int64()) | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
            for row in batch.to_pylist():
                if not done or done[-1]["conv_id"] != row["conv_id"]:
                    if done:
                        done[-1] |= {"repaired_sha256": digest.hexdigest(), "audit": "".join(done[-1]["audit"])}
                    if len(done) > 10_000:
                        yield pa.RecordBatch.from_pylist(done, pa.schema(fields))
                        done = []
                    digest, previous, line = hashlib.sha256(), "", ""
                    done.append({"conv_id": row["conv_id"], "audit": []} | dict.fromkeys(counts, 0))
                now = done[-1]
                for turn in row["turns"]:
                    if turn["fault"] != "none":
                        now[turn["fault"]] += 1
                    initial = turn["role"][:1] or " "
                    now["illegal"] += previous != "" and previous + initial not in ("su", "ua", "au")
                    previous = initial
                now["cost"] += row["cost"]
                now["audit"].append(row["edits"])
                for role, text in edited(row["turns"], row["start"], row["edits"]):
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
        if done:
            done[-1] |= {"repaired_sha256": digest.hexdigest(), "audit": "".join(done[-1]["audit"])}
            yield pa.RecordBatch.from_pylist(done, pa.schema(fields))

    whole, split = planned_edits(turns)
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    audits = whole.mapInArrow(summarise, schema).unionByName(_in_order(split).mapInArrow(summarise, schema))
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        ids.filter("conv_id is not null")
        .distinct()
        .join(gaps, "conv_id", "left")
        .join(audits, "conv_id", "left")
        .select(
            "conv_id",
            number("gaps"),
            *map(number, counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )

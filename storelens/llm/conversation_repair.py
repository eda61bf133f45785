"""Repairing the structure of conversations with the cheapest edits.

A conversation should be empty or an optional system turn followed by pairs of a user and an
assistant turn. Edits are: keep a turn (K, free), give it the role user or assistant (R, 2), delete
it (D, 3) and insert an empty turn (I, 2). Blank turns and turns said before must go; a turn that
stops in mid-sentence may stay for 1 more. Among the cheapest edits, those whose letters come first
in ASCII order are taken. A turn's order is its ``turn`` number, null first; turns that share a
number stand in a fixed order.

The search is a depth-first branch and bound over pieces of at most ``PIECE`` turns. A piece is
solved for every role that may stand before it and every role it may end on, so pieces of a long
conversation are searched by many tasks and then chained. Texts are shuffled once, at the end, when
the edits are applied in a stream; no step holds a conversation's texts in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storelens.llm.rows import SPACE_CHARS
from storelens.session import materialize

PIECE = 1024
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# What was said last: nothing, or the initial of its role.
LAST = ("", "s", "u", "a")
_NEVER = float("inf")
_WAYS = "array<struct<entry:string,exit:string,cost:bigint,audit:string>>"


def _follows(last: str, role: str) -> bool:
    """Whether a turn of ``role`` may follow a turn of ``last``."""
    return last == "" if role == "s" else last == "u" if role == "a" else role == "u" and last != "u"


def _expected(last: str) -> str:
    return "a" if last == "u" else "u"


@cache
def _moves(mark: str, last: str) -> list[tuple[str, int, int, str]]:
    """Edits at one turn: letter, cost, turns used up, and what was then said last.

    ``mark`` is the role's initial (``x`` for other roles), in upper case for a truncated turn,
    and ``-`` for a turn that must go."""
    moves = [("D", DELETE, 1, last), ("I", INSERT, 0, _expected(last))]
    if mark != "-":
        extra = TRUNCATED if mark.isupper() else 0
        if _follows(last, mark.lower()):
            moves.append(("K", KEEP + extra, 1, mark.lower()))
        moves.append(("R", REROLE + extra, 1, _expected(last)))
    return moves


def suffix_bounds(marks: str, exit_: str) -> list[dict[str, float]]:
    """For each turn and each role said before it, no edits of the rest that end on ``exit_`` cost less."""
    bounds = [{last: 0 if last == exit_ else _NEVER for last in LAST}]
    for mark in reversed(marks):
        after = bounds[-1]
        direct = {last: min(cost + after[then] for _, cost, used, then in _moves(mark, last) if used) for last in LAST}
        # At most two turns are worth inserting before the next one.
        for _ in range(2):
            direct = {last: min(direct[last], INSERT + direct[_expected(last)]) for last in LAST}
        bounds.append(direct)
    return bounds[::-1]


def cheapest_edits(marks: str, entry: str, bounds: list[dict[str, float]]) -> tuple[int, str] | None:
    """(cost, letters) of the best edits of ``marks`` after a turn of ``entry`` that end on the role
    that ``bounds`` are for, without insertions after the last turn. None where there are none."""
    best: tuple[float, str] = (_NEVER, "")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, entry)]
    while stack:
        cost, audit, at, last = stack.pop()
        bound = cost + bounds[at][last]
        if bound == _NEVER or (bound, audit) > (best[0], best[1][:len(audit)]):
            continue
        label = reached.get((at, last))
        if label is not None and label <= (cost, audit):
            continue
        reached[at, last] = (cost, audit)
        if at == len(marks):
            best = min(best, (cost, audit))
            continue
        branches = [(cost + price + bounds[at + used][then], letter, cost + price, at + used, then)
                    for letter, price, used, then in _moves(marks[at], last)]
        for _, letter, price, following, then in sorted(branches, reverse=True):
            stack.append((price, audit + letter, following, then))
    return None if best[0] == _NEVER else (int(best[0]), best[1])


@lru_cache(maxsize=4096)
def piece_ways(marks: str) -> list[dict]:
    """The best edits of a piece for each role said before it and each role it can end on."""
    found = []
    for exit_ in LAST:
        bounds = suffix_bounds(marks, exit_)
        found += [(entry, exit_, cheapest_edits(marks, entry, bounds)) for entry in LAST]
    return [{"entry": a, "exit": b, "cost": way[0], "audit": way[1]} for a, b, way in found if way]


def chained(pieces: Iterable[list[dict]]) -> tuple[int, str]:
    """Cost and letters of the best edits of a whole conversation from its pieces' ways.

    Letters up to the same turn never begin one another, so comparing them piece by piece gives the
    order of the whole: per role said last, its cost and its place in that order are enough."""
    labels = {"": (0, 0)}
    steps: list[dict[str, tuple[str, str]]] = []
    for ways in pieces:
        offers: dict[str, tuple[int, int, str, str]] = {}
        for way in ways:
            if way["entry"] in labels:
                cost, place = labels[way["entry"]]
                offer = (cost + way["cost"], place, way["audit"], way["entry"])
                offers[way["exit"]] = min(offer, offers.get(way["exit"], offer))
        order = {key: i for i, key in enumerate(sorted({offer[1:3] for offer in offers.values()}))}
        labels = {last: (offer[0], order[offer[1:3]]) for last, offer in offers.items()}
        steps.append({last: (offer[3], offer[2]) for last, offer in offers.items()})
    closing = {"": "", "s": "II", "u": "I", "a": ""}
    # Ties after the last turn: the letters before decide, as none begins another.
    cost, _, last = min((cost + INSERT * len(closing[last]), place, last) for last, (cost, place) in labels.items())
    letters, at = [closing[last]], last
    for step in reversed(steps):
        at, audit = step[at]
        letters.append(audit)
    return cost, "".join(reversed(letters))


def _searched(batches):
    for batch in batches:
        ways = [piece_ways(marks) for marks in batch.column("marks").to_pylist()]
        column = pa.array(ways, type=pa.list_(pa.struct([
            ("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "ways"])


def _joined(batches):
    """Per conversation: adjacent roles that may not follow each other, cost and letters."""
    for batch in batches:
        illegal, costs, audits = [], [], []
        for pieces in batch.column("pieces").to_pylist():
            roles = "".join(p["roles"] for p in pieces)
            illegal.append(sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)))
            cost, audit = chained(p["ways"] for p in pieces)
            costs.append(cost), audits.append(audit)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            names=["conv_id", "illegal", "cost", "audit"])


def _blank_for_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _prepared(turns: DataFrame) -> DataFrame:
    """The columns used, with one blank for a null role or text, and ``said``, a key of both."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), _blank_for_null("role").alias("role"),
                        _blank_for_null("text").alias("text")).withColumn("said", F.md5(F.concat("role", F.lit(":"), "text")))


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("said").asc()]


def findings(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    (``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``):
    turn numbers missing between the lowest and the highest, turns by their first fault, adjacent
    roles out of order, and the edits. Turns without a ``conv_id`` are one conversation."""
    initial = F.substring("role", 1, 1)
    spoken = F.rtrim(F.col("text"), F.lit(SPACE_CHARS))
    flags = _prepared(turns).select(
        "conv_id", "turn", "said", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        (spoken == "").alias("blank"), (~F.substring(spoken, -1, 1).isin(".", "!", "?")).alias("cut"))
    order = [F.col("conv_id").asc_nulls_first(), *_turn_order()]
    # The row's place is generated, and three steps read it, so the small flag rows are stored.
    flags = materialize(flags.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id()), "turn_flags")
    first = flags.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    judged = flags.join(first, "at", "left").select(
        "conv_id", "turn", "at", "role", F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
        .when(F.col("cut"), "truncated").alias("fault"))
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    mark = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("role"))
            .otherwise(F.col("role")))
    listed = F.array_sort(F.collect_list(F.struct("at", "role", mark.alias("mark"))))
    pieces = (judged.groupBy("conv_id", F.shiftright("at", PIECE.bit_length() - 1).alias("piece")).agg(listed.alias("turns"))
              .select("conv_id", "piece", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.mark", "").alias("marks")))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    searched = pieces.mapInArrow(_searched, f"conv_id {conv_type}, piece bigint, roles string, marks string, ways {_WAYS}")
    edits = (searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "roles", "ways"))).alias("pieces"))
             .mapInArrow(_joined, f"conv_id {conv_type}, illegal bigint, cost bigint, audit string"))
    return counts.join(edits.withColumnRenamed("conv_id", "__conv"), F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")


def _edited(batches) -> Iterator[tuple[object, str | None, str | None]]:
    """(conversation, role, text) of every repaired turn in order, and (conversation, None, None) at
    its end. A conversation's edits come before its turns."""
    names = {"u": "user", "a": "assistant"}
    conv, letters, last, begun = None, iter(()), "", False
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if row[1] is not None:
                if begun:
                    for _ in letters:
                        last = _expected(last)
                        yield conv, names[last], ""
                    yield conv, None, None
                conv, letters, last, begun = row[0], iter(row[1]), "", True
                continue
            letter = next(letters)
            while letter == "I":
                last = _expected(last)
                yield conv, names[last], ""
                letter = next(letters)
            if letter == "K":
                last = row[2][0]
                yield conv, row[2], row[3]
            elif letter == "R":
                last = _expected(last)
                yield conv, names[last], row[3]
    if begun:
        for _ in letters:
            last = _expected(last)
            yield conv, names[last], ""
        yield conv, None, None


def _with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, in one partition."""
    rows = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = found.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("said"), "audit")
    return heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("audit").isNull(), *_turn_order())


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repaired_turns(turns: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """(``conv_id``, ``place``, ``role``, ``text``): the turns of every conversation after the edits of
    :func:`findings`, numbered from 0. Other columns are not carried along."""
    conv = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def numbered(batches):
        place = 0
        for conv_id, role, text in _edited(batches):
            if role is None:
                place = 0
            else:
                yield conv_id, place, role, text
                place += 1

    ordered = _with_edits(turns, found if found is not None else findings(turns))
    return ordered.mapInArrow(lambda batches: _in_batches(numbered(batches), schema),
                              f"conv_id {conv.simpleString()}, place bigint, role string, text string")


def _digests(batches) -> Iterator[tuple[object, str]]:
    digest, joint = hashlib.sha256(), ""
    for conv_id, role, text in _edited(batches):
        if role is None:
            yield conv_id, digest.hexdigest()
            digest, joint = hashlib.sha256(), ""
        else:
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`findings` with ``repaired_sha256``, the hash of the repaired turns written as
    ``role:text`` and joined by line feeds.

    ``conversations`` may name more ids (``conv_id``) to report, such as those that lost every turn:
    they have no faults, no edits and the hash of nothing. A hash runs over its conversation in
    order, so one task reads it as a stream."""
    found = findings(turns)
    if conversations is not None:
        present = turns.select(F.col("conv_id").alias("__conv")).distinct()
        lost = conversations.select("conv_id").distinct().join(present, F.col("conv_id").eqNullSafe(F.col("__conv")), "left_anti")
        zeros = [F.lit(0).cast("bigint").alias(c) for c in found.columns[1:-1]]
        found = found.unionByName(lost.select("conv_id", *zeros, F.lit("").alias("audit")))
    found = materialize(found, "conversation_edits")
    conv = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv)), ("repaired_sha256", pa.string())])
    hashes = _with_edits(turns, found).mapInArrow(lambda batches: _in_batches(_digests(batches), schema),
                                                  f"conv_id {conv.simpleString()}, repaired_sha256 string")
    return found.join(hashes.withColumnRenamed("conv_id", "__conv"), F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")

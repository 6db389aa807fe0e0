"""Repair of the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. What
matters for its repair is its signature, one letter per turn: the role, in capitals if the text breaks off, or
``x`` for a turn that must go. How to repair the rest of a conversation depends only on the letters that follow. So
signatures are read from their ends, where an automaton merges all endings after which the same edits are best;
each of its nodes is worked out once, for every state of the grammar, whatever number of conversations pass it.
Signatures are sorted by their reverse, so those with a common ending follow one another and walk it once.

Turns are streamed in order, one batch at a time. A conversation takes a byte of memory per turn, and its texts
are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.graph import durable

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last is that of leaving a broken-off text
# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FILLED = (USER, USER, ASSISTANT, USER)  # the state after a turn whose role the repair chooses
ROLE = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}


class Node(NamedTuple):
    """A class of endings: for each state of the grammar the cost above the cheapest one, and the first edit."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


END = Node((0, INSERT + INSERT, INSERT, 0), ("", "I", "I", ""))


@cache
def before(letter: str, rest: Node) -> tuple[int, Node]:
    """The node of an ending with ``letter`` in front, and how much its cheapest state costs more than that of
    ``rest``. Of equally cheap edits the first by alphabet is taken, which makes the whole list of edits the first."""
    role, broken = letter.lower(), TRUNCATED if letter.isupper() or letter == "_" else 0
    options = []
    for state in range(4):
        own = {"D": DELETE + rest.costs[state]}
        if role != "x":
            own["R"] = REROLE + broken + rest.costs[FILLED[state]]
            if role in AFTER[state]:
                own["K"] = KEEP + broken + rest.costs[AFTER[state][role]]
        options.append(own)
    costs = [min(own.values()) for own in options]
    for state in (USER, ASSISTANT, START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[FILLED[state]])
    for state, own in enumerate(options):
        own["I"] = INSERT + costs[FILLED[state]]
    edits = tuple(min(e for e, cost in own.items() if cost == costs[state]) for state, own in enumerate(options))
    return min(costs), Node(tuple(c - min(costs) for c in costs), edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures, which come sorted by their reverse."""
    last, nodes, costs = "", [END], [0]
    for batch in batches:
        found = []
        for signature in batch.column(0).to_pylist():
            back, shared = signature[::-1], 0
            for a, b in zip(last, back):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :], costs[shared + 1 :]
            for letter in back[shared:]:
                more, node = before(letter, nodes[-1])
                nodes.append(node)
                costs.append(costs[-1] + more)
            last = back
            audit, state, left = [], START, len(back)
            while edit := nodes[left].edits[state]:
                audit.append(edit)
                state = AFTER[state][back[left - 1].lower()] if edit == "K" else state if edit == "D" else FILLED[state]
                left -= edit != "I"
            found.append((costs[-1] + nodes[-1].costs[START], "".join(audit)))
        cost, audit = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cost, "int64"), pa.array(audit, "string")], ["signature", "cost", "audit"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    names = ["conv_id", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"]
    done: list[tuple] = []
    conv, letters, counts, turns, last_role, kind = None, bytearray(), {}, [], None, None

    def close() -> None:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        done.append((conv, letters.decode(), gaps, *(counts[c] for c in names[3:])))

    def table() -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, "string", *["int64"] * 5])], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for own, turn, role, letter, fault in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if own != conv:
                if conv is not None:
                    close()
                conv, letters, counts, turns, last_role = own, bytearray(), dict.fromkeys(names[3:], 0), [], None
            letters += letter.encode()
            if fault:
                counts[fault] += 1
            counts["illegal"] += last_role is not None and last_role + role not in SOUND_PAIRS
            last_role = role
            if turn is not None:
                if not turns:
                    turns = [turn, turn, 1]
                elif turn != turns[1]:
                    turns = [turns[0], turn, turns[2] + 1]
        yield table()
        done.clear()
    if conv is not None:
        close()
        yield table()


def _filled(turns: DataFrame) -> DataFrame:
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    return filled.withColumn("digest", F.unhex(F.sha2("text", 256)))


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation with turns: its ``signature``, ``gaps`` (numbers missing between its first and last
    turn), and how many turns are ``blank``, ``duplicate`` and ``truncated``, and how many neighbours ``illegal``.

    A blank text has white space only, a duplicate repeats role and text of an earlier turn, and a truncated text
    doesn't end in ``.``, ``!`` or ``?``; the first that holds counts. Texts stay where they are."""
    marked = _filled(turns).select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    said = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = marked.withColumn("nth", F.row_number().over(said))
    fault = F.when(F.col("blank"), "blank").when(F.col("nth") > 1, "duplicate").when(F.col("truncated"), "truncated")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    letter = F.when(fault == "truncated", F.replace(F.upper(letter), F.lit("-"), F.lit("_"))).when(fault.isNotNull(), "x").otherwise(letter)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "nth")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, signature string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    return ordered.select("conv_id", "turn", initial.alias("role"), letter.alias("letter"), fault.alias("fault")).mapInArrow(_signatures, schema)


def repair_plans(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: the figures of :func:`signatures`, and ``cost`` and ``audit`` of its
    cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; nulls in role and text count as one space, rows without ``conv_id``
    are left out, and other columns are ignored. Turns are taken in the order of ``turn``, null first, and equal ones by
    role and by a digest of the text. ``audit`` has a letter per edit, in order: ``K`` keeps a turn (free), ``R`` gives it
    the role user or assistant (3), ``D`` deletes it (4, the only choice for blank and duplicate turns), and ``I`` inserts
    an empty turn (3). Leaving a truncated turn costs 3 more. Of equally cheap repairs the first by alphabet is taken.
    A conversation without turns has zeros and an empty audit."""
    found = durable(signatures(turns))
    back = F.reverse("signature")
    distinct = found.select("signature").distinct().repartitionByRange(back).sortWithinPartitions(back)
    plans = distinct.mapInArrow(_plans, "signature string, cost bigint, audit string")
    report = conversations.where("conv_id is not null").select("conv_id").distinct()
    report = report.join(found.join(plans, "signature").drop("signature"), "conv_id", "left")
    return report.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns left by each conversation's audit, which comes before its turns."""
    conv, audit, at, state, position = None, "", 0, START, 0
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while audit[at : at + 1] == "I":
                at, state, position = at + 1, FILLED[state], position + 1
                out.append((conv, position, ROLE[state], ""))

        for own, first, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if first:
                conv, audit, at, state, position = own, text, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state, position = AFTER[state][role[0]] if edit == "K" else FILLED[state], position + 1
                    out.append((conv, position, role if edit == "K" else ROLE[state], text))
            insert()
        kinds = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position`` (from 1), ``role, text``. ``plans`` has the ``audit`` of every
    conversation in ``turns``. The turns of a conversation follow one another in a partition, in order."""
    nothing = [F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit(None).cast("binary").alias("digest")]
    audits = plans.select("conv_id", F.lit(True).alias("first"), *nothing, F.col("audit").alias("text"))
    rows = _filled(turns).select("conv_id", F.lit(False).alias("first"), F.col("turn").cast("bigint").alias("turn"), "role", "digest", "text")
    order = ["conv_id", F.col("first").desc(), F.col("turn").asc_nulls_first(), "role", "digest"]
    both = audits.union(rows).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "first", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return both.mapInArrow(_edited, f"conv_id {kind}, position bigint, role string, text string")


def conversation_digests(ordered: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line ends. The turns must lie in order in one partition, as
    :func:`repaired_turns` leaves them."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        row = lambda done: pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], "string")], ["conv_id", "sha256"])
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for own, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if own != conv:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = own, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    running.update(f"\n{role}:{text}".encode())
            yield row(done)
        if running:
            yield row([(conv, running.hexdigest())])

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text").mapInArrow(digests, f"conv_id {kind}, sha256 string")

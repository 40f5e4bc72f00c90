"""Repair of chat conversations by the cheapest edits of their turns.

A sound conversation is empty, or a system message if any and then pairs of user and assistant. For every other
one the cheapest edits that make it sound are looked for: turns are kept (K), given another role (R) or
deleted (D), and turns with empty text inserted (I). Of equally cheap edits, those whose initials come first
in the alphabet are taken; the initials in order are the conversation's audit.

Costs are found backwards over the turns. Edits that lie on a cheapest way are then nodes of a graph and are
ranked by the first 1, 2, 4, ... initials of the audits that begin with them: each round looks up the rank of
the edit twice as far on. The least rank is where the least audit begins, and the doubled pointers lead through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
EDITS = "DIKR"
# What the repaired turns so far end with: nothing, the system message, a user's turn, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEXT = (USER, USER, ASSISTANT, USER)  # the role an inserted or changed turn takes after each of these
ROLES = ("", "system", "user", "assistant")
FAULTS = ("", "blank", "duplicate", "truncated")
# A turn in one byte: its role (0: none of the three) times 4, plus its fault. END stands behind the last turn.
END = 16
SEGMENT = 16_384
BATCH_TURNS = 16_384
BLANKS = " \t\n\x0b\x0c\r"
ORDER = ("conv", "turn", "role", "digest")


@lru_cache(maxsize=None)
def turn_edits(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """Costs before a turn from those after it, and where the cheapest edits lead.

    ``after`` and the second result hold one cost per state, less the smallest, which is returned first. The edits are,
    per state and initial, the state they lead to, and -1 for one that isn't cheapest.
    """
    role, fault = divmod(code, 4)
    options: list[dict[str, tuple[int, int]]] = [{} for _ in range(4)]
    sound = (START, ASSISTANT) if code == END else ()
    if code != END:
        extra = TRUNCATED_COST * (FAULTS[fault] == "truncated")
        for state, found in enumerate(options):
            found["D"] = (DELETE_COST + after[state], state)
            if FAULTS[fault] not in ("blank", "duplicate"):
                found["R"] = (ROLE_COST + extra + after[NEXT[state]], NEXT[state])
                if (state, role) in FOLLOWS:
                    found["K"] = (extra + after[role], role)
    costs = [0 if state in sound else min((cost for cost, _ in found.values()), default=1 << 30) for state, found in enumerate(options)]
    for _ in range(3):  # an insertion leads to another state before the same turn
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found["I"] = (INSERT_COST + costs[NEXT[state]], NEXT[state])
    edits = tuple(tuple(found[e][1] if e in found and found[e][0] == cost else -1 for e in EDITS) for found, cost in zip(options, costs))
    least = min(costs)
    return least, tuple(cost - least for cost in costs), edits


def least_audits(tables: np.ndarray, ends: list[int], starts: list[int]) -> Iterator[tuple[str, int]]:
    """The least audit of each of several stretches of turns, and the state it ends in.

    ``tables`` holds the cheapest edits (turn, state, initial) of all stretches one after the other; ``ends`` says where
    each stretch stops, ``starts`` in which state it begins. An initial settles where its edit leads, so
    every edit has one least continuation.
    """
    turn, state, edit = np.nonzero(tables >= 0)
    over = len(turn)  # the end of an audit: a node that ranks below all edits and leads to itself
    node = np.full(tables.shape, over)
    node[turn, state, edit] = np.arange(over)
    onward, target = turn + (edit != EDITS.index("I")), tables[turn, state, edit]
    inside = onward < np.repeat(ends, np.diff([0, *ends]))[turn]
    pointer = np.full(over + 1, over)
    pointer[:-1][inside] = node.min(axis=2)[onward[inside], target[inside]]  # nodes are in the order of their initials
    rank, pointers = np.append(edit + 1, 0), [pointer]
    while (pointer != over).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    begins = node[[0, *ends[:-1]], starts]
    heads = begins[np.arange(len(begins)), np.where(begins == over, over + 1, rank[begins]).argmin(axis=1)]
    path, owner = heads[heads != over], np.flatnonzero(heads != over)
    for pointer in reversed(pointers[:-1]):
        path, owner = np.stack([path, pointer[path]], axis=1).ravel(), np.repeat(owner, 2)
        path, owner = path[path != over], owner[path != over]
    initials = np.frombuffer(EDITS.encode(), np.uint8)[edit[path]].tobytes().decode()
    cuts = np.searchsorted(owner, np.arange(len(starts) + 1)).tolist()
    for a, b, start in zip(cuts[:-1], cuts[1:], starts):
        yield initials[a:b], int(target[path[b - 1]]) if b > a else start


def cheapest_edits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """Cost and audit of every conversation, given one byte per turn.

    A long conversation is ranked in stretches of ``SEGMENT`` turns: only the costs where stretches meet are kept, and
    each stretch goes on in the state in which the one before it ended.
    """
    turns = [codes + bytes([END]) for codes in conversations]
    costs, meets = [], []
    for codes in turns:
        cost, after = 0, (0, 0, 0, 0)
        meets.append([after])
        for i in reversed(range(len(codes))):
            added, after, _ = turn_edits(codes[i], after)
            cost += added
            if i % SEGMENT == 0:
                meets[-1].append(after)
        costs.append(cost + after[START])
    audits, states = [""] * len(turns), [START] * len(turns)
    for part in range(max(map(len, meets), default=1) - 1):
        going = [i for i, m in enumerate(meets) if part < len(m) - 1]
        tables, ends = [], []
        for i in going:
            after, found = meets[i][-part - 2], []
            for code in reversed(turns[i][part * SEGMENT : (part + 1) * SEGMENT]):
                _, after, edits = turn_edits(code, after)
                found.append(edits)
            tables += reversed(found)
            ends.append(len(tables))
        for i, (audit, state) in zip(going, least_audits(np.array(tables), ends, [states[i] for i in going])):
            audits[i], states[i] = audits[i] + audit, state
    return list(zip(costs, audits))


def _messages(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn("digest", F.sha2("text", 256))


def coded_turns(messages: DataFrame) -> DataFrame:
    """One narrow row per different message of a turn: its code, and how many copies follow it."""
    ends = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(ends == "", 1).when(F.right(ends, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    found = messages.groupBy(*ORDER).agg(F.first(4 * role + fault).alias("code"), F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    firsts = found.groupBy(*(F.col(c).alias(f"first_{c}") for c in ("conv", "role", "digest"))).agg(F.min(place).alias("first"))
    same = F.col("conv").eqNullSafe(F.col("first_conv")) & (F.col("role") == F.col("first_role")) & (F.col("digest") == F.col("first_digest"))
    later = (place > F.col("first")) & (F.col("code") % 4 != 1)
    return found.join(firsts, same).select(*ORDER, F.when(later, F.col("code") - F.col("code") % 4 + 2).otherwise(F.col("code")).alias("code"), "copies")


class _Conversation:
    """What is known of a conversation while its turns go by: a byte for each, and the range of their numbers."""

    def __init__(self, conv):
        self.conv, self.codes, self.first, self.last, self.distinct = conv, bytearray(), None, None, 0

    def add(self, turn: int | None, code: int, copies: int) -> None:
        self.codes.append(code)
        self.codes += bytes([code if code % 4 == 1 else code - code % 4 + 2]) * (copies - 1)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def counts(self) -> list[int]:
        codes = np.frombuffer(self.codes, np.uint8)
        roles, faults = codes // 4, codes % 4
        pairs = 4 * roles[:-1] + roles[1:]
        illegal = ~np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return [gaps, *((faults == f).sum() for f in (1, 2, 3)), illegal.sum()]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``conv``, the numbers missing between its first and last turn (``gaps``), its ``blank``, ``duplicate`` and
    ``truncated`` turns (each counted under its first fault), ``illegal`` successions of roles, the ``cost`` of
    the cheapest edits, and their initials ``audit``.

    Turns are taken by number, those without one first, equal ones by role and a digest of the text. Null
    roles and texts count as one blank; a null id is a conversation like any other. Copies of a turn are
    duplicates. An empty table gives no rows. A conversation's turns pass through one task in order, which
    keeps one byte of each.
    """
    coded = coded_turns(_messages(turns, conv_col, turn_col, role_col, text_col))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Conversation] = []

        def judged(done: list[_Conversation]) -> pa.RecordBatch:
            found = [[*c.counts(), cost, audit] for c, (cost, audit) in zip(done, cheapest_edits([bytes(c.codes) for c in done]))]
            columns = [pa.array([c.conv for c in done], conv_type), *(pa.array([int(r[i]) for r in found], pa.int64()) for i in range(6)), pa.array([r[6] for r in found], pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["conv", *COUNTS, "audit"])

        conv_type, waiting = pa.null(), 0
        for batch in batches:
            conv_type = batch.schema.field("conv").type
            for conv, turn, code, copies in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "code", "copies"))):
                if not held or held[-1].conv != conv:
                    if waiting >= BATCH_TURNS:
                        yield judged(held)
                        held, waiting = [], 0
                    held.append(_Conversation(conv))
                held[-1].add(turn, code, copies)
                waiting += copies
        if held:
            yield judged(held)

    conv_type = coded.schema["conv"].dataType.simpleString()
    columns = f"conv {conv_type}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
    return coded.repartition("conv").sortWithinPartitions(*ORDER).mapInArrow(of_partition, columns)


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits of ``audits`` (see ``audit_conversations``): ``conv``, ``position`` from 0, ``role``, ``text``.

    The rows of a conversation follow each other in one partition. One whose turns were all deleted has none.
    """
    messages = _messages(turns, conv_col, turn_col, role_col, text_col)
    heads = audits.select("conv", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    both = heads.unionByName(messages.withColumn("kind", F.lit(1)))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, conv, state, position = iter(""), None, START, 0
        conv_type = pa.null()

        def edited(role: str | None, text: str) -> Iterator[tuple]:
            """The turns that the edits up to the next given turn leave, or all the remaining ones without a turn."""
            nonlocal state, position
            for edit in edits:
                if edit in "IR":
                    state = NEXT[state]
                elif edit == "K":
                    state = INITIALS[role[0]]
                if edit != "D":
                    yield conv, position, role if edit == "K" else ROLES[state], "" if edit == "I" else text
                    position += 1
                if edit != "I":
                    return

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (conv_type, pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["conv", "position", "role", "text"])

        for batch in batches:
            conv_type, rows = batch.schema.field("conv").type, []
            for of, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "kind", "role", "text"))):
                if kind == 0:
                    rows += edited(None, "")
                    edits, conv, state, position = iter(text), of, START, 0
                else:
                    rows += edited(role, text)
            yield batch_of(rows)
        yield batch_of(list(edited(None, "")))

    conv_type = messages.schema["conv"].dataType.simpleString()
    placed = both.repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "digest")
    return placed.select("conv", "kind", "role", "text").mapInArrow(of_partition, f"conv {conv_type}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``: ``conv``, ``sha256``.

    ``repaired`` comes from ``repaired_turns`` without a shuffle in between, so texts are hashed as they pass by.
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        conv_type = pa.null()
        for batch in batches:
            conv_type, done = batch.schema.field("conv").type, []
            for of, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = of, sha256()
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], conv_type), pa.array([r[1] for r in done], pa.string())], ["conv", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], conv_type), pa.array([digest.hexdigest()])], ["conv", "sha256"])

    return repaired.mapInArrow(of_partition, f"conv {repaired.schema['conv'].dataType.simpleString()}, sha256 string")

"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Turns are kept, given another role,
deleted or inserted so that this holds at the least total cost.

For the cost, a conversation is a short string with one letter per turn, for its role
and fault. Re-Pair replaces frequent pairs of neighbouring letters in all of these strings
by new symbols, round by round. Each symbol has one table with the cheapest edits from
every state to every other, made by min-plus multiplication of the tables of its two
parts. So what conversations have in common is solved once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import small_batches
from crashlens.session import saved

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
MAX_RULES = 256
LEAST_USES = 16  # a rarer pair saves less work than its table takes
FIRST_RULE = 0x4E00

# States are named by the role of the last turn; what may follow without a system turn is fixed.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

# A table has a row per starting state and in it, per end state, (cost, place, rope) or None.
# A rope is a text or a pair of ropes. The places order the ropes of one row as texts. No rope
# of a row begins another, since each ends with the edit of the same last turn. So places
# alone decide ties, also between longer ropes.
Row = list[tuple | None]


def _placed(cells: dict[int, tuple]) -> Row:
    places = {state: place for place, state in enumerate(sorted(cells, key=lambda s: cells[s][1]))}
    return [(cells[s][0], places[s], cells[s][2]) if s in cells else None for s in range(4)]


def turn_table(turn: str) -> list[Row]:
    """The table of one turn: ``d`` must go; else its role's initial (x: another), upper case if truncated."""
    rows = []
    for start in range(4):
        best: dict[int, tuple] = {}
        state, cost, edits = start, 0, ""
        for _ in range(3):
            ways = [(state, DELETE, "D")]
            if turn != "d":
                extra, role = TRUNCATED * turn.isupper(), ROLE_STATES.get(turn.lower())
                ways.append((NEXT[state], REROLE + extra, "R"))
                if role == NEXT[state] or role == SYSTEM and state == START:
                    ways.append((role, extra, "K"))
            for end, price, edit in ways:
                best[end] = min(best.get(end, (1 << 60, "")), (cost + price, edits + edit))
            state, cost, edits = NEXT[state], cost + INSERT, edits + "I"
        rows.append(_placed({end: (price, text, text) for end, (price, text) in best.items()}))
    return rows


def then(row: Row, table: list[Row]) -> Row:
    """The cheapest ways of ``row`` continued by those of ``table``."""
    best: dict[int, tuple] = {}
    for state, cell in enumerate(row):
        if cell:
            for end, step in enumerate(table[state]):
                if step:
                    key = (cell[0] + step[0], cell[1], step[1])
                    if end not in best or key < best[end][0]:
                        best[end] = (key, (cell[2], step[2]))
    return _placed({end: (key[0], key[1:], rope) for end, (key, rope) in best.items()})


def rope_text(rope: str | tuple) -> str:
    out, left = [], [rope]
    while left:
        node = left.pop()
        if isinstance(node, str):
            out.append(node)
        else:
            left += (node[1], node[0])
    return "".join(out)


class Repairs:
    """The cheapest edits of turn strings under a list of rules (pairs of symbols)."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.tables = {turn: turn_table(turn) for turn in "dsuaxSUAX"}
        for i, (left, right) in enumerate(rules):
            self.tables[chr(FIRST_RULE + i)] = [then(row, self.tables[right]) for row in self.tables[left]]

    def __call__(self, turns: str) -> tuple[int, str]:
        """(cost, edits) of ``turns``, written in symbols; of equally cheap edits the least text."""
        row: Row = [(0, 0, ""), None, None, None]
        for symbol in turns:
            row = then(row, self.tables[symbol])
        cost, _, state = min((cell[0] + CLOSING[s][0], cell[1], s) for s, cell in enumerate(row) if cell)
        return cost, rope_text(row[state][2]) + CLOSING[state][1]


def compressed(text: str, rules: list[str], done: int = 0) -> str:
    """``text`` with the pairs of all rules from number ``done`` on replaced by their symbols, in order."""
    for i, pair in enumerate(rules[done:], done):
        text = text.replace(pair, chr(FIRST_RULE + i))
    return text


def learn_rules(turns: DataFrame, most: int = MAX_RULES, least_uses: int = LEAST_USES) -> list[str]:
    """Re-Pair rules for a table of turn strings.

    Every round counts all pairs of neighbouring symbols and takes the most frequent ones
    that share no symbol, so that their order doesn't matter. The driver gets the counts of
    at most ``most`` pairs a round. Pairs left over only take more steps later.
    """
    rules: list[str] = []
    while len(rules) < most:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                text = compressed("\n".join(batch.column(0).to_pylist()), rules)
                counts.update(zip(text, text[1:]))
            pairs = {a + b: n for (a, b), n in counts.items() if "\n" not in (a, b)}
            yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], names=["pair", "n"])

        frequent = (turns.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                    .filter(F.col("n") >= least_uses).orderBy(F.desc("n"), "pair").limit(most).collect())
        used: set[str] = set()
        for row in frequent:
            if used.isdisjoint(row["pair"]) and len(rules) < most:
                used.update(row["pair"])
                rules.append(row["pair"])
        if not used:
            break
    return rules


def _digest() -> Column:
    """One value for each conversation, role and text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("conv_id", "role", "text")]
    return F.unhex(F.md5(F.concat(parts[0], F.lit(":"), F.length(parts[1]), F.lit(":"), parts[1], parts[2])))


def described(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its turn string ``turns``.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal, turns. Null texts are blank
    and null roles are unknown. Turns come by number, nulls first, those with one number by a hash of
    role and text. Rows without a conv_id form one conversation. Each conversation passes
    through its task as a stream, without its texts.
    """
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    fault = F.when(visible == "", "blank").when(F.right(visible, F.lit(1)).isin(*ENDINGS), "").otherwise("truncated")
    initial = F.substring("role", 1, 1)
    rows = saved(spark, turns.select(
        "conv_id", F.col("turn").cast("long"), _digest().alias("digest"), fault.alias("fault"),
        F.when(initial.isin(*ROLE_STATES), initial).otherwise("x").alias("role")), "turns")
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    repeats = rows.groupBy(F.col("digest").alias("same")).agg(F.count("*").alias("n"), F.min(number).alias("first")).filter("n > 1")
    rows = (rows.join(repeats, F.col("digest") == F.col("same"), "left")
            .select("conv_id", "turn", "digest", "fault", "role", F.coalesce(F.col("first") < number, F.lit(False)).alias("again"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "turns"]
        kinds = [pa.int64()] * 6 + [pa.string()]
        started, known = False, None
        for batch in small_batches(batches, 10_000):
            out = []
            for conv, turn, digest, fault, role, again in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != known:
                    if started:
                        out.append((known, *_summary(counts, letters, numbers)))
                    started, known = True, conv
                    counts, letters, numbers, before = Counter(), [], [None, None, 0], (None, None, "")
                if fault != "blank" and (again or before[:2] == (turn, digest)):
                    fault = "duplicate"
                counts[fault] += 1
                counts["illegal"] += before[2] != "" and before[2] + role not in ("su", "ua", "au")
                letters.append("d" if fault in ("blank", "duplicate") else role.upper() if fault else role)
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
                before = (turn, digest, role)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], names=names)
        if started:
            last = (known, *_summary(counts, letters, numbers))
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(last, kinds)], names=names)

    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, turns string"
    return saved(spark, rows.mapInArrow(describe, columns), "conversations")


def _summary(counts: Counter, letters: list[str], numbers: list) -> tuple:
    first, last, different = numbers
    gaps = 0 if first is None else last - first + 1 - different
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], "".join(letters)


def cheapest_edits(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The columns of :func:`described`, with ``cost`` and ``audit`` instead of ``turns``.

    The audit has one letter per edit, in order: Keep, Rerole, Delete or Insert. Of equally
    cheap audits the least text is taken.
    """
    conversations = described(spark, turns)
    rules = learn_rules(saved(spark, conversations.select("turns").distinct(), "turn-strings"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs = Repairs(rules)
        for batch in small_batches(batches, 10_000):
            texts = batch.column(6).to_pylist()
            short = compressed("\n".join(texts), rules).split("\n")
            solved = {text: repairs(text) for text in set(short)}
            costs, audits = zip(*(solved[text] for text in short))
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             names=[*batch.schema.names[:6], "cost", "audit"])

    kept = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long"
    return saved(spark, conversations.mapInArrow(solve, f"{kept}, cost long, audit string"), "edits")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text) of the repaired conversations, numbered from 0.

    ``edits`` are the :func:`cheapest_edits` of the same turns. Within a partition, whole
    conversations follow one another in order. Inserted turns have an empty text.
    """
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long"), _digest().alias("digest"), "role", "text")
    audits = edits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = (rows.unionByName(audits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "digest").select("conv_id", "kind", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conv, audit, at, state, place = [], None, "", 0, START, 0

        def put(edit: str, role: str | None, text: str) -> None:
            nonlocal state, place
            state = ROLE_STATES[role[0]] if role else NEXT[state]
            out.append((conv, place, edit, role or ROLE_NAMES[state], text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put("I", None, "")
                at += 1

        for batch in small_batches(batches):
            for next_conv, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    insert()
                    conv, audit, at, state, place = next_conv, text, 0, START, 0
                    continue
                insert()
                edit = audit[at]
                at += 1
                if edit != "D":
                    put(edit, role if edit == "K" else None, text)
            if out:
                yield _turn_batch(out)
                out.clear()
        insert()
        if out:
            yield _turn_batch(out)

    return rows.mapInArrow(repair, "conv_id long, turn long, edit string, role string, text string")


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=["conv_id", "turn", "edit", "role", "text"])


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, for the result of :func:`repaired_turns`.

    It relies on the order of that result, so it must not be written and read in between.
    A conversation without turns has no row.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for next_conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = next_conv, hashlib.sha256()
                state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            if done:
                yield _hash_batch(done)
        if state:
            yield _hash_batch([(conv, state.hexdigest())])

    return repaired.select("conv_id", "turn", "role", "text").mapInArrow(hashes, "conv_id long, sha256 string")


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, values = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], names=["conv_id", "sha256"])


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the :func:`cheapest_edits` and ``repaired_sha256``.

    ``conversations`` may list ids to report even if they have no turns; these count nothing
    and cost nothing. Extra columns are ignored; empty tables give no rows.
    """
    edits = cheapest_edits(spark, turns)
    hashes = conversation_hashes(repaired_turns(turns, edits)).withColumnRenamed("conv_id", "hashed")
    report = edits.join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed")), "left").drop("hashed")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("listed")).distinct()
        report = (listed.join(report.withColumn("found", F.lit(True)), F.col("listed").eqNullSafe(F.col("conv_id")), "left")
                  .withColumn("conv_id", F.col("listed")).drop("listed", "found"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

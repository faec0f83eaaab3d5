"""Repair of conversations at least cost: blank, repeated and broken-off turns, and roles that do not take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Keeping a turn is free, changing its role costs 3, deleting it 4, inserting an
empty turn 3, and leaving a broken-off turn in place 3 more.

The cheapest edits are found by a Viterbi search over the four states that a repaired
conversation can be in.  Each state's survivor is a path in a tree of edits that counts references.  Edits
are passed on as soon as all survivors share them, and branches without a survivor are
freed, so memory follows the unsettled end of a conversation, not its length.  Texts take no part in the
search: they are joined to the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emopulse.runtime import new_workspace, ship_by_value, write_table

ship_by_value(__name__)

PRICE = {"K": 0, "R": 3, "D": 4, "I": 3}
BROKEN_OFF = 3
SPACE = " \t\n\x0b\x0c\r"

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
"""The state that the next turn leads to, unless it is a system turn at the start."""
MUST_GO = ("blank", "duplicate")
NO_TURN = (None, None, None)
ROLE = {USER: "user", ASSISTANT: "assistant"}


class Edit:
    """A node of the tree: one edit, and how many survivors and later edits hold it."""

    __slots__ = ("before", "fields", "holders")

    def __init__(self, before: Edit | None, fields: tuple):
        self.before, self.fields, self.holders = before, fields, 0
        if before:
            before.holders += 1

    def release(self) -> None:
        """Free this edit and those before it that nothing else holds."""
        node = self
        while node.before and node.holders == 0:
            node.before.holders -= 1
            node = node.before


class Repair:
    """The search within one conversation, fed turn by turn.

    Survivors stand in the order of the letters of all their edits (D, I, K, R).  No survivor's letters begin
    another's, since each ends with an edit of the latest turn; so the order of two longer paths is that of the
    survivors they extend, and of the new letters only if they extend the same one.
    """

    def __init__(self):
        self.root = Edit(None, ())
        self.root.holders = 1
        self.survivors = [(EMPTY, 0, self.root)]
        self.depth, self.check_at = 0, 64

    def _reach(self, steps: int) -> Iterator[tuple[tuple, int, int, int]]:
        """Every state that survivors reach by up to two insertions: order, cost, state, number of insertions."""
        for place, (state, cost, _) in enumerate(self.survivors):
            for inserted in range(steps + 1):
                yield place, cost + PRICE["I"] * inserted, state, inserted
                state = AFTER[state]

    def turn(self, turn: tuple, role: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn, ``role`` being its first letter; yields the edits that are now settled."""
        must_go, broken_off = fault in MUST_GO, fault == "truncated"
        best: dict[int, tuple] = {}
        for place, cost, state, inserted in self._reach(2):
            options = [(state, cost + PRICE["D"], "D")] if not inserted else []
            if not must_go:
                extra = cost + BROKEN_OFF * broken_off
                following = AFTER[state]
                if role == "s" and state == EMPTY and not inserted:
                    options.append((SYSTEM, extra, "K"))
                options.append((following, extra, "K") if role == ROLE[following][0] else (following, extra + PRICE["R"], "R"))
            for target, total, letter in options:
                path = (total, place, "I" * inserted + letter, state)
                if target not in best or path[:3] < best[target][:3]:
                    best[target] = path
        # From these states a conversation can always go on as cheaply from a complete one.
        if ASSISTANT in best:
            for state, worth in ((EMPTY, PRICE["D"]), (SYSTEM, 0)):
                if state in best and best[state][0] > best[ASSISTANT][0] + worth:
                    del best[state]
        ranked = sorted(best.items(), key=lambda item: item[1][1:3])
        self._extend([(target, total, place, letters) for target, (total, place, letters, _) in ranked], turn)
        self.depth += 1
        if self.depth >= self.check_at:
            yield from self._settled()

    def _extend(self, chosen: list[tuple[int, int, int, str]], turn: tuple) -> None:
        old, self.survivors = self.survivors, []
        for target, total, place, letters in chosen:
            state, _, node = old[place]
            for letter in letters:
                if letter == "I" or letter == "R":
                    state = AFTER[state]
                    node = Edit(node, (letter, ROLE[state], *(NO_TURN if letter == "I" else turn)))
                else:
                    node = Edit(node, (letter, None, *turn))
            node.holders += 1
            self.survivors.append((target, total, node))
        for _, _, node in old:
            node.holders -= 1
            node.release()

    def _settled(self) -> Iterator[tuple]:
        path, node = [], self.survivors[0][2]
        while node is not self.root:
            path.append(node)
            node = node.before
        while path and self.root.holders == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root.fields
        # The walk is worth its time again when as many edits have come as it had to pass.
        self.depth, self.check_at = len(path), max(64, 2 * len(path))

    def finish(self) -> Iterator[tuple]:
        """All edits that are left, once the conversation has no more turns."""
        ends = [(cost, place, "I" * inserted) for place, cost, state, inserted in self._reach(2) if state == ASSISTANT or state == EMPTY and not inserted]
        cost, place, letters = min(ends)
        self._extend([(ASSISTANT, cost, place, letters)], NO_TURN)
        yield from self._settled()


def find_edits(turns: DataFrame) -> DataFrame:
    """Edits of ``turns (conv, number, turn, fault, role)``, which come in order, as rows ``(conv, step, edit, new_role, number, turn, fault)``."""
    fields = [turns.schema["conv"], StructField("step", LongType()), StructField("edit", StringType()), StructField("new_role", StringType()),
              *(turns.schema[c] for c in ("number", "turn", "fault"))]
    schema = StructType([StructField(f.name, f.dataType) for f in fields])
    arrow = to_arrow_schema(schema)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, repair, rows = None, None, []

        def add(found: Iterator[tuple]) -> None:
            nonlocal step
            for edit in found:
                rows.append((conv, step, *edit))
                step += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)
            rows.clear()
            return batch

        for batch in batches:
            for key, *turn, fault, role in zip(*(batch.column(c).to_pylist() for c in ("conv", "number", "turn", "fault", "role"))):
                if repair is None or key != conv:
                    if repair:
                        add(repair.finish())
                    conv, repair, step = key, Repair(), 0
                add(repair.turn((*turn, fault), role, fault))
                if len(rows) >= 10_000:
                    yield flush()
        if repair:
            add(repair.finish())
            yield flush()

    return turns.mapInArrow(edits, schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that put every conversation in order; of equally cheap ones, those whose letters come first.

    Returns one row for each edit, with the columns ``conv_id``, ``step`` (from 0), ``edit`` (``K`` kept, ``R`` role changed,
    ``D`` deleted, ``I`` inserted), ``role`` and ``text`` after it, and of the turn as it was ``turn``, ``old_role`` and
    ``fault``: ``blank``, ``duplicate`` (role and text stand earlier in the conversation), ``truncated`` (does not end with
    ``.``, ``!`` or ``?``) or null.  Blank and duplicate turns are always deleted.

    Turns are taken by number, those without one first, and turns with one number in the order of their roles and of digests
    of their texts.  A null role or text counts as one space; roles are told apart by their first letter, and others than
    system, user and assistant must change.  Turns without a conversation are one conversation.  Other columns are not used.
    """
    folder = new_workspace(turns.sparkSession, "conversations")
    blank = F.lit(" ")
    rows = turns.select(F.monotonically_increasing_id().alias("number"), F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text"))
    rows = write_table(rows, f"{folder}/turns")
    said = F.rtrim("text", F.lit(SPACE))
    marked = rows.select("conv", "turn", "number", "role", F.sha2("text", 256).alias("digest"),
                         (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    # One shuffle serves both the search for repeated turns and the repair.
    earlier = Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"), "number")
    marked = marked.repartition("conv").withColumn("duplicate", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("duplicate"), "duplicate").when(F.col("truncated"), "truncated")
    ordered = marked.sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "digest", "number")
    edits = find_edits(ordered.select("conv", "number", "turn", fault.alias("fault"), F.left("role", F.lit(1)).alias("role")))
    texts = rows.select("number", F.col("role").alias("old_role"), "text")
    return edits.join(texts, "number", "left").select(
        F.col("conv").alias("conv_id"), "step", "edit", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", "old_role", "fault")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` had turns of.

    ``gaps`` counts the numbers missing between its first and last turn, ``blank``, ``duplicate`` and ``truncated``
    its faults, ``illegal`` the neighbours among its roles that do not follow each other in good order, all before the
    repair; ``cost`` and ``audit`` give the price and letters of the edits, and ``repaired_sha256`` the digest of the
    repaired turns as lines ``role:text``.  Edits pass through the task one by one, however long the conversation.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = edits.schema["conv_id"].dataType
    schema = StructType([StructField("conv_id", kind), *(StructField(c, LongType()) for c in counts),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    arrow = to_arrow_schema(schema)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, open_ = [], None

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)
            rows.clear()
            return batch

        def close() -> None:
            rows.append((conv, *(count[c] for c in counts), "".join(letters), digest.hexdigest()))

        for batch in batches:
            for key, edit, role, text, turn, old_role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_ or key != conv:
                    if open_:
                        close()
                    open_, conv, count, letters, digest, before, latest, start = True, key, dict.fromkeys(counts, 0), [], hashlib.sha256(), "", None, b""
                letters.append(edit)
                count["cost"] += PRICE[edit] + BROKEN_OFF * (fault == "truncated" and edit != "D")
                if edit != "I":
                    if fault:
                        count[fault] += 1
                    count["illegal"] += before != "" and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1] or " "
                    if turn is not None:
                        count["gaps"] += max(0, turn - latest - 1) if latest is not None else 0
                        latest = turn
                if edit != "D":
                    digest.update(start + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    start = b"\n"
            if len(rows) >= 10_000:
                yield flush()
        if open_:
            close()
            yield flush()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.select("conv_id", "edit", "role", "text", "turn", "old_role", "fault").mapInArrow(summaries, schema)

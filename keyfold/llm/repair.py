"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in pairs.  Blank and repeated turns must go; any turn may be kept, deleted or given the other
role, and empty turns may be put in.  A Viterbi search reads a conversation's turns in order
and keeps one survivor per state (what the last kept turn was): its cost and its edits.

The survivors' edits form a tree of shared beginnings with reference counts.  Once all
survivors share a beginning, its edits are final and leave the search, so memory holds only
the turns that are still open.  Survivors of equal cost are told apart by their whole open
edits, the alphabetically least winning.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.tables import by_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a turn that breaks off isn't deleted.
TRUNCATED_COST = 3
BLANKS = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: The turn that must follow each state; "" is the state before any kept turn.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Edits that close a conversation in each state.
CLOSING = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}
#: A survivor dearer than another by more than this can't win: from any state, this much
#: buys every continuation that another state has.
MOST_BEHIND = 7
BATCH_ROWS = 4096


class _Node:
    """Edits after those of the parent; `uses` counts children and survivors."""

    __slots__ = ("parent", "edits", "uses")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.uses = parent, [edits], 0


class Search:
    """The survivors of one conversation; `turn` and `finish` return edits that are final."""

    def __init__(self):
        self.root = _Node(None, "")
        self.root.uses = 1
        self.survivors: dict[str, tuple[int, _Node]] = {"": (0, self.root)}

    def _open(self, node: _Node) -> str:
        """All edits of a survivor that are not final yet."""
        parts = []
        while node is not None:
            parts.append("".join(node.edits))
            node = node.parent
        return "".join(reversed(parts))

    def _better(self, new: tuple, old: tuple | None) -> bool:
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        if new[1] is old[1]:
            return new[2] < old[2]
        return self._open(new[1]) + new[2] < self._open(old[1]) + old[2]

    def turn(self, initial: str, fault: str | None) -> str:
        """Read a turn whose role starts with `initial`."""
        best: dict[str, tuple[int, _Node, str]] = {}

        def offer(state: str, cost: int, node: _Node, edits: str) -> None:
            new = cost + sum([COSTS[e] for e in edits]), node, edits
            if self._better(new, best.get(state)):
                best[state] = new

        for state, (cost, node) in self.survivors.items():
            offer(state, cost, node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            follows = FOLLOWS[state]
            offer(follows, cost, node, REROLE)
            offer(FOLLOWS[follows], cost, node, INSERT + REROLE)
            # new turns go directly before one that stays: deletions sort first
            if initial == follows or (initial == "s" and not state):
                offer(initial, cost, node, KEEP)
            elif initial in ROLES:
                offer(initial, cost, node, INSERT + KEEP)
        least = min(cost for cost, *_ in best.values())
        self._replace({s: b for s, b in best.items() if b[0] <= least + MOST_BEHIND})
        return self._settled()

    def _replace(self, chosen: dict[str, tuple[int, _Node, str]]) -> None:
        before = [node for _, node in self.survivors.values()]
        users: dict[int, int] = {}
        for _, node, _ in chosen.values():
            users[id(node)] = users.get(id(node), 0) + 1
        self.survivors = {}
        for state, (cost, node, edits) in chosen.items():
            if users[id(node)] == 1 and node.uses == 1:  # nobody else reads this node
                node.edits.append(edits)
                node.uses += 1
            else:
                node.uses += 1
                node = _Node(node, edits)
                node.uses = 1
            self.survivors[state] = cost, node
        for node in before:  # survivors no longer read their old nodes
            node.uses -= 1
            while not node.uses and node.parent is not None:
                node = node.parent
                node.uses -= 1

    def _settled(self) -> str:
        """Take the edits that all survivors share out of the tree."""
        final = []
        while self.root.uses == 1:
            final += self.root.edits
            node = next(iter(self.survivors.values()))[1]
            if node is self.root:  # the only survivor
                self.root.edits = []
                break
            while node.parent is not self.root:
                node = node.parent
            node.parent, self.root = None, node
        return "".join(final)

    def finish(self) -> str:
        """Close the conversation; returns its last edits."""
        best = None
        for state, (cost, node) in self.survivors.items():
            closing = CLOSING[state]
            new = cost + COSTS[INSERT] * len(closing), node, closing
            if self._better(new, best):
                best = new
        return self._open(best[1]) + best[2]


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn's text."""
    said = text.rstrip(BLANKS)
    if not said:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


EDITS = ("conv_id", "edit", "fault", "turn", "old_role", "role", "text")


def _repair(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, current = None, None
        waiting: deque[tuple] = deque()  # turns whose edits are not final
        state = ""
        out: list[tuple] = []

        def write(edits: str) -> None:
            nonlocal state
            for edit in edits:
                if edit == INSERT:
                    state = FOLLOWS[state]
                    out.append((current, edit, None, None, None, ROLES[state], ""))
                    continue
                turn, role, text, fault = waiting.popleft()
                if edit == DELETE:
                    out.append((current, edit, fault, turn, role, None, None))
                    continue
                state = role[:1] if edit == KEEP else FOLLOWS[state]
                out.append((current, edit, fault, turn, role,
                            role if edit == KEEP else ROLES[state], text))

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(EDITS)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            out.clear()
            return batch

        for batch in batches:
            for conv, turn, role, text, repeated in zip(*[c.to_pylist() for c in batch.columns]):
                if search is None or conv != current:
                    if search is not None:
                        write(search.finish())
                    search, current, state = Search(), conv, ""
                fault = fault_of(text, repeated)
                waiting.append((turn, role, None if fault in (BLANK, DUPLICATE) else text, fault))
                write(search.turn(role[:1], fault))
                if len(out) >= BATCH_ROWS:
                    yield flush()
        if search is not None:
            write(search.finish())
        yield flush()
    return run


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of `turns` (conv_id, turn, role, text).

    One row per edit, in order within a conversation: conv_id, edit (K keep, R other role,
    D delete, I insert), the turn's fault (blank, duplicate, truncated or null), its number
    and old role (null for an inserted turn), then role and text of the repaired turn (null
    for a deleted one).  All rows of a conversation leave one partition in order.

    Turns are read by number, null first, and those of one number by role and text.  A null
    role or text counts as an empty one.  A turn whose role starts with none of s, u and a
    can't be kept as it is.  Other columns are left out; an empty table gives no edit.  One
    task reads a conversation from end to end, as each edit can depend on all turns before
    it; its memory holds the open turns only."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema(list(zip(EDITS, [
        {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64()), pa.string(), pa.string(),
        pa.int64(), pa.string(), pa.string(), pa.string()])))
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
        .transform(by_batches, _repair(schema),
                   f"conv_id {kind}, edit string, fault string, turn long, old_role string, "
                   "role string, text string"))


COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
SOUND_PAIRS = {"su", "ua", "au"}


def _summarise(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started = None, False
        done: list[tuple] = []

        def begin() -> None:
            nonlocal counts, audit, digest, first, last, numbers, before, texts
            counts = dict.fromkeys(COUNTS, 0)
            audit, digest, texts = [], hashlib.sha256(), 0
            first = last = before = None
            numbers = 0

        counts = audit = digest = first = last = numbers = before = texts = None

        def close() -> None:
            counts["gaps"] = last - first + 1 - numbers if numbers else 0
            done.append((current, *counts.values(), "".join(audit), digest.hexdigest()))

        for batch in batches:
            for conv, edit, fault, turn, old, role, text in zip(
                    *[c.to_pylist() for c in batch.columns]):
                if not started or conv != current:
                    if started:
                        close()
                    begin()
                    current, started = conv, True
                audit.append(edit)
                counts["cost"] += COSTS[edit]
                if edit != INSERT:
                    if fault:
                        counts[fault] += 1
                    if fault == TRUNCATED and edit != DELETE:
                        counts["cost"] += TRUNCATED_COST
                    if before is not None and before + old[:1] not in SOUND_PAIRS:
                        counts["illegal"] += 1
                    before = old[:1]
                    if turn is not None and turn != last:
                        first = turn if first is None else first
                        last = turn
                        numbers += 1
                if edit != DELETE:
                    digest.update((("\n" if texts else "") + f"{role}:{text}").encode("utf-8", "replace"))
                    texts += 1
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done.clear()
        if started:
            close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    return run


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of `turns`: its faults, the cost and letters of its edits, and a digest.

    gaps counts the turn numbers missing between the first and the last; illegal the
    neighbouring turns whose roles can't follow each other; repaired_sha256 is the digest of
    the repaired turns as `role:text`, one a line."""
    edits = repair_edits(turns)
    kind = edits.schema["conv_id"].dataType.simpleString()
    fields = [("conv_id", {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64()))]
    fields += [(c, pa.int64()) for c in COUNTS]
    fields += [("audit", pa.string()), ("repaired_sha256", pa.string())]
    return edits.transform(
        by_batches, _summarise(pa.schema(fields)),
        f"conv_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", audit string, repaired_sha256 string")

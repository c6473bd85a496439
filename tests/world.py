"""A small input folder worked through record by record in plain Python, as a test oracle."""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict

import duckdb
from brute import (ENTITIES, FIELDS, WS, entity_of, flatten, frame, join_list, merged, reason)

from keyfold import specs as S

LOSSY = ("business", "user", "review", "photos", "tip")


def plain(value):
    """A value that compares equal to itself and to Spark's form of it."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return int(value) if isinstance(value, int) else str(value)


class _Text(str):
    """A number as it was written."""


def written(value):
    """Compact JSON text, numbers as they were written."""
    if isinstance(value, _Text):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{written(v)}" for k, v in sorted(value.items())) + "}"
    return json.dumps(value, ensure_ascii=False)


def with_number_text(text):
    return json.loads(text, parse_int=_Text, parse_float=_Text)


def uuid_of(*parts):
    h = hashlib.md5("\x1f".join(map(str, parts)).encode()).hexdigest()
    return "-".join((h[:8], h[8:12], h[12:16], h[16:20], h[20:]))


def table_rows(entity, doc, position):
    """Rows of the entity's table from one valid record."""
    s = S.SPECS[entity]
    if entity == "checkin":
        for day, hours in doc["time"].items():
            for hour, amount in (hours or {}).items():
                yield {"checkin_id": uuid_of("checkin", *position, day, hour), "day": day,
                       "business_id": doc["business_id"], "hour": hour, "amount": amount}
        return
    row = {}
    held = merged(doc) if entity == "business" else {}
    promoted = {p.flat_key: p for p in S.PROMOTED + S.DAY_COLUMNS}
    for column, kind in s.columns:
        value = doc.get(column)
        if column == "tip_id":
            value = uuid_of("tip", *position)
        elif column in ("friends", "elite", "categories"):
            value = join_list(value)
        elif entity == "business" and column in promoted:
            value = held.get(column, (None,))[0]
            if value is None and (column not in held or promoted[column].null_default):
                value = promoted[column].default
        elif value is None:
            value = s.defaults.get(column)
        row[column] = float(value) if kind == "double" and value is not None else value
    yield row


def untagged(line):
    """(tag, payload) of a feed line."""
    if ":" not in line:
        return None, None
    tag, payload = (part.strip(WS) for part in line.split(":", 1))
    return tag, payload.removesuffix("\\n").strip(WS)


def row_size(row):
    return sum(0 if v is None else len(v.encode()) if isinstance(v, str) else 1 if isinstance(v, bool)
               else 8 for v in row.values())


class World:
    def __init__(self, folder):
        table = lambda name, columns, order: duckdb.sql(
            f"SELECT {columns} FROM '{folder}/{name}.parquet' ORDER BY {order}").fetchall()
        texts = defaultdict(list)
        for archive, number, member, text in table(
                "dump_lines", "archive, member_no, member, text", "archive, member_no, line_no"):
            texts[archive, number, member].append(text)
        self.records = [  # (position, entity, text, refusal, document)
            ((archive, number, n), entity_of(member), piece)
            for (archive, number, member), lines in texts.items()
            for n, (piece, _) in enumerate(frame("".join(lines)), 1)]
        self.records = [(*r, *reason(r[1], r[2])) for r in self.records if r[1] in ENTITIES]
        self.valid = [(p, e, text, doc) for p, e, text, why, doc in self.records if why is None]
        self.rows = {e: [] for e in ENTITIES}  # (position, row) of every valid record
        for position, entity, _, doc in self.valid:
            self.rows[entity] += [(position, row) for row in table_rows(entity, doc, position)]
        self.feed = []  # (seq_no, line, tag, refusal, document)
        for seq, line in table("feed_lines", "seq_no, line", "arrived_at, seq_no"):
            tag, payload = untagged(line)
            why, doc = reason(tag, payload) if tag in ENTITIES else (None, None)
            self.feed.append((seq, line, tag, why, doc))
        self._load(table("load_runs", "load_id, archive, update_schema", "started_at, load_id"),
                   {a for a, in table("dump_members", "archive", "archive")})

    def _load(self, runs, known):
        self.tables = {e: {} for e in ENTITIES}  # key -> row that stands
        self.written = {e: defaultdict(list) for e in ENTITIES}  # key -> rows since the reset
        by_archive = defaultdict(list)
        for entity, rows in self.rows.items():
            for position, row in rows:
                by_archive[position[0]].append((position, entity, row))
        for _, archive, reset in runs:
            if archive not in known:
                continue
            if reset:
                for entity in ENTITIES:
                    self.tables[entity].clear()
                    self.written[entity].clear()
            for _, entity, row in sorted(by_archive[archive], key=lambda r: r[0]):
                key = self.key(entity, row)
                self.tables[entity][key] = row
                self.written[entity][key].append(row)

    @staticmethod
    def key(entity, row):
        return "\x1f".join(str(row[c]) for c in S.SPECS[entity].key)

    @staticmethod
    def version(entity, row):
        return tuple(plain(row[c]) for c in S.SPECS[entity].compared_columns)

    def partitions(self, entity):
        """(bytes, rows) by partition key."""
        sizes = defaultdict(lambda: [0, 0])
        for row in self.tables[entity].values():
            size = sizes[row[S.SPECS[entity].partition_key]]
            size[0] += row_size(row)
            size[1] += 1
        return sizes

    def flat(self):
        """(position, business_id, flat key, JSON text) of all business attributes."""
        for position, entity, text, doc in self.valid:
            if entity == "business":
                for key, (_, value) in flatten(with_number_text(text).get("attributes")).items():
                    yield *position, doc["business_id"], key, written(value)

    def refused(self):
        for (archive, member, n), entity, text, why, _ in self.records:
            if why:
                yield "dump", archive, member, n, entity, why, text
        for seq, line, tag, why, _ in self.feed:
            if tag is None or why:
                yield "feed", None, None, seq, tag or "", why or "untagged", line

    def unexpected(self):
        documents = [("dump", e, doc) for _, e, _, _, doc in self.records]
        documents += [("feed", tag, doc) for _, _, tag, _, doc in self.feed]
        for source, entity, doc in documents:
            if isinstance(doc, dict):
                for name in doc.keys() - {f for f, _ in FIELDS[entity]}:
                    yield source, entity, name

    def lost(self):
        for entity in LOSSY:
            s = S.SPECS[entity]
            for key, row in self.tables[entity].items():
                for c in set(s.column_names) - set(s.key) - {s.surrogate}:
                    empty = (None, plain(s.defaults.get(c)))
                    if plain(row[c]) in empty and any(
                            plain(old[c]) not in empty for old in self.written[entity][key]):
                        yield entity, key, c

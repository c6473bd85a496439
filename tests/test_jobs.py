"""Jobs over whole small tables against the same rules in plain Python."""

import os
from collections import Counter, defaultdict

import pytest
from brute import ENTITIES, join_list, merged
from world import World, plain, uuid_of, with_number_text, written

from keyfold import specs as S
from keyfold.plans import checks, records, reports


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def world(folder):
    return World(folder)


def grouped(rows, *columns):
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[c] for c in columns)].append(row)
    return out


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def json_extract(w):
    for p, entity, _, why, doc in w.records:
        if entity == "tip":
            own = doc if why is None else {}
            yield *p, *[own.get(c) for c in ("text", "date", "likes", "business_id", "user_id")], why is not None


def join_array(w):
    for p, entity, _, d in w.valid:
        if entity == "user":
            yield (*p, d["user_id"], join_list(d.get("friends")), join_list(d.get("elite")),
                   len(d.get("friends") or ()), len(d.get("elite") or ()))


def merge_maps(w):
    for p, entity, text, d in w.valid:
        if entity == "business":
            for key, (value, origin) in merged(with_number_text(text)).items():
                yield *p, d["business_id"], key, written(value), origin


def map_to_columns(w):
    columns = ["business_id", *[x.flat_key for x in S.PROMOTED], "categories", *S.DAYS]
    for p, row in w.rows["business"]:
        yield *p, *[row[c] for c in columns]


def explode_nested_map(w):
    for p, row in w.rows["checkin"]:
        yield *p, row["business_id"], row["day"], row["hour"], row["amount"]


def surrogate_id(w):
    for p, _ in w.rows["tip"]:
        yield *p, "tip", "", "", uuid_of("tip", *p)
    for p, row in w.rows["checkin"]:
        yield *p, "checkin", row["day"], row["hour"], row["checkin_id"]


def reject_reasons_summary(w):
    for (source, entity, why), n in Counter((r[0], r[4], r[5]) for r in w.refused()).items():
        yield source, entity, why, n


def unexpected_fields(w):
    for key, n in Counter(w.unexpected()).items():
        yield *key, n


def feed_entity_counts(w):
    for e in ENTITIES:
        own = [(line, why) for _, line, tag, why, _ in w.feed if tag == e]
        bad = sum(why is not None for _, why in own)
        yield e, len(own), len(own) - bad, bad, len({line for line, _ in own})


def duplicate_key_report(w):
    for e in ENTITIES:
        versions = defaultdict(list)
        for _, row in w.rows[e]:
            versions[w.key(e, row)].append(w.version(e, row))
        for key, own in versions.items():
            if len(own) > 1:
                yield e, key, len(own), len(set(own))


def business_key_versions(w):
    for (b,), rows in grouped(w.tables["business"].values(), "business_id").items():
        if len(rows) > 1:
            yield b, len(rows), *[len({r[c] for r in rows}) for c in ("name", "city", "postal_code")]


def tip_collisions(w):
    for key, rows in grouped([r for _, r in w.rows["tip"]], "user_id", "business_id").items():
        if len(rows) > 1:
            yield *key, len(rows), len({r["text"] for r in rows})


def checkin_slot_overwrites(w):
    for key, rows in grouped([r for _, r in w.rows["checkin"]], "business_id", "day", "hour").items():
        if len(rows) > 1:
            amounts = [r["amount"] for r in rows]
            kept = w.tables["checkin"].get("\x1f".join(key), {}).get("amount")
            yield (*key, len(rows), total(amounts),
                   max((a for a in amounts if a is not None), default=None), kept)


def checkin_weekday_hour(w):
    for key, rows in grouped(w.tables["checkin"].values(), "day", "hour").items():
        yield *key, len({r["business_id"] for r in rows}), total(r["amount"] for r in rows)


def checkin_totals(w):
    for (b,), rows in grouped(w.tables["checkin"].values(), "business_id").items():
        days = {d: total(r["amount"] for r in own) for (d,), own in grouped(rows, "day").items()}
        yield b, len(rows), total(days.values()), min(days, key=lambda d: (-(days[d] or 0), d))


def orphan_references(w):
    known = {"business_id": {r["business_id"] for r in w.tables["business"].values()},
             "user_id": {r["user_id"] for r in w.tables["user"].values()}}
    missing = Counter()
    for e in ("review", "tip", "checkin", "photos"):
        for row in w.tables[e].values():
            missing.update((e, c, row[c]) for c in known if c in row and row[c] not in known[c])
    for row in w.tables["user"].values():
        missing.update(("user", "friends", f) for f in row["friends"].split(",")
                       if f and f not in known["user_id"])
    for key, n in missing.items():
        yield *key, n


def attribute_key_census(w):
    found = defaultdict(list)
    for *_, key, text in w.flat():
        found[key].append(text)
    for key, texts in found.items():
        yield key, len(texts), texts.count("null"), key in reports.PROMOTED_ATTRIBUTES


def table_counts(w):
    for e in ENTITIES:
        yield e, S.SPECS[e].id_column, len(w.tables[e])


def partition_stats(w):
    for e in ENTITIES:
        sizes = [size for size, _ in w.partitions(e).values()]
        yield (e, len(w.tables[e]), len(sizes), min(sizes, default=None), max(sizes, default=None),
               sum(sizes) / len(sizes) if sizes else None)


def largest_partitions(w):
    for e in ENTITIES:
        order = sorted((-size, key, rows) for key, (size, rows) in w.partitions(e).items())
        for rank, (size, key, rows) in enumerate(order[:10], 1):
            yield e, rank, key, -size, rows


def table_sink(w):
    for e in ENTITIES:
        yield e, len(w.tables[e]), len(w.partitions(e))


def reload_idempotence(w):
    for e in ENTITIES:
        yield e, len(w.tables[e]), len(w.tables[e]), 0


def table_inspect(w):
    for e in ENTITIES:
        key = S.SPECS[e].key
        rows = sorted(w.tables[e].values(), key=lambda r: [r[c] for c in key])
        for rank, row in enumerate(rows[:30], 1):
            yield e, rank, w.key(e, row)


def test_estimates_and_quantiles_are_close(spark, folder, world):
    keys = {e: world.partitions(e) for e in ENTITIES}
    for table, estimate in checks.approx_partition_keys(spark, folder).collect():
        assert abs(estimate - len(keys[table])) <= 0.05 * len(keys[table])
    for table, q, size in checks.partition_size_quantiles(spark, folder).collect():
        sizes = sorted(n for n, _ in keys[table].values())
        assert size == sizes[max(0, -int(-q * len(sizes) // 1) - 1)]


def test_checked_records_are_parsed_where_they_are_read(spark, folder):
    stored = set(records.I.dump_records(spark, folder).inputFiles())
    assert set(records.I.checked_dump(spark, folder).inputFiles()) == stored


def test_lost_values_are_found_in_one_read_of_each_table(spark, folder):
    plan = reports.latest_null_overwrites(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in x and "spans_lines" in x for x in plan.splitlines()) == 5

"""Entity projections on small records written for the test."""

import json
import math
import re

from keyfold import specs as S
from keyfold.operators import normalize as N
from keyfold.operators.validate import check

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _rows(spark, entity, docs):
    df = spark.createDataFrame(
        [("t.tar.gz", 1, i + 1, entity, d) for i, d in enumerate(docs)],
        "archive string, member_no int, record_no long, entity string, json string",
    )
    out = N.normalize(check(df), entity).orderBy("record_no").drop(
        "archive", "member_no", "record_no").collect()
    return [r.asDict() for r in out]


def test_photos_keep_absent_and_empty_apart(spark):
    values = {"absent": "", "null": ', "%s": null', "empty": ', "%s": ""', "text": ', "%s": "\\u00fc"'}
    cases = [(c, l) for c in values for l in values]
    fill = lambda kind, name: values[kind] % name if "%s" in values[kind] else ""
    rows = _rows(spark, "photos", [
        f'{{"photo_id": "{c}-{l}", "business_id": "shop"{fill(l, "label")}{fill(c, "caption")}}}'
        for c, l in cases])
    want = {"absent": None, "null": None, "empty": "", "text": "ü"}
    assert [(r["photo_id"], r["caption"], r["label"]) for r in rows] == [
        (f"{c}-{l}", want[c], want[l]) for c, l in cases]


def test_business_all_columns(spark):
    doc = (
        '{"business_id": "B1", "name": "Cafe \\u00e9", "neighborhood": "", "address": "1 Main",'
        ' "city": "Town", "state": "ST", "postal_code": "00000", "latitude": 1.5,'
        ' "longitude": -2, "stars": 4.5, "review_count": 7, "is_open": 1,'
        ' "attributes": {"BusinessAcceptsCreditCards": true, "RestaurantsPriceRange2": 2,'
        ' "WiFi": "free", "BusinessParking": {"garage": false, "street": true,'
        ' "validated": false, "lot": true, "valet": false}, "BikeParking": true,'
        ' "Ambience": {"casual": true}},'
        ' "categories": ["Cafes", "Bakeries"],'
        ' "hours": {"Monday": "monday", "Tuesday": "9:00-17:00", "Sunday": "closed"}}'
    )
    (r,) = _rows(spark, "business", [doc])
    assert r["name"] == "Cafe é" and r["neighborhood"] == "" and r["postal_code"] == "00000"
    assert (r["latitude"], r["longitude"], r["stars"]) == (1.5, -2.0, 4.5)
    assert (r["review_count"], r["is_open"]) == (7, 1)
    assert r["businessacceptscreditcards"] is True and r["restaurantspricerange2"] == 2
    assert r["wifi"] == "free" and r["businessparking_street"] is True
    assert r["businessparking_garage"] is False and r["bikeparking"] is True
    assert r["categories"] == "Cafes,Bakeries"
    assert (r["monday"], r["tuesday"], r["wednesday"], r["sunday"]) == (
        "monday", "9:00-17:00", "", "closed")


def test_business_defaults(spark):
    (r,) = _rows(spark, "business", ['{"business_id": "B2", "name": "N",'
                                     ' "attributes": {"WiFi": null}}'])
    assert r["city"] == "None" and math.isnan(r["stars"]) and r["is_open"] == -1
    assert r["bikeparking"] is False and r["restaurantspricerange2"] is None
    assert r["wifi"] is None and r["monday"] == "" and r["categories"] == ""


def test_checkin_one_row_per_leaf(spark):
    rows = _rows(spark, "checkin", [
        '{"business_id": "B", "time": {"Thursday": {"1:00": 3, "13:00": 1},'
        ' "Friday": {"1:00": 2}, "Monday": {}}}',
        '{"business_id": "B", "time": {}}',
    ])
    assert sorted((r["day"], r["hour"], r["amount"]) for r in rows) == sorted([
        ("Friday", "1:00", 2), ("Thursday", "1:00", 3), ("Thursday", "13:00", 1)])
    assert all(UUID.match(r["checkin_id"]) for r in rows)
    assert len({r["checkin_id"] for r in rows}) == 3


def test_review_keeps_every_field_and_decodes_escapes(spark):
    full = {"review_id": "rév/9", "user_id": "guest", "business_id": "inn", "stars": 2,
            "date": "1999-12-31", "text": 'tab\t "quoted" \\ line\u2028', "useful": 70, "funny": 0,
            "cool": 41}
    rows = _rows(spark, "review", [json.dumps(full), json.dumps({**full, "stars": None})])
    assert rows == [full, {**full, "stars": None}]


def test_tip_defaults_and_id(spark):
    rows = _rows(spark, "tip", [
        '{"text": "t", "date": "2019-01-01", "likes": 0, "business_id": "b", "user_id": "u"}',
        '{"business_id": "b", "user_id": "u"}',
    ])
    assert (rows[0]["text"], rows[0]["likes"]) == ("t", 0)
    assert (rows[1]["text"], rows[1]["date"], rows[1]["likes"]) == ("None", "1111-11-11", -1)
    assert all(UUID.match(r["tip_id"]) for r in rows)


def test_user_columns_each_keep_their_own_value(spark):
    spec = S.SPECS["user"]
    full = {"user_id": "guest", "name": "Zoë, Jr", "yelping_since": "1987-06-05",
            "average_stars": 1.25, "friends": ["b", "a,c", "b"], "elite": [1999, None]}
    counters = [c for c, _ in spec.columns if c not in full]
    full |= {c: 1000 - 7 * i for i, c in enumerate(counters)}
    whole, bare = _rows(spark, "user", [json.dumps(full), '{"user_id": "new", "friends": null}'])
    assert whole == {**full, "friends": "b,a,c,b", "elite": "1999,null"}
    assert math.isnan(bare.pop("average_stars"))
    assert bare == {**dict.fromkeys(counters, -1), "user_id": "new", "name": "None",
                    "yelping_since": "None", "friends": "", "elite": ""}


def test_normalizers_need_no_shuffle(spark):
    df = spark.createDataFrame(
        [("t", 1, 1, "user", '{"user_id": "u"}')],
        "archive string, member_no int, record_no long, entity string, json string",
    )
    plan = N.normalize(check(df), "user")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan

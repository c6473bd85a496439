"""Refusal reasons, against a plain restatement of the rules."""

import brute
import pytest
from pyspark.sql import functions as F

from keyfold.operators.validate import check

# Made-up records for the test, one per rule, including deliberately broken JSON.
CASES = [
    ("photos", '{"business_id": "b1", "photo_id": "p1"}'),
    ("photos", "{'business_id': 'b1', 'photo_id': 'p1'}"),
    ("photos", '{"business_id": "b1", "photo_id": "p1",}'),
    ("photos", '{"business_id": "b1", "photo_id": "p1"}}'),
    ("photos", '{"business_id": "b1", "photo_id": "p1"}{"x": 1}'),
    ("photos", '{"business_id": "b1", "photo_id": "p1"},{"x": 1}]'),
    ("photos", '{"business_id": "b1", "photo_id": "p1"}]'),
    ("photos", '{"business_id": "b\tx", "photo_id": "p1"}'),
    ("photos", '["not", "an", "object"]'),
    ("photos", '{"business_id": null, "photo_id": "p1"}'),
    ("photos", '{"photo_id": "p1"}'),
    ("photos", '{"business_id": 7, "photo_id": "p1"}'),
    ("photos", '{"business_id": "b1", "photo_id": "p1", "caption": 3}'),
    ("review", '{"review_id": "r", "user_id": "u", "business_id": "b", "stars": 4.0, '
               '"date": "d", "text": "t", "useful": 1, "funny": 0, "cool": 0}'),
    ("review", '{"review_id": "r", "user_id": "u", "business_id": "b", "stars": "4", '
               '"date": "d", "text": "t", "useful": 1, "funny": 0, "cool": 0}'),
    ("review", '{"review_id": "r", "user_id": "u", "business_id": "b", "date": "d", '
               '"text": "t", "useful": 100000000000000000000, "funny": 0, "cool": 0}'),
    ("review", '{"review_id": "r", "user_id": "u", "business_id": "b", "date": "d", '
               '"text": "t", "useful": 1e3, "funny": 0, "cool": 0}'),
    ("review", '{"review_id": "r", "user_id": "u", "business_id": "b", "date": "d", '
               '"text": "t", "useful": -9223372036854775808, "funny": 0, "cool": 0, "x": 1}'),
    ("tip", '{"business_id": "b", "user_id": "u", "likes": 2.5}'),
    ("tip", '{"business_id": "b", "user_id": "u", "likes": NaN}'),
    ("user", '{"user_id": "u", "friends": ["a", null], "elite": [2010, null]}'),
    ("user", '{"user_id": "u", "friends": ["a", 1]}'),
    ("user", '{"user_id": "u", "elite": [2010, 2.5]}'),
    ("user", '{"user_id": "u", "average_stars": 4}'),
    ("checkin", '{"business_id": "b", "time": {"Monday": {"1:00": 2}, "Friday": {}}}'),
    ("checkin", '{"business_id": "b", "time": {"Monday": null}}'),
    ("checkin", '{"business_id": "b", "time": {"Monday": {"1:00": "2"}}}'),
    ("checkin", '{"business_id": "b", "time": "Monday 9:00"}'),
    ("checkin", '{"business_id": "b"}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"WiFi": "free", '
                 '"BusinessParking": {"garage": true}}, "hours": {"Monday": "9-5"}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"BikeParking": "True"}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"WiFi": 5, "wifi": "no"}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"wifi": 5, "WiFi": "no"}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"X": {"Y": {"wifi": 1}}}}'),
    ("business", '{"business_id": "b", "name": "n", "hours": {"Monday": 9}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": {"RestaurantsPriceRange2": '
                 '2.0}}'),
    ("business", '{"business_id": "b", "name": "n", "attributes": "none"}'),
    ("business", '{"business_id": "b", "name": "n", "categories": ["x", 1]}'),
    ("business", '{"business_id": "b", "name": 5}'),
]


def test_reasons_match_rules(spark):
    df = spark.createDataFrame(
        [(i, e, j) for i, (e, j) in enumerate(CASES)], "record_no long, entity string, json string"
    )
    got = {r.record_no: r.reason for r in check(df).collect()}
    for i, (entity, text) in enumerate(CASES):
        want, _ = brute.reason(entity, text)
        assert got[i] == want, (entity, text, got[i], want)


def test_fail_mode_stops_on_bad_record(spark):
    df = spark.createDataFrame([(1, "tip", "{oops")], "record_no long, entity string, json string")
    with pytest.raises(Exception, match="bad record"):
        check(df, on_error="fail").collect()

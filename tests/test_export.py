"""Tables written as an archive load back into the same rows."""

import json
import tarfile

import pytest

from keyfold import specs as S
from keyfold.operators import normalize as N
from keyfold.operators.validate import check
from keyfold.plans.export import export_archive
from keyfold.sources.archives import read_archives

REVIEW = {"review_id": "r", "user_id": "u", "business_id": "b", "date": "2020-01-02", "useful": 0,
          "funny": 1, "cool": 2}
# Made-up records, odd on purpose: quotes, line ends and braces in texts, nulls inside lists.
RECORDS = {
    "business": [
        '{"business_id": "b1", "name": "a \\"b\\" }\\n c", "latitude": 1e999, "longitude": -1.5e-7, "stars": 4.35,'
        ' "attributes": {"WiFi": null, "BikeParking": true, "BusinessParking": {"lot": true},'
        ' "RestaurantsPriceRange2": 2, "Other": 1}, "categories": ["x,y", null, ""],'
        ' "hours": {"Monday": "8:00-9:00", "Sunday": null}}',
        '{"business_id": "", "name": "", "city": "", "attributes": {"WiFi": "", "hours": {"x": 1}}}',
    ],
    "user": ['{"user_id": "u1", "friends": ["a", null, "b\\u0001"], "elite": [2010, null], "fans": 9223372036854775807}',
             '{"user_id": "u2", "name": "", "friends": [""], "average_stars": 3}'],
    "review": [json.dumps(REVIEW | {"text": "}\r\n\t\\   \U0001f600 \x00"}),
               json.dumps(REVIEW | {"review_id": "s", "stars": 5, "text": ""})],
    "tip": ['{"user_id": "u", "business_id": "b"}'],
    "checkin": ['{"business_id": "b", "time": {"Monday": {"1:00": 3, "2:00": null}, "": {"": 0}, "Friday": {}}}',
                '{"business_id": "c", "time": {"Monday": {"1:00": 1}}}'],
    "photos": ['{"business_id": "b", "photo_id": "p", "caption": ""}',
               '{"business_id": "b", "photo_id": "q", "label": "null"}'],
}


def tables(records):
    checked = check(records, on_error="fail")
    return {e: N.normalize(checked, e).select(*S.SPECS[e].column_names) for e in S.ENTITIES}


def rows(table, entity):
    return sorted(map(repr, table.select(*S.SPECS[entity].compared_columns).collect()))


@pytest.mark.parametrize("left_out", [(), S.ENTITIES])
def test_an_export_loads_into_the_same_rows(spark, tmp_path, left_out):
    given = [("a", i, e, n, e, text) for i, e in enumerate(S.ENTITIES) if e not in left_out
             for n, text in enumerate(RECORDS[e])]
    before = tables(spark.createDataFrame(
        given, "archive string, member_no int, member string, record_no bigint, entity string, json string"))
    path = f"{tmp_path}/new/export.tar.gz"
    written = export_archive(before, path)
    with tarfile.open(path) as tar:
        assert tar.getnames() == [f"{e}.json" for e in S.ENTITIES]
        lines = [(m.name[:-5], line) for m in tar for line in tar.extractfile(m).read().decode().split("\n")[:-1]]
    assert sorted(lines) == sorted((r["entity"], r["json"]) for r in written.collect())
    if not left_out:
        assert sorted(r["key_text"] for r in written.where("entity IN ('checkin', 'photos')").collect()) == [
            "b", "b\u001fp", "b\u001fq", "c"]
    after = tables(read_archives(spark, path))
    for entity in S.ENTITIES:
        assert rows(after[entity], entity) == rows(before[entity], entity)
        assert after[entity].isEmpty() == (entity in left_out)

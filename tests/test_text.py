"""Tags, payloads and entity names."""

from pyspark.sql import functions as F

from keyfold.functions.text import entity_from_path, untag


def test_untag(spark):
    # Made-up feed lines for the test, including damaged ones.
    lines = [
        ("review:{\"a\": 1}\\n", "review", '{"a": 1}'),
        (" \ttip\t : {\"x\": \"a:b\"} ", "tip", '{"x": "a:b"}'),
        ("Review:{}", "Review", "{}"),
        ("no colon here", None, None),
        ("", None, None),
        ("user:{\"a\": 1}\\n\\n", "user", '{"a": 1}\\n'),
        (":{}", "", "{}"),
    ]
    df = spark.createDataFrame([(x,) for x, _, _ in lines], "line string")
    got = df.select(untag(F.col("line")).alias("t")).collect()
    assert [(r.t.tag, r.t.payload) for r in got] == [(t, p) for _, t, p in lines]


def test_entity_from_path(spark):
    cases = [("export/tip.json", "tip"), ("export/2026/tip.json.bak", "tip.json.bak"),
             ("export/", ""), ("Photos.json", "Photos"), ("a/b.json.json", "b.json")]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = [r.e for r in df.select(entity_from_path(F.col("p")).alias("e")).collect()]
    assert got == [e for _, e in cases]

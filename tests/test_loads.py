"""The load job against the declarative load plan, and a report against pandas."""

import math

from keyfold import specs as S
from keyfold.plans import job, loads, reports


def test_job_tables_equal_plan(spark, small_dir):
    store, report = job.load_all(spark, small_dir)
    for e in S.ENTITIES:
        cols = list(S.SPECS[e].compared_columns)
        a = store.read(e).select(*cols)
        b = loads.final_table(spark, small_dir, e).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, e
    cols = ["load_id", "table_name", "status", "read", "bad", "rows_after"]
    assert sorted(map(tuple, report.select(*cols).collect())) == sorted(
        map(tuple, loads.load_report(spark, small_dir).select(*cols).collect()))


def test_job_resume_changes_nothing(spark, small_dir):
    store, first = job.load_all(spark, small_dir)
    before = {e: store.read(e).count() for e in S.ENTITIES}
    _, again = job.load_all(spark, small_dir)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert before == {e: store.read(e).count() for e in S.ENTITIES}


def test_rating_by_city_against_pandas(spark, small_dir):
    biz = loads.final_table(spark, small_dir, "business").toPandas()
    want = {}
    for (state, city), g in biz.groupby(["state", "city"]):
        stars = [s for s in g.stars if not math.isnan(s)]
        want[(state, city)] = (
            g.business_id.nunique(), g[g.is_open == 1].business_id.nunique(),
            sum(stars) / len(stars) if stars else None, len(stars),
            int(g.review_count[g.review_count >= 0].sum()),
        )
    got = {(r.state, r.city): (r.businesses, r.open, r.mean_stars, r.rated, r.reviews)
           for r in reports.business_rating_by_city(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, (b, o, m, n, rv) in want.items():
        gb, go, gm, gn, grv = got[k]
        assert (gb, go, gn, grv) == (b, o, n, rv)
        assert (gm is None and m is None) or abs(gm - m) < 1e-9


def test_upsert_collapses_repeated_keys_before_the_shuffle(spark, small_dir):
    plan = loads.final_table(spark, small_dir, "photos")._jdf.queryExecution() \
        .executedPlan().toString()
    lines = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    limits = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(business_id" in ln]
    # a limit above the key exchange (final) and one below it (partial, map side)
    assert exchanges and any(i < exchanges[0] for i in limits) and any(
        i > exchanges[0] for i in limits)


def test_review_volume_against_pandas(spark, small_dir):
    rev = loads.final_table(spark, small_dir, "review").toPandas()
    rev["month"] = rev["date"].str[:7]
    want = {}
    for (b, m), g in rev.groupby(["business_id", "month"]):
        stars = g["stars"].dropna()
        want[(b, m)] = (len(g), len(stars), float(stars.mean()) if len(stars) else None)
    got = {(r.business_id, r.month): (r.reviews, r.rated, r.mean_stars)
           for r in reports.review_volume_by_business(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, rated, mean) in want.items():
        gn, grated, gmean = got[k]
        assert (gn, grated) == (n, rated)
        assert (gmean is None and mean is None) or abs(gmean - mean) < 1e-9

"""Reports that expose what keyed replacement hides: repeated keys, collisions,
overwritten slots, lost values, rolled-back backfills, orphans and attribute keys.

Hot keys are expected (one business may be named by a large share of all records), so
every report aggregates before it joins: references are first counted per id with
map-side partial aggregation, and per-key comparisons use min/max aggregates rather
than pairing rows within a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.operators.upsert import key_text
from keyfold.plans import inputs as I
from keyfold.plans import loads as L
from keyfold.plans import records as R

PROMOTED_ATTRIBUTES = tuple(p.flat_key for p in S.PROMOTED)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys held by several records, and how many distinct versions they carry."""
    frames = []
    for e in S.ENTITIES:
        s = S.SPECS[e]
        rows = I.entity_rows(spark, data_dir, e)
        frames.append(
            rows.groupBy(*s.key)
            .agg(
                F.count(F.lit(1)).alias("occurrences"),
                F.count_distinct(F.struct(*s.compared_columns)).alias("versions"),
            )
            .where(F.col("occurrences") >= 2)
            .select(F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
                    "occurrences", "versions")
        )
    return L.union_all(frames)


def business_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses holding several rows because a key column other than the id changed."""
    biz = L.final_table(spark, data_dir, "business")
    return (
        biz.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct("postal_code").alias("postal_codes"),
        )
        .where(F.col("rows") >= 2)
    )


def tip_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who tipped one business more than once (the tip key keeps one)."""
    tips = I.entity_rows(spark, data_dir, "tip")
    return (
        tips.groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).alias("tips"), F.count_distinct("text").alias("distinct_texts"))
        .where(F.col("tips") >= 2)
    )


def checkin_slot_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in slots written by several documents, with the amount the table kept."""
    slots = I.entity_rows(spark, data_dir, "checkin")
    key = ["business_id", "day", "hour"]
    repeated = (
        slots.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
        )
        .where(F.col("occurrences") >= 2)
    )
    kept = L.final_table(spark, data_dir, "checkin").select(
        *key, F.col("amount").alias("kept_amount")
    )
    return repeated.join(kept, key, "left").select(
        *key, "occurrences", F.col("amount_sum").cast("bigint").alias("amount_sum"),
        "amount_max", "kept_amount",
    )


def checkin_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per weekday and hour over all businesses in the loaded table."""
    return L.final_table(spark, data_dir, "checkin").groupBy("day", "hour").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: busy slots, total check-ins and the busiest day."""
    t = L.final_table(spark, data_dir, "checkin")
    per_day = t.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("slots"), F.sum("amount").alias("amount")
    )
    return per_day.groupBy("business_id").agg(
        F.sum("slots").cast("bigint").alias("slots"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        # busiest: largest amount, ties by day text ascending
        F.min(
            F.struct(F.coalesce(-F.col("amount"), F.lit(0)).alias("neg"), F.col("day"))
        )["day"].alias("busiest_day"),
    )


def _missing(refs: DataFrame, table: str, column: str, targets: DataFrame) -> DataFrame:
    counted = refs.groupBy(F.col("ref").alias("missing_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.join(targets, counted["missing_id"] == targets["id"], "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("ref_column"),
        "missing_id", "rows",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in loaded rows that point at businesses or users the tables do not hold."""
    t = L.final_tables(spark, data_dir)
    businesses = t["business"].select(F.col("business_id").alias("id")).distinct()
    users = t["user"].select(F.col("user_id").alias("id")).distinct()
    frames = [
        _missing(t[name].select(F.col("business_id").alias("ref")), name, "business_id",
                 businesses)
        for name in ("review", "tip", "checkin", "photos")
    ]
    frames += [
        _missing(t[name].select(F.col("user_id").alias("ref")), name, "user_id", users)
        for name in ("review", "tip")
    ]
    friends = t["user"].select(F.explode(F.split("friends", ",")).alias("ref")).where(
        F.col("ref") != ""
    )
    frames.append(_missing(friends, "user", "friends", users))
    return L.union_all(frames)


def attribute_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened attribute keys: how many businesses hold them, how many hold null."""
    flat = R.flatten_rows(spark, data_dir)
    return flat.groupBy("flat_key").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("value_json") == "null").alias("null_values"),
    ).withColumn("promoted", F.col("flat_key").isin(*PROMOTED_ATTRIBUTES))


def _lossy_columns(entity: str) -> list[tuple[str, str, object]]:
    """Non-key columns whose default is NULL or a sentinel: (column, type, default)."""
    s = S.SPECS[entity]
    out = []
    for c, t in s.columns:
        if c in s.key or c == s.surrogate:
            continue
        out.append((c, t, s.defaults.get(c)))
    return out


def latest_null_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose surviving row holds no value where an earlier row of the same key, written
    after the last reset, held a real one.  NULL and a column's default both are no value."""
    frames = []
    for e in ("business", "user", "review", "photos", "tip"):
        s = S.SPECS[e]
        cols = _lossy_columns(e)

        def real(c: str, kind: str, default: object) -> Column:
            held = F.col(c).isNotNull()
            return held if default is None else held & ~F.col(c).eqNullSafe(F.lit(default).cast(kind))

        # a bit for each column that holds a real value, so that no other values are shuffled
        held = reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(real(*x), F.lit(1 << i)).otherwise(0) for i, x in enumerate(cols)])
        found = I.loaded_rows(spark, data_dir, e).where(F.col("epoch") == F.col("final_epoch")).select(
            *s.key, *L.ORDER, held.alias("_held")).groupBy(*s.key).agg(
            F.max_by("_held", F.struct(*L.ORDER)).alias("_last"), F.bit_or("_held").alias("_ever"))
        # what the surviving row lacks can only have come from an earlier one
        lost = F.col("_ever").bitwiseAND(F.bitwise_not("_last"))
        frames.append(found.where(lost != 0).select(
            F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
            F.explode(F.array_compact(F.array(*[
                F.when(lost.bitwiseAND(F.lit(1 << i)) != 0, F.lit(x[0])) for i, x in enumerate(cols)
            ]))).alias("column_name")))
    return L.union_all(frames)


def export_date(archive: Column) -> Column:
    """The first YYYY-MM-DD in an archive's name, NULL if it is missing or no date."""
    found = F.regexp_extract(archive, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date")


def backfill_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose surviving row came from an older export loaded after a newer one."""
    frames = []
    for e in S.ENTITIES:
        s = S.SPECS[e]
        rows = I.loaded_rows(spark, data_dir, e).where(F.col("epoch") == F.col("final_epoch"))
        holders = rows.groupBy(*s.key, "archive").agg(F.lit(1).alias("_x")).select(
            *s.key, "archive", export_date(F.col("archive")).alias("d")
        )
        newest = holders.groupBy(*s.key).agg(
            F.min(
                F.struct(F.datediff(F.lit("9999-12-31"), F.col("d")).alias("age"),
                         F.col("archive"))
            ).alias("_n")
        )
        survivors = L.surviving_rows(spark, data_dir, e).select(
            *s.key, F.col("archive").alias("kept_archive")
        )
        joined = survivors.join(newest, list(s.key))
        frames.append(
            joined.where(
                export_date(F.col("kept_archive")) < export_date(F.col("_n.archive"))
            ).select(
                F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
                "kept_archive", F.col("_n.archive").alias("newest_archive"),
            )
        )
    return L.union_all(frames)


def reload_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: row counts of two states and rows present in one but not the other,
    from the versions of the rows in each."""
    frames = []
    for e in S.ENTITIES:
        both = before[e].select("version", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
            after[e].select("version", F.lit(0).alias("b"), F.lit(1).alias("a")))
        rows = both.groupBy("version").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
        frames.append(rows.agg(F.lit(e).alias("table_name"), *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in (
                ("rows_before", F.col("b")), ("rows_after", F.col("a")),
                ("changed_rows", F.abs(F.col("b") - F.col("a"))))]))
    return reduce(lambda x, y: x.unionByName(y), frames)


def business_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and city of the loaded business table: businesses, how many are open,
    the mean star rating and the total review count.

    Sentinels are masked first: a NaN rating or a -1 count means "not given" and is
    left out rather than averaged or summed; 'None' cities stay a group of their own.
    """
    biz = L.final_table(spark, data_dir, "business")
    stars = F.when(~F.isnan("stars"), F.col("stars"))
    reviews = F.when(F.col("review_count") >= 0, F.col("review_count"))
    return biz.groupBy("state", "city").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct(F.when(F.col("is_open") == 1, F.col("business_id"))).alias("open"),
        F.avg(stars).alias("mean_stars"),
        F.count(stars).alias("rated"),
        F.coalesce(F.sum(reviews), F.lit(0)).cast("bigint").alias("reviews"),
    )


def review_volume_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per business and month of the loaded review table, with their mean stars,
    to follow busy businesses over time.

    The month is the first seven characters of the review date as written (dates stay
    text); reviews without stars count but do not enter the mean.  Counting per
    (business, month) aggregates map-side first, so a business named by a large share
    of all reviews is pre-counted in every task before the shuffle."""
    reviews = L.final_table(spark, data_dir, "review")
    return reviews.groupBy("business_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.avg("stars").alias("mean_stars"),
    )

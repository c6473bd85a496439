"""Tables for analysts, joined and followed over time from the loaded records.

One business may be named by a large share of all rows, so figures are counted per
business before they are brought together.  Reviews are joined to their business row by
row; there adaptive execution splits the partitions of a hot business.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.operators.upsert import latest_per_key
from keyfold.plans import inputs as I
from keyfold.plans import loads as L
from keyfold.plans.reports import export_date


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's periods without change, from every dated export.

    An export holds one standing record per business, its last.  A period ends where the
    next one begins; the last period is open (valid_to is NULL)."""
    columns = S.BUSINESS.column_names
    rows = I.entity_rows(spark, data_dir, "business").withColumn(
        "valid_from", export_date(F.col("archive"))).where(F.col("valid_from").isNotNull())
    standing = latest_per_key(
        rows, ("business_id", "valid_from"), ("archive", "member_no", "record_no"))
    by_date = Window.partitionBy("business_id").orderBy("valid_from")
    before = F.lag(F.struct(*columns)).over(by_date)
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in columns])
    changed = standing.withColumn("_before", before).where(F.col("_before").isNull() | ~same)
    return changed.select(
        "business_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"),
        *columns[1:])


def current_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row written last of every business; a renamed or moved one has several."""
    return latest_per_key(
        L.surviving_rows(spark, data_dir, "business"), ("business_id",), L.ORDER)


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded reviews, tips, check-ins and photos of every business beside its own
    listed figures; a business known only from such rows has NULL in the listed ones."""

    def per_business(entity: str, *figures) -> DataFrame:
        return L.final_table(spark, data_dir, entity).groupBy("business_id").agg(*figures)

    listed = current_businesses(spark, data_dir).select(
        "business_id", "name", "city", "state",
        F.when(~F.isnan("stars"), F.col("stars")).alias("listed_stars"),
        F.when(F.col("review_count") != -1, F.col("review_count")).alias("listed_reviews"))
    rows = F.count(F.lit(1))
    parts = [
        listed,
        per_business("review", rows.alias("reviews"), F.avg("stars").alias("mean_stars")),
        per_business("tip", rows.alias("tips")),
        per_business("checkin", F.sum("amount").alias("checkins")),
        per_business("photos", rows.alias("photos")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # every column comes from one row of one part, so max() only picks it
    found = together.groupBy("business_id").agg(
        *[F.max(c).alias(c) for c in together.columns if c != "business_id"])
    return found.select(
        "business_id", "name", "city", "state", "listed_stars", "listed_reviews",
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_stars",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tips", "checkins", "photos")])


def review_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded review with the current row of its business and with its author."""
    business = current_businesses(spark, data_dir).select(
        "business_id", F.col("name").alias("business_name"), "city", "state", "categories")
    user = L.final_table(spark, data_dir, "user").select(
        "user_id", F.col("name").alias("user_name"),
        F.col("average_stars").alias("user_average_stars"))
    return (
        L.final_table(spark, data_dir, "review")
        .join(business, "business_id", "left").join(user, "user_id", "left")
        .select(*S.REVIEW.column_names, "business_name", "city", "state", "categories",
                "user_name", "user_average_stars")
    )

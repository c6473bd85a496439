"""The stored tables written back as an export: an archive that loads into the same rows.

Each record has the shape in which exports bring it, so what a table keeps flat returns to its
nested place.  A NaN has no JSON form and is left out, as loading puts it back.  Where loading
tells an absent value from a null one, so does the record.  Generated ids and anything that the
tables never held are not restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.operators.upsert import key_text
from keyfold.plans import job
from keyfold.plans.loads import union_all
from keyfold.session import work_dir
from keyfold.sources.archive_writer import write_archive

#: Business attributes as exports name them; those of parking lie in an object of their own.
ATTRIBUTES = ("BusinessAcceptsCreditCards", "RestaurantsPriceRange2", "WiFi", "BikeParking")
PARKING = ("garage", "street", "validated", "lot", "valet")


def _object(fields: dict[str, Column]) -> Column:
    """JSON text of an object from the texts of its fields; a NULL text leaves a field out."""
    texts = [F.concat(F.lit(f'"{name}":'), text) for name, text in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *texts), F.lit("}"))


def _value(name: str, kind: str) -> Column:
    value = F.col(name)
    if kind == "double":  # JSON has no word for infinity, but numbers beyond every double
        return F.when(~F.isnan(value), F.replace(value.cast("string"), F.lit("Infinity"), F.lit("1e999")))
    return F.to_json(value.cast("variant"))


def _list(name: str) -> Column:
    """A list that the table keeps joined with commas."""
    return F.when(F.col(name) == "", F.lit("[]")).otherwise(F.to_json(F.split(name, ",")))


def _null_or_text(name: str) -> Column:
    """Text whose absence loads as '' and whose null as NULL."""
    return F.when(F.col(name).isNull(), "null").when(F.col(name) != "", _value(name, "string"))


def _business(values: dict[str, Column]) -> dict[str, Column]:
    attributes = {a: values[a.lower()] for a in ATTRIBUTES} | {
        "WiFi": _null_or_text("wifi"),
        "BusinessParking": _object({p: values[f"businessparking_{p}"] for p in PARKING})}
    return {f: values[f] for f in S.BUSINESS.field_names if f in values} | {
        "attributes": _object(attributes), "categories": _list("categories"),
        "hours": _object({d.capitalize(): _null_or_text(d) for d in S.DAYS})}


def _records(entity: str, rows: DataFrame) -> DataFrame:
    s = S.SPECS[entity]
    values = {c: _value(c, t) for c, t in s.columns if c != s.surrogate}
    if entity == "business":
        values = _business(values)
    elif entity == "user":
        # elite years are joined numbers and nulls, which is how JSON writes them too
        values |= {"friends": _list("friends"), "elite": F.concat(F.lit("["), "elite", F.lit("]"))}
    return rows.select(F.lit(entity).alias("entity"), key_text(entity).alias("key_text"),
                       _object(values).alias("json"))


def _checkin_records(rows: DataFrame) -> DataFrame:
    """One record for each business, with its days and their hours."""
    days = rows.groupBy("business_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "amount"))).alias("hours"))
    whole = days.groupBy("business_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "hours"))).alias("time"))
    return whole.select(F.lit("checkin").alias("entity"), F.col("business_id").alias("key_text"),
                        F.to_json(F.struct("business_id", "time")).alias("json"))


def export_records(tables: dict[str, DataFrame]) -> DataFrame:
    """(entity, key_text, json) of every record that the six tables give, each on one line."""
    return union_all([
        _checkin_records(rows) if entity == "checkin" else _records(entity, rows)
        for entity, rows in tables.items()])


def export_archive(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the tables as the gzip tar archive `path`; returns the records in it."""
    records = export_records(tables)
    spark = records.sparkSession
    # written once, so that the archive and the returned rows are the same
    kept = work_dir(spark, "export-records")
    records.write.parquet(kept)
    records = spark.read.schema(records.schema).parquet(kept)
    write_archive(records.select(F.concat("entity", F.lit(".json")).alias("member"), "json"), path,
                  [f"{e}.json" for e in S.ENTITIES])
    return records


def export_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Run all load requests and write their six tables as an archive in the input format, to
    `path` or a new folder of the shared work folder; returns the records written."""
    store, _ = job.load_all(spark, data_dir)
    store.compact()
    return export_archive({e: store.read(e) for e in S.ENTITIES},
                          path or f"{work_dir(spark, 'export')}/tables.tar.gz")

"""Export both document collections for external consumers that read them by path and format only."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.plans.audit.documents import get_audit_collection, build_audit_documents
from shelfmark.plans.audit.lines import typed_history
from shelfmark.plans.price_areas.queries import (
    SNAPSHOT_DAY,
    price_area_snapshot_as_of,
    price_area_snapshot_load,
)
from shelfmark.plans.price_areas.snapshot import open_price_area_collection
from shelfmark.sources.files import escape_glob
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.stored import Options

CONSUMER_JSON_OPTIONS = {
    "compression": "gzip",
    "ignoreNullFields": "false",
    "dateFormat": "dd.MM.yyyy",
}


def export_collections(
    spark: SparkSession,
    source: str,
    price_areas: str,
    audit: str,
    format: str = "json",
    options: Options = None,
) -> None:
    """Overwrite the priceArea collection in the `price_areas` folder and append the audit documents to `audit`."""
    price_area_snapshot_load(spark, source, price_areas, format, options)
    get_audit_collection(spark, audit, format, options).append(
        build_audit_documents(typed_history(spark, source))
    )


def collections_consumer_export(
    spark: SparkSession,
    source: str,
    price_areas: str | None = None,
    audit: str | None = None,
    options: Options = None,
    since: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export both collections as compressed JSON Lines, then read the files back and return summary counts.

    A missing priceArea collection is initialized with the snapshot as of `since` and then overwritten.
    """
    price_areas = price_areas or create_scratch_folder(spark)
    audit = audit or create_scratch_folder(spark)
    options = {**CONSUMER_JSON_OPTIONS, **(options or {})}
    if not (
        collection := open_price_area_collection(spark, price_areas, "json", options)
    ).exists():
        collection.replace(
            price_area_snapshot_as_of(spark, source, since), by_slice=True
        )
    export_collections(spark, source, price_areas, audit, "json", options)
    price_area_summary = _summarize_export(
        spark, price_areas, "priceArea", "retailSection"
    )
    return price_area_summary.unionByName(
        _summarize_export(spark, audit, "priceChangeAudit", "auditEvents")
    )


def _summarize_export(
    spark: SparkSession, folder: str, collection: str, array_field: str
) -> DataFrame:
    """Count documents, array elements and explicit nulls per price area and day, using only the raw JSON text."""
    documents = spark.read.text(escape_glob(folder)).select(
        F.from_json("value", "map<string, string>").alias("field")
    )
    return documents.groupBy(
        F.lit(collection).alias("collection"),
        F.get_json_object("field._id", "$.priceAreaId").alias("priceAreaId"),
        F.get_json_object("field._id", "$.exportTimeStamp").alias("export_day"),
    ).agg(
        F.count("*").alias("documents"),
        F.sum(F.json_array_length(f"field.{array_field}")).alias("elements"),
        F.sum(F.size("field") - F.size(F.array_compact(F.map_values("field")))).alias(
            "null_fields"
        ),
    )

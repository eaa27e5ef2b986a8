"""Tests of the output that downstream consumers read directly by path or table name."""

import gzip
import json

from shelfmark.plans import exports
from shelfmark.plans.exports_sql import EXPORTED_COLLECTIONS
from shelfmark.plans.price_areas import queries
from shelfmark.plans.price_areas.sql import PRICE_AREA_DOCUMENTS
from tests.compare import assert_matches_sql


def test_export_contains_only_current_documents_and_applies_write_options(
    spark, source, tmp_path
):
    result_df = exports.collections_consumer_export(
        spark, source, f"{tmp_path}/areas", f"{tmp_path}/audit"
    )
    assert_matches_sql(result_df, source, EXPORTED_COLLECTIONS)
    json_lines = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("audit/part=*/part-*.json.gz")
    )
    assert list(
        map(
            len,
            json.loads(json_lines.splitlines()[0])["_id"]["exportTimeStamp"].split("."),
        )
    ) == [2, 2, 4]


def test_direct_parquet_read_returns_single_snapshot_after_upsert_and_reload(
    spark, odd_tables, tmp_path
):
    for job in (queries.price_area_collection_upsert, queries.price_area_snapshot_load):
        job(spark, odd_tables, str(tmp_path))
        assert_matches_sql(
            spark.read.parquet(str(tmp_path)).drop("part", "slice"),
            odd_tables,
            PRICE_AREA_DOCUMENTS,
        )

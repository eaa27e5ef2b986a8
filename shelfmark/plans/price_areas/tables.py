"""Readers and joins for the five versioned store dimension tables."""

from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.joins import hint_sort_merge_join
from shelfmark.operators.partitions import (
    count_rows,
    is_large,
    repartition_by_count,
    repartition_if_large,
)
from shelfmark.operators.versions import filter_current_versions, filter_versions_as_of
from shelfmark.sources.tables import read_tables

STORE_ID = "facility_integration_id"
TABLE_NAMES = (
    "retail_store",
    "retail_store_section_price_area",
    "facility_address",
    "facility",
    "facility_department_section",
)


class StoreTables(NamedTuple):
    """The store dimension tables, with the store ID column name normalized to `STORE_ID`."""

    stores: DataFrame
    assignments: DataFrame
    addresses: DataFrame
    facilities: DataFrame
    sections: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Self:
        """Read all versions of each table by name from a namespace or directory."""
        return cls(*read_versions(spark, source, *TABLE_NAMES))

    def live(self) -> Self:
        """Filter each table to its current, non-deleted versions."""
        return self._make(
            _drop_version_columns(filter_current_versions(table)) for table in self
        )

    def in_force(self, as_of_date: date) -> Self:
        """Filter each table to the versions valid on `as_of_date`."""
        return self._make(
            _drop_version_columns(filter_versions_as_of(table, as_of_date))
            for table in self
        )


def read_versions(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read all versions of the named store tables, normalizing the store ID column name to `STORE_ID`."""
    tables = read_tables(spark, source, *names)
    return [
        table.withColumnRenamed("aci_facility_integration_id", STORE_ID)
        for table in tables
    ]


def read_live(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read the current, non-deleted versions of the named store tables."""
    return [
        _drop_version_columns(filter_current_versions(table))
        for table in read_versions(spark, source, *names)
    ]


def _drop_version_columns(df: DataFrame) -> DataFrame:
    return df.drop(
        "dw_current_version_ind",
        "dw_logical_delete_ind",
        "dw_valid_from",
        "dw_valid_to",
    )


def stores_with_rog(stores: DataFrame) -> DataFrame:
    """Filter to stores with an operating group, since only those can belong to a price area."""
    return stores.where("rog_id IS NOT NULL").select(
        STORE_ID, "rog_id", "facility_nbr", "banner_nm", "division_id"
    )


def join_facilities(stores: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join stores to facilities on store ID and division to add the facility name."""
    return stores.join(
        facilities.select(STORE_ID, "division_id", "facility_nm"),
        [STORE_ID, "division_id"],
    )


def join_addresses(stores: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join stores to their addresses, producing one row per store and address."""
    address_cols = [
        "address_line1_txt",
        "address_line2_txt",
        "city_nm",
        "state_cd",
        "country_cd",
        "postal_zone_cd",
    ]
    return stores.join(
        addresses.select(STORE_ID, *address_cols, "latitude_dgr", "longitude_dgr"),
        STORE_ID,
    )


def count_section_rows(assignments: DataFrame, sections: DataFrame) -> int:
    """Return the combined row count of the two largest store tables, used to size snapshot shuffles."""
    return count_rows(assignments, sections)


def join_sections(
    assignments: DataFrame, sections: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Join assignments to sections, producing one row per assignment and store department carrying the section.

    Neither side is broadcast: both have a row per store and section, and are much larger in memory than on disk.
    For the same reason, the number of partitions is based on the row count. Pass a precomputed `count_section_rows`
    result as `row_count` to avoid counting again.
    """
    return _match_sections(assignments, sections, "inner", row_count)


def _match_sections(
    assignments: DataFrame, sections: DataFrame, how: str, row_count: int | None = None
) -> DataFrame:
    join_keys = [STORE_ID, "section_cd"]
    row_count = (
        count_section_rows(assignments, sections) if row_count is None else row_count
    )
    join_inputs = assignments.select(*join_keys, "price_area_cd"), sections.select(
        *join_keys
    )
    assigned_sections, carried_sections = (
        repartition_if_large(df, row_count, *join_keys) for df in join_inputs
    )
    return assigned_sections.join(
        hint_sort_merge_join(carried_sections), join_keys, how
    )


def join_price_areas(stores: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join stores to their price-area assignments."""
    return stores.join(assignments, STORE_ID)


def build_store_profiles(tables: StoreTables) -> DataFrame:
    """Return publishable stores with their facility name and address.

    Large inputs use sort-merge joins with bounded partition sizes. Otherwise Spark would plan the joins based on the
    much smaller compressed size.
    """
    row_count = count_rows(tables.stores, tables.facilities, tables.addresses)
    join_keys = [STORE_ID, "division_id"]

    def prepare_join(df: DataFrame, *keys: str) -> DataFrame:
        return (
            hint_sort_merge_join(repartition_by_count(df, row_count, *keys))
            if is_large(row_count)
            else df
        )

    named_stores = join_facilities(
        prepare_join(stores_with_rog(tables.stores), *join_keys),
        prepare_join(tables.facilities, *join_keys),
    )
    return join_addresses(
        prepare_join(named_stores, STORE_ID), prepare_join(tables.addresses, STORE_ID)
    )


def get_carried_assignments(tables: StoreTables) -> DataFrame:
    """Return the distinct assignments for sections that the store carries."""
    return _match_sections(tables.assignments, tables.sections, "left_semi").distinct()

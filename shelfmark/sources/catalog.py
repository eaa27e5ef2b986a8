"""Catalog tables that SQL users can query and modify between job runs."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.files import Folder, empty_dataframe
from shelfmark.sources.stored import StoredTable


@dataclass(frozen=True)
class CatalogTable:
    """An unpartitioned table ``namespace.name``, created on the first call to `replace` or `clear`.

    Overwrites are atomic: data is written to a new directory in the namespace, then the table location is updated.
    Readers see either the old or the new version, a failed write leaves the table unchanged, and no files are deleted.
    """

    spark: SparkSession
    name: str
    schema: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, refreshing it first to pick up external changes."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        version_path = f"{self._versions().uri}/{uuid4().hex}"
        table_exists = self.exists()
        df.write.save(
            version_path,
            (
                self._details("TABLE", self.name)["Provider"]
                if table_exists
                else "parquet"
            ),
        )
        create_ddl = f"CREATE TABLE IDENTIFIER(:name) ({self.schema}) USING parquet"
        ddl = "ALTER TABLE IDENTIFIER(:name) SET" if table_exists else create_ddl
        location = version_path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"{ddl} LOCATION '{location}'", {"name": self.name})

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table, which must already exist."""
        df.select(*self.read().columns).write.insertInto(self.name)

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.replace(empty_dataframe(self.spark, self.schema))

    def superseded(self) -> list[str]:
        """Return the paths of previous table versions, which the table's owner may delete."""
        versions_dir = self._versions()
        current_location = self._details("TABLE", self.name)["Location"]
        return [
            f"{versions_dir.path}/{name}"
            for name in versions_dir.names()
            if not current_location.endswith(name)
        ]

    def _versions(self) -> Folder:
        namespace, _, table = self.name.rpartition(".")
        location = self._details(
            "NAMESPACE", namespace or self.spark.catalog.currentDatabase()
        )["Location"]
        return Folder(self.spark, f"{location}/{table}.versions")

    def _details(self, object_type: str, name: str) -> dict[str, str]:
        details_df = self.spark.sql(
            f"DESCRIBE {object_type} EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        return {row[0]: row[1] for row in details_df.collect()}


def open_table(
    spark: SparkSession, name_or_path: str, schema: str
) -> CatalogTable | StoredTable:
    """Return a path-based `StoredTable` if `name_or_path` contains a slash, otherwise a `CatalogTable`."""
    return (StoredTable if "/" in name_or_path else CatalogTable)(
        spark, name_or_path, schema
    )

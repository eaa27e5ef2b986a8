"""Machine learning jobs over a source's tables. Predictive jobs train on data before `cutoff` and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.models import file_ranker, new_price, rejection, segments
from shelfmark.plans.price_areas.tables import read_live
from shelfmark.sources.schemas import LINES_TABLE
from shelfmark.sources.tables import read_table, read_tables

CUTOFF = date(2024, 10, 1)


def issue_file_ranker(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the file most likely to need changing for each new issue, based on past fixes."""
    return file_ranker.predict_files(
        *read_tables(spark, source, "issues", "source_files", "repo_hints"), cutoff
    )


def change_rejection_model(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the rejection probability of each newly submitted change, so approvers can review risky ones first."""
    return rejection.predict_rejection_risk(
        read_table(spark, source, LINES_TABLE), cutoff
    )


def new_price_model(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a benchmark price for each approval from its cost, current price and calculated price."""
    return new_price.predict_prices(read_table(spark, source, LINES_TABLE), cutoff)


def store_segments(spark: SparkSession, source: str, formats: int = 5) -> DataFrame:
    """Cluster stores into formats by the sections they carry, as a basis for defining price areas."""
    return segments.segment_stores(
        *read_live(spark, source, "facility_department_section"), formats
    )

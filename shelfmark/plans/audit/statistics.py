"""Summary statistics for typed audit lines, computed in a single scan that shuffles only partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.audit.documents import PUBLISHABLE

# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 KB per sketch.
SKETCH_BITS = 14

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def estimate_distinct_counts(typed_lines: DataFrame) -> DataFrame:
    """Estimate distinct counts of price groups, users and document IDs per operating group and month, with totals.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    distinct_exprs = {
        "price_groups": "price_group_id",
        "users": "user_id",
        "document_ids": "xxhash64(rog, price_group_id, export_time_stamp, price_area)",
    }
    sketches = (
        typed_lines.where(f"rog IS NOT NULL AND {PUBLISHABLE}")
        .groupBy("rog", F.trunc("export_time_stamp", "month").alias("export_month"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(F.expr(expr), SKETCH_BITS).alias(name)
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    totals = sketches.rollup("rog", "export_month").agg(
        F.expr("2 - bit_count(grouping_id()) AS depth"),
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )
    return totals.select("depth", "rog", "export_month", "line_count", *distinct_exprs)


def estimate_price_ratio_quantiles(typed_lines: DataFrame) -> DataFrame:
    """Compute the exact range and approximate percentiles of the new-to-current price ratio per operating group."""
    ratio = F.expr("new_price / current_price")
    stats = (
        typed_lines.where("new_price > 0 AND current_price > 0")
        .groupBy("rog")
        .agg(
            F.count("*").alias("line_count"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            F.percentile_approx(
                ratio, list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
    )
    return stats.withColumns(
        {name: F.get("percentiles", i) for i, name in enumerate(PERCENTILES)}
    ).drop("percentiles")


def find_frequent_price_groups(
    typed_lines: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find the price groups that account for at least 1 / `support_denominator` of the lines with a price group.

    The counts are exact, because the partial counts per task and group are already as small as a sketch would be.
    """
    lines_with_group = typed_lines.where("price_group_id IS NOT NULL")
    return (
        lines_with_group.groupBy("price_group_id")
        .agg(F.count("*").alias("estimated_lines"))
        .withColumn("total_lines", lines_with_group.selectExpr("count(*)").scalar())
        .where(f"estimated_lines * {support_denominator} >= total_lines")
    )

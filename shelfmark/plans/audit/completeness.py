"""Completeness checks that reconcile each delivery's lines with the sender's message counters.

Each file's sequence numbers are first packed into 64-bit bitmaps, one bit per number. This shrinks a file 64-fold
before the shuffle, stores duplicates at no extra cost, and bounds a task's rows per file by the integer range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.formats import as_integer


def check_delivery_completeness(
    lines_df: DataFrame, expected_files_df: DataFrame
) -> DataFrame:
    """Return a status and missing, duplicate and unnumbered message counts for each non-empty or expected file."""
    counts_df = (
        _build_sequence_bitmaps(lines_df)
        .groupBy("file_id")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("max(declared) AS declared"),
            F.expr("max(declared) - sum(bit_count(wanted_bits)) AS missing"),
            F.expr("sum(lines - bit_count(bits)) AS repeated"),
            F.expr("sum(lines) FILTER (WHERE base IS NULL) AS unnumbered"),
        )
    )
    status_sql = """CASE WHEN line_count = 0 THEN 'empty'
                     WHEN missing > 0 THEN 'incomplete'
                     WHEN line_count > declared THEN 'surplus'
                     ELSE 'complete' END"""
    files_df = counts_df.join(
        expected_files_df.select("file_id"), "file_id", "full"
    ).fillna(0)
    return files_df.withColumn("status", F.expr(status_sql))


def find_sequence_gaps(lines_df: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing sequence numbers between 1 and each file's declared count.

    Each bitmap is decoded into an array, prefixed with the highest preceding number (or 0). The declared count plus
    one is appended to the last array as a sentinel. Gaps are the non-empty ranges between adjacent elements.
    """
    window = Window.partitionBy("file_id").orderBy("base")
    numbers = F.expr(
        "transform(filter(sequence(0, 63), bit -> bit_get(wanted_bits, bit) = 1), bit -> base + bit)"
    )
    previous_max = F.max(F.array_max("numbers")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    padded_numbers = F.expr(
        "concat(array(coalesce(before, 0)), numbers, if(is_last, array(declared + 1), array()))"
    )
    gaps_sql = "transform(present, (number, i) -> struct(number + 1 AS first, get(present, i + 1) - 1 AS last))"
    return (
        _build_sequence_bitmaps(lines_df)
        .withColumn("numbers", numbers)
        .withColumns(
            {"before": previous_max, "is_last": F.lead("lines").over(window).isNull()}
        )
        .withColumn("present", padded_numbers)
        .selectExpr(
            "file_id", f"inline(filter({gaps_sql}, gap -> gap.first <= gap.last))"
        )
        .selectExpr(
            "file_id", "int(first) AS first_missing", "int(last) AS last_missing"
        )
        .withColumn("missing", F.expr("last_missing - first_missing + 1"))
    )


def _build_sequence_bitmaps(lines_df: DataFrame) -> DataFrame:
    """Build a ``bits`` bitmap per file and 64 numbers from ``base``; ``wanted_bits`` masks it to [1, ``declared``]."""
    counters_df = lines_df.withColumns(
        {"number": as_integer("msgseqnbr"), "total": as_integer("totalmsgcount")}
    )
    bitmaps_df = counters_df.groupBy("file_id", F.expr("number & -64L AS base")).agg(
        F.count("*").alias("lines"),
        F.max("total").alias("total"),
        F.expr("bit_or(shiftleft(1L, number & 63)) AS bits"),
    )
    declared_count = F.expr("greatest(max(total) OVER (PARTITION BY file_id), 0L)")
    lower_bound_mask = "if(base = 0, ~1, ~0)"
    upper_bound_mask = "shiftrightunsigned(~0L, int(63 - least(declared - base, 63)))"
    masked_bits = F.expr(
        f"if(base BETWEEN 0 AND declared, bits & {lower_bound_mask} & {upper_bound_mask}, 0)"
    )
    return bitmaps_df.withColumn("declared", declared_count).withColumn(
        "wanted_bits", masked_bits
    )

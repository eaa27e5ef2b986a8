"""Array expressions and aggregates shared across reports."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_list(values: Column | str) -> Column:
    """Aggregate non-null values into an ascending array, keeping duplicates."""
    return F.sort_array(F.collect_list(values))


def sorted_set(values: Column | str) -> Column:
    """Aggregate distinct non-null values into an ascending array."""
    return F.sort_array(F.collect_set(values))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order."""
    labels = F.array(
        *(
            F.when(condition, label).otherwise("")
            for label, condition in conditions.items()
        )
    )
    return F.array_remove(labels, "")


def varying_columns(names: Iterable[str]) -> Column:
    """Aggregate to the sorted names of columns with more than one distinct value. Null counts as a value."""
    predicate_template = "min(`{0}`) < max(`{0}`) OR count(`{0}`) NOT IN (0, count(*))"
    return matching_labels(
        {name: F.expr(predicate_template.format(name)) for name in sorted(names)}
    )


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark otherwise recomputes it at each reference in a lambda."""
    return F.transform(F.array(value), func)[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` (exclusive), or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def find_consecutive_ranges(numbers: Column) -> Column:
    """Return the sorted ranges of consecutive integers in an array as structs of ``start`` and exclusive ``end``."""

    def build_ranges(sorted_numbers: Column) -> Column:
        starts = F.filter(
            sorted_numbers,
            lambda number, i: ~F.get(sorted_numbers, i - 1).eqNullSafe(number - 1),
        )
        ends = F.filter(
            sorted_numbers,
            lambda number, i: ~F.get(sorted_numbers, i + 1).eqNullSafe(number + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    return evaluate_once(F.sort_array(F.array_distinct(numbers)), build_ranges)


def cumulative_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a stride-doubling scan. Appending them one by one would be quadratic."""

    def add_shifted(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            indices(F.length(F.bin(F.size(values)))), values, add_shifted
        )

    return evaluate_once(numbers, scan)

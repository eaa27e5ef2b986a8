"""Keys, identifiers and default values for published documents."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file's timestamp is the 14 digits (yyyyMMddHHmmss) after the first 14 characters of its name.
FILE_TIMESTAMP_PATTERN = r"(?s)^.{14}([0-9]{14})"


def concat_key(
    first: Column | str, second: Column | str, separator: str = "-"
) -> Column:
    """Concatenate two key parts with the separator. Return null if either is null."""
    return F.concat(first, F.lit(separator), second)


def concat_key_skip_nulls(
    first: Column | str, second: Column | str, separator: str = "-"
) -> Column:
    """Concatenate two key parts with the separator, skipping nulls."""
    return F.concat_ws(separator, first, second)


def record(fields: Mapping[str, str]) -> Column:
    """Build a struct, such as a document's ``_id``, from a mapping of field names to column names."""
    field_exprs = ", ".join(
        f"`{column}` AS `{field}`" for field, column in fields.items()
    )
    return F.expr(f"struct({field_exprs})")


def default_if_null(name: str, value: str | int) -> Column:
    """Replace nulls in the column with `value`."""
    return F.coalesce(name, F.lit(value))


def load_timestamp(as_of: datetime | None = None) -> Column:
    """Return the run timestamp, which is the same for all rows. Pass `as_of` for a reproducible run."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def extract_file_timestamp(name: Column | str) -> Column:
    """Extract the timestamp from a file name as a bigint, or null if it has none."""
    return F.regexp_extract(name, FILE_TIMESTAMP_PATTERN, 1).try_cast("bigint")


def stamp_of(name: str) -> int:
    """Parse the timestamp from a single file name, which must contain one."""
    return int(re.match(FILE_TIMESTAMP_PATTERN, name)[1])


def hash_columns(names: Sequence[str]) -> Column:
    """Compute a 128-bit hash to replace wide text columns in a shuffle or in streaming state.

    The bytes FF and FE never occur in valid UTF-8, so they serve as the column delimiter and null sentinel.
    """
    column_exprs = ", ".join(f"coalesce(`{name}`, string(X'FE'))" for name in names)
    concat_expr = f"concat_ws(string(X'FF'), {column_exprs})"
    return F.expr(
        f"struct(xxhash64(1, {concat_expr}) AS high, xxhash64(2, {concat_expr}) AS low)"
    )

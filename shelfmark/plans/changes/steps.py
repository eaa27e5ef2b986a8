"""Parse raw audit lines into workflow steps.

A *step* is a line with a complete change key, a workflow time and a state. Identical lines are deduplicated, keeping
the first occurrence. A *change* consists of the steps with the same `CHANGE` key, ordered by `STEP_ORDER`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.formats import (
    as_code,
    as_date,
    as_integer,
    as_number,
    as_text,
    as_timestamp,
)
from shelfmark.functions.keys import hash_columns
from shelfmark.operators.columns import filter_without_pushdown
from shelfmark.operators.sequences import first_per_key, first_run_starts, last_per_key
from shelfmark.sources.schemas import LINE_FIELDS

PRICE_KEY = ["rog", "price_area", "price_group_id"]
CHANGE = [*PRICE_KEY, "effective_date"]
STEP_ORDER = ["workflow_time", "file_id", "line_no"]

IS_STEP = " AND ".join(
    f"{name} IS NOT NULL" for name in [*CHANGE, "workflow_time", "state"]
)
IS_APPROVAL = "state = 'APPROVED' AND new_price > 0"
IS_SUBMISSION_OR_DECISION = "state IN ('SUBMITTED', 'APPROVED', 'REJECTED')"

# Unlike the published documents, steps preserve the fractional part of calculated_price.
AMOUNT_COLUMNS = (
    "new_price",
    "current_price",
    "calculated_price",
    "current_cost",
    "future_cost",
    "multi_factor_price",
    "multi_factor_quantity",
)


def parse_step_fields() -> list[Column]:
    """Return the column expressions that parse a raw line into typed step fields."""
    fields = {
        "rog": as_text("rog"),
        "price_area": as_integer("price_area"),
        "price_group_id": as_text("price_group_id"),
        "effective_date": as_date("new_price_effective_date"),
        "workflow_time": as_timestamp("workflow_time_stamp"),
        "state": as_code("workflow_state"),
        "user_id": as_text("user_id"),
        "user_email_id": as_text("user_email_id"),
        "future_cost_effective_date": as_date("future_cost_effective_date"),
        **{name: as_number(name) for name in AMOUNT_COLUMNS},
    }
    return [expr.alias(name) for name, expr in fields.items()]


def workflow_hour() -> Column:
    """Return the hourly bucket used to distribute the steps of a skewed change key across tasks."""
    return F.expr("unix_seconds(workflow_time) DIV 3600")


def parse_steps(lines: DataFrame) -> DataFrame:
    """Return deduplicated steps with the `parse_step_fields` columns, ``file_id`` and ``line_no``.

    Duplicates are identified by a row hash, so columns that a report does not use are not shuffled. ``state`` is
    part of the deduplication key only so that filters on it can be pushed down to the scan.
    """
    parsed = lines.select(
        *parse_step_fields(),
        "file_id",
        "line_no",
        hash_columns(LINE_FIELDS).alias("message"),
    )
    return first_per_key(
        filter_without_pushdown(parsed, IS_STEP),
        ["message", "state"],
        ["file_id", "line_no"],
    ).drop("message")


def get_approvals(lines: DataFrame) -> DataFrame:
    """Return the latest APPROVED step with a positive ``new_price`` for each change."""
    return last_per_key(parse_steps(lines).where(IS_APPROVAL), CHANGE, STEP_ORDER)


def get_submissions(lines: DataFrame) -> DataFrame:
    """Return each change's first SUBMITTED step with the subsequent ``decision`` and ``decided_at``.

    Runs of consecutive submissions alternate with runs of decisions. The decision is therefore the first step of the
    second run, or of the third if another decision precedes the first submission.
    """
    is_submission = F.col("state") == "SUBMITTED"
    run_starts = first_run_starts(
        parse_steps(lines).where(IS_SUBMISSION_OR_DECISION),
        CHANGE,
        STEP_ORDER,
        workflow_hour(),
        is_submission,
        3,
    )
    decision = F.lead(F.expr("struct(state AS decision, workflow_time AS decided_at)"))
    with_decisions = run_starts.withColumn(
        "verdict", decision.over(Window.partitionBy(*CHANGE).orderBy(*STEP_ORDER))
    )
    return (
        with_decisions.where(is_submission & (F.col("turn") < 3))
        .select("*", "verdict.*")
        .drop("turn", "verdict")
    )

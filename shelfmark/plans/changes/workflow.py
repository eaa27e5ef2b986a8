"""Approval workflow reports over raw audit lines. None shuffles all rows of a change or user to a single task."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import matching_labels
from shelfmark.functions.formats import to_utc_date
from shelfmark.operators.sequences import first_run_starts, with_previous
from shelfmark.plans.changes.steps import (
    CHANGE,
    STEP_ORDER,
    parse_steps,
    get_submissions,
    workflow_hour,
)

OPEN_STATES = ("DRAFT", "SUBMITTED", "ON_HOLD")


def get_latest_states(lines: DataFrame, report_date: date) -> DataFrame:
    """Return each change's latest state, flagging open changes effective before `report_date` as ``overdue``."""
    changes = (
        parse_steps(lines)
        .groupBy(*CHANGE)
        .agg(
            F.count("*").alias("step_count"),
            F.min("workflow_time").alias("first_time"),
            F.max("workflow_time").alias("last_time"),
            F.max_by(
                F.struct("state", "new_price", "user_id"), F.struct(*STEP_ORDER)
            ).alias("last"),
        )
    )
    is_overdue = F.col("last.state").isin(*OPEN_STATES) & (
        F.col("effective_date") < report_date
    )
    return changes.select("*", "last.*", is_overdue.alias("overdue")).drop("last")


def summarize_transitions(lines: DataFrame) -> DataFrame:
    """Aggregate state transition counts and durations per operating group. Each change starts from a null state."""
    transitions = with_previous(
        parse_steps(lines),
        CHANGE,
        STEP_ORDER,
        workflow_hour(),
        ["state", "workflow_time"],
    ).selectExpr(
        "rog",
        "previous.state AS from_state",
        "state AS to_state",
        "unix_seconds(workflow_time) - unix_seconds(previous.workflow_time) AS seconds",
    )
    return transitions.groupBy("rog", "from_state", "to_state").agg(
        F.count("*").alias("moves"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def compute_cycle_times(lines: DataFrame) -> DataFrame:
    """Compute decision counts and exact cycle time percentiles per operating group and submission month.

    Percentiles come from a histogram of durations in seconds, whose size does not scale with the number of changes.
    """
    keys = ["rog", "submit_month"]
    histogram = (
        get_submissions(lines)
        .withColumn("submit_month", F.trunc(to_utc_date("workflow_time"), "month"))
        .groupBy(
            *keys,
            F.expr("unix_seconds(decided_at) - unix_seconds(workflow_time) AS seconds"),
        )
        .agg(
            F.expr("count_if(decision = 'APPROVED') AS approved"),
            F.expr("count_if(decision = 'REJECTED') AS rejected"),
            F.expr("count_if(decision IS NULL) AS undecided"),
        )
    )
    month_window = Window.partitionBy(*keys)
    decision_count = F.expr("sum(approved + rejected)")
    window_counts = {
        "place": decision_count.over(month_window.orderBy("seconds")),
        "decided": decision_count.over(month_window),
    }
    return (
        histogram.withColumns(window_counts)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("approved", "rejected", "undecided")
            ),
            F.expr(
                "min(seconds) FILTER (WHERE 2 * place >= decided) AS median_seconds"
            ),
            F.expr(
                "min(seconds) FILTER (WHERE 10 * place >= 9 * decided) AS p90_seconds"
            ),
        )
    )


def find_control_breaches(lines: DataFrame) -> DataFrame:
    """Find the first step at which a change was self-approved, published unapproved, or approved after taking effect.

    Steps are first reduced to the starts of the first three runs of equal state per change, user and category
    (``lane``). Among submissions and approvals, an approval after the first run (``turn > 1``) must follow a
    submission by the same user.
    """
    is_backdated = (F.col("state") == "APPROVED") & (
        to_utc_date("workflow_time") > F.col("effective_date")
    )
    categories = {
        "approval": F.expr("state IN ('SUBMITTED', 'APPROVED')"),
        "publication": F.expr("state = 'PUBLISHED'"),
    }
    labeled_steps = parse_steps(lines).withColumn(
        "lane", F.explode(matching_labels(categories | {"backdated": is_backdated}))
    )
    run_starts = first_run_starts(
        labeled_steps,
        [*CHANGE, "user_id", "lane"],
        STEP_ORDER,
        workflow_hour(),
        F.col("state"),
        3,
    )
    conditions = {
        "self_approved": "state = 'APPROVED' AND turn > 1 AND user_id IS NOT NULL",
        "approved": "state = 'APPROVED'",
        "published": "state = 'PUBLISHED'",
        "backdated": "lane = 'backdated'",
    }
    step = F.struct(*STEP_ORDER, "user_id")
    first_steps = run_starts.groupBy(*CHANGE).agg(
        *(
            F.min(F.when(F.expr(condition), step)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        first_steps.withColumn(
            "unapproved_publish", F.expr("if(approved < published, NULL, published)")
        )
        .unpivot(
            CHANGE,
            ["self_approved", "unapproved_publish", "backdated"],
            "breach",
            "step",
        )
        .dropna(subset="step")
        .selectExpr(
            *CHANGE, "breach", "step.user_id", "step.workflow_time AS step_time"
        )
    )


def summarize_user_activity(lines: DataFrame) -> DataFrame:
    """Summarize workflow activity per user and month.

    Steps are aggregated by change, then by price group, then by month, so the row count at one level gives the
    distinct count for the next. Active days are tracked in a bitmask with one bit per day of the month.
    """
    keys = ["user_id", "activity_month"]
    states = ["submitted", "approved", "rejected"]
    steps = (
        parse_steps(lines)
        .withColumn("day", to_utc_date("workflow_time"))
        .selectExpr(
            *CHANGE,
            "user_id",
            "trunc(day, 'month') AS activity_month",
            "if(user_email_id IS NULL, NULL, struct(workflow_time, file_id, line_no, user_email_id)) AS signed",
            "shiftleft(1L, day(day)) AS days",
            "1L AS step_count",
            *(f"bigint(state = '{state.upper()}') AS {state}" for state in states),
        )
    )

    def aggregate(df: DataFrame, extra_keys: list[str], *count_exprs: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ["step_count", *states])
        return df.groupBy(*keys, *extra_keys).agg(
            F.max("signed").alias("signed"),
            F.bit_or("days").alias("days"),
            *sums,
            *map(F.expr, count_exprs),
        )

    per_group = aggregate(
        aggregate(steps, CHANGE), ["price_group_id"], "count(*) AS changes"
    )
    return aggregate(
        per_group, [], "sum(changes) AS changes", "count(*) AS price_groups"
    ).selectExpr(
        *keys,
        "lower(signed.user_email_id) AS user_email",
        "step_count",
        *states,
        "changes",
        "price_groups",
        "bigint(bit_count(days)) AS active_days",
    )

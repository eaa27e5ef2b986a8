"""Tests of the workflow and price reports against hand-computed results, covering ties, nulls and boundaries."""

from datetime import UTC, date, datetime

import pytest

from shelfmark.plans.changes import queries
from tests.tables import ACTIVE_RECORD_FLAGS, make_audit_lines, write_source

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def make_workflow_step(
    state: str, time: str = "03-01 10:00:00", **fields: str | None
) -> dict:
    return {"workflow_state": state, "workflow_time_stamp": f"2024-{time}", **fields}


def make_approval(
    price: str, effective_date: str = "03-10", **fields: str | None
) -> dict:
    return {
        "new_price": price,
        "new_price_effective_date": f"2024-{effective_date}",
        **fields,
    }


def make_date(month_and_day: str) -> date:
    return date.fromisoformat(f"2024-{month_and_day}")


def make_timestamp(time: str) -> datetime:
    return datetime.fromisoformat(f"2024-{time}").replace(tzinfo=UTC)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, lines: list[dict], columns: str, **tables) -> list[tuple]:
        result_df = query(
            spark,
            write_source(
                tmp_path, price_change_lines=make_audit_lines(*lines), **tables
            ),
        )
        return list(
            zip(
                *result_df.select(columns.split())
                .orderBy(columns.split())
                .toArrow()
                .to_pydict()
                .values()
            )
        )

    return run_report


def test_latest_state_orders_by_time_then_position_and_deduplicates_steps(report):
    lines = [
        make_workflow_step("APPROVED", user_id="ann"),
        make_workflow_step(" on_hold ", new_price="N/A"),
        make_workflow_step("APPROVED", user_id="ann"),
        make_workflow_step("DRAFT", "02-29 09:00:00"),
        make_workflow_step("PUBLISHED", "02-30 09:00:00"),
        make_workflow_step("SUBMITTED", new_price_effective_date="2024-12-31"),
    ]
    assert report(
        queries.change_latest_state,
        lines,
        "step_count first_time state new_price user_id overdue",
    ) == [
        (1, make_timestamp("03-01 10:00:00"), "SUBMITTED", 2.0, None, False),
        (3, make_timestamp("02-29 09:00:00"), "ON_HOLD", None, None, True),
    ]


def test_transitions_start_from_null_and_include_self_transitions(report):
    lines = [
        make_workflow_step("DRAFT"),
        make_workflow_step("DRAFT", "03-01 10:00:10"),
        make_workflow_step("DRAFT", "03-01 12:00:10"),
    ]
    lines += [
        make_workflow_step("APPROVED", "03-01 12:00:10"),
        make_workflow_step("DRAFT", price_group_id="G2"),
        make_workflow_step("DRAFT", rog=None),
    ]
    assert report(
        queries.workflow_transitions,
        lines,
        "from_state to_state moves mean_seconds max_seconds",
    ) == [
        (None, "DRAFT", 2, None, None),
        ("DRAFT", "APPROVED", 1, 0.0, 0),
        ("DRAFT", "DRAFT", 2, 3605.0, 7200),
    ]


def test_cycle_times_count_only_decisions_after_first_submission(report):
    changes = {
        "early verdict": [
            make_workflow_step("REJECTED"),
            make_workflow_step("SUBMITTED"),
        ],
        "same second": [
            make_workflow_step("SUBMITTED"),
            make_workflow_step("APPROVED"),
        ],
        "resubmitted": [
            make_workflow_step("SUBMITTED"),
            make_workflow_step("SUBMITTED", "03-01 10:00:05"),
            make_workflow_step("REJECTED", "03-01 10:01:00"),
        ],
        "never submitted": [make_workflow_step("APPROVED")],
        "next month": [make_workflow_step("SUBMITTED", "04-01 00:00:00")],
    }
    lines = [
        {**line, "price_group_id": name}
        for name, steps in changes.items()
        for line in steps
    ]
    columns = "submit_month approved rejected undecided median_seconds p90_seconds"
    assert report(queries.approval_cycle_times, lines, columns) == [
        (MARCH, 1, 1, 1, 0, 60),
        (APRIL, 0, 0, 1, None, None),
    ]


def test_detects_all_three_breaches_in_one_change_without_false_positives(report):
    lines = [
        make_workflow_step("PUBLISHED", user_id="sys"),
        make_workflow_step("SUBMITTED", user_id="ann"),
    ]
    lines += [
        make_workflow_step("APPROVED", "03-11 00:00:00", user_id="bob"),
        make_workflow_step("APPROVED", "03-12 00:00:00", user_id="ann"),
    ]
    compliant_steps = [
        make_workflow_step("SUBMITTED"),
        make_workflow_step("SUBMITTED", user_id="ann"),
        make_workflow_step("APPROVED"),
    ]
    compliant_steps += [
        make_workflow_step("PUBLISHED"),
        make_workflow_step("APPROVED", "03-10 23:59:59", user_id="Ann"),
    ]
    lines += [{**line, "price_group_id": "G2"} for line in compliant_steps]
    assert report(
        queries.approval_control_breaches, lines, "breach user_id step_time"
    ) == [
        ("backdated", "bob", make_timestamp("03-11 00:00:00")),
        ("self_approved", "ann", make_timestamp("03-12 00:00:00")),
        ("unapproved_publish", "sys", make_timestamp("03-01 10:00:00")),
    ]


def test_activity_uses_latest_non_null_email_and_groups_null_user_ids(report):
    lines = [
        make_workflow_step("SUBMITTED", user_id="ann", user_email_id="old@example.com"),
        make_workflow_step(
            "APPROVED", user_id="ann", user_email_id="NEW@example.com", price_area="2"
        ),
        make_workflow_step("REJECTED", "03-31 23:59:59", user_id="ann"),
        make_workflow_step("DRAFT", "04-01 00:00:00", user_id="ann"),
        make_workflow_step("DRAFT"),
    ]
    count_columns = (
        "step_count submitted approved rejected changes price_groups active_days"
    )
    assert report(
        queries.user_change_activity,
        lines,
        f"user_id activity_month user_email {count_columns}",
    ) == [
        (None, MARCH, None, 1, 0, 0, 0, 1, 1, 1),
        ("ann", MARCH, "new@example.com", 3, 1, 1, 1, 2, 1, 2),
        ("ann", APRIL, None, 1, 0, 0, 0, 1, 1, 1),
    ]


def test_history_merges_only_consecutive_equal_prices(report):
    lines = [
        make_approval("2.00"),
        make_approval("9", "03-11"),
        make_approval("2", "03-11"),
        make_approval("0", "03-11"),
    ]
    lines += [
        make_approval("3", "03-12"),
        make_approval("-1", "03-13"),
        make_approval("2", "03-14"),
    ]
    assert report(
        queries.price_history, lines, "valid_from valid_to price changes"
    ) == [
        (make_date("03-10"), make_date("03-12"), 2.0, 2),
        (make_date("03-12"), make_date("03-14"), 3.0, 1),
        (make_date("03-14"), None, 2.0, 1),
    ]


def test_spread_uses_one_price_per_area_and_breaks_ties_by_rog_then_area_number(report):
    lines = [
        make_approval("1", price_area="10"),
        make_approval("1", price_area="09"),
        make_approval("7", price_area="1"),
    ]
    lines += [
        make_approval("4", "12-31", price_area="1"),
        make_approval("4", rog="AB", price_area="5"),
    ]
    lines.append({"new_price": "99", "new_price_effective_date": "2025-01-01"})
    columns = "areas min_price median_price max_price cheapest_area dearest_area"
    assert report(queries.price_spread_across_areas, lines, columns) == [
        (4, 1.0, 2.5, 4.0, "NW-9", "AB-5")
    ]


def test_mismatches_compare_against_other_changes_as_of_start_date(report):
    def make_change(
        price: str, effective_date: str, start_date: str, current_price: str | None
    ) -> dict:
        return make_approval(
            price,
            effective_date,
            workflow_time_stamp=f"2024-{start_date}",
            current_price=current_price,
        )

    lines = [
        make_change("2", "03-10", "03-01", "9"),
        make_change("3", "03-20", "03-10", "2.50"),
        make_change("4", "03-25", "03-28", "3.00"),
        make_change("5", "04-05", "04-01", None),
    ]
    columns = "effective_date started_on current_price expected_price expected_since"
    assert report(queries.current_price_mismatches, lines, columns) == [
        (make_date("03-20"), make_date("03-10"), 2.5, 2.0, make_date("03-10"))
    ]


def test_shortfall_uses_effective_cost_and_multi_unit_price(report):
    cases = {
        "future cost from that day": {
            "future_cost": "3",
            "future_cost_effective_date": "2024-03-10",
        },
        "future cost a day later": {
            "future_cost": "3",
            "future_cost_effective_date": "2024-03-11",
        },
        "future cost without a day": {
            "future_cost": "3",
            "future_cost_effective_date": "TBD",
        },
        "four for two": {"multi_factor_price": "2", "multi_factor_quantity": "4"},
        "no quantity": {"multi_factor_price": "0.1", "multi_factor_quantity": "0"},
        "within tolerance": {"current_cost": "2.00005"},
        "no cost": {"current_cost": None},
    }
    lines = [
        {"current_cost": "1", "price_group_id": name, **fields}
        for name, fields in cases.items()
    ]
    assert report(
        queries.below_cost_approvals,
        lines,
        "price_group_id unit_price unit_cost shortfall",
    ) == [
        ("four for two", 0.5, 1.0, 0.5),
        ("future cost from that day", 2.0, 3.0, 1.0),
    ]


def test_rollup_computes_subtotals_and_does_not_truncate_calculated_price(report):
    lines = [
        make_approval("2.50", current_price="1.25", calculated_price="2.50"),
        make_approval("2", "04-01", current_price="4", calculated_price="2.99"),
        make_approval("3", "04-30", current_price="3"),
        make_approval("3", "05-01", current_price="0"),
    ]
    columns = "depth rog price_area effective_month changes increases decreases overrides mean_ratio"
    totals = (3, 1, 1, 1, pytest.approx(3.5 / 3))
    assert report(queries.price_change_rollup, lines, columns) == [
        (0, None, None, None, *totals),
        (1, "NW", None, None, *totals),
        (2, "NW", 1, None, *totals),
        (3, "NW", 1, MARCH, 1, 1, 0, 0, 2.0),
        (3, "NW", 1, APRIL, 2, 0, 1, 1, 0.75),
    ]


def store_tables(*assignments: tuple[int, str, dict]) -> dict[str, list[dict]]:
    return {
        "retail_store": [
            {**ACTIVE_RECORD_FLAGS, "facility_integration_id": store_id, "rog_id": "NW"}
            for store_id, _, _ in assignments
        ],
        "retail_store_section_price_area": [
            {
                **ACTIVE_RECORD_FLAGS,
                "facility_integration_id": store_id,
                "price_area_cd": area_code,
                **scd_fields,
            }
            for store_id, area_code, scd_fields in assignments
        ],
    }


def test_exposure_counts_each_area_approval_once_per_store(report):
    not_current = {"dw_current_version_ind": False}
    tables = store_tables(
        (1, "01", {}),
        (1, "1", {}),
        (1, "02", {}),
        (2, "TBD", {}),
        (3, "01", not_current),
    )
    lines = [
        make_approval("2", current_price="1"),
        make_approval("2", "03-31"),
        make_approval("2", price_area="2", current_price="3"),
    ]
    columns = (
        "facility_integration_id effective_month changes increases decreases areas"
    )
    assert report(queries.store_price_change_exposure, lines, columns, **tables) == [
        (1, MARCH, 3, 1, 1, 2)
    ]


def test_reach_treats_valid_from_as_inclusive_and_valid_to_as_exclusive(report):
    tables = store_tables(
        (
            1,
            "01",
            {"dw_valid_from": make_date("03-10"), "dw_current_version_ind": False},
        ),
        (2, "01", {"dw_valid_to": make_date("03-10")}),
        (3, "01", {}),
        (3, "1", {"dw_valid_from": make_date("01-01")}),
        (4, "01", {"dw_logical_delete_ind": None}),
        (5, "01", {"dw_valid_from": make_date("03-11")}),
    )
    lines = [
        make_approval("2", effective_date)
        for effective_date in ("03-09", "03-10", "03-11")
    ] + [make_approval("2", price_area="9")]
    assert report(
        queries.price_change_store_reach,
        lines,
        "price_area effective_date stores",
        **tables,
    ) == [
        (1, make_date("03-09"), 2),
        (1, make_date("03-10"), 2),
        (1, make_date("03-11"), 3),
        (9, make_date("03-10"), 0),
    ]

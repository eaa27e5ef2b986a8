import pytest

from shelfmark.plans.changes import queries, sql
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    queries.change_latest_state: sql.CHANGE_LATEST_STATE,
    queries.workflow_transitions: sql.WORKFLOW_TRANSITIONS,
    queries.approval_cycle_times: sql.APPROVAL_CYCLE_TIMES,
    queries.approval_control_breaches: sql.APPROVAL_CONTROL_BREACHES,
    queries.user_change_activity: sql.USER_CHANGE_ACTIVITY,
    queries.price_history: sql.PRICE_HISTORY,
    queries.price_spread_across_areas: sql.PRICE_SPREAD_ACROSS_AREAS,
    queries.current_price_mismatches: sql.CURRENT_PRICE_MISMATCHES,
    queries.below_cost_approvals: sql.BELOW_COST_APPROVALS,
    queries.price_change_rollup: sql.PRICE_CHANGE_ROLLUP,
    queries.store_price_change_exposure: sql.STORE_PRICE_CHANGE_EXPOSURE,
    queries.price_change_store_reach: sql.PRICE_CHANGE_STORE_REACH,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, REFERENCE_SQL[query])

"""DuckDB SQL equivalents of the price-change reports."""

from shelfmark.plans.price_areas.sql import STORE_AREAS
from shelfmark.plans.sql import CHANGE, STEPS, date_sql, integer_sql

CHANGE_LATEST_STATE = f"""
WITH {STEPS}
SELECT {CHANGE}, step_no AS step_count, min(workflow_time) OVER w AS first_time, workflow_time AS last_time, state,
    new_price, user_id, state IN ('DRAFT', 'SUBMITTED', 'ON_HOLD') AND effective_date < DATE '2024-12-31' AS overdue
FROM steps WINDOW w AS (PARTITION BY {CHANGE}) QUALIFY step_no = count(*) OVER w"""

WORKFLOW_TRANSITIONS = f"""
WITH {STEPS},
moves AS (
    SELECT rog, lag(state) OVER w AS from_state, state AS to_state,
        date_diff('second', lag(workflow_time) OVER w, workflow_time) AS took
    FROM steps WINDOW w AS (PARTITION BY {CHANGE} ORDER BY step_no)
)
SELECT rog, from_state, to_state, count(*) AS moves, avg(took) AS mean_seconds, max(took) AS max_seconds
FROM moves GROUP BY ALL"""

SUBMISSIONS = f"""
WITH {STEPS},
submitted AS (FROM steps WHERE state = 'SUBMITTED' QUALIFY step_no = min(step_no) OVER (PARTITION BY {CHANGE})),
verdicts AS (
    SELECT {CHANGE}, arg_min(v.state, v.step_no) AS decision, min(v.workflow_time) AS decided_at
    FROM submitted s JOIN steps v USING ({CHANGE})
    WHERE v.state IN ('APPROVED', 'REJECTED') AND v.step_no > s.step_no GROUP BY ALL
)
SELECT {CHANGE}, workflow_time, decision, decided_at FROM submitted LEFT JOIN verdicts USING ({CHANGE})"""

APPROVAL_CYCLE_TIMES = f"""
SELECT * EXCLUDE took, took[(len(took) + 1) // 2] AS median_seconds, took[(9 * len(took) + 9) // 10] AS p90_seconds
FROM (
    SELECT rog, date_trunc('month', workflow_time)::DATE AS submit_month,
        count(*) FILTER (decision = 'APPROVED') AS approved, count(*) FILTER (decision = 'REJECTED') AS rejected,
        count(*) FILTER (decision IS NULL) AS undecided,
        list_sort(list(date_diff('second', workflow_time, decided_at)) FILTER (decision IS NOT NULL)) AS took
    FROM ({SUBMISSIONS}) GROUP BY ALL
)"""

APPROVAL_CONTROL_BREACHES = f"""
WITH {STEPS},
judged AS (
    SELECT *, list(user_id) FILTER (state = 'SUBMITTED') OVER w AS submitters,
        count(*) FILTER (state = 'APPROVED') OVER w AS approvals_so_far
    FROM steps WINDOW w AS (PARTITION BY {CHANGE} ORDER BY step_no)
), breaches AS (
    SELECT *, 'self_approved' AS breach FROM judged WHERE state = 'APPROVED' AND list_contains(submitters, user_id)
    UNION ALL SELECT *, 'unapproved_publish' FROM judged WHERE state = 'PUBLISHED' AND approvals_so_far = 0
    UNION ALL SELECT *, 'backdated' FROM judged WHERE state = 'APPROVED' AND workflow_time::DATE > effective_date
)
SELECT {CHANGE}, breach, user_id, workflow_time AS step_time
FROM breaches QUALIFY step_no = min(step_no) OVER (PARTITION BY {CHANGE}, breach)"""

USER_CHANGE_ACTIVITY = f"""
WITH {STEPS}
SELECT user_id, date_trunc('month', workflow_time)::DATE AS activity_month,
    lower(last(user_email_id ORDER BY workflow_time, file_id, line_no) FILTER (user_email_id IS NOT NULL))
        AS user_email,
    count(*) AS step_count, count(*) FILTER (state = 'SUBMITTED') AS submitted,
    count(*) FILTER (state = 'APPROVED') AS approved, count(*) FILTER (state = 'REJECTED') AS rejected,
    count(DISTINCT ({CHANGE})) AS changes, count(DISTINCT price_group_id) AS price_groups,
    count(DISTINCT workflow_time::DATE) AS active_days
FROM steps GROUP BY ALL"""

PRICE_HISTORY = f"""
WITH {STEPS},
starts AS (
    SELECT {CHANGE}, new_price, row_number() OVER w AS place,
        count(*) OVER (PARTITION BY rog, price_area, price_group_id) AS total
    FROM approvals WINDOW w AS (PARTITION BY rog, price_area, price_group_id ORDER BY effective_date)
    QUALIFY new_price IS DISTINCT FROM lag(new_price) OVER w
)
SELECT rog, price_area, price_group_id, effective_date AS valid_from, lead(effective_date) OVER w AS valid_to,
    new_price AS price, ifnull(lead(place) OVER w, total + 1) - place AS changes
FROM starts WINDOW w AS (PARTITION BY rog, price_area, price_group_id ORDER BY effective_date)"""

PRICE_SPREAD_ACROSS_AREAS = f"""
WITH {STEPS},
in_force AS (
    FROM approvals WHERE effective_date <= DATE '2024-12-31'
    QUALIFY effective_date = max(effective_date) OVER (PARTITION BY rog, price_area, price_group_id)
)
SELECT price_group_id, count(*) AS areas, min(new_price) AS min_price, median(new_price) AS median_price,
    max(new_price) AS max_price, first(rog || '-' || price_area ORDER BY new_price, rog, price_area) AS cheapest_area,
    first(rog || '-' || price_area ORDER BY new_price DESC, rog, price_area) AS dearest_area
FROM in_force GROUP BY price_group_id"""

CURRENT_PRICE_MISMATCHES = f"""
WITH {STEPS},
compared AS (
    SELECT rog, price_area, price_group_id, s.effective_date, s.workflow_time::DATE AS started_on, s.current_price,
        arg_max(a.new_price, a.effective_date) AS expected_price, max(a.effective_date) AS expected_since
    FROM steps s JOIN approvals a USING (rog, price_area, price_group_id)
    WHERE s.step_no = 1 AND a.effective_date <> s.effective_date AND a.effective_date <= s.workflow_time::DATE
    GROUP BY ALL
)
FROM compared WHERE current_price <> expected_price"""

BELOW_COST_APPROVALS = f"""
WITH {STEPS}
SELECT {CHANGE},
    CASE WHEN multi_factor_price > 0 AND multi_factor_quantity > 0
        THEN least(new_price, multi_factor_price / multi_factor_quantity) ELSE new_price END AS unit_price,
    CASE WHEN future_cost IS NOT NULL AND {date_sql("future_cost_effective_date")} <= effective_date
        THEN future_cost ELSE current_cost END AS unit_cost,
    unit_cost - unit_price AS shortfall
FROM approvals WHERE shortfall > 0.0001"""

PRICE_CHANGE_ROLLUP = f"""
WITH {STEPS}
SELECT (3 - grouping(rog) - grouping(price_area) - grouping(effective_month))::INTEGER AS depth, rog, price_area,
    effective_month, count(*) AS changes, count(*) FILTER (new_price > current_price) AS increases,
    count(*) FILTER (new_price < current_price) AS decreases,
    count(*) FILTER (suggested_price <> new_price) AS overrides, avg(new_price / current_price) AS mean_ratio
FROM (SELECT *, date_trunc('month', effective_date)::DATE AS effective_month FROM approvals WHERE current_price > 0)
GROUP BY ROLLUP (rog, price_area, effective_month) HAVING count(*) > 0"""

STORE_PRICE_CHANGE_EXPOSURE = f"""
WITH {STEPS}, {STORE_AREAS}
SELECT facility_integration_id, date_trunc('month', effective_date)::DATE AS effective_month, count(*) AS changes,
    count(*) FILTER (new_price > current_price) AS increases, count(*) FILTER (new_price < current_price) AS decreases,
    count(DISTINCT (rog, price_area)) AS areas
FROM approvals JOIN (SELECT DISTINCT * EXCLUDE price_area_cd FROM store_areas) USING (rog, price_area) GROUP BY ALL"""


def _valid_on_effective_date(table: str) -> str:
    return f"""NOT {table}.dw_logical_delete_ind AND effective_date >= ifnull({table}.dw_valid_from, '-infinity')
        AND effective_date < ifnull({table}.dw_valid_to, 'infinity')"""


PRICE_CHANGE_STORE_REACH = f"""
WITH {STEPS},
reach AS (
    SELECT rog, d.price_area, effective_date, count(DISTINCT facility_integration_id) AS store_count
    FROM retail_store s
    JOIN (SELECT DISTINCT * EXCLUDE section_cd, {integer_sql("price_area_cd")} AS price_area
          FROM retail_store_section_price_area) a USING (facility_integration_id)
    JOIN (SELECT DISTINCT rog, price_area, effective_date FROM approvals) d
        ON rog = rog_id AND d.price_area = a.price_area
    WHERE {_valid_on_effective_date("s")} AND {_valid_on_effective_date("a")} GROUP BY ALL
)
SELECT {CHANGE}, new_price, ifnull(store_count, 0) AS stores
FROM approvals LEFT JOIN reach USING (rog, price_area, effective_date)"""

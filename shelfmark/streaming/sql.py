"""DuckDB reference queries that compute the expected output of the audit line streams in a single batch."""

from shelfmark.plans.sql import CHANGE, STEPS, TYPED

DISTINCT_MESSAGES = (
    "SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM price_change_lines"
)

DAILY_ACTIVITY = f"""
WITH {TYPED}
SELECT workflow_time::DATE AS workflow_day, rog, state, count(*) AS line_count,
    count(*) FILTER (export_time > workflow_time + INTERVAL 24 HOURS) AS delayed,
    max(date_diff('second', workflow_time, export_time)) AS max_delay_seconds
FROM typed WHERE workflow_time IS NOT NULL GROUP BY ALL"""

PRICE_BOOK = f"""
WITH {STEPS}
SELECT {CHANGE}, workflow_time AS approved_at, new_price AS price FROM steps WHERE state = 'APPROVED' AND new_price > 0
QUALIFY row_number() OVER (
    PARTITION BY rog, price_area, price_group_id ORDER BY effective_date DESC, workflow_time DESC, new_price DESC
) = 1"""

DECISION_MATCHES = f"""
WITH {STEPS},
submitted AS (SELECT DISTINCT {CHANGE}, workflow_time AS submitted_at FROM steps WHERE state = 'SUBMITTED'),
answers AS (
    SELECT {CHANGE}, submitted_at, first(state ORDER BY workflow_time, state) AS answer,
        min(workflow_time) AS decided_at
    FROM submitted JOIN steps USING ({CHANGE})
    WHERE state IN ('APPROVED', 'REJECTED') AND workflow_time BETWEEN submitted_at AND submitted_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT {CHANGE}, submitted_at, ifnull(answer, 'UNDECIDED') AS outcome, decided_at
FROM submitted LEFT JOIN answers USING ({CHANGE}, submitted_at)"""

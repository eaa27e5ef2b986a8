"""DuckDB fragments shared by the ``sql`` modules: field parsing, typed lines, workflow steps and the feed listing.

The SQL is written for clarity, not speed, and shares no code with the Spark jobs that the tests compare it with.
"""

LIVE = "dw_current_version_ind AND NOT dw_logical_delete_ind"
CHANGE = "rog, price_area, price_group_id, effective_date"


def number(column: str) -> str:
    """Return SQL that parses a string column as a double."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN trim({column})::DOUBLE END"


def integer_sql(column: str) -> str:
    """Return SQL that parses a string column as an integer."""
    return f"try_cast(trunc({number(column)}) AS INTEGER)"


def date_sql(column: str) -> str:
    """Return SQL that parses a string column as a date."""
    return f"CASE WHEN length(trim({column})) = 10 THEN ({timestamp_sql(column)})::DATE END"


def timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp."""
    matches_format = rf"regexp_full_match({column}, ' *\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')"
    return f"CASE WHEN {matches_format} AND trim({column}) >= '0001' THEN try_cast(trim({column}) AS TIMESTAMP) END"


def sorted_set_sql(expr: str) -> str:
    """Return SQL that aggregates the distinct non-null values into an ascending list."""
    return f"list_sort(list_distinct(list({expr})))"


_TEXT_COLUMNS = (
    "user_email_id user_id rog price_area_sl price_group_id new_price_effective_date current_cost_effective_date "
    "future_cost_effective_date workflow_state workflow_transition_comments next_price next_price_effective_date"
)
_NUMERIC_COLUMNS = "new_price current_price current_cost future_cost multi_factor_price multi_factor_quantity"
_TYPED_FIELDS = ", ".join(
    [f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS.split()]
    + [f"{number(name)} AS {name}" for name in _NUMERIC_COLUMNS.split()]
    + [
        f"{integer_sql(name)} AS {name}"
        for name in ("price_area", "calculated_price", "msgseqnbr", "totalmsgcount")
    ]
    + [
        f"({timestamp_sql(name)})::DATE AS {name}"
        for name in ("workflow_time_stamp", "export_time_stamp")
    ]
)

TYPED = f"""
typed AS (
    SELECT * REPLACE ({_TYPED_FIELDS}),
        {date_sql("l.new_price_effective_date")} AS effective_date,
        {timestamp_sql("l.workflow_time_stamp")} AS workflow_time,
        {timestamp_sql("l.export_time_stamp")} AS export_time,
        {number("l.calculated_price")} AS suggested_price,
        upper(trim(nullif(l.workflow_state, ''), ' ')) AS state
    FROM price_change_lines l
)"""

STEPS = f"""{TYPED},
first_copies AS (
    SELECT unnest(min({{'file_id': file_id, 'line_no': line_no}}))
    FROM (SELECT file_id, line_no, [*COLUMNS(* EXCLUDE (file_id, line_no))] AS fields FROM price_change_lines)
    GROUP BY fields
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY {CHANGE} ORDER BY workflow_time, file_id, line_no) AS step_no
    FROM typed JOIN first_copies USING (file_id, line_no)
    WHERE COLUMNS(['rog', 'price_area', 'price_group_id', 'effective_date', 'workflow_time', 'state']) IS NOT NULL
),
approvals AS (
    FROM steps WHERE state = 'APPROVED' AND new_price > 0 QUALIFY step_no = max(step_no) OVER (PARTITION BY {CHANGE})
)"""

ENTRIES = r"""
entries AS (
    SELECT *, CASE WHEN regexp_full_match(file_name[15:28], '\d{14}') THEN file_name[15:28]::BIGINT END AS stamp
    FROM feed_files
),
marked AS (
    SELECT *, coalesce((SELECT max(uploaded_time) FROM file_check c WHERE c.file_name = e.feed), 0) AS mark
    FROM entries e
),
deliveries AS (FROM marked WHERE feed = 'pchg_audit' AND NOT is_directory)"""

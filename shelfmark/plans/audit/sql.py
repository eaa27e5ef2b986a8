"""DuckDB SQL equivalents of the audit jobs, excluding run timestamp columns."""

from shelfmark.plans.sql import ENTRIES, TYPED

_SCALARS = """current_price AS currentPrice, calculated_price AS calculatedPrice, current_cost AS currentCost,
    current_cost_effective_date AS currentCostEffectiveDate, future_cost AS futureCost,
    future_cost_effective_date AS futureCostEffectiveDate, multi_factor_price AS multiFactorPrice,
    multi_factor_quantity AS multiFactorQuantity"""

_EVENT = """{'newPrice': new_price, 'newPriceEffectiveDate': new_price_effective_date,
    'multiFactorPrice': multi_factor_price, 'multiFactorQuantity': multi_factor_quantity,
    'workflowTs': workflow_time_stamp, 'workflowState': workflow_state,
    'workflowTransitionComments': workflow_transition_comments}"""

_EVENT_ORDER = """event.newPrice NULLS FIRST, event.newPriceEffectiveDate NULLS FIRST,
    event.multiFactorPrice NULLS FIRST, event.multiFactorQuantity NULLS FIRST, event.workflowTs NULLS FIRST,
    event.workflowState NULLS FIRST, event.workflowTransitionComments NULLS FIRST"""

KEYED_CTES = f"""{TYPED}, {ENTRIES},
keyed AS (
    SELECT *, {_EVENT} AS event, {{'priceAreaId': concat_ws('-', rog, price_area), 'priceGroupId': price_group_id,
        'exportTimeStamp': export_time_stamp}} AS _id
    FROM typed WHERE price_group_id IS NOT NULL AND export_time_stamp IS NOT NULL
)"""


def build_documents_sql(runs_query: str, per_key: bool = False) -> str:
    """Build the documents query for the files that `runs_query` maps to a ``run``, grouping events within each run."""
    dedup_window = "PARTITION BY run, _id ORDER BY msgseqnbr DESC NULLS LAST, file_id DESC, line_no DESC"
    return f"""
    WITH {KEYED_CTES},
    loaded AS (FROM keyed JOIN ({runs_query}) USING (file_id)),
    grouped AS (SELECT run, _id, list(event ORDER BY {_EVENT_ORDER}) AS auditEvents FROM loaded GROUP BY ALL)
    SELECT _id, {_SCALARS}, auditEvents FROM loaded JOIN grouped USING (run, _id)
    {f"QUALIFY row_number() OVER ({dedup_window}) = 1" if per_key else ""}"""


_SINGLE_RUN = "SELECT DISTINCT file_id, 1 AS run FROM price_change_lines"

AUDIT_DOCUMENTS = build_documents_sql(_SINGLE_RUN)
AUDIT_DOCUMENTS_PER_KEY = build_documents_sql(_SINGLE_RUN, per_key=True)

AUDIT_COLLECTION_UPSERT = f"""
WITH {KEYED_CTES},
loaded AS (FROM keyed JOIN deliveries USING (file_id) WHERE folder IN ('archive', 'inbound')),
grouped AS (
    SELECT _id, list(event ORDER BY {_EVENT_ORDER}) AS auditEvents
    FROM (SELECT DISTINCT _id, event FROM loaded) GROUP BY _id
)
SELECT _id, {_SCALARS}, auditEvents,
    CASE WHEN folder = 'archive' THEN 'kept' WHEN min(folder) OVER (PARTITION BY _id) = 'archive' THEN 'merged'
        ELSE 'inserted' END AS action
FROM loaded JOIN grouped USING (_id)
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY folder DESC, msgseqnbr DESC NULLS LAST, file_id DESC, line_no DESC) = 1"""

AUDIT_COLLECTION_EVENTS = f"""
SELECT _id.*, event_no, currentPrice, currentCost, event.*
FROM (SELECT *, unnest(auditEvents) AS event, generate_subscripts(auditEvents, 1)::INTEGER AS event_no
      FROM ({AUDIT_DOCUMENTS_PER_KEY}))"""

_SCALAR_NAMES = (
    "calculatedPrice currentCost currentCostEffectiveDate currentPrice futureCost futureCostEffectiveDate "
    "multiFactorPrice multiFactorQuantity"
).split()

AUDIT_ID_CONFLICTS = f"""
WITH {KEYED_CTES}
SELECT _id, count(*) AS documents, count(DISTINCT ({", ".join(_SCALAR_NAMES)})) AS variants,
    flatten([{", ".join(f"if(count(DISTINCT [{name}]) > 1, ['{name}'], [])" for name in _SCALAR_NAMES)}]) AS differing
FROM (SELECT _id, {_SCALARS} FROM keyed) GROUP BY _id HAVING variants > 1"""

TYPED_HISTORY = f"""
WITH {TYPED} SELECT * EXCLUDE (effective_date, workflow_time, export_time, suggested_price, state) FROM typed"""

_EXTRACT_NAMES = (
    "ROG PRICE_AREA PRICE_GROUP_ID NEW_PRICE NEW_PRICE_EFFECTIVE_DATE NEXT_PRICE NEXT_PRICE_EFFECTIVE_DATE "
    "CURRENT_PRICE CALCULATED_PRICE CURRENT_COST CURRENT_COST_EFFECTIVE_DATE FUTURE_COST FUTURE_COST_EFFECTIVE_DATE "
    "MULTI_FACTOR_PRICE MULTI_FACTOR_QUANTITY WORKFLOW_STATE WORKFLOW_TIME_STAMP EXPORT_TIME_STAMP "
    "WORKFLOW_TRANSITION_COMMENTS"
).split()

AUDIT_EXTRACT = f"""
WITH {TYPED} SELECT file_id, line_no, {", ".join(f"{name} AS {name}" for name in _EXTRACT_NAMES)} FROM typed"""

AUDIT_NEXT_PRICE_EXTRACT = f"""
SELECT e.* REPLACE (if(wide, NEXT_PRICE, NULL) AS NEXT_PRICE,
    if(wide, NEXT_PRICE_EFFECTIVE_DATE, NULL) AS NEXT_PRICE_EFFECTIVE_DATE)
FROM ({AUDIT_EXTRACT}) e
LEFT JOIN (SELECT file_id, contains('|' || header_line || '|', '|NEXT_PRICE|') AS wide FROM feed_files) f
    ON e.file_id = f.file_id"""

AUDIT_DELIVERY_COMPLETENESS = f"""
WITH {TYPED}, {ENTRIES},
files AS (SELECT file_id FROM typed UNION SELECT file_id FROM deliveries WHERE stamp IS NOT NULL),
numbered AS (
    SELECT file_id, line_no, msgseqnbr, greatest(max(totalmsgcount) OVER (PARTITION BY file_id), 0)::BIGINT AS declared
    FROM files LEFT JOIN typed USING (file_id)
)
SELECT file_id, count(line_no) AS line_count, declared,
    declared - count(DISTINCT msgseqnbr) FILTER (msgseqnbr BETWEEN 1 AND declared) AS missing,
    count(msgseqnbr) - count(DISTINCT msgseqnbr) AS repeated, line_count - count(msgseqnbr) AS unnumbered,
    CASE WHEN line_count = 0 THEN 'empty' WHEN missing > 0 THEN 'incomplete' WHEN line_count > declared THEN 'surplus'
        ELSE 'complete' END AS status
FROM numbered GROUP BY file_id, declared"""

AUDIT_SEQUENCE_GAPS = f"""
WITH {TYPED},
files AS (SELECT file_id, max(totalmsgcount)::BIGINT AS declared FROM typed GROUP BY file_id HAVING declared > 0),
present AS (
    SELECT file_id, msgseqnbr AS n FROM typed JOIN files USING (file_id) WHERE msgseqnbr BETWEEN 1 AND declared
    UNION SELECT file_id, unnest([0, declared + 1]) FROM files
)
SELECT file_id, (n + 1)::INTEGER AS first_missing, (next_n - 1)::INTEGER AS last_missing,
    (next_n - n - 1)::INTEGER AS missing
FROM (SELECT *, lead(n) OVER (PARTITION BY file_id ORDER BY n) AS next_n FROM present) WHERE next_n > n + 1"""

_VALIDATED_FIELDS = (
    "calculated_price current_cost current_price export_time_stamp future_cost msgseqnbr multi_factor_price "
    "multi_factor_quantity new_price price_area totalmsgcount workflow_time_stamp"
).split()

AUDIT_FEED_QUARANTINE = f"""
WITH {TYPED}
SELECT file_id, line_no,
    flatten([{", ".join(f"if(l.{name} <> '' AND t.{name} IS NULL, ['{name}'], [])" for name in _VALIDATED_FIELDS)}])
        AS malformed,
    t.price_group_id IS NULL OR t.export_time IS NULL AS unpublishable
FROM price_change_lines l JOIN typed t USING (file_id, line_no) WHERE len(malformed) > 0 OR unpublishable"""

AUDIT_FEED_PROFILE = f"""
WITH {TYPED},
dated AS (
    SELECT date_trunc('month', t.export_time)::DATE AS export_month, l.* EXCLUDE (file_id, line_no)
    FROM price_change_lines l JOIN typed t USING (file_id, line_no)
)
SELECT export_month, field_name, count(*) AS line_count, count(*) - count(nullif(text, '')) AS empty_count,
    count(DISTINCT nullif(text, '')) AS distinct_count, min(length(nullif(text, '')))::INTEGER AS min_length,
    max(length(nullif(text, '')))::INTEGER AS max_length
FROM dated UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE export_month))) GROUP BY ALL"""

AUDIT_REDELIVERY_DEDUP = """
SELECT file_id, line_no, count(*) OVER w AS copies, count(DISTINCT file_id) OVER w AS files
FROM (SELECT file_id, line_no, [*COLUMNS(* EXCLUDE (file_id, line_no))] AS fields FROM price_change_lines)
LEFT JOIN feed_files USING (file_id)
WINDOW w AS (PARTITION BY fields)
QUALIFY row_number() OVER (PARTITION BY fields ORDER BY modified_at NULLS LAST, file_id, line_no) = 1"""

AUDIT_LOAD_RECONCILIATION = f"""
WITH {TYPED}, {ENTRIES}
SELECT rog,
    CASE WHEN feed IS NULL THEN 'unlisted' WHEN folder <> 'inbound' THEN 'archived' WHEN stamp IS NULL THEN 'unstamped'
        WHEN stamp <= mark THEN 'late' WHEN price_group_id IS NULL THEN 'no_group'
        WHEN export_time IS NULL THEN 'no_export_date' ELSE 'published' END AS outcome,
    count(*) AS line_count, count(DISTINCT file_id) AS files
FROM typed LEFT JOIN deliveries USING (file_id) GROUP BY ALL"""

EXACT_DISTINCT_COUNTS = f"""
WITH {KEYED_CTES}
SELECT 2 - grouping(rog) - grouping(export_month) AS depth, rog, export_month, count(*) AS line_count,
    count(DISTINCT price_group_id) AS price_groups, count(DISTINCT user_id) AS users,
    count(DISTINCT (rog, price_area, price_group_id, export_time_stamp)) AS document_ids
FROM (SELECT *, date_trunc('month', export_time)::DATE AS export_month FROM keyed WHERE rog IS NOT NULL)
GROUP BY ROLLUP (rog, export_month) HAVING count(*) > 0"""

SORTED_PRICE_RATIOS = f"""
WITH {TYPED}
SELECT rog, list_sort(list(new_price / current_price)) AS ratios
FROM typed WHERE new_price > 0 AND current_price > 0 GROUP BY rog"""

BUSIEST_PRICE_GROUPS = """
SELECT price_group_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM price_change_lines WHERE price_group_id <> '' GROUP BY price_group_id
QUALIFY estimated_lines >= total_lines / 1000"""

LINE_DOCUMENT_IDS = f"WITH {KEYED_CTES} SELECT file_id, line_no, _id FROM keyed"
EVENTS_PER_ID = f"SELECT _id, auditEvents FROM ({AUDIT_DOCUMENTS_PER_KEY})"
APPENDED_HISTORY = build_documents_sql("SELECT file_id, folder AS run FROM deliveries")

STAGED_HISTORY = f"""
WITH {ENTRIES}
SELECT file_name, t.* EXCLUDE (file_id, line_no) FROM ({TYPED_HISTORY}) t JOIN deliveries USING (file_id)"""

"""DuckDB SQL for the summary counts of the exported collections."""

from shelfmark.plans.audit.sql import AUDIT_DOCUMENTS
from shelfmark.plans.price_areas.sql import PRICE_AREA_DOCUMENTS

_NULL_FIELDS = "sum(len([key FOR key IN json_keys(to_json(d)) IF json_type(to_json(d), key) = 'NULL']))::BIGINT"

EXPORTED_COLLECTIONS = f"""
SELECT 'priceArea' AS collection, _id.priceAreaId AS priceAreaId, NULL::VARCHAR AS export_day, count(*) AS documents,
    sum(len(retailSection))::BIGINT AS elements, {_NULL_FIELDS} AS null_fields
FROM ({PRICE_AREA_DOCUMENTS}) d GROUP BY ALL
UNION ALL
SELECT 'priceChangeAudit', _id.priceAreaId, strftime(_id.exportTimeStamp, '%d.%m.%Y'), count(*),
    sum(len(auditEvents))::BIGINT, {_NULL_FIELDS}
FROM ({AUDIT_DOCUMENTS}) d GROUP BY ALL"""

"""DuckDB SQL reference queries for the price-area outputs. Run timestamp columns are excluded."""

from shelfmark.plans.sql import LIVE, TYPED, integer_sql, sorted_set_sql

_VALID_ON_SNAPSHOT_DAY = """NOT dw_logical_delete_ind
    AND coalesce(dw_valid_from <= DATE '2024-06-30', true) AND coalesce(dw_valid_to > DATE '2024-06-30', true)"""


def store_tables(condition: str = LIVE) -> str:
    """Return CTEs that filter each store table to the versions matching `condition`."""
    return f"""
    stores AS (FROM retail_store WHERE {condition}),
    assignments AS (FROM retail_store_section_price_area WHERE {condition}),
    addresses AS (FROM facility_address WHERE {condition}),
    facilities AS (SELECT *, aci_facility_integration_id AS facility_integration_id FROM facility WHERE {condition}),
    carried AS (FROM facility_department_section WHERE {condition})"""


def _extract_sql(condition: str) -> str:
    return f"""
    WITH {store_tables(condition)}
    SELECT rog_id AS ROG_ID, facility_nbr AS aciFacilityId, rog_id || '-' || price_area_cd AS priceAreaId,
        ifnull(banner_nm, '') AS BANNER_NM, '' AS priceAreaName, section_cd AS SECTION_CD,
        ifnull(facility_nm, '') AS FACILITY_NM, ifnull(price_area_cd, '') AS PRICE_AREA_CD, division_id AS DIVISION_ID,
        ifnull(address_line1_txt, '') AS ADDRESS_LINE1_TXT, ifnull(address_line2_txt, '') AS ADDRESS_LINE2_TXT,
        ifnull(city_nm, '') AS CITY_NM, ifnull(country_cd, '') AS COUNTRY_NM,
        ifnull(postal_zone_cd, '') AS POSTAL_ZONE_CD, ifnull(latitude_dgr, 0) AS LATITUDE_DGR,
        ifnull(longitude_dgr, 0) AS LONGITUDE_DGR, ifnull(state_cd, '') AS STATE_NM,
        'Pricing System' AS CREATEDBY, 'Pricing System' AS UPDATEDBY
    FROM stores
    JOIN facilities USING (facility_integration_id, division_id)
    JOIN addresses USING (facility_integration_id)
    JOIN assignments USING (facility_integration_id)
    JOIN carried USING (facility_integration_id, section_cd)
    WHERE rog_id IS NOT NULL"""


def _documents_sql(condition: str) -> str:
    return f"""
    SELECT {{'rog': ROG_ID, 'aciFacilityId': aciFacilityId, 'priceAreaId': priceAreaId}} AS _id,
        BANNER_NM AS aciBannerName, priceAreaName, FACILITY_NM AS facilityName, PRICE_AREA_CD AS priceArea,
        DIVISION_ID AS division, ADDRESS_LINE1_TXT AS addressLine1, ADDRESS_LINE2_TXT AS addressLine2, CITY_NM AS city,
        STATE_NM AS state, COUNTRY_NM AS country, LONGITUDE_DGR AS geoLongitude, LATITUDE_DGR AS geoLatitude,
        POSTAL_ZONE_CD AS postalCode, CREATEDBY AS createdBy, UPDATEDBY AS updatedBy,
        list_sort(list(SECTION_CD)) AS retailSection
    FROM ({_extract_sql(condition)})
    GROUP BY ALL"""


STORE_AREAS = f"""{store_tables()},
store_areas AS (
    SELECT DISTINCT facility_integration_id, rog_id AS rog, {integer_sql("price_area_cd")} AS price_area, price_area_cd
    FROM stores JOIN assignments USING (facility_integration_id)
    WHERE rog IS NOT NULL AND price_area IS NOT NULL
)"""

PRICE_AREA_EXTRACT = _extract_sql(LIVE)
PRICE_AREA_DOCUMENTS = _documents_sql(LIVE)
PRICE_AREA_SNAPSHOT_AS_OF = _documents_sql(_VALID_ON_SNAPSHOT_DAY)

PRICE_AREA_COLLECTION_CHANGES = f"""
WITH old_side AS (
    SELECT _id, list_sort(list(d)) AS documents, list_distinct(flatten(list(retailSection))) AS codes
    FROM ({PRICE_AREA_SNAPSHOT_AS_OF}) d GROUP BY _id
), new_side AS (
    SELECT _id, list_sort(list(d)) AS documents, list_distinct(flatten(list(retailSection))) AS codes
    FROM ({PRICE_AREA_DOCUMENTS}) d GROUP BY _id
)
SELECT coalesce(o._id, n._id) AS _id,
    CASE WHEN o.documents IS NULL THEN 'insert' WHEN n.documents IS NULL THEN 'delete' ELSE 'update' END AS action,
    ifnull(len(o.documents), 0) AS old_documents, ifnull(len(n.documents), 0) AS new_documents,
    list_sort([c FOR c IN ifnull(n.codes, []) IF NOT list_contains(ifnull(o.codes, []), c)]) AS sections_added,
    list_sort([c FOR c IN ifnull(o.codes, []) IF NOT list_contains(ifnull(n.codes, []), c)]) AS sections_removed
FROM old_side o FULL JOIN new_side n ON o._id IS NOT DISTINCT FROM n._id
WHERE o.documents IS DISTINCT FROM n.documents"""

_ATTRIBUTES = (
    "aciBannerName addressLine1 addressLine2 city country division facilityName geoLatitude geoLongitude postalCode "
    "priceArea state"
)
_DIFFERING_ATTRIBUTES = ", ".join(
    f"if(count(DISTINCT {name}) > 1, ['{name}'], [])" for name in _ATTRIBUTES.split()
)

PRICE_AREA_DUPLICATE_IDS = f"""
SELECT _id, count(*) AS documents, flatten([{_DIFFERING_ATTRIBUTES}]) AS differing
FROM ({PRICE_AREA_DOCUMENTS}) GROUP BY _id HAVING count(*) > 1"""

PRICE_AREA_DROPPED_STORES = f"""
WITH {store_tables()},
checks AS (
    SELECT id,
        EXISTS (FROM stores WHERE facility_integration_id = id AND rog_id IS NOT NULL) AS rog,
        EXISTS (FROM assignments WHERE facility_integration_id = id) AS assigned,
        EXISTS (FROM addresses WHERE facility_integration_id = id) AS address,
        EXISTS (FROM facilities WHERE facility_integration_id = id) AS building,
        EXISTS (FROM stores JOIN facilities USING (facility_integration_id, division_id)
                WHERE facility_integration_id = id AND rog_id IS NOT NULL) AS division,
        EXISTS (FROM assignments JOIN carried USING (facility_integration_id, section_cd)
                WHERE facility_integration_id = id) AS section
    FROM (SELECT DISTINCT facility_integration_id AS id FROM stores WHERE id IS NOT NULL)
)
SELECT id AS facility_integration_id, flatten([
    if(rog, [], ['no_rog']), if(assigned, [], ['no_assignment']), if(address, [], ['no_address']),
    if(building, [], ['no_facility']), if(rog AND building AND NOT division, ['division_mismatch'], []),
    if(assigned AND NOT section, ['no_carried_section'], [])]) AS reasons
FROM checks WHERE NOT (address AND division AND section)"""

DIMENSION_VERSION_CHECK = f"""
WITH stacked AS (
    SELECT 'retail_store' AS table_name, facility_integration_id, NULL::VARCHAR AS section_cd, COLUMNS('^dw_')
    FROM retail_store
    UNION ALL SELECT 'facility', aci_facility_integration_id, NULL, COLUMNS('^dw_') FROM facility
    UNION ALL SELECT 'retail_store_section_price_area', facility_integration_id, section_cd, COLUMNS('^dw_')
    FROM retail_store_section_price_area WHERE section_cd IS NOT NULL
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        ifnull(dw_valid_from, '-infinity') AS first_day, ifnull(dw_valid_to, 'infinity') AS end_day
    FROM stacked WHERE facility_integration_id IS NOT NULL
)
SELECT table_name, facility_integration_id, section_cd, count(*) AS versions,
    count(*) FILTER ({LIVE}) AS live_versions,
    count(*) FILTER (dw_current_version_ind IS NULL OR dw_logical_delete_ind IS NULL) AS null_flags,
    count(*) FILTER (EXISTS (
        FROM numbered b
        WHERE b.table_name = a.table_name AND b.facility_integration_id = a.facility_integration_id
            AND b.section_cd IS NOT DISTINCT FROM a.section_cd AND b.row_no <> a.row_no
            AND greatest(a.first_day, b.first_day) < least(a.end_day, b.end_day))) AS overlapping
FROM numbered a GROUP BY 1, 2, 3 HAVING live_versions > 1 OR null_flags > 0 OR overlapping > 0"""

SECTION_COVERAGE_GAPS = f"""
WITH {store_tables()},
pairs AS (
    SELECT facility_integration_id, section_cd, count(carried.dw_current_version_ind) AS departments,
        {sorted_set_sql("nullif(price_area_cd, '')")} AS price_areas
    FROM assignments FULL JOIN carried USING (facility_integration_id, section_cd)
    WHERE facility_integration_id IS NOT NULL AND section_cd IS NOT NULL GROUP BY ALL
)
SELECT facility_integration_id, section_cd,
    CASE WHEN departments = 0 THEN 'not_carried' WHEN price_areas = [] THEN 'unpriced' ELSE 'several_areas' END
        AS problem,
    price_areas
FROM pairs WHERE departments = 0 OR len(price_areas) <> 1"""

PRICE_AREA_ROSTER = f"""
SELECT priceAreaId, count(DISTINCT aciFacilityId) AS stores,
    count(DISTINCT (aciFacilityId, SECTION_CD)) FILTER (aciFacilityId IS NOT NULL) AS store_sections,
    {sorted_set_sql("nullif(BANNER_NM, '')")} AS banners, {sorted_set_sql("nullif(SECTION_CD, '')")} AS sections,
    min(LATITUDE_DGR) FILTER (located) AS min_latitude, max(LATITUDE_DGR) FILTER (located) AS max_latitude,
    min(LONGITUDE_DGR) FILTER (located) AS min_longitude, max(LONGITUDE_DGR) FILTER (located) AS max_longitude
FROM (SELECT *, LATITUDE_DGR <> 0 AND LONGITUDE_DGR <> 0 AS located FROM ({PRICE_AREA_EXTRACT}))
WHERE priceAreaId IS NOT NULL GROUP BY priceAreaId"""

PRICE_AREA_KEY_RECONCILIATION = f"""
WITH {STORE_AREAS}, {TYPED},
store_side AS (
    SELECT rog, price_area, {sorted_set_sql("rog || '-' || price_area_cd")} AS ids,
        count(DISTINCT facility_integration_id) AS store_count
    FROM store_areas GROUP BY rog, price_area
), feed_side AS (
    SELECT rog, price_area, count(*) AS lines FROM typed WHERE rog IS NOT NULL AND price_area IS NOT NULL GROUP BY ALL
)
SELECT rog, price_area, rog || '-' || price_area AS audit_area_id, ifnull(ids, []) AS store_area_ids,
    ifnull(store_count, 0) AS stores, ifnull(lines, 0) AS line_count,
    CASE WHEN lines IS NULL THEN 'stores_only' WHEN ids IS NULL THEN 'feed_only' ELSE 'both' END AS status
FROM store_side FULL JOIN feed_side USING (rog, price_area)"""

LINKED_PRICE_AREAS = f"""
WITH RECURSIVE {STORE_AREAS},
members AS (SELECT facility_integration_id AS id, {{'rog': rog, 'price_area': price_area}} AS area FROM store_areas),
links AS (SELECT DISTINCT a.area, b.area AS other FROM members a JOIN members b USING (id)),
reached AS (FROM links UNION SELECT r.area, l.other FROM reached r JOIN links l ON l.area = r.other),
zoned AS (SELECT area, min(other) AS lowest FROM reached GROUP BY area),
sizes AS (
    SELECT lowest, count(DISTINCT area) AS zone_areas, count(DISTINCT id) AS zone_stores
    FROM zoned JOIN members USING (area) GROUP BY lowest
)
SELECT area.rog AS rog, area.price_area AS price_area, lowest.rog AS zone_rog, lowest.price_area AS zone_area,
    zone_areas, zone_stores
FROM zoned JOIN sizes USING (lowest)"""

_STORE_COLUMNS = "rog_id, facility_nbr, banner_nm"

STORES_PER_AREA = f"""
WITH {store_tables()}
SELECT rog_id, price_area_cd, count(DISTINCT facility_integration_id) AS stores, count(*) AS assignments
FROM stores JOIN assignments USING (facility_integration_id) GROUP BY ALL"""

LIVE_STORES = f"SELECT facility_integration_id, {_STORE_COLUMNS}, division_id FROM retail_store WHERE {LIVE}"
GROUPED_STORES = f"{LIVE_STORES} AND rog_id IS NOT NULL"

NAMED_STORES = f"""
WITH {store_tables()}
SELECT facility_integration_id, division_id, {_STORE_COLUMNS}, facility_nm
FROM ({GROUPED_STORES}) JOIN facilities USING (facility_integration_id, division_id)"""

ADDRESSED_STORES = f"""
SELECT COLUMNS(lambda name: name NOT LIKE 'dw_%')
FROM ({NAMED_STORES}) JOIN facility_address USING (facility_integration_id) WHERE {LIVE}"""

ASSIGNED_STORES = f"""
SELECT s.*, section_cd, price_area_cd
FROM ({GROUPED_STORES}) s JOIN retail_store_section_price_area USING (facility_integration_id) WHERE {LIVE}"""

CARRIED_SECTIONS = f"""
WITH {store_tables()}
SELECT facility_integration_id, section_cd, price_area_cd
FROM assignments JOIN carried USING (facility_integration_id, section_cd)"""

AREA_SECTION_LISTS = f"""
SELECT facility_integration_id, price_area_cd, list_sort(list(section_cd)) AS retailSection
FROM ({CARRIED_SECTIONS}) GROUP BY ALL"""

PRICE_AREA_BORDERS = f"""
WITH {STORE_AREAS},
located AS (
    SELECT facility_integration_id AS id, min([latitude_dgr, longitude_dgr]) AS spot,
        list(DISTINCT {{'rog': rog, 'price_area': price_area}}) AS areas
    FROM store_areas JOIN addresses USING (facility_integration_id)
    WHERE abs(latitude_dgr) <= 90 AND abs(longitude_dgr) <= 180 AND latitude_dgr <> 0 AND longitude_dgr <> 0
    GROUP BY id
)
SELECT a.id AS facility_integration_id, b.id AS neighbour_id,
    2 * 6371 * asin(sqrt(
        sin(radians(a.spot[1] - b.spot[1]) / 2) ** 2
        + cos(radians(a.spot[1])) * cos(radians(b.spot[1])) * sin(radians(a.spot[2] - b.spot[2]) / 2) ** 2
    )) AS distance_km
FROM located a LEFT JOIN located b ON NOT list_has_any(a.areas, b.areas)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_km, b.id) = 1"""

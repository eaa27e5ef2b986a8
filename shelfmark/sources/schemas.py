"""Declared schemas of the source tables."""

LINES_TABLE = "price_change_lines"

# Fields of a price-change line, in column order. All are ingested as strings.
LINE_FIELDS = (
    "user_email_id",
    "user_id",
    "rog",
    "price_area",
    "price_area_sl",
    "price_group_id",
    "new_price",
    "new_price_effective_date",
    "current_price",
    "calculated_price",
    "current_cost",
    "current_cost_effective_date",
    "future_cost",
    "future_cost_effective_date",
    "multi_factor_price",
    "multi_factor_quantity",
    "workflow_state",
    "workflow_time_stamp",
    "export_time_stamp",
    "workflow_transition_comments",
    "msgseqnbr",
    "totalmsgcount",
    "next_price",
    "next_price_effective_date",
)

_VERSION_COLUMNS = "dw_current_version_ind BOOLEAN, dw_logical_delete_ind BOOLEAN, dw_valid_from DATE, dw_valid_to DATE"

SCHEMAS = {
    LINES_TABLE: "file_id BIGINT, line_no BIGINT, "
    + ", ".join(f"{name} STRING" for name in LINE_FIELDS),
    "feed_files": (
        "file_id BIGINT, feed STRING, folder STRING, file_name STRING, is_directory BOOLEAN, modified_at TIMESTAMP, "
        "header_line STRING"
    ),
    "file_check": "file_name STRING, uploaded_time BIGINT",
    "retail_store": (
        "facility_integration_id BIGINT, rog_id STRING, facility_nbr STRING, banner_nm STRING, division_id STRING, "
        + _VERSION_COLUMNS
    ),
    "retail_store_section_price_area": (
        "facility_integration_id BIGINT, section_cd STRING, price_area_cd STRING, "
        + _VERSION_COLUMNS
    ),
    "facility_address": (
        "facility_integration_id BIGINT, address_line1_txt STRING, address_line2_txt STRING, city_nm STRING, "
        "state_cd STRING, country_cd STRING, postal_zone_cd STRING, latitude_dgr DECIMAL(38, 9), "
        "longitude_dgr DECIMAL(38, 9), " + _VERSION_COLUMNS
    ),
    "facility": "aci_facility_integration_id BIGINT, division_id STRING, facility_nm STRING, "
    + _VERSION_COLUMNS,
    "facility_department_section": "facility_integration_id BIGINT, section_cd STRING, "
    + _VERSION_COLUMNS,
    "issues": "issue_id BIGINT, repo_id BIGINT, created_at TIMESTAMP, payload STRING, fixed_file_id BIGINT",
    "source_files": "source_file_id BIGINT, repo_id BIGINT, file_name STRING, source_text STRING",
    "repo_hints": "repo_id BIGINT, hint_text STRING",
}

"""Test column expressions against hand-computed results. Malformed inputs are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F

from shelfmark.functions import formats, keys, rich_text, text
from tests.tables import create_dataframe


def assert_expression_results(spark, expression, cases: dict) -> None:
    result_df = create_dataframe(
        spark, "value STRING", [(value,) for value in cases]
    ).select("value", expression)
    assert dict(result_df.collect()) == cases


def test_as_number_accepts_only_plain_decimals(spark):
    valid_cases = {"4.19": 4.19, " -4 ": -4.0, "+.5": 0.5, "5.": 5.0, "007": 7.0}
    invalid_cases = dict.fromkeys(
        [
            "",
            " ",
            ".",
            "1e3",
            "NaN",
            "Infinity",
            "4d",
            "$4.19",
            "2,79",
            "1.2.3",
            "4\n",
            "٤",
            None,
        ]
    )
    assert_expression_results(
        spark, formats.as_number("value"), valid_cases | invalid_cases
    )


def test_as_integer_truncates_toward_zero_and_rejects_int32_overflow(spark):
    cases = {
        "07": 7,
        "7.9": 7,
        "-7.9": -7,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
    }
    assert_expression_results(spark, formats.as_integer("value"), cases)


def test_as_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-29",
            "2024-02",
            "2024-02-29 10:00:00",
            "0000-01-01",
            "TBD",
        ]
    )
    assert_expression_results(
        spark,
        formats.as_date("value"),
        {" 2024-02-29 ": date(2024, 2, 29)} | invalid_cases,
    )


def test_as_timestamp_uses_utc_regardless_of_session_time_zone(spark):
    valid_cases = {
        "1970-01-02": 86400,
        "1970-01-01 00:01:00": 60,
        " 1970-01-01T01:00:00 ": 3600,
    }
    invalid_cases = dict.fromkeys(
        [
            "1970-01-01 24:00:00",
            "1970-01-01 10:00",
            "1970-01-01 10:00:60",
            "1970-01-01T10:00:00Z",
        ]
    )
    assert_expression_results(
        spark,
        F.unix_seconds(formats.as_timestamp("value")),
        valid_cases | invalid_cases,
    )


def test_file_timestamp_requires_fourteen_digits_at_fixed_offset(spark):
    cases = {
        "PRICE_CHG_AUD_20240117000000.csv.gz": 20240117000000,
        "PRICE_CHG_AUD_999999999999990": 99999999999999,
        "PRICE_CHG_AUD_2024011X000000.csv.gz": None,
        "PRICE_CHG_AUD_2024011700000": None,
        "ReadMe.txt": None,
    }
    assert_expression_results(spark, keys.extract_file_timestamp("value"), cases)


def test_concat_key_variants_propagate_or_skip_nulls(spark):
    assert_expression_results(
        spark, keys.concat_key(F.lit("NW"), "value"), {"01": "NW-01", None: None}
    )
    assert_expression_results(
        spark,
        keys.concat_key_skip_nulls(F.lit("NW"), "value"),
        {"1": "NW-1", None: "NW"},
    )


def test_hash_columns_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    hashes_df = create_dataframe(spark, "x STRING, y STRING", pairs * 2).select(
        keys.hash_columns(["x", "y"])
    )
    assert hashes_df.distinct().count() == len(pairs)


def test_keyword_length_is_checked_before_lowercasing(spark):
    cases = {
        "Été to NEXT_PRICE été": ["next_price", "été"],
        "İİ a-b 価格表✅x²³": ["x²³", "価格表"],
        "": [],
    }
    assert_expression_results(
        spark, F.sort_array(text.extract_keywords("value")), cases
    )


def test_lower_case_follows_unicode(spark):
    assert_expression_results(
        spark,
        text.lower_case("value"),
        {value: value.lower() for value in ("ÉDIT", "İSTANBUL", "ΟΔΟΣ", "ẞ")},
    )


def test_parses_column_requests_from_tickets(spark):
    cases = {
        "Add columns 'A', 'B'. Remove column C.": (["A", "B"], ["C"]),
        "add column A to the extract": (["A to the extract"], []),
        "missing\u00a0COLUMNS\nA, , '', A. add column B": (["A", "", "A"], []),
        "Create a new column A": ([], []),
    }
    assert_expression_results(
        spark, F.struct(*text.parse_ticket_requests("value")), cases
    )


def test_parses_column_requests_from_marker_comments(spark):
    cases = {
        "# AI Suggestion: add columns: B, C": (["B", "C"], []),
        "-- ai suggestion:\rremove the column\nbelow: X": ([], ["X"]),
        "# AI Suggestion\n: add columns: B": ([], []),
        None: ([], []),
    }
    assert_expression_results(
        spark, F.struct(*text.parse_comment_requests("value")), cases
    )


def test_merge_requests_preserves_duplicates_in_first_list(spark):
    merged = text.merge_requests(F.split("value", " "), F.lit(["B", "C", "C"]))
    assert_expression_results(
        spark, merged, {"A A B": ["A", "A", "B", "C"], "c": ["c", "B", "C"]}
    )


def node(node_type: str, *children) -> dict:
    return {
        "type": node_type,
        "content": [
            {"type": "text", "text": c} if isinstance(c, str) else c for c in children
        ],
    }


def make_ticket_payload(description) -> str:
    return json.dumps({"fields": {"description": description}})


def test_converts_descriptions_to_plain_text(spark):
    nested_node = node("paragraph", "bottom")
    for _ in range(300):
        nested_node = node("panel", nested_node)
    blockquote = node("blockquote", node("paragraph", "a", node("hardBreak"), "b"))
    cases = {
        make_ticket_payload(" x "): " x ",
        make_ticket_payload(node("doc", blockquote, node("paragraph", "c"))): "ab\n\nc",
        make_ticket_payload(
            node(
                "doc",
                node("codeBlock", "\u2003x"),
                7,
                [node("heading", "lost")],
                node("paragraph", "y"),
            )
        ): "xy",
        make_ticket_payload(node("doc", nested_node, "end")): "bottom\nend",
        make_ticket_payload({"b": [1, "é"], "a": True}): '{"b":[1,"é"],"a":true}',
        make_ticket_payload("half \ud83d"): "half \ufffd",
        **{
            make_ticket_payload(falsy_value): ""
            for falsy_value in (None, {}, [], 0, False)
        },
    }
    assert_expression_results(
        spark, rich_text.extract_issue_fields("value")["description"], cases
    )


def test_only_json_object_payloads_are_readable(spark):
    cases = {"{}": True, '{"fields": 3}': True} | dict.fromkeys(
        [None, "", "[]", '{"a"', "{} x", '{"a": NaN}'], False
    )
    assert_expression_results(
        spark, rich_text.extract_issue_fields("value")["readable"], cases
    )


def test_parses_payloads_with_deep_nesting_and_large_numbers(spark):
    def make_raw_payload(description_json: str) -> str:
        return (
            f'{{"id": {"9" * 4400}, "fields": {{"description": {description_json}}}}}'
        )

    def make_nested_doc(depth: int, leaf_json: str) -> str:
        return '{"type": "doc", "content": [' * depth + leaf_json + "]}" * depth

    paragraph_json = json.dumps(node("paragraph", '\x1c[b"o\\t{'))
    cases = {
        make_raw_payload(make_nested_doc(6000, paragraph_json)): (
            True,
            "",
            '\x1c[b"o\\t{',
        ),
        make_raw_payload(make_nested_doc(60_000, paragraph_json)): (
            True,
            "",
            '\x1c[b"o\\t{',
        ),
        make_raw_payload("[ " * 50_000 + "0, {}" + " ]" * 50_000): (
            True,
            "",
            "[" * 50_000 + "0,{}" + "]" * 50_000,
        ),
        make_raw_payload("[1e400, 2.5]"): (True, "", "[1e400,2.5]"),
        **{
            make_raw_payload(make_nested_doc(60_000, malformed)): (False, "", "")
            for malformed in ("[1,]", "[}", '"open', "[", "] [")
        },
    }
    assert_expression_results(spark, rich_text.extract_issue_fields("value"), cases)

import json

from pyspark.sql import functions as F

from shelfmark.functions.source_edits import edit_columns
from shelfmark.plans.triage import queries
from shelfmark.plans.triage.patches import build_patch_proposals
from tests.compare import rows, run_sql
from tests.tables import create_dataframe, table

COLUMN_EDIT_CASES = {
    "SELECT a, OLD, f(old, b) FROM t;\r\nselect t.old,\n  c\nfrom u": (
        "SELECT a, f(old, b), NEW FROM t;\r\nselect c\nfrom u"
    ),
    "SELECT DISTINCT new FROM t; -- select old, x from y\nSELECT old FROM t": None,
    'spark.sql("select old from t")': 'spark.sql("select NEW from t")',
    "kept = df[[\n    'a',\n    'old',\n]]": "kept = df[[\n    'a', 'NEW',\n]]",
    "  df = df.withColumn('a', x)\r\n  df = df.withColumn(\"OLD\", y)\r\nrest": (
        '  df = df.withColumn(\'a\', x)\r\n  df = df.withColumn("NEW", df["NEW"])\r\nrest'
    ),
    "other = df.withColumn('old', y)": None,
    "": None,
}


def test_edit_columns_handles_each_syntax_and_preserves_other_text(spark):
    edited_col = edit_columns(F.col("text"), F.lit(["NEW"]), F.lit(["Old"]))
    result_df = create_dataframe(
        spark, "text STRING", [(text,) for text in COLUMN_EDIT_CASES]
    ).select("text", edited_col)
    assert dict(result_df.collect()) == {
        text: expected or text for text, expected in COLUMN_EDIT_CASES.items()
    }


def test_patch_proposals_match_expected_values(spark):
    tickets = [
        (1, "price\nreport", "Add columns 'B', b, C, not a name.\nRemove column c, A"),
        (1, "price report", "It is slow."),
        (1, "notes", "add column B"),
        (2, "price report", "add column B"),
    ]
    issues = (
        {
            "issue_id": issue_id,
            "repo_id": repo_id,
            "payload": json.dumps(
                {
                    "key": f"P {issue_id}",
                    "fields": {"summary": summary, "description": description},
                }
            ),
        }
        for issue_id, (repo_id, summary, description) in enumerate(tickets)
    )
    files = (
        {
            "source_file_id": 1,
            "repo_id": 1,
            "file_name": "price_report.sql",
            "source_text": "SELECT a, c FROM t",
        },
        {"source_file_id": 2, "repo_id": 1, "file_name": "notes.py"},
    )
    unreadable_issue = {"issue_id": 9, "repo_id": 2}
    proposals_df = build_patch_proposals(
        table(spark, "issues", *issues, unreadable_issue),
        table(spark, "source_files", *files),
        table(spark, "repo_hints"),
    )
    patched_row, *unpatched_rows = rows(proposals_df)
    assert patched_row == (
        0,
        1,
        "price_report.sql",
        "patched",
        ["B"],
        ["A"],
        ["b", "C", "not a name", "c"],
        "fb_P-0",
        "fix(P 0): price report",
        f"Ticket: P 0\n\n{tickets[0][2]}",
        "SELECT c, B FROM t",
    )
    assert [(row[3], row[7], row[-1]) for row in unpatched_rows] == [
        ("no_request", "fb_P-1", None),
        ("no_change", "fb_P-2", None),
        ("no_file", "fb_P-3", None),
        ("no_file", "fb_9", None),
    ]


def test_every_ticket_gets_one_proposal(spark, source):
    proposals = queries.issue_patch_proposals(spark, source).collect()
    assert sorted(row.issue_id for row in proposals) == sorted(
        run_sql(source, "FROM issues")["issue_id"].to_pylist()
    )
    for row in proposals:
        assert (row.status == "patched") == (row.patched_text is not None)
        assert not row.patched_text or all(
            name.lower() in row.patched_text.lower() for name in row.add_columns
        )

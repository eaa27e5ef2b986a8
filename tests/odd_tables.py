"""Randomly generated source tables with ties, duplicates, nulls and malformed values.

All data is synthetic, and much of it is deliberately invalid. The value pools are kept small to force as many kinds
of collision between rows as possible.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from shelfmark.sources.schemas import LINE_FIELDS
from tests.tables import make_delivery_name

WATERMARK = 20240201000000

PRICES = ["1.50", "1.5", "2", " 3.25 ", ".5", "5.", "+4"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.00",
    "-1",
    "1e3",
    "NaN",
    "4d",
    "$4",
    "2,79",
    "1.2.3",
    ".",
    " ",
    "2\n",
    "\t2",
    "٣",
]
VALID_DATES = [
    "2024-03-01",
    "2024-03-02",
    "2024-03-31",
    "2024-06-30",
    "2024-12-31",
    "2025-01-01",
]
EDGE_CASE_DATES = [
    "TBD",
    "2024-02-30",
    " 2024-03-01 ",
    "2024-3-1",
    "0000-01-01",
    "2024-03-01 10:00:00",
    "2024-03",
]
TIME_SUFFIXES = ["", " 00:00:01", " 10:00:00", "T10:00:00", " 10:30:00", " 23:59:59"]
VALID_TIMESTAMPS = [
    day + suffix
    for day in ("2024-03-01", "2024-03-04", "2024-03-31", "2024-10-01")
    for suffix in TIME_SUFFIXES
]
EDGE_CASE_TIMESTAMPS = [
    "pending",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00",
    " 2024-03-01 ",
    "2024-03-01 10:00:00Z",
    "2023-02-29",
]
WORKFLOW_STATES = [
    "DRAFT",
    "SUBMITTED",
    "SUBMITTED",
    "ON_HOLD",
    "APPROVED",
    "APPROVED",
    "REJECTED",
    "PUBLISHED",
]
COMMENTS = [
    'say "no"',
    "a|b",
    "two\nlines",
    "cr\r\nlf",
    "ends\\",
    '\\"',
    " padded ",
    "null",
    "N/A",
    '"',
    "#1",
    "価格 ✅",
]

# Field name -> (common values, edge cases).
LINE_VALUES = {
    "user_email_id": (["Ann@shop.example", "bo@shop.example"], ["ÅSA@shop.example"]),
    "user_id": (["001", "002", "1"], [" 001"]),
    "rog": (["NW", "SE"], ["nw", "NW-1", " "]),
    "price_area": (
        ["1", "01", "2", "10"],
        ["1.9", " 2 ", "-0.5", "ALL", "2147483648", "2147483647.9"],
    ),
    "price_group_id": (["007", "7", "G2"], [" "]),
    "workflow_state": (WORKFLOW_STATES, [" approved ", "Submitted", "CANCELLED", " "]),
    "workflow_transition_comments": (COMMENTS, ["long " * 4000]),
    "msgseqnbr": (
        [str(number) for number in range(1, 140)],
        ["0", "-3", "7.9", "###", "2147483647"],
    ),
    "totalmsgcount": (["3", "63", "64", "130"], ["0", "-1", "###"]),
    **{
        name: (PRICES, EDGE_CASE_NUMBERS)
        for name in LINE_FIELDS
        if name.endswith(("_price", "_cost", "_quantity"))
    },
    **{
        name: (VALID_DATES, EDGE_CASE_DATES)
        for name in LINE_FIELDS
        if name.endswith("_date")
    },
    **{
        name: (VALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS)
        for name in LINE_FIELDS
        if name.endswith("_stamp")
    },
}

COLUMN_NAMES = [name.upper() for name in LINE_FIELDS]
HEADERS = [
    COLUMN_NAMES,
    COLUMN_NAMES[:-2],
    COLUMN_NAMES[::-1],
    [*COLUMN_NAMES[:5], "REASON_CD", *COLUMN_NAMES[5:]],
    [*COLUMN_NAMES[:-2], "NEXT_PRICE_X"],
]

WORDS = "price Audit load cost sql code query python to Été a_b reconciliation reconciliations 価格表 x1 oad".split()
COLUMN_CHANGE_REQUESTS = [
    "add column A, 'b', , '' ,A.",
    "Missing\u00a0COLUMNS\nROG, next_price; remove column a to it",
    "remove columns ROG. Add column .",
    "include column",
]
SUGGESTION_MARKERS = [
    "# AI Suggestion: add columns: B, C, C, A",
    "-- ai suggestion (old): please remove column\nnow: 'ROG', x\r",
    "# AI Suggestion: split\rthis, missing column list: rog",
    "# AI Suggestion\n: add column: NO",
]
EDGE_CASE_DESCRIPTIONS = [{}, [], 0, False, True, 2.5, ["é", 1], {"z": 1, "a": None}]
MALFORMED_PAYLOADS = [
    None,
    "",
    '{"fields": {"summ',
    "[1]",
    "7",
    "{}",
    '{"fields": []}',
    '{"fields": {"summary": 3}} x',
]


class EdgeCaseTableGenerator:
    """Generate rows for every source table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def all(self) -> dict[str, list[dict]]:
        files = self.feed_files()
        return {
            "feed_files": files,
            "price_change_lines": self.lines(files),
            "file_check": [
                {"file_name": feed, "uploaded_time": watermark}
                for feed, watermark in [
                    ("pchg_audit", WATERMARK),
                    ("pchg_audit", 5),
                    ("stock", None),
                    ("idle", 7),
                    (None, 9),
                ]
            ],
            **self.store_tables(),
            **self.triage_tables(),
        }

    def pick(self, common_values: list, edge_cases: list = ()):
        return self.random.choice(
            common_values if self.random.random() < 0.88 else [None, *edge_cases]
        )

    def feed_files(self) -> list[dict]:
        entries = [
            ("pchg_audit", "inbound", make_delivery_name(WATERMARK), False),
            (
                "pchg_audit",
                "inbound",
                make_delivery_name(20241230000000, " [a]+%20{b}.csv.gz"),
                False,
            ),
            (
                "pchg_audit",
                "inbound",
                make_delivery_name(20241229000000, ".dat"),
                False,
            ),
            ("pchg_audit", "inbound", make_delivery_name(20241228000000), False),
            ("pchg_audit", "archive", make_delivery_name(20241228000000), False),
            ("pchg_audit", "inbound", make_delivery_name("2024011X000000"), False),
            ("pchg_audit", "inbound", "_notes.txt", False),
            ("pchg_audit", "archive", ".révisé.gz", False),
            ("pchg_audit", "inbound", make_delivery_name(20250101000000, "_tmp"), True),
            ("pchg_audit", "archive", "kept", True),
        ]
        for i in range(130):
            timestamp = f"2024{self.random.randint(1, 12):02}01000000"
            feed = self.random.choice(["pchg_audit"] * 4 + ["stock"] * 5 + ["fresh"])
            folder = self.random.choice(["archive", "archive", "inbound"])
            entries.append(
                (feed, folder, make_delivery_name(timestamp, f"_{i}.gz"), False)
            )
        return [
            {
                **dict(zip(("feed", "folder", "file_name", "is_directory"), entry)),
                "file_id": file_id,
                "modified_at": datetime(
                    2024, self.random.randint(1, 12), 1, tzinfo=UTC
                ),
                "header_line": self.pick(["|".join(header) for header in HEADERS]),
            }
            for file_id, entry in enumerate(entries)
        ]

    def lines(self, files: list[dict]) -> list[dict]:
        headers = {
            file["file_id"]: (file["header_line"] or "|".join(COLUMN_NAMES)).split("|")
            for file in files[:60]
        }
        lines = []
        for line_no in range(1, 1500):
            file_id = self.random.choice([*headers, -1, 999])
            if lines and self.random.random() < 0.2:
                fields = self.random.choice(lines)
            else:
                fields = {
                    name: self.pick(common_values, ["", *edge_cases])
                    for name, (common_values, edge_cases) in LINE_VALUES.items()
                }
            fields_in_header = {
                name: value
                for name, value in fields.items()
                if name.upper() in headers.get(file_id, COLUMN_NAMES)
            }
            lines.append({**fields_in_header, "file_id": file_id, "line_no": line_no})
        return [
            *lines,
            {"file_id": 1, "line_no": 1500},
            {"file_id": 998, "line_no": 1, "totalmsgcount": "2147483647"},
        ]

    def store_tables(self) -> dict[str, list[dict]]:
        facility_ids = [*range(1, 25), *[1, 2, 3, 4] * 4]
        sections = ["301", "302", "303", " 301", "D1", ""]
        divisions = ["D1", "D1", "D2", "301"]
        coordinates = [Decimal(0), Decimal("47.123456789"), Decimal("-122.5")]
        dates = [
            date(2024, 1, 1),
            date(2024, 3, 2),
            date(2024, 6, 30),
            date(2024, 7, 1),
            date(2025, 1, 1),
        ]

        def generate_scd_rows(count: int, **value_pools: list) -> list[dict]:
            value_pools |= {
                "dw_current_version_ind": [True] * 7 + [False],
                "dw_logical_delete_ind": [False] * 9 + [True],
                "dw_valid_from": [None, dates[0], *dates[:4]],
                "dw_valid_to": [None] * 4 + dates[1:],
            }
            rows = [
                {name: self.pick(pool) for name, pool in value_pools.items()}
                for _ in range(count)
            ]
            return rows + self.random.sample(rows, count // 8)

        return {
            "retail_store": generate_scd_rows(
                50,
                facility_integration_id=facility_ids,
                rog_id=["NW", "NW", "SE", "nw", "Z", ""],
                facility_nbr=["0001", "0002", "0003"],
                banner_nm=["Fresh", "fresh", ""],
                division_id=divisions,
            ),
            "retail_store_section_price_area": generate_scd_rows(
                120,
                facility_integration_id=facility_ids,
                section_cd=sections,
                price_area_cd=["01", "1", "02", "10", "TBD", ""],
            ),
            "facility_address": generate_scd_rows(
                50,
                facility_integration_id=facility_ids,
                city_nm=["Elm", "Elm ", ""],
                latitude_dgr=coordinates,
                longitude_dgr=coordinates,
            ),
            "facility": generate_scd_rows(
                70,
                aci_facility_integration_id=facility_ids,
                division_id=divisions,
                facility_nm=["Shop"],
            ),
            "facility_department_section": generate_scd_rows(
                160, facility_integration_id=facility_ids, section_cd=sections
            ),
        }

    def triage_tables(self) -> dict[str, list[dict]]:
        stems = sorted(
            {
                "_".join(self.random.sample(WORDS, self.random.randint(1, 3)))
                for _ in range(45)
            }
        )
        suffixes = [".py", ".py", ".py", ".sql", ".sql", ".PY", ".py.bak"]
        choice = self.random.choice
        repo_files = sorted(
            {
                (choice([1, 1, 1, 2, 3]), choice(stems) + choice(suffixes))
                for _ in range(200)
            }
        )
        repo_files = [
            *self.random.sample(repo_files, len(repo_files)),
            (4, "notes.txt"),
            (1, ".py"),
        ]
        files = [
            {
                "source_file_id": 20_000 * i,
                "repo_id": repo_id,
                "file_name": name,
                "source_text": self.source_text(stems),
            }
            for i, (repo_id, name) in enumerate(repo_files)
        ]
        issues = [
            {
                "issue_id": issue_id,
                "repo_id": self.pick([1, 1, 1, 2, 3], [4, 5]),
                "created_at": datetime(2024, 9, 29, tzinfo=UTC)
                + timedelta(hours=self.random.randrange(72)),
                "payload": self.pick([self.payload()], MALFORMED_PAYLOADS),
                "fixed_file_id": self.pick(
                    [file["source_file_id"] for file in files], [-5]
                ),
            }
            for issue_id in range(250)
        ]
        hint_text = "See " + " and ".join(
            name.upper() for _, name in self.random.sample(repo_files, 8)
        )
        hints = [
            {"repo_id": 1, "hint_text": hint_text},
            {"repo_id": 2},
            {"repo_id": 4, "hint_text": "notes.txt"},
        ]
        return {"issues": issues, "source_files": files, "repo_hints": hints}

    def source_text(self, stems: list[str]) -> str | None:
        line_endings = ["", "", "\r", "\r\r", " "]
        includes = [
            f'# MAGIC %run "./{self.random.choice(stems)}"{self.random.choice(line_endings)}'
            for _ in range(3)
        ]
        return self.pick(
            ["\n".join(self.random.sample([*includes, *SUGGESTION_MARKERS], 4))], [""]
        )

    def payload(self) -> str:
        plain_text = " ".join(
            [*self.random.sample(WORDS, 2), self.random.choice(COLUMN_CHANGE_REQUESTS)]
        )
        rich_text = {
            "type": "doc",
            "content": [self.node(self.random.choice([2, 3, 30])) for _ in range(2)],
        }
        description = self.pick(
            [f" {plain_text} ", rich_text, rich_text], EDGE_CASE_DESCRIPTIONS
        )
        fields = {
            "summary": self.pick(["-".join(self.random.sample(WORDS, 2))], [3]),
            "description": description,
        }
        return json.dumps({"fields": fields}, ensure_ascii=self.random.random() < 0.5)

    def node(self, depth: int):
        node = {
            "type": self.pick(
                ["text", "text", "paragraph", "heading", "blockquote", "hardBreak"],
                [["text"], 1],
            ),
            "text": self.pick([*WORDS, " ", "\u2003", *COLUMN_CHANGE_REQUESTS], [5]),
        }
        if depth:
            children = [self.node(0), self.node(depth - 1), self.node(0)]
            node["content"] = self.pick([children], ["text", {"type": "text"}])
        return self.pick([node], ["stray", [node]])

import random

from shelfmark.llm.line_dedup import dedup_lines
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate windows of three non-blank lines sequentially in doc_id order, keeping the first occurrence."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return result


def test_removes_duplicate_windows_and_merges_overlapping_ranges(spark):
    rows = [
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc\nd"),
        (5, "p\nq\nr\np\nq\nr\n"),
        (6, "ab\nc\nd\n\n\n\n\n"),
    ]
    assert sorted_rows(
        dedup_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "removed"
        )
    ) == [
        (1, "a\nb\nc\nd", 4, []),
        (2, "x\ny", 10, [(1, 6), (7, 10)]),
        (3, "a\nb\nz\nc\nd", 5, []),
        (4, "", 4, [(0, 4)]),
        (5, "p\nq\nr\n", 7, [(3, 6)]),
        (6, "ab\nc\nd\n\n\n\n\n", 8, []),
    ]


def test_matches_sequential_reference_on_random_documents(spark):
    rng = random.Random(0)
    lines = ["a", "b", "c", " a", "é", "d\r", "e", "f", "", " \t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 12))))
        for doc_id in range(200)
    ]
    rows += [(doc_id, f"own {doc_id}\nthe\nsame\nfooter") for doc_id in range(200, 300)]
    rows.append((300, "\n".join(f"line {i % 70_000}" for i in range(100_000))))
    rng.shuffle(rows)
    result_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert sorted_rows(result_df) == sorted_rows(reference_dedup(rows))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    result_df = dedup_lines(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "text", "n_removed", "key", "row", "lines"
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(*row, 0, "clash", "clash", "clash") for row in EDGE_CASE_ROWS]
    )


def test_null_doc_id_sorts_first(spark):
    result_df = dedup_lines(
        documents(spark, [(1, "a\nb\nc"), (None, "a\nb\nc")])
    ).select("doc_id", "text")
    assert sorted_rows(result_df) == [(1, ""), (None, "a\nb\nc")]


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    dedup_lines(documents(spark, EDGE_CASE_ROWS)).where(
        "n_removed = 0 OR text != ''"
    ).explain()
    assert capsys.readouterr().out.count("split(") == 2


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []

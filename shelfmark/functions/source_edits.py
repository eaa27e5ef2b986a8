"""SQL expressions that add and remove entries in the column lists of source code."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.arrays import evaluate_once


class ColumnListSyntax(NamedTuple):
    """Parsing and formatting rules for one kind of column list.

    `pattern` captures the list's prefix (group 1) and items (group 2), which are split on `between` and joined with
    `separator`. `named` captures the column name of a simple item. `new_item` formats an item, given the last one.
    """

    pattern: str
    between: str
    separator: str
    named: str
    new_item: Callable[[Column, Column], Column]


def _format_like_last_call(name: Column, last: Column) -> Column:
    replacement = F.format_string('$1$2 = $2.withColumn("%1$s", $2["%1$s"])$3', name)
    return F.regexp_replace(last, r"(?s)^([ \t]*)(\w+).*?(\r?)\z", replacement)


_COMMA_OUTSIDE_CALLS = r",(?![^()]*+\))"
_WITH_COLUMN_REASSIGNMENT = r" *+= *+\3\.withColumn\([^\r\n]*\)\r?(?=\n|\z)"

COLUMN_LIST_SYNTAXES = (
    ColumnListSyntax(
        r"""(?ims)((?:^|["'(])[ \t]*+select\s++(?:distinct\s++)?+)([^;]+?)(?=\s+from\s)""",
        _COMMA_OUTSIDE_CALLS,
        ",",
        r"^\s*(?:\w+\.)?(\w+)\s*$",
        lambda name, _: F.concat(F.lit(" "), name),
    ),
    ColumnListSyntax(
        r"""(\[\[\s*+)(["'][^\[\]]*?)(?=,?\s*\]\])""",
        _COMMA_OUTSIDE_CALLS,
        ",",
        r"""^\s*["'](\w+)["']\s*$""",
        lambda name, _: F.format_string(" '%s'", name),
    ),
    ColumnListSyntax(
        rf"(?m)^()([ \t]*+(\w++){_WITH_COLUMN_REASSIGNMENT}(?:\n[ \t]*+\3{_WITH_COLUMN_REASSIGNMENT})*+)",
        "\n",
        "\n",
        r"""\(["'](\w+)["']""",
        _format_like_last_call,
    ),
)


def edit_columns(text: Column, added: Column, removed: Column) -> Column:
    """Drop the `removed` columns from every column list and append the `added` ones to the first list of each kind.

    Supports SELECT lists, ``df[[...]]`` lists and consecutive ``df = df.withColumn(...)`` lines. Names must be
    identifiers and are matched case-insensitively. A list is never emptied, and all other text is preserved.
    """
    for syntax in COLUMN_LIST_SYNTAXES:
        text = _edit_column_lists(text, syntax, added, removed)
    return text


def _edit_column_lists(
    text: Column, syntax: ColumnListSyntax, added: Column, removed: Column
) -> Column:
    def get_name(item: Column) -> Column:
        return F.upper(F.regexp_extract(item, syntax.named, 1))

    def edit_items(items: Column, is_first: Column) -> Column:
        retained = F.filter(
            items,
            lambda item: ~F.exists(
                removed, lambda name: F.upper(name) == get_name(item)
            ),
        )
        missing = F.filter(
            added,
            lambda name: is_first
            & ~F.exists(items, lambda item: F.upper(name) == get_name(item)),
        )
        result = F.concat(
            retained,
            F.transform(
                missing, lambda name: syntax.new_item(name, F.element_at(items, -1))
            ),
        )
        joined = F.array_join(
            F.when(F.size(result) > 0, result).otherwise(items), syntax.separator
        )
        return (
            F.regexp_replace(joined, r"\A\s+", "")
            if syntax.separator == ","
            else joined
        )

    def rebuild_text(parsed: Column) -> Column:
        def build_segment(gap: Column, i: Column) -> Column:
            items = evaluate_once(
                F.split(F.get(parsed.bodies, i), syntax.between),
                lambda parts: edit_items(parts, i == 0),
            )
            return F.concat_ws("", gap, F.get(parsed.openings, i), items)

        return F.array_join(F.transform(parsed.gaps, build_segment), "")

    def split_text(source: Column) -> Column:
        openings, bodies = (
            F.regexp_extract_all(source, F.lit(syntax.pattern), group)
            for group in (1, 2)
        )
        gaps = F.split(source, syntax.pattern)
        return F.struct(
            gaps.alias("gaps"), openings.alias("openings"), bodies.alias("bodies")
        )

    return evaluate_once(evaluate_once(text, split_text), rebuild_text)

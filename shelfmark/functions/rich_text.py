"""Extract plain text and node lists from the JSON payload of an exported ticket.

A rich-text description is an arbitrarily nested tree, which a Spark schema cannot represent, so these two UDFs
traverse it in Python, one Arrow batch at a time.
"""

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.functions.json_text import to_compact_json, parse

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node types that end with a newline.
BLOCK_TYPES = ("paragraph", "heading", "blockquote")

# Unicode whitespace. Excludes U+001C to U+001F, which Python's str.isspace also accepts.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

_FIELDS_TYPE = pa.struct(
    {"readable": pa.bool_(), "summary": pa.string(), "description": pa.string()}
)
_NODE_TYPE = pa.struct(
    {
        "node_path": pa.string(),
        "depth": pa.int32(),
        "node_type": pa.string(),
        "node_text": pa.string(),
    }
)


def extract_issue_fields(payload: Column | str) -> Column:
    """Return a struct of ``readable``, ``summary`` and ``description``. Missing text fields default to ''."""
    return _make_payload_udf(_extract_fields, _FIELDS_TYPE)(payload)


def extract_description_nodes(payload: Column | str) -> Column:
    """Return an array with the path, depth, type and text of each rich-text description node, in document order."""
    return _make_payload_udf(_extract_nodes, pa.list_(_NODE_TYPE))(payload)


def _make_payload_udf(
    convert: Callable[[str | None], Any], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    def convert_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [convert(payload) for payload in payloads.to_pylist()], return_type
        )

    return F.arrow_udf(convert_payloads, from_arrow_type(return_type))


def _extract_fields(payload: str | None) -> tuple[bool, str, str]:
    fields = _parse_fields(payload)
    if fields is None:
        return False, "", ""
    return (
        True,
        _sanitize_string(fields.get("summary")) or "",
        _sanitize_string(_description_to_text(fields.get("description"))),
    )


def _extract_nodes(payload: str | None) -> list[tuple]:
    description = (_parse_fields(payload) or {}).get("description")
    if not _is_rich_text(description):
        return []
    nodes, path = [], []
    for depth, index, node in _walk(description):
        path[depth:] = [str(index)]
        nodes.append(
            (
                ".".join(path[1:]),
                depth,
                _sanitize_string(node.get("type")),
                _sanitize_string(_get_node_text(node)),
            )
        )
    return nodes


def _parse_fields(payload: str | None) -> dict | None:
    """Return the ticket's ``fields``, or None if the payload is not a JSON object."""
    try:
        ticket = parse(payload or "")
    except ValueError:
        return None
    if not isinstance(ticket, dict):
        return None
    return ticket["fields"] if isinstance(ticket.get("fields"), dict) else {}


def _description_to_text(value: Any) -> str:
    match value:
        case {"type": "doc"}:
            return _flatten(value)
        case str():
            return value
        case _:
            return to_compact_json(value) if value else ""


def _flatten(root: dict) -> str:
    """Flatten the tree to text in document order. A block ends at the next node of equal or lesser depth."""
    chunks, block_depths = [], []
    for depth, _, node in _walk(root):
        while block_depths and block_depths[-1] >= depth:
            block_depths.pop()
            chunks.append("\n")
        if node.get("type") in BLOCK_TYPES:
            block_depths.append(depth)
        else:
            chunks.append(_get_node_text(node) or "")
    return "".join(chunks).strip(WHITE_SPACE)


def _walk(root: dict) -> Iterator[tuple[int, int, dict]]:
    """Yield (depth, index in parent, node) in pre-order, skipping children that are not JSON objects."""
    stack = [(0, 0, root)]
    while stack:
        depth, index, node = stack.pop()
        yield depth, index, node
        if isinstance(content := node.get("content"), list):
            children = [
                (depth + 1, index, child)
                for index, child in enumerate(content)
                if isinstance(child, dict)
            ]
            stack.extend(reversed(children))


def _is_rich_text(value: Any) -> bool:
    return isinstance(value, dict) and value.get("type") == "doc"


def _get_node_text(node: dict) -> str | None:
    return (
        node["text"]
        if node.get("type") == "text" and isinstance(node.get("text"), str)
        else None
    )


def _sanitize_string(value: Any) -> str | None:
    """Replace unpaired surrogates, which JSON escapes can produce, with U+FFFD. Return None for non-strings."""
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )

"""Strict JSON parsing and serialization without the nesting depth and number size limits of Python's ``json``."""

import json
import math
import re
import sys
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[^\[\]{}"]+|.', re.DOTALL)


class RawJson(NamedTuple):
    """JSON text that is serialized verbatim, such as a number too large to convert."""

    text: str


def parse(text: str) -> Any:
    """Parse a JSON string. Raises `ValueError` if it is invalid."""
    try:
        return _loads(text)
    except RecursionError:
        return _parse_iteratively(text)


def to_compact_json(value: Any) -> str:
    """Serialize a parsed value to JSON without extra whitespace or unnecessary escapes."""
    chunks, stack = [], [value]
    while stack:
        match item := stack.pop():
            case RawJson():
                chunks.append(item.text)
            case dict() | list():
                is_object = isinstance(item, dict)
                members = (
                    [(key, RawJson(":"), item[key]) for key in item]
                    if is_object
                    else [(elem,) for elem in item]
                )
                inner = [
                    part for member in members for part in (RawJson(","), *member)
                ][1:]
                opening, closing = "{}" if is_object else "[]"
                stack.extend([RawJson(closing), *reversed(inner), RawJson(opening)])
            case _:
                chunks.append(json.dumps(item, ensure_ascii=False))
    return "".join(chunks)


def _loads(text: str) -> Any:
    return json.loads(
        text,
        parse_int=_parse_int,
        parse_float=_parse_float,
        parse_constant=_reject_constant,
    )


def _parse_int(token: str) -> int | RawJson:
    return (
        int(token)
        if len(token) < sys.int_info.str_digits_check_threshold
        else RawJson(token)
    )


def _parse_float(token: str) -> float | RawJson:
    return value if math.isfinite(value := float(token)) else RawJson(token)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_iteratively(text: str) -> Any:
    """Parse each array or object as it closes, replacing it with an ``[index]`` placeholder in its parent's text."""
    parsed: list[Any] = []
    stack: list[list[str]] = [[]]

    def resolve(member: Any) -> Any:
        return parsed[member[0]] if isinstance(member, list) else member

    for token in _STRING_OR_BRACKET.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            flat = _loads("".join(stack.pop()))
            parsed.append(
                {key: resolve(flat[key]) for key in flat}
                if token == "}"
                else list(map(resolve, flat))
            )
            stack[-1].append(f"[{len(parsed) - 1}]")
    if len(stack) > 1:
        raise ValueError("an array or object is never closed")
    return resolve(_loads("".join(stack[0])))

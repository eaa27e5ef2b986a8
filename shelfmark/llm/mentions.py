"""Where a text mentions personal data of a fixed shape, or anything that looks like an identifier, as SQL expressions.

The patterns are written with possessive repeats and guards on where a match may start. They match what their plain
forms match, in linear time and without recursion, also on a text that is one long run of letters or digits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.arrays import indices, evaluate_once, cumulative_sums

EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# ASCII words and digit groups that are joined by marks and hold a digit, ``@`` or ``_``. A phone number is one of them.
IDENTIFIER_PATTERN = rf"{PHONE_PATTERN}|(?<![\w@./+%-])(?=[A-Za-z./+%-]*+[0-9@_])[\w@]++(?:[./+%-][\w@]++|(?<=[0-9]) [0-9]++(?![A-Za-z]))*+"
MIN_IDENTIFIER_LENGTH = 5

# The characters on either side of a mention that its context is read from.
CONTEXT_CHARS = 64


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(backwards: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighted = (F.ascii(F.substring(backwards, place + 1, 1)) - ord("0")) * (
                place % 2 + 1
            )
            return total + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        length = F.length(backwards)
        return F.when(
            length.between(12, 19),
            F.aggregate(indices(length), F.lit(0), add) % 10 == 0,
        ).otherwise(False)

    return evaluate_once(F.reverse(_extract_digits(value)), passes_luhn)


# Each fixed kind with its pattern, the test that a match must pass, and a character that no match lacks.
FIXED_KINDS: dict[str, tuple[str, Callable[[Column], Column], str]] = {
    "email": (EMAIL_PATTERN, lambda value: F.lit(True), "@"),
    "ip": (IP_PATTERN, _is_ip_address, "."),
    "card": (CARD_PATTERN, _is_card_number, ""),
    "phone": (
        PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        "+",
    ),
}


def extract_mentions(text: Column, other_kind: str) -> Column:
    """The mentions in a text that is not null: ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    Each fixed kind gives its leftmost non-overlapping matches, less those that fail its test. The identifiers that
    hold no such match have the `other_kind`. Places count code points from 0, and the end is exclusive.
    """

    def is_other(value: Column) -> Column:
        other = F.length(value) >= MIN_IDENTIFIER_LENGTH
        for pattern, passes, _ in FIXED_KINDS.values():
            other &= ~F.exists(F.regexp_extract_all(value, F.lit(pattern), 0), passes)
        return other

    fixed = [
        F.when(text.contains(needed), _matches(text, kind, pattern, passes)).otherwise(
            F.array()
        )
        for kind, (pattern, passes, needed) in FIXED_KINDS.items()
    ]
    found = F.concat(*fixed, _matches(text, other_kind, IDENTIFIER_PATTERN, is_other))
    return F.when(text.rlike("[0-9@_]"), found).otherwise(F.array())


def _matches(
    text: Column, kind: str, pattern: str, passes: Callable[[Column], Column]
) -> Column:
    """The matches that pass. Splitting on the pattern gives the gaps between them, whose lengths give their places."""

    def located(values: Column, gaps: Column) -> Column:
        def mention(end: Column, at: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.substring(gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        ends = cumulative_sums(
            F.transform(values, lambda value, at: F.length(gaps[at]) + F.length(value))
        )
        return F.filter(F.transform(ends, mention), lambda found: passes(found.value))

    def if_any(values: Column) -> Column:
        found = evaluate_once(
            F.split(text, pattern), lambda gaps: located(values, gaps)
        )
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)

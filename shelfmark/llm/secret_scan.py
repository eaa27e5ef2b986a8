"""Detect credentials using three fixed patterns and a compression-based score for strings in a sensitive context.

Identifiers, placeholders and values that can be derived from the surrounding code compress well once the compressor is
primed with that code and the corpus's identifiers. A real secret is random, so it stays near its maximum entropy.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_texts

# Maps each fixed kind to (pattern, capture group, minimum length of that group for the match to count).
FIXED_KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*FIXED_KINDS, "novel")

# Context that marks later strings on the line as sensitive: a credential keyword, or the password position in a URL.
SENSITIVE_WORD = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|authori[sz]ation|bearer|cookie|signature)"
SENSITIVE_CONTEXT = rf"{SENSITIVE_WORD}|://[\w.-]+:"
MAX_CONTEXT_DISTANCE = 48

# Documented token prefixes of known services, which are sensitive regardless of context.
SENSITIVE_PREFIX = r"\b(?:A[KS]IA[A-Z0-9]|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)"

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{12,}=*"
SURROUNDING_CHARS = 512
MIN_NOVELTY = 0.85

# A keyword plus the rest of its identifier and any padding, none of which counts towards MAX_CONTEXT_DISTANCE.
SENSITIVE_NAME = re.compile(rf"""{SENSITIVE_WORD}[\w.-]*+["']?[ \t]*+""", re.ASCII)
# A value follows an assignment, or begins at an opening quote.
VALUE_START = re.compile(r"""(?P<assigned>:=|=>|=+|:(?!//))|(?<![\w\\])(?=["'`])""")
QUOTED_VALUE = re.compile(
    r"""[ \t]*+[bfru]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<value>(?:\\.|(?!(?P=quote)).)*+)(?P=quote)"""
)
# An unquoted value ends at whitespace, or at the next field of a query or connection string.
BARE_VALUE = re.compile(r"[ \t]*+(?P<value>(?:(?![;&,][A-Za-z_]{3,}+=)\S)++)")
# Unquoted identifiers with brackets are a function call or a subscript, not a literal value.
CODE_EXPRESSION = re.compile(
    r"""(?=.*?[()\[\]])(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?[_.,:()\[\]"'])++"""
)
URL_PASSWORD = re.compile(r"://[\w.-]*+:(?P<value>[^\s/]+)@")
# An assignment operator at the end of a line (with an optional continuation marker), then the next non-blank line.
CONTINUATION_LINE = re.compile(
    rf"(?:.{{0,{MAX_CONTEXT_DISTANCE}}}[:=])[ \t]*+(?:[|>][+-]?|[\\(\[]|[\"']{{3}})?[ \t\r]*+\n\s*+(?:- +)?(.+)"
)
KEY_BLOCK = re.compile(
    r"(?s)-----BEGIN (?![A-Z0-9 ]*PUBLIC)[A-Z0-9 ]*KEY(?: BLOCK)?-----\s*+(.*?)(?=(-----END)|-----|\Z)"
)

# Short values never compress, so values below the minimum candidate length must also mix three character classes.
SHORT_VALUE_LENGTHS = range(6, 12)
CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s./-]")

# Match only multi-word identifiers, not random strings, so a widely duplicated secret cannot enter the dictionary.
IDENTIFIER_PATTERN = r"(?<!\w)(?:[A-Za-z][a-z]++(?:_[a-z]{2,}+|[A-Z][a-z]{2,}+)++|[A-Z]{2,}+(?:_[A-Z]{2,}+)++)(?!\w)"
MAX_IDENTIFIER_LENGTH = 48

# Common words in code identifiers and placeholders. They prime the compressor even when the corpus is prose.
CODE_WORDS = """
    access account admin application authentication authorization certificate change changeme client config
    configuration connection credentials current database default development dummy encrypted encryption environ
    environment example expired field file generate generated getenv handler header here insert internal invalid local
    manager management name options parameter password path placeholder primary private production project provider
    public redacted refresh replace request required response sample secret security server service session settings
    signature storage store string system temporary testing token undefined user username value variable your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()


class Span(NamedTuple):
    """A detected secret, as code point offsets with an exclusive end. `novelty` is set only for kind ``novel``."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "novelty": pa.float64(),
    }
)


def find_common_identifiers(docs: DataFrame, size: int = 2048) -> list[str]:
    """Return the top `size` identifiers by document frequency over the full corpus, breaking ties by name."""
    identifiers = docs.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER_PATTERN), 0))
        ).alias("name")
    )
    doc_counts = (
        identifiers.where(F.length("name") <= MAX_IDENTIFIER_LENGTH)
        .groupBy("name")
        .count()
        .where("count > 1")
    )
    return [
        row.name
        for row in doc_counts.orderBy(F.desc("count"), "name").limit(size).collect()
    ]


def scan_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add a ``secrets`` column with each document's `Span` list, sorted by start offset and then in `KINDS` order.

    Each fixed kind reports its full leftmost non-overlapping matches, excluding those that are too short. Spans of
    different kinds may overlap. Null and empty texts have no spans. Does not shuffle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(identifiers, min_novelty)
        prefilter_mask = pc.match_substring_regex(texts, scanner.any_sign).to_pylist()
        spans = [
            scanner.scan(text.as_py()) if needs_scan else []
            for text, needs_scan in zip(texts, prefilter_mask)
        ]
        return pa.array(spans, pa.list_(SPAN_TYPE))

    return_type = "array<struct<kind string, start int, end int, novelty double>>"
    return docs.withColumn("secrets", map_texts("text", scan_batch, return_type))


class SecretScanner:
    """Scans individual texts for secrets."""

    # Prefilter pattern: a single linear-time search rules out nearly every text.
    any_sign = "|".join(
        [
            *(pattern for pattern, _, _ in FIXED_KINDS.values()),
            SENSITIVE_CONTEXT,
            SENSITIVE_PREFIX,
        ]
    )

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        case_variants = [
            "_".join(CODE_WORDS).upper(),
            "".join(map(str.title, CODE_WORDS)),
            "-".join(CODE_WORDS),
        ]
        # Back-references to the end of the dictionary are cheapest, so the most common identifiers go last.
        content = " ".join(
            [*case_variants, "_".join(CODE_WORDS), *reversed(identifiers)]
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        ).compress
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Span]:
        """Return all spans in the text, sorted. Substrings of a value are scored only if it is not novel as a whole."""
        spans = [
            Span(kind, *match.span())
            for kind, (pattern, group, min_length) in FIXED_KINDS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        candidates = {
            *_find_sensitive_strings(text),
            *_find_sensitive_values(text),
            *_find_key_bodies(text),
        }
        last_reported_end = 0
        for start, end in sorted(candidates, key=lambda span: (span[0], -span[1])):
            if (
                end > last_reported_end
                and (novelty := self.novelty(text, start, end)) >= self._min_novelty
            ):
                spans.append(Span("novel", start, end, novelty))
                last_reported_end = end
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed size a substring adds to its context, relative to the substring's maximum entropy.

        Other occurrences of the substring are removed from the context, so repeating a secret does not lower its score.
        """
        candidate = text[start:end]
        context_size = SURROUNDING_CHARS + len(candidate)
        before = text[max(0, start - context_size) : start].replace(candidate, "")[
            -SURROUNDING_CHARS:
        ]
        after = text[end : end + context_size].replace(candidate, "")[
            :SURROUNDING_CHARS
        ]
        # The leading word list is one long dictionary match, which keeps a short frame from being stored uncompressed.
        context = f"{'_'.join(CODE_WORDS[:8])}{after}{before}".encode()
        marginal_bytes = len(self._compress(context + candidate.encode())) - len(
            self._compress(context)
        )
        return 8 * marginal_bytes / _max_entropy_bits(candidate)


def _max_entropy_bits(value: str) -> float:
    """Return the entropy of a random string of the same length and alphabet, ignoring line breaks and indentation."""
    value = "".join(line.strip() for line in value.split("\n"))
    if re.fullmatch(r"[0-9a-fA-F-]+", value):
        return 4 * len(value)
    return (
        6 if re.fullmatch(r"(?:[A-Za-z0-9+/_=-]|\\[rn])++", value) else math.log2(95)
    ) * len(value)


def _find_sensitive_strings(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of candidates that have a known token prefix or closely follow a sensitive context on the same line.

    A candidate must contain a digit unless it follows ``:`` or ``=``.
    """
    for match in re.finditer(CANDIDATE_PATTERN, text):
        left_context = text[
            max(0, match.start() - MAX_CONTEXT_DISTANCE) : match.start()
        ].rpartition("\n")[2]
        if re.search("[0-9]", match[0]) or left_context.rstrip("\"' \t>").endswith(
            (":", "=")
        ):
            if re.match(SENSITIVE_PREFIX, match[0]) or re.search(
                SENSITIVE_CONTEXT, left_context, re.ASCII
            ):
                yield match.span()


def _find_sensitive_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of full quoted or assigned values in a sensitive context, and of candidates on continuation lines.

    As with candidates, a value that is not part of an assignment must contain a digit.
    """
    yield from (
        match.span("value")
        for match in URL_PASSWORD.finditer(text)
        if _is_scorable(match["value"])
    )
    value_starts: dict[int, bool] = {}
    for name_match in SENSITIVE_NAME.finditer(text):
        right_context = text[
            name_match.end() : name_match.end() + MAX_CONTEXT_DISTANCE
        ].partition("\n")[0]
        search_ranges = [(name_match.end(), name_match.end() + len(right_context))]
        if continuation := CONTINUATION_LINE.match(text, name_match.end()):
            search_ranges.append(continuation.span(1))
            value_starts[continuation.start(1)] = True
            yield from _find_candidates_with_digit(text, *continuation.span(1))
        for search_range in search_ranges:
            for start in VALUE_START.finditer(text, *search_range):
                value_starts[start.end()] = value_starts.get(start.end()) or bool(
                    start["assigned"]
                )

    # Matches of the same pattern never overlap, which keeps the scan linear.
    last_match_end = {QUOTED_VALUE: 0, BARE_VALUE: 0}
    for start, is_assigned in sorted(value_starts.items()):
        patterns = (QUOTED_VALUE, BARE_VALUE) if is_assigned else (QUOTED_VALUE,)
        if match := next(
            filter(
                None,
                (p.match(text, start) for p in patterns if start >= last_match_end[p]),
            ),
            None,
        ):
            last_match_end[match.re], value = match.end(), match["value"]
            if match.re is BARE_VALUE and CODE_EXPRESSION.fullmatch(value):
                continue
            if match.re is BARE_VALUE and (
                trimmed := re.fullmatch(
                    rf"""({CANDIDATE_PATTERN})[.,;)\]}}"']+""", value
                )
            ):
                value = trimmed[1]
            if _is_scorable(value) and (is_assigned or re.search("[0-9]", value)):
                yield match.start("value"), match.start("value") + len(value)


def _is_scorable(value: str) -> bool:
    length = len(value.strip())
    if length in SHORT_VALUE_LENGTHS:
        return (
            sum(bool(re.search(char_class, value)) for char_class in CHARACTER_CLASSES)
            >= 3
        )
    return length >= SHORT_VALUE_LENGTHS.stop


def _find_key_bodies(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of each non-public key block's body and its candidates. A truncated block yields only candidates."""
    for block in KEY_BLOCK.finditer(text):
        candidates = list(_find_candidates_with_digit(text, *block.span(1)))
        if candidates and block[2]:
            yield block.start(1), block.start(1) + len(block[1].rstrip())
        yield from candidates


def _find_candidates_with_digit(
    text: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in re.compile(CANDIDATE_PATTERN).finditer(text, start, end)
        if re.search("[0-9]", match[0])
    )

"""All addresses, numbers and handles in this file are synthetic test data."""

import random
import re

import pytest

from shelfmark.llm.personal_data import BootstrapConfig, PersonalDataDetector
from shelfmark.operators import joins
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, make_prose


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", number)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def seed_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def embed_in_prose(sentences: list[str]) -> list[tuple]:
    return [
        (i, f"{make_prose(i, 20)} {sentence} {make_prose(-i - 1, 20, 'cc')}")
        for i, sentence in enumerate(sentences)
    ]


CONTEXT_CUE_ROWS = embed_in_prose(
    [
        # "reach me" is learned from the seeds and matches the handles; "member id" is learned from those and matches the codes.
        *(f"reach me person{i}@example.com" for i in range(12)),
        *(f"reach me @handle_{i}" for i in range(4)),
        *(f"member id @handle_{i}" for i in range(4)),
        *(f"member id XK-{i}042" for i in range(2)),
        "far from any cue XK-0042",
        # No pattern is learned from a phrase that mostly precedes plain words or non-seed identifiers.
        *(f"of the 10.0.0.{i}" for i in range(5)),
        *["of the 1990s", *["of the day"] * 30],
        *(f"version 1.2.3.{i}" for i in range(3)),
        *(f"version v2.{i}.0-rc" for i in range(12)),
        # A single distinct seed is not enough support for a pattern, however often it is duplicated.
        *["write to one@example.com"] * 20,
        "write to ROOM-101",
    ]
)


def get_learned_matches(detector: PersonalDataDetector) -> list[str]:
    texts = dict(CONTEXT_CUE_ROWS)
    rows = detector.spans().collect()
    return sorted(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in rows
        for span in spans
        if span.kind == "learned"
    )


def test_seed_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "b.c",
        "x@y.z",
        ".",
        ".",
        "-",
        "_",
        "+",
        " ",
        " ",
        "😀",
        "\n",
        "(",
        ")",
        "0",
        "25",
        "256",
        "+1 ",
    ]
    fragments += ["1.2.3.4", "000000000007", "4111 1111 1111 1111", "555-0100"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(9005, "a@b.c"), (9005, "a@b.c"), (None, "a@b.c_d@e.f")]
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind != "learned"])
        for doc_id, spans in PersonalDataDetector(documents(spark, rows))
        .spans()
        .collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, seed_spans(text or "")) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_long_runs_and_many_matches_avoid_deep_recursion_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
        "é a@b.c " * 20_000,
    ]
    spans_by_doc = dict(
        PersonalDataDetector(documents(spark, list(enumerate(texts)))).spans().collect()
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert spans_by_doc[4][-1][:3] == ("email", len(texts[4]) - 6, len(texts[4]) - 1)


def test_bootstrapping_propagates_confidence_from_seeds_to_unseen_identifiers(spark):
    detector = PersonalDataDetector(documents(spark, CONTEXT_CUE_ROWS))
    assert get_learned_matches(detector) == sorted(
        [f"@handle_{i}" for i in range(4)] * 2 + ["XK-0042"] * 2 + ["XK-1042"]
    )
    confidences = {row.phrase: row.confidence for row in detector.patterns.collect()}
    assert confidences == pytest.approx(
        {"reach me": 0.75, "me": 0.75, "member id": 0.5, "id": 0.5}
    )


def test_single_iteration_propagates_one_hop_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    detector = PersonalDataDetector(
        documents(spark, CONTEXT_CUE_ROWS), BootstrapConfig(iterations=1)
    )
    assert set(get_learned_matches(detector)) == {f"@handle_{i}" for i in range(4)}


def test_empty_input_returns_no_findings(spark):
    assert PersonalDataDetector(documents(spark, [])).spans().collect() == []

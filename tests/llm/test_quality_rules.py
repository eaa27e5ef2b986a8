import random
import re
from collections import Counter

import numpy as np

from shelfmark.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from shelfmark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_low_quality_text,
    make_labels,
    make_prose,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def make_distinct_words(n_words: int) -> str:
    return " ".join(f"w{i}" for i in range(n_words))


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    # Boundary cases for the word count and repetition thresholds, plus a very long text.
    rows += [
        (400, make_distinct_words(49)),
        (401, make_distinct_words(50)),
        (404, make_prose(1, 250_000)),
    ]
    rows += [
        (402 + offset, f"{make_distinct_words(75 - offset)} {make_distinct_words(25)}")
        for offset in (0, 1)
    ]
    result_df = apply_quality_rules(documents(spark, rows), DecisionList()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_learned_rules_reject_unseen_low_quality_text_that_passes_base_rules(spark):
    rows = [
        (
            i,
            (
                make_prose(i, 60 + i % 70)
                if i % 4
                else make_low_quality_text(i, 60 + i % 70)
            ),
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (9001, 0),
        (9004, None),
        (None, 1),
        (1, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    held_out = apply_quality_rules(
        docs, learn_quality_rules(docs, make_labels(spark, labels))
    ).collect()[200:400]
    assert not any(row.base_failed for row in held_out)
    assert [row.kept for row in held_out] == [row.doc_id % 4 > 0 for row in held_out]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip(("x", "y", "z", "noise"), rng.random((4, 4000))))
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.03)).rules
    assert sorted(
        sorted({condition.measure for condition in rule.conditions}) for rule in rules
    ) == [["x", "y"], ["z"]]
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule, symbol_rule = (
        Rule((Condition(name, True, 0.5),))
        for name in ("upper_word_share", "symbols_per_word")
    )
    docs = documents(
        spark,
        [
            (1, make_low_quality_text(1, 60).upper()),
            (2, make_low_quality_text(1, 60)),
            (3, make_prose(1, 60)),
            (4, make_low_quality_text(1, 10)),
        ],
    )
    result_df = apply_quality_rules(
        docs, DecisionList((uppercase_rule, symbol_rule))
    ).select("doc_id", "rejected_by", "kept")
    assert sorted_rows(result_df) == [
        (1, "upper_word_share > 0.5", False),
        (2, "symbols_per_word > 0.5", False),
        (3, None, True),
        (4, None, False),
    ]


def test_learns_no_rules_from_single_class_or_constant_feature():
    varying = {"x": np.arange(9.0)}
    constant = {"x": np.ones(9)}
    for features, is_low_quality in (
        (varying, np.zeros(9, bool)),
        (varying, np.ones(9, bool)),
        (constant, np.arange(9) < 5),
    ):
        assert learn_decision_list(features, is_low_quality) == DecisionList()


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = learn_quality_rules(documents(spark, []), make_labels(spark, []))
    assert rules == DecisionList()
    assert apply_quality_rules(documents(spark, []), rules).collect() == []

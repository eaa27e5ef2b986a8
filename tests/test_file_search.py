"""Compare the file ranker's search with brute-force scoring in plain Python, using synthetic tickets and files."""

import json
import math
import random
from collections import Counter
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression

from shelfmark.plans.models.queries import issue_file_ranker
from tests.tables import write_source

PAST, HINTED, INTERCEPT = 60, (7, 8), -3.0


def find_best_file_brute_force(
    keywords: list[str],
    names: list[str],
    texts: list[list[str]],
    fixed_file_ids: list[int],
    weights: tuple,
) -> tuple:
    """Return the ID and predicted probability of the highest-scoring file in a single repository."""
    keyword_features = [[0.0] * 4 for _ in names]
    for word in keywords:
        name_matches = {file_id for file_id, name in enumerate(names) if word in name}
        text_matches = {file_id for file_id, text in enumerate(texts) if word in text}
        for file_id in name_matches:
            keyword_features[file_id][0] += 1
            keyword_features[file_id][1] += 1 / len(name_matches)
        for file_id in text_matches:
            idf = 1 - math.log(len(name_matches | text_matches)) / math.log(
                len(names) + 1
            )
            keyword_features[file_id][2] += idf**2 / len(text_matches)
            keyword_features[file_id][3] += idf**2 * math.log(
                len(names) / len(name_matches | text_matches)
            )
    fix_counts = Counter(fixed_file_ids)
    candidates = []
    for file_id, name in enumerate(names):
        hint_score = 2 * (file_id in HINTED)
        suffix_score = int("query" in keywords and name.endswith(".sql"))
        log_prior = math.log(
            (fix_counts[file_id] + 1) / (len(fixed_file_ids) + len(names))
        )
        features = [
            *(round(value, 9) for value in keyword_features[file_id]),
            hint_score,
            suffix_score,
            log_prior,
        ]
        score = sum(
            weight * value for weight, value in zip(weights, features, strict=True)
        )
        candidates.append((score, features[0] + hint_score + suffix_score, -file_id))
    score, _, file_id = max(candidates)
    return -file_id, 1 / (1 + math.exp(-score - INTERCEPT))


@pytest.mark.parametrize(
    "weights",
    [(0.13, 3.1, 2.3, 19.7, 0.11, 0.37, 0.29), (0.0, 3.1, 0.0, 0.0, 0.0, 0.0, 0.0)],
    ids=["all-features", "many-ties"],
)
def test_search_matches_brute_force_scoring(spark, tmp_path, monkeypatch, weights):
    rng = random.Random(0)
    words = [f"word{i:02}" for i in range(30)]
    names = [
        f"{rng.choice(words[:3])}_{file_id}{rng.choice(['.py', '.sql'])}"
        for file_id in range(299)
    ] + ["ledger.py"]
    texts = [
        rng.sample(words, rng.choice([3, 12])) + ["ledger"] * (file_id % 5 == 4)
        for file_id in range(300)
    ]
    fixed_file_ids = rng.choices(range(100, 200), k=PAST)
    tickets = [
        rng.sample([*words, "query"], rng.randint(0, 9)) for _ in range(PAST + 119)
    ] + [["ledger"]]
    issues = [
        {
            "issue_id": i,
            "repo_id": 1,
            "created_at": datetime(2024, 1 if i < PAST else 11, 1, tzinfo=UTC),
            "payload": json.dumps({"fields": {"summary": " ".join(ticket)}}),
            "fixed_file_id": fixed_file_ids[i] if i < PAST else None,
        }
        for i, ticket in enumerate(tickets)
    ]
    files = [
        {
            "source_file_id": file_id,
            "repo_id": 1,
            "file_name": name,
            "source_text": " ".join(texts[file_id]),
        }
        for file_id, name in enumerate(names)
    ]
    hints = [
        {"repo_id": 1, "hint_text": " ".join(names[file_id] for file_id in HINTED)}
    ]
    source = write_source(tmp_path, issues=issues, source_files=files, repo_hints=hints)
    stub_model = SimpleNamespace(coefficients=weights, intercept=INTERCEPT)
    monkeypatch.setattr(LogisticRegression, "fit", lambda *_: stub_model)

    actual = issue_file_ranker(spark, source).orderBy("issue_id").collect()
    expected = [
        find_best_file_brute_force(ticket, names, texts, fixed_file_ids, weights)
        for ticket in tickets[PAST:]
    ]
    mismatches = [
        row.issue_id
        for row, (file_id, _) in zip(actual, expected, strict=True)
        if row.source_file_id != file_id
    ]
    assert len(mismatches) == 0
    assert [row.score for row in actual] == pytest.approx(
        [probability for _, probability in expected]
    )
    assert names[actual[-1].source_file_id] == "ledger.py"

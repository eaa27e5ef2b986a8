"""Compare the generic operators with brute-force reference implementations."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import graphs, joins, sequences, versions
from tests.compare import rows
from tests.tables import create_dataframe


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def series(random) -> dict:
    """Return sorted (time, value) pairs for a key with many rows, a single-row key and the null key."""
    return {
        key: [
            (time, random.choice([0, 0, 0, 1]))
            for time in sorted(random.sample(range(-200, 200), size))
        ]
        for key, size in {"long": 150, "short": 1, None: 30}.items()
    }


@pytest.fixture
def series_rows(spark, series):
    return create_dataframe(
        spark,
        "key STRING, time INT, value INT",
        [(key, *row) for key in series for row in series[key]],
    )


@pytest.fixture(params=[1, 7, 1000])
def block(request, spark):
    return F.floor(F.col("time") / request.param)


def test_with_previous_finds_rows_across_blocks(series, series_rows, block):
    lagged_df = sequences.with_previous(series_rows, ["key"], ["time"], block, ["time"])
    times = {key: [time for time, _ in pairs] for key, pairs in series.items()}
    expected = [
        (key, time, prev_time)
        for key in times
        for time, prev_time in zip(times[key], [None, *times[key]])
    ]
    assert Counter(
        rows(lagged_df.selectExpr("key", "time", "previous.time AS before"))
    ) == Counter(expected)


def test_running_totals_accumulate_across_blocks(series, series_rows, block):
    totals_df = sequences.with_running_total(
        series_rows, ["key"], ["time"], block, "value"
    )
    expected = [
        (key, *pair, total)
        for key, pairs in series.items()
        for pair, total in zip(pairs, accumulate(value for _, value in pairs))
    ]
    assert Counter(rows(totals_df)) == Counter(expected)


def test_first_run_starts_are_independent_of_block_size(series, series_rows, block):
    run_starts_df = sequences.first_run_starts(
        series_rows, ["key"], ["time"], block, F.col("value"), 3
    )
    starts = {
        key: [next(run) for _, run in groupby(pairs, lambda pair: pair[1])]
        for key, pairs in series.items()
    }
    expected = [
        (key, *pair, run_number)
        for key in starts
        for run_number, pair in enumerate(starts[key][:3], 1)
    ]
    assert Counter(rows(run_starts_df)) == Counter(expected)


def test_substring_join_matches_contains(spark, random):
    def make_keyed_strings(count: int, lengths: range) -> set:
        return {
            (
                random.randrange(2),
                "".join(random.choices("a_é", k=random.choice(lengths))),
            )
            for _ in range(count)
        }

    needles = make_keyed_strings(200, range(2, 7))
    haystacks = make_keyed_strings(60, range(15))
    input_dfs = create_dataframe(spark, "k INT, n STRING", needles), create_dataframe(
        spark, "k INT, h STRING", haystacks
    )
    joined_df = joins.substring_join(*input_dfs, ["k"], "n", "h", [2, 4])
    expected = sorted(
        (k, n, h)
        for k, n in needles
        for haystack_key, h in haystacks
        if k == haystack_key and n in h
    )
    assert rows(joined_df.select("k", "n", "h")) == expected


def test_span_operators_match_day_by_day_expansion(spark, random):
    spans = [
        (
            random.randrange(6),
            start := random.randrange(40),
            start + random.randint(-1, 6),
        )
        for _ in range(60)
    ]
    spans_df = create_dataframe(spark, "k INT, start_day INT, end_day INT", spans)
    coverage = Counter((k, day) for k, start, end in spans for day in range(start, end))

    merged = rows(versions.merge_spans(spans_df, ["k"]))
    assert [
        (k, day) for k, start, end in merged for day in range(start, end)
    ] == sorted(coverage)
    assert not any((k, end) in coverage for k, _, end in merged)

    overlap_counts = Counter(
        k
        for k, start, end in spans
        if any(coverage[k, day] > 1 for day in range(start, end))
    )
    assert rows(versions.count_overlapping(spans_df, ["k"])) == [
        (k, overlap_counts[k]) for k in range(6)
    ]

    days = [(k, day) for k in range(7) for day in range(0, 50, 3)]
    counts_df = versions.count_covering(
        spans_df, create_dataframe(spark, "k INT, day INT", days * 2), ["k"]
    )
    assert rows(counts_df) == [(k, day, coverage[k, day]) for k, day in days]


def test_connected_components_on_shuffled_chain_and_star_graph(spark, random):
    chain = random.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(300, 400)),
        (1000, 1000),
    ]
    components_df = graphs.connected_components(
        create_dataframe(spark, "source INT, target INT", edges)
    )
    assert rows(components_df) == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 900]
    ]


def test_transitive_closure_matches_breadth_first_search(spark, random):
    edges = [(n, n + 1) for n in range(20)] + [
        (random.randrange(15, 40), random.randrange(20, 40)) for _ in range(35)
    ]
    expected = []
    for source in range(40):
        visited, frontier, hops = set(), {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            hops += 1
            visited |= frontier
            expected += [(source, target, hops) for target in frontier]
    assert rows(
        graphs.transitive_closure(
            create_dataframe(spark, "source INT, target INT", edges)
        )
    ) == sorted(expected)

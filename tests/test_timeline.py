"""Tests that Timeline matches plain window function results and splits skewed keys into balanced slices."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, equal_null

from gangway.primitives.cuts import find_cuts
from gangway.primitives.joins import as_of_join
from gangway.primitives.timeline import SLICE, Timeline, numbered
from gangway.session import SLICE_ROWS_SETTING, overriding
from tests.builders import at
from tests.comparison import to_mapping, to_sorted_tuples


@pytest.fixture(
    params=[1, 12, 50_000], ids=lambda slice_rows: f"slices of {slice_rows}"
)
def any_slices(spark, request):
    with overriding(spark, {SLICE_ROWS_SETTING: str(request.param)}):
        yield


@pytest.fixture(scope="module")
def histories():
    """Return sorted (tick, id, value) rows per key. Values are sparse, so many slices contain only nulls."""
    rng, ids = Random(5), iter(range(1000))
    sizes = {
        "busy": 150,
        None: 60,
        "": 20,
        "single": 1,
        **{f"k{n}": 4 for n in range(10)},
    }
    return {
        key: sorted(
            (rng.randrange(-9, 9), next(ids), rng.choice([None] * 12 + [1, 2]))
            for _ in range(size)
        )
        for key, size in sizes.items()
    }


@pytest.fixture
def timeline(spark, histories, any_slices):
    rows = [(key, *row) for key, history in histories.items() for row in history]
    rows_with_duplicates = rows + rows[::7] + [rows[3]] * 80
    Random(6).shuffle(rows_with_duplicates)
    df = spark.createDataFrame(
        rows_with_duplicates, "key string, tick int, id int, value int"
    )
    return Timeline(df, ["key"], ["tick", "id"])


def test_scan_carries_values_across_slices(timeline, histories):
    value = col("value")
    scanned = timeline.scan(
        earlier={"before": value}, later={"after": value}, totals={"total": col("tick")}
    )

    def first_non_null(rows):
        return next((row[2] for row in rows if row[2] is not None), None)

    assert to_sorted_tuples(scanned, "id", "key", "before", "after", "total") == sorted(
        (
            row[1],
            key,
            first_non_null(rows[:n][::-1]),
            first_non_null(rows[n + 1 :]),
            sum(row[0] for row in rows[: n + 1]),
        )
        for key, rows in histories.items()
        for n, row in enumerate(rows)
    )


def test_runs_span_slice_boundaries(timeline, histories):
    runs = timeline.runs(
        ~equal_null("previous.value", "value"), count_distinct("tick").alias("ticks")
    )

    expected = []
    for key, rows in histories.items():
        key_runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for run_number, run in enumerate(key_runs, 1):
            next_id = key_runs[run_number][0][1] if run_number < len(key_runs) else None
            expected.append(
                (
                    run[0][1],
                    run[-1][1],
                    next_id,
                    key,
                    run_number,
                    len(run),
                    len({row[0] for row in run}),
                )
            )
    assert to_sorted_tuples(
        runs, "first_id", "last_id", "next_id", "key", "run", "length", "ticks"
    ) == sorted(expected)


@pytest.mark.usefixtures("any_slices")
def test_row_numbers_have_no_gaps(spark):
    df = spark.range(200).withColumn("rank", -col("id"))
    assert to_mapping(numbered(df, ["rank"], "place"), "id", "place") == {
        n: 200 - n for n in range(200)
    }


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize(
    ("forwards", "expected"),
    [
        (False, [None, "high id", "high id", "last"]),
        (True, ["low id", "low id", "last", None]),
    ],
)
def test_as_of_join_matches_equal_timestamps(spark, forwards, expected):
    rows = [("a", at(minutes=minute), n) for n, minute in enumerate([0, 1, 2, 9])] + [
        (None, at(minutes=1), 4)
    ]
    events = [
        ("a", at(minutes=1), 8, "high id"),
        ("a", at(minutes=1), 7, "low id"),
        ("a", at(minutes=5), 1, "last"),
    ]
    events.append((None, at(minutes=1), 9, "nobody"))
    joined = as_of_join(
        spark.createDataFrame(rows * 2, "key string, ts timestamp, id int"),
        spark.createDataFrame(events, "key string, ts timestamp, n int, v string"),
        "key",
        "id",
        "n",
        forwards=forwards,
    )
    assert to_mapping(joined, "id", "v") == dict(enumerate([*expected, None]))


@pytest.mark.parametrize(
    "position",
    [
        "id AS tick, id AS n",
        "0 AS tick, id AS n",
        "IF(id % 3 = 0, 0, id) AS tick, IF(id % 3 = 0, 0, id) AS n",
    ],
    ids=["spread out", "at one instant", "copies of one row"],
)
def test_slice_size_is_bounded_under_key_skew(spark, position):
    total_rows = 90_000
    df = spark.sql(
        f"SELECT IF(id % 3 = 0, -1, id DIV 10) AS key, {position} FROM range({total_rows})"
    )
    with overriding(spark, {SLICE_ROWS_SETTING: "1500"}):
        timeline = Timeline(df, ["key"], ["tick", "n"], has_copies=False)
    slice_sizes = timeline.by_slice(lambda part: part.groupBy(SLICE, "key").count())
    assert slice_sizes.agg(F.max("count")).first()[0] < total_rows / 30


def test_unskewed_keys_are_not_split(spark):
    df = spark.range(200_000).withColumn("key", col("id") % 1000)
    assert find_cuts(df, ["key"], ["id"]) is None


@pytest.mark.usefixtures("tiny_slices")
def test_split_point_count_scales_with_cluster_size_not_data_size(spark):
    cuts = find_cuts(spark.range(500_000), [], ["id"])
    slice_sizes = Counter(
        to_mapping(
            cuts.with_slice(spark.range(0, 500_000, 100), "slice"), "id", "slice"
        ).values()
    )
    assert 50 < len(cuts.points) < 80
    assert sorted(slice_sizes) == list(range(len(slice_sizes)))

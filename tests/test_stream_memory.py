"""Test per-key streaming state across batches and the number of state groups used to store it."""

import pytest

from gangway.sources.store import AppendTable
from gangway.streaming import memory


def catch_up(updates: AppendTable, folder) -> tuple[list[tuple], int]:
    """Run `with_previous_value` from its checkpoint. Return the new rows and the number of state groups updated."""
    rows = []
    stream_df = memory.with_previous_value(updates.stream(), "id").select(
        "batch", "value.n", "previous.n"
    )
    query = (
        stream_df.toDF("batch", "value", "previous")
        .writeStream.foreachBatch(
            lambda batch_df, _: rows.extend(map(tuple, batch_df.collect()))
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=(folder / "checkpoint").path)
    )
    query.awaitTermination()
    return rows, sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


def test_keys_are_bucketed_into_fewer_state_groups(spark, folder):
    num_keys = 10_000
    updates = AppendTable(
        folder / "updates", "id long, batch long, value struct<n long>"
    )
    for batch in range(2):
        updates.append(
            spark.range(num_keys).selectExpr(
                "id", f"{batch}L AS batch", f"struct(id + {batch} AS n) AS value"
            )
        )
    rows, num_groups = catch_up(updates, folder)
    assert sorted(rows) == [(0, n, None) for n in range(num_keys)] + [
        (1, n + 1, n) for n in range(num_keys)
    ]
    assert 0 < num_groups < num_keys / 2


@pytest.mark.parametrize(
    ("key_type", "a", "b"), [("long", 2**62, 2**62 + 1), ("string", "", "null")]
)
def test_keys_in_same_bucket_keep_separate_state(
    spark, folder, monkeypatch, key_type, a, b
):
    monkeypatch.setattr(memory, "_STATE_BUCKETS", 1)
    updates = AppendTable(
        folder / "updates", f"id {key_type}, batch long, value struct<n long>"
    )

    def append_and_process(*rows) -> tuple[list[tuple], int]:
        updates.append(spark.createDataFrame(list(rows), updates.schema))
        output_rows, num_groups = catch_up(updates, folder)
        return sorted(output_rows, key=str), num_groups

    first_result = append_and_process(
        (a, 1, (4,)), (b, 1, None), (a, 0, (1,)), (b, 0, (2,)), (None, 0, (3,))
    )
    assert first_result == (
        [(0, 1, None), (0, 2, None), (0, 3, None), (1, 4, 1), (1, None, 2)],
        1,
    )
    assert append_and_process((b, 2, (5,))) == ([(2, 5, 2)], 1)
    assert append_and_process((a, 3, None), (b, 3, (5,)), (None, 3, None)) == (
        [(3, 5, 5), (3, None, 3), (3, None, 4)],
        0,
    )

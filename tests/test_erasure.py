"""Tests for customer data erasure against a row-by-row Python reference implementation."""

import json
from collections import Counter
from pathlib import Path

import pytest

from gangway.operators import erasure, profiles
from gangway.plans import privacy
from gangway.sources.tables import read_table
from tests import builders
from tests.builders import account, at, write_site_tables
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_mapping,
    to_records,
    to_sorted_tuples,
)


def parse_json_tree(line: str | None) -> dict | None:
    try:
        tree = json.loads(line or "")
    except ValueError:
        return None
    return (
        tree if isinstance(tree, dict) and isinstance(tree.get("Users"), dict) else None
    )


def comparable(row: dict) -> str:
    return json.dumps(
        row | {"line": parse_json_tree(row.get("line")) or row.get("line")},
        sort_keys=True,
        default=str,
    )


def erase_row(
    table_name: str, row: dict, erased_uids: set, login_uids: dict, url_tokens: dict
) -> tuple[set, dict | None]:
    """Return the erased uids that a row belongs to, and the row after erasure (None if it is deleted)."""
    if table_name == "profile_exports" and (tree := parse_json_tree(row["line"])):
        retained_users = {
            uid: document
            for uid, document in tree["Users"].items()
            if uid not in erased_uids
        }
        return erased_uids & tree["Users"].keys(), row | {
            "line": json.dumps(tree | {"Users": retained_users})
        }
    if table_name == "profile_exports":
        matched_uids = {uid for uid in erased_uids if f'"{uid}"' in (row["line"] or "")}
    elif table_name == "page_requests":
        matched_uids = erased_uids & {
            login_uids[row["request_id"]],
            url_tokens[row["request_id"]],
        }
    else:
        matched_uids = erased_uids & {row["uid"]}
    return matched_uids, None if matched_uids else row


@pytest.mark.parametrize("tables", ["sample_site", "odd_site"])
def test_erases_all_and_only_rows_of_requested_customers(
    spark, request, tables, folder
):
    site = request.getfixturevalue(tables)
    erased_dir = f"{folder.path}/erased/version=0"
    report_df = privacy.erase_customers(spark, site, folder.path)

    erasure_requests = to_sorted_tuples(
        read_table(spark, site, "erasure_requests"), "requested_at", "uid", "erasure_id"
    )
    first_requested_at, expected = {
        uid: requested_at for requested_at, uid, _ in reversed(erasure_requests) if uid
    }, []
    login_uids = to_mapping(
        run_sql_definition("gate_requests", site), "request_id", "uid"
    )
    url_tokens = to_mapping(
        run_sql_definition("parsed_requests", site), "request_id", "destination"
    )
    for name in privacy.PERSONAL_TABLES:
        results = [
            erase_row(name, row, set(first_requested_at), login_uids, url_tokens)
            for row in to_records(read_table(spark, site, name))
        ]
        retained_rows, removed_counts = [row for _, row in results if row], Counter(
            uid for uids, _ in results for uid in uids
        )
        assert sorted(
            map(comparable, to_records(read_table(spark, erased_dir, name)))
        ) == sorted(map(comparable, retained_rows))
        expected += [
            (uid, name, requested_at, removed_counts[uid], len(retained_rows))
            for uid, requested_at in first_requested_at.items()
        ]
    assert to_sorted_tuples(report_df) == sorted(expected) and any(
        row[3] for row in expected
    )

    merged_profiles = run_sql_definition("merge_patches", site).drop_columns("origin")
    retained_profiles = merged_profiles.filter(
        [uid not in first_requested_at for uid in merged_profiles["uid"].to_pylist()]
    )
    assert_same_rows(
        profiles.flatten(spark.read.parquet(f"{erased_dir}/profiles")),
        retained_profiles,
    )
    requests_without_uid = sorted(
        {(erasure_id,) for _, uid, erasure_id in erasure_requests if not uid}
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{folder.path}/quarantined_erasures"), "erasure_id"
        )
        == requests_without_uid
    )


def test_removes_only_user_document_and_drops_malformed_lines_with_quoted_uid(
    spark, folder, tmp_path
):
    # These lines are synthetic, and some are deliberately truncated.
    lines = [
        '{"Users": {"u1": null, "u2": {"note": "u1", "n": [1.5, null]}}, "at": null}',
        '{"Users": {"a\\"b": 7}}',
    ]
    lines += ['{"Users": {"u1": {', '{"Users": {"u1', 'u1" and "u11"', '"a"b" {']
    site = write_site_tables(
        tmp_path / "input",
        erasure_requests=[
            builders.erasure_request(1, "u1"),
            builders.erasure_request(2, 'a"b'),
        ],
        profile_exports=[{"shard_id": n, "line": line} for n, line in enumerate(lines)],
    )
    report_df = privacy.erase_customers(spark, site, folder.path).where("removed > 0")
    assert to_sorted_tuples(report_df) == [
        ('a"b', "profile_exports", at(), 2, 4),
        ("u1", "profile_exports", at(), 2, 4),
    ]
    retained_lines = to_mapping(
        read_table(spark, f"{folder.path}/erased/version=0", "profile_exports"),
        "shard_id",
        "line",
    )
    assert {
        shard_id: parse_json_tree(line) or line
        for shard_id, line in retained_lines.items()
    } == {
        0: {"Users": {"u2": {"note": "u1", "n": [1.5, None]}}, "at": None},
        1: {"Users": {}},
        3: lines[3],
        4: lines[4],
    }


def test_incomplete_erasure_raises_and_is_not_published(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        erasure,
        "_from_own_rows",
        lambda df, customers_df: erasure.ErasureResult(df, df.select("uid")),
    )
    site = write_site_tables(
        tmp_path / "input",
        accounts=[account("u1")],
        erasure_requests=[builders.erasure_request(1, "u1")],
    )
    with pytest.raises(privacy.IncompleteErasureError, match="accounts"):
        privacy.erase_customers(spark, site, folder.path)
    assert not list(Path(folder.path, "erased").glob("version=*"))

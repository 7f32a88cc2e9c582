"""Test the profile store: write log replay and the tables produced by imports, exports and merges."""

import json
import random
from pathlib import Path

import pytest

from gangway.operators import history, profiles
from gangway.plans import passengers as passenger_jobs
from gangway.plans import profiles as jobs
from gangway.schemas import TABLES
from gangway.sources import profile_tree
from gangway.sources.profile_store import ProfileStore
from gangway.sources.store import AppendTable
from tests.builders import (
    VISA,
    booking_write,
    card,
    passenger,
    table,
    write,
    write_site_tables,
)
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_mapping,
    to_records,
    run_sql,
    read_folder_text,
    to_sorted_tuples,
)
from tests.failures import SimulatedFailure, interrupted_at


@pytest.fixture
def rebooked(spark):
    writes = [
        write(1, op="set", first_name="Ada"),
        booking_write(2),
        write(3, card_info=card()),
        write(4, confirmation_number=77),
        booking_write(5, destination="Reef", passenger_one={"first_name": "Eva"}),
    ]
    return table(spark, "profile_writes", writes[::-1] * 2)


def test_rebooking_overwrites_passenger_struct_and_keeps_card_and_confirmation_number(
    rebooked,
):
    flattened_df = profiles.flatten(profiles.replay_writes(rebooked))
    columns = (
        "first_name",
        "destination",
        "p1_first_name",
        "p1_city",
        "card_last4",
        "confirmation_number",
    )
    assert to_sorted_tuples(flattened_df, *columns) == [
        ("Ada", "Reef", "Eva", None, "1111", 77)
    ]


def test_history_attributes_payment_and_confirmation_to_original_booking(rebooked):
    versions = to_sorted_tuples(
        history.build_booking_history(rebooked),
        "version",
        "destination",
        "is_current",
        "paid",
        "confirmed",
    )
    assert versions == [(1, "Isle", False, True, True), (2, "Reef", True, False, False)]
    assert to_sorted_tuples(
        history.flag_stale_checkouts(rebooked), "card_state", "confirmation_state"
    ) == [("stale", "stale")]
    assert to_mapping(
        history.build_confirmation_receipts(rebooked),
        "confirmation_number",
        "destination",
    ) == {77: "Isle"}


def test_cart_view_includes_only_profiles_with_room(spark):
    writes = [
        booking_write(1, "long", room_type="A%20B%20C%20D"),
        booking_write(2, "blank", room_type="", end_date=None),
        booking_write(3, "reset"),
        write(4, "reset", op="set", first_name="Ada"),
        write(5, "roomless", passenger_one=passenger()),
        booking_write(6, ""),
    ]
    assert to_sorted_tuples(
        profiles.build_cart_view(
            profiles.replay_writes(table(spark, "profile_writes", writes))
        )
    ) == [
        ("blank", "Isle", "", "$400.00", None),
        ("long", "Isle", "A B C%20D", "$400.00", "6/01/2024 to 6/08/2024"),
    ]


def test_merge_patches_is_idempotent(spark, rebooked):
    initial_writes = table(
        spark, "profile_writes", [write(0, email="gone"), write(-1, "u2", email="kept")]
    )
    merged_df = profiles.merge_patches(profiles.replay_writes(initial_writes), rebooked)
    assert to_mapping(merged_df, "uid", "email") == {"u1": None, "u2": "kept"}
    assert_same_rows(profiles.merge_patches(merged_df, rebooked), merged_df)


def test_export_uses_source_field_names_and_omits_nulls(spark, tmp_path):
    writes = [
        write(
            1,
            first_name="",
            passenger_one={"dob": "soon", "zip": "1"},
            confirmation_number=7,
        ),
        write(2, "u2"),
    ]
    profile_tree.write_profile_tree(
        profiles.replay_writes(table(spark, "profile_writes", writes)),
        f"{tmp_path}/out",
    )
    lines = sorted(
        line
        for path in tmp_path.glob("out/part-*")
        for line in path.read_text().splitlines()
    )
    assert list(map(json.loads, lines)) == [
        {
            "Users": {
                "u1": {
                    "firstName": "",
                    "passengerOne": {"DOB": "soon", "Zip": "1"},
                    "confirmationNumber": 7,
                }
            }
        },
        {"Users": {"u2": {}}},
    ]


def test_reading_json_dump_masks_cards_and_prefers_later_files(spark, tmp_path):
    raw_card = {"cardNumber": VISA, "cvv": "123", "brand": "forged"}
    (tmp_path / "1.json").write_text(
        '{"Users": {"u1": {"email": "old"}, "confirmationNumber": 7}}\n{"Users": {"u'
    )
    (tmp_path / "2.json").write_text(
        json.dumps({"Users": {"u1": {"cardInfo": raw_card}}})
    )
    parsed_df = profile_tree.read_profile_tree(spark, str(tmp_path))
    errors = to_mapping(parsed_df.where("fault IS NOT NULL"), "uid", "fault")
    assert errors == {None: "malformed_line", "confirmationNumber": "not_a_document"}
    profiles_df = profiles.flatten(profile_tree.get_latest_profiles(parsed_df))
    assert to_sorted_tuples(
        profiles_df, "uid", "email", "card_brand", "card_last4"
    ) == [("u1", None, "visa", "1111")]


def test_import_does_not_store_raw_card_numbers(spark, sample_site, folder):
    jobs.import_profile_tree(spark, sample_site, folder.path)
    card_numbers_sql = """SELECT unnest(regexp_extract_all(line, '"cardNumber": ?"([^"]{12,})"', 1)) FROM profile_exports"""
    card_numbers = to_sorted_tuples(run_sql(card_numbers_sql, sample_site))
    stored_text = read_folder_text(folder.path)
    assert card_numbers and not [
        number for (number,) in card_numbers if number in stored_text
    ]


def test_merge_resumes_after_last_committed_batch(spark, odd_site, folder):
    merged_writes = AppendTable(folder / "merged_writes", "seq long")
    with pytest.raises(SimulatedFailure), interrupted_at("merged_writes", after=2):
        jobs.merge_patches(spark, odd_site, folder.path)
    committed = merged_writes.versions()

    assert_same_rows(
        jobs.merge_patches(spark, odd_site, folder.path, batches=4),
        run_sql_definition("merge_patches", odd_site),
    )
    assert (
        len(committed) == 2
        and merged_writes.versions()[:2] == committed
        and len(merged_writes.versions()) == 6
    )
    empty_uid_writes = run_sql(
        "SELECT DISTINCT seq FROM profile_writes WHERE uid = ''", odd_site
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder.path}/quarantined_writes"), "seq"
    ) == to_sorted_tuples(empty_uid_writes)


def test_merge_applies_late_arriving_writes(spark, folder, tmp_path):
    writes = [
        write(1, email="old"),
        write(4, destination="Reef"),
        write(6, "untouched"),
    ]
    jobs.merge_patches(
        spark,
        write_site_tables(tmp_path / "first", profile_writes=writes),
        folder.path,
        batches=1,
    )
    writes += [write(2, op="set"), write(3, destination="Isle"), write(5, "u2")]
    merged_df = jobs.merge_patches(
        spark,
        write_site_tables(tmp_path / "grown", profile_writes=writes),
        folder.path,
        batches=1,
    )
    assert to_sorted_tuples(merged_df, "uid", "email", "destination") == [
        ("u1", None, "Reef"),
        ("u2", None, None),
        ("untouched", None, None),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder.path}/merged_profiles/changes/version=2"), "uid"
    ) == [("u1",), ("u2",)]


def test_out_of_order_merge_matches_in_order_replay(spark, folder):
    rng, writes, expected = random.Random(0), [], {}
    for seq in range(900):
        uid, op = f"u{rng.randrange(200)}", rng.choice(("set", "update", "update"))
        patch = {
            field: f"{field} {seq}"
            for field in ("email", "destination")
            if rng.random() < 0.5
        }
        writes.append(write(seq, uid, op, **patch))
        expected[uid] = patch if op == "set" else expected.get(uid, {}) | patch

    store = ProfileStore(folder)
    shuffled_writes = rng.sample(writes + writes[::5], 1080)
    for batch in (
        shuffled_writes[:360],
        shuffled_writes[360:720],
        shuffled_writes[720:],
        writes,
    ):
        store.merge(
            profiles.sequence_by_log_order(table(spark, "profile_writes", batch))
        )
    assert to_sorted_tuples(store.read(), "uid", "email", "destination") == sorted(
        (uid, fields.get("email"), fields.get("destination"))
        for uid, fields in expected.items()
    )
    assert spark.read.parquet(f"{folder.path}/changes/version=3").isEmpty()


def test_manifest_is_partitioned_by_departure_date(spark, odd_site, folder):
    days = {
        str(row["start_date"])
        for row in to_records(
            passenger_jobs.passenger_manifest(spark, odd_site, folder.path)
        )
    }
    partitions = {
        path.name
        for path in Path(folder.path, "manifest", "version=0").glob("start_date=[0-9]*")
    }
    assert partitions == {f"start_date={day}" for day in days - {"None"}}

"""Tests that the store exposes only committed data and that staging folders are shared and cleaned up."""

import random
import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from deedworks.sources import files
from deedworks.sources.layout import BUCKETS_SETTING, PLAIN_LAYOUT, Layout
from deedworks.sources.scratch import staging
from deedworks.sources.store import COMPACTION_THRESHOLD, Store
from tests.support import create_frame, sort_rows, collect_sorted, run_concurrently


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def key_value_frame(store, *rows):
    return create_frame(store.spark, rows, "id int, value string")


def commit(store, operation, *rows, **options):
    draft = store.draft()
    getattr(draft, operation)("things", key_value_frame(store, *rows), **options)
    return draft.commit()


def test_writes_are_visible_only_after_commit(store):
    commit(store, "append", (1, "a"))
    draft = store.draft()
    draft.append("things", key_value_frame(store, (2, "b")))
    draft.append("others", key_value_frame(store))
    assert collect_sorted(store.snapshot()["things"]) == [(1, "a")]
    assert "others" not in store.snapshot()
    draft.commit()
    assert collect_sorted(store.snapshot()["things"]) == [(1, "a"), (2, "b")]
    assert store.snapshot()["others"].columns == ["id", "value"]


def test_earlier_versions_stay_readable(store):
    commit(store, "overwrite", (1, "a"))
    commit(store, "overwrite", (2, "b"))
    assert [
        collect_sorted(store.snapshot(version)["things"]) for version in (1, 2)
    ] == [[(1, "a")], [(2, "b")]]


def test_latest_upsert_wins_and_folder_count_stays_bounded(store):
    expected = {}
    num_steps = 2 * COMPACTION_THRESHOLD + 4
    for step in range(num_steps):
        updates = {step % 3: f"v{step}", 100 + step: "new"}
        expected |= updates
        snapshot = commit(store, "upsert", *updates.items(), key=["id"])
        assert store.latest_version() == step + 1
        assert len(snapshot.tables["things"].folders) <= COMPACTION_THRESHOLD + 1
        if step in (1, 4, COMPACTION_THRESHOLD, num_steps - 1):
            assert dict(collect_sorted(store.snapshot()["things"])) == expected
            assert dict(collect_sorted(snapshot.new_rows("things"))) == updates


def test_small_appends_do_not_rewrite_large_folder(store):
    draft = store.draft()
    draft.append(
        "things",
        store.spark.range(100, 50_000).selectExpr(
            "int(id) AS id", "sha(string(id)) AS value"
        ),
    )
    (large_folder,) = draft.commit().tables["things"].folders
    for step in range(COMPACTION_THRESHOLD):
        folders = commit(store, "append", (step, "small")).tables["things"].folders
    assert len(folders) == 2 and large_folder in folders
    assert store.snapshot()["things"].count() == 49_900 + COMPACTION_THRESHOLD


def test_every_layout_matches_in_memory_model(cluster, tmp_path):
    schema = "id int, code string, day date, step int"

    def check_layout(layout: Layout) -> None:
        store = Store(
            cluster, str(tmp_path / f"by {layout.bucket_by} {layout.month_of}")
        )
        rng, expected = random.Random(3), {}

        def generate_rows(ids: list[int], step: int):
            days = [None, date(1400, 1, 1), date(2024, 12, 31), date(2025, 1, 1)]
            for row_id in ids:
                expected[row_id] = (
                    row_id,
                    f"c'{row_id % 9}" if row_id % 7 else None,
                    rng.choice(days),
                    step,
                )
            return create_frame(cluster, map(expected.get, ids), schema)

        for step in range(4):
            draft = store.draft()
            draft.declare("things", schema, layout)
            draft.upsert(
                "things",
                generate_rows(rng.sample(sorted(expected), len(expected) // 2), step),
                ["id"],
            )
            draft.append(
                "things",
                generate_rows(
                    rng.sample(sorted(set(range(40)) - set(expected)), 9), step
                ),
            )
            deleted_rows = [
                expected.pop(row_id) for row_id in rng.sample(sorted(expected), 3)
            ]
            assert (
                draft.delete(
                    "things", create_frame(cluster, deleted_rows, schema).select("id")
                )
                == 3
            )
            draft.commit()
        snapshot = Store(
            cluster, shutil.copytree(store.root, f"{store.root} moved")
        ).snapshot()
        assert collect_sorted(snapshot["things"]) == sort_rows(expected.values())
        codes_df = create_frame(
            cluster, [("c'1",), ("c'1",), ("c'5",), ("é",), (None,)], "code string"
        )
        expected_matches = sort_rows(
            row for row in expected.values() if row[1] in ("c'1", "c'5")
        )
        assert collect_sorted(snapshot.rows_for("things", codes_df)) == expected_matches
        assert collect_sorted(snapshot.rows_for("things", codes_df.limit(0))) == []
        recent_df = snapshot.read("things", since=date(2025, 1, 20)).filter(
            "year(day) = 2025"
        )
        assert collect_sorted(recent_df) == sort_rows(
            row for row in expected.values() if row[2] == date(2025, 1, 1)
        )

    for future in run_concurrently(
        check_layout,
        [PLAIN_LAYOUT, Layout("code"), Layout(month_of="day"), Layout("code", "day")],
    ).values():
        future.result()


def test_delete_rewrites_only_files_containing_the_row(store):
    draft = store.draft()
    draft.overwrite(
        "things",
        key_value_frame(store, *((row_id, "old") for row_id in range(200))),
        Layout("id"),
    )
    draft.commit()
    commit(store, "upsert", *((row_id, "new") for row_id in range(100)), key=["id"])
    files_before = set(Path(store.root).rglob("*.parquet"))
    draft = store.draft()
    assert draft.delete("things", key_value_frame(store, (7, "")).select("id")) == 1
    assert collect_sorted(draft.commit()["things"].groupBy("value").count()) == [
        ("new", 99),
        ("old", 100),
    ]
    assert (
        len(set(Path(store.root).rglob("*.parquet")) - files_before)
        == len(store.unused_paths())
        == 2
    )

    for path in store.unused_paths():
        Path(path).unlink()
    on_disk_df = store.spark.read.parquet(
        f"{store.root}/things", recursiveFileLookup=True
    )
    assert (
        on_disk_df.count(),
        on_disk_df.filter("id = 7").count(),
        store.snapshot()["things"].count(),
    ) == (298, 0, 199)


def test_retired_rows_are_hidden_from_all_reads_and_purged_past_threshold(
    store, monkeypatch
):
    monkeypatch.setattr("deedworks.sources.store.MAX_RETIRED_KEYS", 3)
    draft = store.draft()
    draft.overwrite(
        "things",
        key_value_frame(store, *((row_id, "old") for row_id in range(7))),
        Layout("id"),
    )
    draft.upsert("things", key_value_frame(store, (1, "new"), (6, "new")), ["id"])
    assert draft.retire("things", store.spark.range(2)) == 2
    draft.commit()
    snapshot = store.snapshot()
    remaining = [*((row_id, "old") for row_id in range(2, 6)), (6, "new")]
    assert (
        collect_sorted(snapshot["things"])
        == collect_sorted(snapshot.rows_for("things", store.spark.range(9)))
        == remaining
    )
    assert collect_sorted(snapshot.new_rows("things"), "min(id)") == [(2,)]
    assert store.unused_paths() == []

    draft = store.draft()
    assert draft.delete("things", store.spark.range(1, 3)) == 1
    assert draft.retire("things", store.spark.range(1, 5)) == 2
    assert collect_sorted(draft.commit()["things"]) == remaining[-2:]
    assert store.snapshot().tables["things"].retired is None
    assert collect_sorted(store.snapshot(1)["things"]) == remaining


def test_compaction_drops_retired_rows(store):
    commit(store, "append", (1, "a"), (2, "b"))
    draft = store.draft()
    draft.retire("things", store.spark.range(2))
    draft.commit()
    compacted = store.compact()
    assert (
        collect_sorted(compacted["things"]),
        compacted.tables["things"].retired,
    ) == ([(2, "b")], None)


def test_compaction_applies_session_bucket_count(spark, tmp_path):
    store = Store(spark.newSession(), str(tmp_path))
    store.spark.conf.set(BUCKETS_SETTING, 2)
    draft = store.draft()
    draft.overwrite(
        "things",
        key_value_frame(store, *((row_id, "a") for row_id in range(50))),
        Layout("id"),
    )
    assert len(draft.commit()["things"].inputFiles()) == 2
    store.spark.conf.set(BUCKETS_SETTING, 5)
    assert len(store.compact()["things"].inputFiles()) == 5
    for version in (1, 2):
        assert collect_sorted(
            store.snapshot(version).rows_for("things", spark.range(49, 60))
        ) == [(49, "a")]


def test_second_concurrent_commit_fails(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit({"writer": "first"})
    with pytest.raises(FileExistsError):
        second_draft.commit({"writer": "second"})
    assert collect_sorted(store.history("writer: string")) == [(1, "first")]


def test_compaction_sorts_rows_and_keeps_old_files(store):
    commit(store, "append", (1, "a"), (2, "b"))
    commit(store, "upsert", (1, "c"), key=["id"])
    assert store.unused_paths() == []
    assert store.compact({"things": "value"})["things"].collect() == [
        (2, "b"),
        (1, "c"),
    ]
    assert [Path(folder).is_dir() for folder in store.unused_paths()] == [True, True]


def test_staging_folder_is_removed_after_failure(spark):
    with pytest.raises(ZeroDivisionError), staging(spark) as stage:
        assert stage.keep(spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert stage.folder.startswith(spark.sparkContext.getCheckpointDir())
    assert not files.exists(spark, stage.folder)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    files.get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

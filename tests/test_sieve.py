"""The Bloom filter has no false negatives and avoids shuffling the rows it rules out."""

import pytest

from deedworks.operators import sieve
from deedworks.operators.sieve import BloomFilter
from deedworks.sources import store
from deedworks.sources.store import Store
from tests.support import create_frame, collect_sorted
from tests.tasks import task_log


def test_no_false_negatives_and_few_false_positives(cluster):
    df = cluster.range(200_000)
    bloom_filter = BloomFilter(cluster.range(0, 200_000, 20), ["id"], 10_000)
    ((true_positives, false_positives),) = collect_sorted(
        bloom_filter.possible(df), "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    )
    assert true_positives == 10_000
    assert false_positives < 0.01 * 190_000
    assert bloom_filter.ruled_out(df).count() == 190_000 - false_positives


def test_saturated_filter_respects_size_limit_and_matches_all_keys(
    cluster, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 16)
    bloom_filter = BloomFilter(cluster.range(5000), ["id"], 5000)
    assert (
        bloom_filter.words.count(),
        bloom_filter.possible(cluster.range(5000)).count(),
    ) == (16, 5000)


def test_handles_null_and_duplicate_composite_keys_and_empty_input(cluster):
    df = create_frame(
        cluster,
        [(None, None), (1, None), (1, "a"), (1, "a"), (2, "")],
        "number int, name string",
    )
    assert collect_sorted(
        BloomFilter(df, df.columns, 4).possible(df)
    ) == collect_sorted(df)
    assert collect_sorted(
        BloomFilter(df.limit(0), df.columns, 0).ruled_out(df)
    ) == collect_sorted(df)


@pytest.mark.parametrize("patches", [1, 2])
def test_large_patches_do_not_shuffle_base_table(
    cluster, tmp_path, monkeypatch, patches
):
    def make_df(step: int, value: int):
        return cluster.range(0, 200_000, step).selectExpr(
            "nullif(id, 0) AS id", f"{value} AS value", "uuid() AS note"
        )

    draft = Store(cluster, str(tmp_path / "store")).draft()
    draft.append("things", make_df(1, 0))
    for patch_number in range(1, patches + 1):
        draft.upsert("things", make_df(100, patch_number), ["id"])
        draft = draft.commit().store.draft()
    monkeypatch.setattr(store, "SIFTED_FROM_BYTES", 0)
    with task_log(cluster, tmp_path / "log") as tasks:
        aggregates = collect_sorted(
            draft["things"],
            "count(*)",
            "sum(value)",
            "count_if(nvl(id, 0) % 100 = 0 AND value = 0)",
        )
    assert aggregates == [(200_000, 2000 * patches, 0)]
    assert sum(task.rows_shuffled for task in tasks) < 25_000

"""Every reader sees all of a listing's features, regardless of the feature count or the number of load batches."""

import pytest

from deedworks.integrity.repairs import (
    delete_withdrawn_listings,
    remove_repeated_records,
)
from deedworks.models.sale_price import sale_price_model
from deedworks.plans.imports import import_exports
from deedworks.plans.merge import load_into_stored_tables
from deedworks.reports.amenities import (
    amenities_by_price_band,
    pool_and_garage_listings,
)
from deedworks.sources.store import Store
from deedworks.sources.tables import ExportFolder
from tests.support import overlay_tables, collect_sorted, run_concurrently, write_tables

NUM_NOOKS = 10_001
STORED_LISTINGS = [
    {
        "mls_number": "ML1",
        "features": [
            {"feature_type": "amenity", "feature_name": n} for n in ("Pool", "Nook")
        ],
    }
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return the paths of an export folder loaded in one batch, one loaded in two batches, and a store."""
    batch_sizes = {"one batch": [NUM_NOOKS], "two batches": [NUM_NOOKS - 4000, 4000]}
    tmp_dirs = {
        name: tmp_path_factory.mktemp("features") for name in (*batch_sizes, "store")
    }

    def load_batches(name: str) -> str:
        output_dirs = []
        for batch_index, num_nooks in enumerate(batch_sizes[name]):
            feed = [
                {
                    "property_features_list": ", ".join(
                        ["Nook"] * num_nooks + ["Garage"] * (batch_index == 0)
                    )
                }
            ]
            input_dir = write_tables(
                tmp_dirs[name] / f"given{batch_index}",
                listings=STORED_LISTINGS,
                deal_feed=feed,
            )
            source_dir = overlay_tables(
                tmp_dirs[name] / f"source{batch_index}", input_dir, *output_dirs
            )
            output_dirs.append(str(tmp_dirs[name] / f"written{batch_index}"))
            load_into_stored_tables(spark, source_dir, output_dirs[-1])
        return output_dirs[-1]

    export_dirs = {
        name: future.result()
        for name, future in run_concurrently(load_batches, batch_sizes).items()
    }
    import_exports(
        ExportFolder(spark, export_dirs["two batches"]),
        Store(spark, str(tmp_dirs["store"])),
    )
    return export_dirs | {"store": str(tmp_dirs["store"])}


@pytest.mark.parametrize("name", ["one batch", "two batches", "store"])
def test_reports_include_all_features(spark, folders, name):
    counts_df = amenities_by_price_band(spark, folders[name], min_count=1)
    assert collect_sorted(counts_df, "feature_name", "feature_count") == [
        ("Garage", 1),
        ("Nook", NUM_NOOKS + 1),
        ("Pool", 1),
    ]
    expected_features = ", ".join(["Garage", *["Nook"] * (NUM_NOOKS + 1), "Pool"])
    assert collect_sorted(
        pool_and_garage_listings(spark, folders[name]), "features"
    ) == [(expected_features,)]


def test_price_model_avoids_collect_list_on_features(spark, folders, capsys):
    ExportFolder(spark, folders["two batches"]).listing_features().explain()
    assert "collect_list" not in capsys.readouterr().out
    assert collect_sorted(
        sale_price_model(spark, folders["store"]), "property_id", "predicted_price > 0"
    ) == [(1, True)]


def test_repairs_apply_to_flat_features(spark, folders, tmp_path):
    def read_feature_names(subdir: str) -> list[tuple]:
        return collect_sorted(
            ExportFolder(spark, str(tmp_path / subdir)).flat("property_features"),
            "feature_name",
        )

    assert collect_sorted(
        remove_repeated_records(spark, folders["two batches"], f"{tmp_path}/a")
    ) == [("listings", 1, NUM_NOOKS)]
    assert read_feature_names("a") == [("Garage",)]
    withdrawn_dir = write_tables(
        tmp_path / "in", listings=[STORED_LISTINGS[0] | {"current_status": "withdrawn"}]
    )
    source_dir = overlay_tables(tmp_path / "both", folders["one batch"], withdrawn_dir)
    assert collect_sorted(
        delete_withdrawn_listings(spark, source_dir, f"{tmp_path}/b")
    ) == [(1, 0, True, NUM_NOOKS + 3)]
    assert read_feature_names("b") == []

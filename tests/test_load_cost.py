"""Loads avoid unnecessary shuffles, parsing and staging."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from deedworks.feed.deals import extract_stated_commissions
from deedworks.feed.parsing import read_parsed_feed
from deedworks.feed.side_records import build_appointments
from deedworks.operators.identity import Mention, get_or_create
from deedworks.plans import merge
from deedworks.rules import IS_VALID_COMMISSION
from deedworks.sources.scratch import StagingArea
from tests.support import collect_sorted, write_tables
from tests.tasks import task_log


def test_prefetched_records_resolve_same_ids_with_less_shuffle(cluster, tmp_path):
    df = cluster.range(3000).selectExpr("id AS row_seq", "'k' || id % 2000 AS code")
    existing_records = {
        "things": cluster.range(1000, 2100).selectExpr("'k' || id", "id")
    }

    def count_shuffled_rows(prefetched: bool) -> int:
        with task_log(cluster, tmp_path / str(prefetched)) as tasks:
            resolved_df = get_or_create(
                df,
                {"thing_id": Mention("things", "code")},
                existing_records,
                {"things": 4999},
                prefetched,
            )
            ids = [
                thing_id
                for _, thing_id in collect_sorted(resolved_df, "row_seq", "thing_id")
            ]
        assert ids == [*range(5000, 6000), *range(1000, 2000), *range(5000, 6000)]
        return sum(task.rows_shuffled for task in tasks)

    assert (
        count_shuffled_rows(prefetched=True)
        <= count_shuffled_rows(prefetched=False) - 2000
    )


def test_staged_records_resolve_same_ids_without_checkpoint(cluster, tmp_path, capsys):
    df = cluster.range(3000).selectExpr("id AS row_seq", "'k' || id % 2000 AS code")
    resolved_df = get_or_create(
        df,
        {"thing_id": Mention("things", "code")},
        {},
        {},
        stage=StagingArea(cluster, str(tmp_path)),
    )
    assert collect_sorted(resolved_df, "row_seq", "thing_id") == [
        (row_seq, row_seq % 2000 + 1) for row_seq in range(3000)
    ]
    resolved_df.explain()
    assert "ExistingRDD" not in capsys.readouterr().out


def test_staging_dictionary_encodes_only_low_cardinality_columns(spark, tmp_path):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "string(id % 3) AS kind", "sha(string(id DIV 4)) AS code"
    )
    StagingArea(spark, str(tmp_path)).keep(df)
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    kind_metadata, code_metadata = map(
        pq.read_metadata(parquet_file).row_group(0).column, range(2)
    )
    assert (kind_metadata.has_dictionary_page, code_metadata.has_dictionary_page) == (
        True,
        False,
    )


def test_filters_do_not_reparse_delimited_fields(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, deal_feed=[{}])
    extract_stated_commissions(read_parsed_feed(spark, data_dir)).filter(
        IS_VALID_COMMISSION
    ).explain()
    build_appointments(spark, data_dir).explain()
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "Filter " in line
    ]
    assert filters
    assert not any("split(" in line for line in filters)


def get_staged_columns(upsert, spark, data_dir) -> set[str]:
    """Upsert one new row and return the columns written to the staging area."""
    with patch.object(
        StagingArea, "keep", autospec=True, side_effect=StagingArea.keep
    ) as mock_keep:
        assert collect_sorted(
            upsert(spark, write_tables(data_dir, deal_feed=[{}])), "action"
        ) == [("inserted",)]
    return {
        column for call in mock_keep.call_args_list for column in call.args[1].columns
    }


def test_upsert_deals_does_not_stage_side_records(spark, tmp_path):
    staged_columns = get_staged_columns(merge.upsert_deals, spark, tmp_path)
    assert {"transaction_id", "property_id", "buyer_id", "seller_id"} <= staged_columns
    assert not staged_columns & {
        "appointment_history",
        "documents_required",
        "lease_id",
        "commission_split_info",
    }


def test_upsert_listings_does_not_stage_clients_or_deals(spark, tmp_path):
    staged_columns = get_staged_columns(merge.upsert_listings, spark, tmp_path)
    assert {"property_id", "listing_office_id", "listing_agent_id"} <= staged_columns
    assert not staged_columns & {
        "buyer_id",
        "client_buyer_info",
        "transaction_id",
        "transaction_code",
    }


def test_upsert_listings_stages_ids_only_for_rows_with_new_keys(spark, tmp_path):
    new_listing = {"mls_listing_number": "ML2"}
    data_dir = write_tables(
        tmp_path,
        listings=[{"mls_number": "ML1"}],
        deal_feed=[{}, {}, new_listing, {"list_price": "7"}],
    )
    staged_row_seqs = []
    original_keep = StagingArea.keep

    def spy_keep(staging_area, df):
        staged_df = original_keep(staging_area, df)
        if "creates_property_id" in staged_df.columns:
            staged_row_seqs.extend(collect_sorted(staged_df, "row_seq"))
        return staged_df

    with patch.object(StagingArea, "keep", spy_keep):
        upserted_df = merge.upsert_listings(spark, data_dir)
    assert collect_sorted(upserted_df, "property_id", "action", "list_price") == [
        (1, "updated", 7),
        (2, "inserted", 500_000),
    ]
    assert staged_row_seqs == [(1,), (3,)]


def test_upsert_rejects_duplicate_row_seq(spark, tmp_path):
    with pytest.raises(ValueError, match="row_seq must be unique"):
        merge.upsert_listings(
            spark, write_tables(tmp_path, deal_feed=[{"row_seq": 1}, {"row_seq": 1}])
        )

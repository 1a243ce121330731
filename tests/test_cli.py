"""End-to-end CLI tests, from raw files to reports."""

import csv

import pytest

from deedworks.catalog import JOBS, STREAMS
from deedworks.cli import main
from deedworks.schema import FEED_FIELDS
from deedworks.sources.deal_files import write_deal_files
from deedworks.sources.store import Store
from tests.support import VALID_FEED_ROW, collect_sorted, table_frame, write_tables


def test_lists_all_jobs(capsys):
    main(["jobs"])
    assert {*JOBS, *STREAMS} <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("command", "advice"),
    [
        ("run campaign_roi data --target out", "use --save"),
        ("watch book_commissions inbox store", "needs --data"),
        ("merge store north=inbox --under inboxes", "either named inboxes or --under"),
    ],
)
def test_rejects_invalid_job_arguments(capsys, command, advice):
    with pytest.raises(SystemExit):
        main(command.split())
    assert advice in capsys.readouterr().err


def test_watch_and_compact(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", leases=[{}], listings=[{}])
    store_dir = str(tmp_path / "store")
    table_frame(spark, "lease_payments", {"amount": 900}).write.parquet(
        str(tmp_path / "inbox" / "lease_payments")
    )
    main(
        [
            "watch",
            "total_rent_by_office",
            str(tmp_path / "inbox"),
            store_dir,
            "--data",
            data_dir,
        ]
    )
    main(["compact", store_dir])
    assert "rent_by_office/v1-" in capsys.readouterr().out
    assert collect_sorted(
        Store(spark, store_dir).snapshot()["rent_by_office"],
        "office_id",
        "rental_income",
    ) == [(1, 900)]
    main(["costs", store_dir, "--save", output_dir := str(tmp_path / "costs")])
    assert collect_sorted(
        spark.read.parquet(output_dir), "rows_applied", "state_rows", "seconds > 0"
    ) == [(1, 0, True)]


def test_load_csv_then_query_update_and_report(spark, tmp_path, capsys):
    csv_path, updates_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("deals.csv", "log", "store", "report")
    )
    with open(csv_path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, FEED_FIELDS)
        writer.writeheader()
        writer.writerow(VALID_FEED_ROW)

    main(["load", csv_path, store_dir, "--unnumbered"])
    main(["query", store_dir, "SELECT employee_code FROM employees"])
    assert "ZEOsk-0001" in capsys.readouterr().out

    completion = {"transaction_id": 1, "new_status": "completed", "new_amount": 490_000}
    table_frame(spark, "status_updates", completion, {"lead_id": 77}).write.parquet(
        updates_dir
    )
    main(["update", updates_dir, store_dir, "--date", "2020-05-01"])
    snapshot = Store(spark, store_dir).snapshot()
    assert collect_sorted(snapshot["transactions"], "status", "transaction_amount") == [
        ("completed", 490_000)
    ]
    assert collect_sorted(
        snapshot["commissions"], "commission_id", "listing_agent_id", "listing_amount"
    ) == [(1, 1, 1176)]
    assert collect_sorted(snapshot["unknown_updates"], "lead_id") == [(77,)]
    assert snapshot.notes["last_ids"]["commissions"] == 1

    main(
        [
            "run",
            "top_agents_by_commission",
            store_dir,
            "--date",
            "2020-06-01",
            "--save",
            output_dir,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        (1, 1, "Ada", "Lister", 29_400, 1)
    ]


def test_merge_inbox_then_deliver_and_reconcile(spark, tmp_path):
    inbox_dir, delivery_dir, store_dir = (
        str(tmp_path / name) for name in ("inbox", "later", "store")
    )

    def run_and_collect(*command: str) -> list[tuple]:
        main([*command, "--save", output_dir := str(tmp_path / f"{command[0]}-result")])
        return collect_sorted(spark.read.parquet(output_dir))

    write_deal_files(
        table_frame(spark, "deal_feed", {}, {"list_price": None}), inbox_dir
    )
    main(["mark", inbox_dir])
    main(["merge", store_dir, f"listings={inbox_dir}"])
    assert run_and_collect("batches", store_dir) == [(1, "merge_sources", 0, 2, 1, 1)]

    write_deal_files(
        table_frame(
            spark, "deal_feed", {"row_seq": 3, "list_price": "9", "square_feet": "70"}
        ),
        delivery_dir,
    )
    changes = run_and_collect("deliver", delivery_dir, store_dir, "7")
    assert changes == [
        (7, "properties", "ML1", "updated", "active", "active", 500_000, 9)
    ]
    assert run_and_collect("reconcile", delivery_dir, store_dir) == [
        ("properties", "ML1", "square_footage", "missing", None, "70", 3)
    ]

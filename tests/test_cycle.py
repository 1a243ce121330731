"""End-to-end tests of imports, loads, updates, deletes and reports on a single store."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from deedworks.operators.keyed import replace_rows
from deedworks.plans.cycle import load_update_and_report
from deedworks.plans.imports import import_exports
from deedworks.plans.publish import read_published_reports, refresh_reports
from deedworks.reports.clients import buyers_who_also_sell
from deedworks.reports.market import best_quarter_to_sell, monthly_revenue_growth
from deedworks.schema import EXPORTS
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.store import Store
from deedworks.sources.tables import ExportFolder, StoreTables
from tests.support import collect_sorted, write_tables


def test_import_is_lossless(spark, awkward_dir, tmp_path):
    exports = ExportFolder(spark, awkward_dir)
    store = Store(spark, str(tmp_path))
    imported = StoreTables(import_exports(exports, store))
    # Flattened rows cannot distinguish a null array from an empty one, or a null struct from one with all-null fields.
    array_exprs = {
        "features": "0",
        "roles": "sort_array(coalesce(arrays_zip(roles.role_type, roles.is_active), array()))",
    }
    for name, table in EXPORTS.items():
        columns = [array_exprs.get(column, column) for column in table.columns]
        assert collect_sorted(imported[name], *columns) == collect_sorted(
            exports[name], *columns
        )
    columns = exports.listing_features().columns
    assert collect_sorted(imported.listing_features(True), *columns) == collect_sorted(
        exports.listing_features(True)
    )
    with pytest.raises(ValueError, match="not empty"):
        import_exports(exports, store)


def test_load_update_and_report_end_to_end(spark, tmp_path):
    completion = {
        "update_id": 1,
        "transaction_id": 1,
        "new_status": "completed",
        "new_amount": 1000,
    }
    data_dir = write_tables(
        tmp_path / "in",
        employees=[{"commission_rate": 10}],
        listings=[{}],
        deals=[
            {
                "status": "pending",
                "transaction_amount": 900,
                "closing_date": date(2025, 2, 1),
            }
        ],
        leads=[
            {
                "lead_status": "new",
                "email": email,
                "phone": "1",
                "created_at": datetime(2025, 2, 1),
            }
            for email in ("new@clients.example", "bo@clients.example")
        ],
        deal_feed=[
            {
                "status_current": "SOLD",
                "final_price": "70",
                "closing_date": "2025-03-01",
            }
        ],
        status_updates=[
            *[
                completion,
                completion,
                *(
                    {"lead_id": lead_id, "new_status": "converted"}
                    for lead_id in (1, 2, 9)
                ),
            ],
            # The load assigns this id to a new deal, so this update cannot refer to that deal.
            {"transaction_id": 2, "new_status": "cancelled"},
        ],
    )
    assert collect_sorted(load_update_and_report(spark, data_dir, str(tmp_path))) == [
        ("loaded", 1, 70, 2, 0, 0, 1, 970, 0),
        ("repeated", 2, 1070, 3, 1, 2, 2, 1070, 2),
        ("updated", 2, 1070, 3, 1, 2, 2, 1070, 2),
    ]
    reports = read_published_reports(spark, f"{tmp_path}/reports")
    assert len(reports.tables) == 20
    assert collect_sorted(
        reports["top_agents_by_commission"], "agent_id", "total_commission"
    ) == [(1, 60)]


def test_table_patches_are_applied_once_across_reports(spark, tmp_path):
    deal = {
        "status": "pending",
        "transaction_type": "sale",
        "closing_date": date(2025, 2, 1),
    }
    store = Store(spark, str(tmp_path / "store"))
    reports_dir = str(tmp_path / "reports")
    import_exports(
        ExportFolder(spark, write_tables(tmp_path / "in", listings=[{}], deals=[deal])),
        store,
    )
    draft = store.draft()
    draft.upsert(
        "transactions",
        draft["transactions"].replace("pending", "completed"),
        ["transaction_id"],
    )
    draft.commit()
    reports = (best_quarter_to_sell, monthly_revenue_growth)
    with patch(
        "deedworks.sources.store.replace_rows", wraps=replace_rows
    ) as replace_rows_spy:
        refresh_reports(spark, store.root, reports, reports_dir, BUSINESS_DATE)
    assert replace_rows_spy.call_count == 1
    published = read_published_reports(spark, reports_dir)
    assert collect_sorted(published["best_quarter_to_sell"], "total_sales") == [(1,)]
    for report in reports:
        assert collect_sorted(published[report.__name__]) == collect_sorted(
            report(spark, store.root)
        )

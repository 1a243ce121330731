"""What the merge, repair and change jobs write, and that running them again changes nothing."""

from datetime import datetime
from decimal import Decimal

import pytest

from deedworks.changes.closings import close_listings_on_deals
from deedworks.changes.jobs import apply_status_updates
from deedworks.integrity import repairs
from deedworks.integrity.duplicates import merge_duplicate_clients
from deedworks.plain_sql import expand_sql, load_plain_sql
from deedworks.plans import merge
from deedworks.schema import EXPORTS
from deedworks.sources.tables import ExportFolder
from tests.support import (
    assert_matches_sql,
    overlay_tables,
    collect_sorted,
    run_sql,
    run_concurrently,
    write_tables,
)

INSERTING_JOBS = [
    merge.load_into_stored_tables,
    merge.upsert_listings,
    merge.upsert_deals,
]
IDEMPOTENT_JOBS = [
    merge.merge_offices,
    merge.merge_employees,
    merge.upsert_listings,
    merge.upsert_deals,
    merge_duplicate_clients,
    repairs.apply_column_defaults,
    repairs.delete_withdrawn_listings,
    repairs.remove_repeated_records,
    close_listings_on_deals,
]


@pytest.fixture(scope="module")
def folders_after(spark, awkward_dir, tmp_path_factory):
    """The whole export folder after each run of a job on the awkward tables. Idempotent jobs run twice."""
    jobs = [
        merge.load_into_stored_tables,
        merge.merge_clients,
        apply_status_updates,
        *IDEMPOTENT_JOBS,
    ]
    scratch = {job: tmp_path_factory.mktemp(job.__name__) for job in jobs}

    def run(job):
        folders = [awkward_dir]
        for number in range(2 if job in IDEMPOTENT_JOBS else 1):
            target = scratch[job] / f"written{number}"
            job(spark, folders[-1], str(target))
            folders.append(
                overlay_tables(scratch[job] / f"all{number}", folders[-1], target)
            )
        return folders[1:]

    outcomes = run_concurrently(run, jobs)
    return lambda job: outcomes[job].result()


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_a_job_changes_the_tables_once(folders_after, awkward_dir, job):
    before, once, twice = (
        [run_sql(f"FROM {name}", folder) for name in EXPORTS]
        for folder in (awkward_dir, *folders_after(job))
    )
    assert before != once
    assert once == twice


@pytest.mark.parametrize(
    ("job", "table", "changing"),
    [
        (merge.merge_offices, "offices", []),
        (merge.merge_employees, "employees", []),
        (merge.merge_clients, "client_accounts", []),
        (
            merge.upsert_listings,
            "listings",
            ["list_price", "current_status", "updated_at"],
        ),
        (merge.upsert_deals, "deals", ["status", "transaction_amount"]),
        (
            merge.load_into_stored_tables,
            "deals",
            ["status", "transaction_amount", "commission"],
        ),
        (merge.load_into_stored_tables, "leases", []),
    ],
)
def test_a_merge_keeps_stored_rows_and_gives_unused_ids(
    folders_after, awkward_dir, job, table, changing
):
    columns = ", ".join(
        column for column in EXPORTS[table].columns if column not in changing
    )
    stored, merged = (
        run_sql(f"SELECT {columns} FROM {table}", at)[1]
        for at in (awkward_dir, folders_after(job)[0])
    )
    assert merged[: len(stored)] == stored
    assert len(merged) == len({row[0] for row in merged}) > len(stored)


@pytest.mark.parametrize("job", INSERTING_JOBS)
def test_inserted_rows_fill_every_required_column(folders_after, job):
    nulls = expand_sql(
        "FROM ${check_required_columns} WHERE null_rows > 0 AND table_name IN ('listings', 'deals')"
    )
    assert run_sql(nulls, folders_after(job)[0])[1] == []


@pytest.mark.parametrize(
    "job", [*INSERTING_JOBS, merge_duplicate_clients, repairs.delete_withdrawn_listings]
)
def test_a_job_makes_no_orphans(folders_after, awkward_dir, job):
    orphans = expand_sql(
        "SELECT table_name, column_name, orphan_rows FROM ${check_foreign_keys}"
    )
    before, after = (
        run_sql(orphans, folder)[1] for folder in (awkward_dir, folders_after(job)[0])
    )
    assert [now for was, now in zip(before, after, strict=True) if now > was] == []


def test_the_whole_merge_repeats_no_key(folders_after, awkward_dir):
    (merged,) = folders_after(merge.load_into_stored_tables)
    assert run_sql(load_plain_sql("check_unique_keys"), merged) == run_sql(
        load_plain_sql("check_unique_keys"), awkward_dir
    )


def test_merged_clients_unite_their_roles(spark, tmp_path):
    def account(email, phone, **roles):
        entries = [
            {"role_type": role, "is_active": active} for role, active in roles.items()
        ]
        return {"email": email, "phone": phone, "roles": entries}

    accounts = [
        account("a@x", "1", buyer=False),
        account(" A@x", "2", buyer=True),
        account("b@x", "(2)", seller=None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        client_accounts=accounts,
        deals=[{"buyer_id": 3, "seller_id": 9}],
    )
    assert collect_sorted(
        merge_duplicate_clients(spark, data_dir, str(tmp_path / "out"))
    ) == [(2, 1, 0), (3, 1, 1)]
    out = ExportFolder(spark, str(tmp_path / "out"))
    assert collect_sorted(out["client_accounts"], "client_id", "roles") == [
        (1, [("buyer", True), ("seller", False)])
    ]
    assert collect_sorted(out["deals"], "buyer_id", "seller_id") == [(1, 9)]


def test_employee_numbers_continue_and_outgrow_four_digits(spark, tmp_path):
    codes = ["A-B-9999", "A-B-12x", "A-B-" + "9" * 19, "A-77777", "a-b-55555"]
    data_dir = write_tables(
        tmp_path,
        offices=[{"office_name": "Zelvora Estates Osk", "office_code": "A-B"}],
        employees=[{"employee_code": code} for code in codes],
        deal_feed=[{}],
    )
    assert collect_sorted(
        merge.merge_employees(spark, data_dir), "employee_code", "employee_id"
    ) == [("A-B-10000", 6)]


def test_the_whole_merge_fills_the_nested_columns(spark, tmp_path):
    sold = {
        "status_current": "SOLD",
        "final_price": "1000",
        "closing_date": "2025-03-01",
    }
    data_dir = write_tables(
        tmp_path / "in",
        employees=[{"commission_rate": 10}],
        listings=[{"mls_number": "ML1", "features": [{"feature_name": "Attic"}]}],
        deals=[
            {"transaction_code": "TX-1", "status": "pending"},
            {
                "transaction_code": "TX-2",
                "status": "pending",
                "commission": {"total_amount": Decimal(5)},
            },
            {"transaction_code": "TX-3", "status": None},
            {"transaction_code": "TX-4", "status": "pending"},
        ],
        deal_feed=[
            sold | {"property_features_list": "Pool, Gym"},
            sold | {"transaction_id": "TX-2"},
            sold | {"transaction_id": "TX-3"},
            sold | {"transaction_id": "TX-4", "final_price": "9000000000"},
            sold
            | {
                "transaction_id": "TX-5",
                "final_price": "777",
                "documents_required": "Deed",
            },
            {
                "mls_listing_number": "ML2",
                "offer_amount": None,
                "bed_bath_info": "40000BR/1BA",
            },
        ],
    )
    merge.load_into_stored_tables(spark, data_dir, str(tmp_path / "out"))

    def table(name):
        return spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))

    assert collect_sorted(
        table("deals"),
        "transaction_id",
        "commission.total_amount",
        "commission.listing_amount",
    ) == [
        (1, 60, 6),
        (2, 5, None),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    assert collect_sorted(table("unstored_values"), "row_seq", "field") == [
        (4, "completion commission"),
        (6, "bed_bath_info"),
    ]
    assert collect_sorted(
        table("listings"),
        "mls_number",
        "current_status",
        "sold_price",
        "features.feature_name",
    ) == [
        ("ML1", "sold", 777, ["Attic"]),
        ("ML2", "active", None, None),
    ]
    assert collect_sorted(
        table("property_features"), "property_id", "feature_name"
    ) == [(1, "Gym"), (1, "Pool")]
    assert (
        collect_sorted(table("client_accounts"), "roles[0].role_type")
        == [("buyer",)] + [("seller",)] * 6
    )
    assert collect_sorted(table("documents"), "transaction_id", "property_id") == [
        (5, 1)
    ]


def test_status_updates_are_written_with_their_effects(
    spark, folders_after, awkward_dir
):
    out = ExportFolder(spark, *folders_after(apply_status_updates))
    deals = """
        SELECT transaction_id, final.status, amount AS transaction_amount,
            coalesce(booked.total_amount, commission.total_amount) AS total_amount
        FROM deals JOIN ${apply_status_updates} AS final ON entity = 'deal' AND entity_id = transaction_id
        LEFT JOIN ${commission_on_completion} AS booked USING (transaction_id)"""
    unknown = """
        SELECT DISTINCT * FROM status_updates
        ANTI JOIN deals USING (transaction_id) ANTI JOIN leads USING (lead_id)"""
    expectations = {
        deals: out["deals"].select(
            "transaction_id", "status", "transaction_amount", "commission.total_amount"
        ),
        "SELECT entity_id AS lead_id, status AS lead_status FROM ${apply_status_updates} WHERE entity = 'lead'": (
            out["leads"].select("lead_id", "lead_status")
        ),
        "SELECT email, notes FROM client_accounts UNION ALL SELECT email, notes FROM ${convert_leads_to_clients}": (
            out["client_accounts"]
            .dropDuplicates(["client_id"])
            .select("email", "notes")
        ),
        unknown: spark.read.parquet(f"{out.folder}/unknown_updates.parquet"),
    }
    for statement, result in expectations.items():
        assert_matches_sql(result, expand_sql(statement), awkward_dir)


def test_defaults_fill_only_nulls(spark, tmp_path):
    given = {"duration_minutes": 0, "status": "", "created_at": datetime(2020, 1, 1)}
    data_dir = write_tables(tmp_path / "in", appointments=[{}, given])
    repairs.apply_column_defaults(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(
        ExportFolder(spark, str(tmp_path / "out"))["appointments"], *given, "notes"
    ) == [
        (0, "", datetime(2020, 1, 1), None),
        (60, "scheduled", datetime(2025, 10, 1), None),
    ]


def test_a_job_refuses_to_overwrite_a_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, listings=[{}])
    with pytest.raises(Exception, match="already exists"):
        close_listings_on_deals(spark, data_dir, target=data_dir)

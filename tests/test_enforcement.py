"""Tests of constraint enforcement against a row-by-row reference implementation."""

import pyarrow.parquet as pq
import pytest

from deedworks.integrity.enforcement import enforce_store_constraints
from deedworks.plain_sql import load_plain_sql
from deedworks.schema import EXPORTS
from tests.support import collect_sorted, run_sql, write_tables

PARTY_ID_COLUMNS = ("buyer_id", "seller_id", "renter_id", "landlord_id")


def read(data_dir: str, name: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return dict(sorted((next(iter(row.values())), row) for row in rows))


def reference_rejection_reasons(data_dir: str) -> dict[tuple, str | None]:
    check_violations = {
        row[:2] for row in run_sql(load_plain_sql("check_row_constraints"), data_dir)[1]
    }
    reasons = {}
    for name, table in EXPORTS.items():
        seen_keys = set()
        for row_id, row in read(data_dir, name).items():
            non_null = [
                (column, row[column.name])
                for column in table.fields
                if row[column.name] is not None
            ]
            required_refs = [
                (c.parent, value)
                for c, value in non_null
                if c.parent and (c.required or c.name in PARTY_ID_COLUMNS)
            ]
            unique_keys = {
                (column.name, value) for column, value in non_null if column.unique
            }
            violations = {
                "domain": any(
                    c.length and len(v) > c.length or c.values and v not in c.values
                    for c, v in non_null
                ),
                "check": (name, row_id) in check_violations,
                "orphan": any(reasons.get(ref, "absent") for ref in required_refs),
                "duplicate": unique_keys & seen_keys,
            }
            reasons[name, row_id] = next(
                (reason for reason, violated in violations.items() if violated), None
            )
            if reasons[name, row_id] in (None, "duplicate"):
                seen_keys |= unique_keys
    return reasons


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def enforced(spark, tmp_path_factory, request):
    source = request.getfixturevalue(request.param)
    target = str(tmp_path_factory.mktemp("clean"))
    return (
        source,
        target,
        collect_sorted(enforce_store_constraints(spark, source, target)),
        reference_rejection_reasons(source),
    )


def test_rejection_reasons_match_reference(enforced):
    _, _, actual, reasons = enforced
    assert actual == sorted(
        (*row_key, reason) for row_key, reason in reasons.items() if reason
    )
    assert {row[2] for row in actual} == {"domain", "check", "orphan", "duplicate"}


def test_rows_are_quarantined_unchanged_or_kept_with_valid_foreign_keys(enforced):
    source, target, _, reasons = enforced
    for name, table in EXPORTS.items():
        valid_rows = read(target, name)
        quarantined_rows = read(f"{target}/set_aside", name)
        for row_id, row in read(source, name).items():
            if reason := reasons[name, row_id]:
                assert quarantined_rows.pop(row_id) == row | {"reason": reason}
            else:
                nulled_fks = {
                    fk.name: None
                    for fk in table.links
                    if reasons.get((fk.parent, row[fk.name]), True)
                }
                assert valid_rows.pop(row_id) | {"roles": None} == row | nulled_fks | {
                    "roles": None
                }
        assert valid_rows == quarantined_rows == {}
    assert not any(reference_rejection_reasons(target).values())
    assert run_sql(load_plain_sql("check_unique_keys"), target)[1] == []


def test_merges_only_duplicate_roles(spark, tmp_path):
    entries = [
        ("buyer", None),
        (None, True),
        ("renter", None),
        ("buyer", True),
        (None, True),
        *[("seller", None)] * 2,
    ]
    roles = [{"role_type": role, "is_active": active} for role, active in entries]
    source = write_tables(
        tmp_path / "in", client_accounts=[{"roles": [*roles, None]}, {"roles": []}, {}]
    )
    assert collect_sorted(enforce_store_constraints(spark, source, str(tmp_path))) == []
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/client_accounts.parquet"), "client_id", "roles"
    ) == [
        (
            1,
            [
                ("buyer", True),
                (None, True),
                ("renter", None),
                (None, True),
                ("seller", False),
                None,
            ],
        ),
        (2, []),
        (3, None),
    ]

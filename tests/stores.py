"""Integrity assertions that every loaded store must pass."""

from deedworks.concurrency import map_concurrently
from deedworks.schema import TABLES
from deedworks.sources.store import Snapshot
from tests.support import collect_sorted


def read_all(snapshot: Snapshot) -> dict[str, list[dict]]:
    """Collect every table in the snapshot as a list of dictionaries."""
    spark = snapshot.store.spark
    return map_concurrently(
        spark,
        lambda name: [row.asDict() for row in snapshot[name].collect()],
        snapshot.tables,
    )


def assert_keys_hold(tables: dict[str, list[dict]]) -> None:
    """Assert that primary and business keys are unique and that every foreign key resolves."""
    for table in TABLES.values():
        for column in table.fields:
            values = [row[column.name] for row in tables[table.name]]
            if column.unique or column.name == table.id:
                assert len(set(values) - {None}) == len(values), (
                    table.name,
                    column.name,
                )
            if column.parent:
                parent_ids = {
                    row[TABLES[column.parent].id] for row in tables[column.parent]
                }
                assert set(values) <= parent_ids | (
                    set() if column.required else {None}
                ), (table.name, column.name)


def assert_constraints_hold(snapshot: Snapshot) -> None:
    """Assert that no row violates a declared length, allowed-values, NOT NULL or CHECK constraint."""

    def find_invalid_rows(name: str) -> list[tuple]:
        table = TABLES[name]
        predicates = [
            *table.violations(table.columns).values(),
            *(f"NOT ({check})" for check in table.checks.values()),
        ]
        return collect_sorted(
            snapshot[name].filter(
                " OR ".join(f"({predicate})" for predicate in predicates)
            )
        )

    assert map_concurrently(snapshot.store.spark, find_invalid_rows, TABLES) == {
        name: [] for name in TABLES
    }

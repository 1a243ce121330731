"""Apply small incremental deliveries of inserts, updates and withdrawals to a large store, and record each change."""

from datetime import date

from pyspark.sql import DataFrame

from deedworks.functions.expressions import (
    first_matching_label,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.integrity.cascade import delete_unreferenced
from deedworks.operators.keyed import union_all
from deedworks.plans.load import Roles, ledger_entry, write_batch
from deedworks.plans.normalise import BUSINESS_KEYS, Changes
from deedworks.schema import PROPERTIES, TABLES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import staging
from deedworks.sources.store import DraftVersion, Snapshot, Store

CHANGE_RECORD = "change_record"
WITHDRAWN = "WITHDRAWN"

# The status and amount columns of each table whose changes are recorded.
_TRACKED_COLUMNS = {
    "properties": ("current_status", "list_price"),
    "transactions": ("status", "transaction_amount"),
}


def _get_changed_rows(draft: DraftVersion, changes: Changes, name: str) -> DataFrame:
    """Return the rows the delivery wrote, with ``new`` and ``old`` status and amount; ``old`` is null for inserts."""
    state_expr = "named_struct('status', {}, 'amount', {})".format(
        *_TRACKED_COLUMNS[name]
    )
    id_column = TABLES[name].id
    written = draft.new_rows(name)
    before = project(
        changes.stored.get(name, written.limit(0)), id=id_column, old=state_expr
    )
    after = project(
        written,
        id=id_column,
        table_name=literal(name),
        business_key=BUSINESS_KEYS[name],
        new=state_expr,
    )
    return after.join(before, "id", "left")


def apply_delivery(
    store: Store,
    feed: DataFrame,
    delivery: int,
    load_date: date = BUSINESS_DATE,
    roles: Roles = "first",
) -> Snapshot:
    """Load one delivery, delete the properties it leaves withdrawn, and append the changes to ``change_record``.

    A withdrawn property is retained if a deal or any other record references it. Otherwise it is deleted along with
    its features and media, and its listing number is treated as new if it reappears. ``change_record`` gets one row
    per property or deal that was inserted, deleted, or changed in status or amount. Everything is written in a single
    commit, and the cost scales with the number of affected rows.

    Delivery numbers must increase. Resubmitting the latest delivery is a no-op; an earlier one raises ``ValueError``.
    """
    draft = store.draft()
    last_delivery = draft.notes.get("last_delivery", delivery - 1)
    if delivery < last_delivery:
        raise ValueError(
            f"{store.root} already has delivery {last_delivery}, so {delivery} comes too late."
        )
    if delivery == last_delivery:
        return store.snapshot()
    draft.notes["last_delivery"] = delivery

    with staging(store.spark) as stage:
        changes = write_batch(draft, stage, feed, load_date, roles=roles)
        changed_rows = stage.keep(
            union_all(
                _get_changed_rows(draft, changes, name) for name in _TRACKED_COLUMNS
            )
        )

        latest_status_agg = to_aliased_columns(status="max_by(status_current, row_seq)")
        listing_statuses = changes.loaded.groupBy(
            *to_aliased_columns(business_key="mls_number")
        ).agg(*latest_status_agg)
        withdrawn = listing_statuses.filter(f"status = {literal(WITHDRAWN)}")
        delete_candidates = changed_rows.filter(
            f"table_name = '{PROPERTIES.name}'"
        ).join(withdrawn, "business_key", "left_semi")
        deleted_ids = delete_unreferenced(
            draft,
            stage,
            PROPERTIES,
            stage.keep(project(delete_candidates, property_id="id")),
            retire=True,
        ).ids

        delete_markers = project(
            deleted_ids,
            table_name=literal(PROPERTIES.name),
            id=PROPERTIES.id,
            gone="true",
        )
        net_changes = project(
            changed_rows.join(delete_markers, ["table_name", "id"], "left"),
            "* EXCEPT (new)",
            new="IF(gone, NULL, new)",
        )
        change_records = project(
            net_changes.filter("NOT (old <=> new)"),
            f"{delivery} AS delivery",
            "table_name",
            "business_key",
            action=first_matching_label(
                {"inserted": "old IS NULL", "deleted": "new IS NULL"}, "updated"
            ),
            **{
                f"{state}_{field}": f"{state}.{field}"
                for field in ("status", "amount")
                for state in ("old", "new")
            },
        )
        draft.append(CHANGE_RECORD, change_records)
    return draft.commit(ledger_entry(draft, changes, str(delivery), load_date))

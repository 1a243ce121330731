"""Merge the feed into exported tables, one table at a time or all at once.

Every job reads ``deal_feed`` and the exports in ``data_dir`` without modifying them, and writes the tables it changes
to ``target`` in the same layout. Existing ids never change, and existing rows with no match in the feed are preserved
as they are, including any invalid data.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently, repartition_to_cores
from deedworks.feed.clients import (
    CLIENT_REFERENCES,
    build_resolved_clients,
    extract_client_roles,
    with_client_emails,
)
from deedworks.feed.deals import transaction_rows
from deedworks.feed.employees import (
    build_agent_candidates,
    build_new_employees,
    deduplicate_by_email,
)
from deedworks.feed.offices import resolve_offices
from deedworks.feed.parsing import read_parsed_feed, read_feed
from deedworks.feed.properties import IS_VALID_PROPERTY, property_rows
from deedworks.functions.expressions import (
    extend,
    first_matching_label,
    literal,
    start_of_day,
    to_aliased_columns,
    project,
)
from deedworks.operators.identity import (
    assign_ids,
    get_or_create,
    get_max_id,
    get_max_ids,
)
from deedworks.operators.keyed import (
    first_row_per_key,
    min_id_per_key,
    filter_by_keys,
    replace_rows,
    union_all,
    update_rows,
)
from deedworks.plans.load import Roles, grants_all, left_out
from deedworks.plans.normalise import BUSINESS_KEYS, Changes, Normaliser
from deedworks.reports.clients import has_active_role
from deedworks.rules import nest_commissions
from deedworks.schema import EXPORT_NAMES, EXPORTS, TABLES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import StagingArea, checkpoint, keep, staging
from deedworks.sources.tables import FLAT_TABLES, ExportFolder, output_folder

_ACTIVE_ROLE = "named_struct('role_type', role_type, 'is_active', true)"


def _select_stored_tables(
    exports: ExportFolder, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the requested exports, keyed by their names in the normalised model."""
    return map_concurrently(
        exports.spark, lambda name: exports[EXPORT_NAMES[name]], names
    )


def _with_inserts(
    name: str, stored: DataFrame, inserts: DataFrame, load_date: date
) -> DataFrame:
    return stored.unionByName(EXPORTS[name].conform(inserts, load_date))


def merge_offices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert the feed's new offices. Returns each office name with its action: found, inserted or refused."""
    stored = ExportFolder(spark, data_dir)["offices"]
    offices = resolve_offices(read_feed(spark, data_dir), stored, get_max_id(stored))
    merged = _with_inserts(
        "offices", stored, offices.filter("action = 'inserted'"), load_date
    )
    output_folder(spark, target).write("offices", merged)
    return project(offices, "office_name", "action", "office_code", "office_id")


def merge_employees(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert the feed's new agents, continuing each office's employee code sequence. Returns the inserted employees.

    Agents of a new office reference the id that ``merge_offices`` assigns to it.
    """
    exports = ExportFolder(spark, data_dir)
    feed = read_parsed_feed(spark, data_dir)
    stored = {name: exports[name] for name in ("offices", "employees")}
    max_ids = get_max_ids(stored)
    offices = resolve_offices(feed, stored["offices"], max_ids["offices"]).filter(
        "action <> 'refused'"
    )
    offices = offices.selectExpr(
        "office_name AS listing_office_name", "office_id", "office_code"
    )
    candidates = deduplicate_by_email(
        build_agent_candidates(
            feed.join(offices, "listing_office_name"), "office_id", "office_code"
        )
    )
    agents = assign_ids(
        candidates,
        "email",
        "employee_id",
        stored["employees"],
        max_ids["employees"],
        "seat",
    )
    new_employees = extend(
        build_new_employees(agents.filter("is_new"), stored["employees"]),
        hire_date=literal(load_date),
    )
    output_folder(spark, target).write(
        "employees",
        _with_inserts("employees", stored["employees"], new_employees, load_date),
    )
    return project(
        new_employees, "email", "office_name", "employee_code", "employee_id"
    )


def _resolve_parties(feed: DataFrame, stored_clients: DataFrame) -> DataFrame:
    """Resolve every buyer and seller against the stored clients. ``feed`` must already have the client emails."""
    id_lookups = {"clients": stored_clients.select("email", "client_id")}
    max_ids = {"clients": get_max_id(stored_clients)}
    return checkpoint(
        build_resolved_clients(
            get_or_create(feed, CLIENT_REFERENCES, id_lookups, max_ids)
        )
    )


def merge_clients(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert the feed's new clients with one role each. Returns the client id of every buyer and seller."""
    stored = ExportFolder(spark, data_dir)["client_accounts"]
    parties = _resolve_parties(
        with_client_emails(read_parsed_feed(spark, data_dir)), stored
    )
    new_clients = extend(parties.filter("is_new"), roles=f"array({_ACTIVE_ROLE})")
    output_folder(spark, target).write(
        "client_accounts",
        _with_inserts("client_accounts", stored, new_clients, load_date),
    )
    return project(parties, "row_seq", "side", "email", "is_new", "client_id")


def _append_missing_roles(accounts: DataFrame, client_roles: DataFrame) -> DataFrame:
    """Append each ``role_type`` in ``client_roles`` to its client's account as an active role, unless it is present."""
    roles_per_client = client_roles.groupBy("client_id").agg(
        *to_aliased_columns(played="sort_array(collect_set(role_type))")
    )
    missing_roles_expr = f"transform(array_except(played, coalesce(roles.role_type, array())), role_type -> {_ACTIVE_ROLE})"
    joined = extend(
        accounts.join(roles_per_client, "client_id", "left"), granted=missing_roles_expr
    )
    return extend(joined, roles="coalesce(roles || granted, roles, granted)").drop(
        "played", "granted"
    )


def grant_client_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert new clients from valid feed rows, and grant all clients every role they have there or in stored deals.

    Existing role entries never change, so an inactive role stays inactive. Returns each client's distinct roles with
    the flags ``is_active`` and ``added``, and whether the client now ``buys_and_sells``.
    """
    stored = _select_stored_tables(
        ExportFolder(spark, data_dir), ["offices", "clients", "transactions"]
    )
    with staging(spark) as stage:
        valid_rows, _, _ = Normaliser(stage, stored, {}, load_date).screen(
            repartition_to_cores(read_feed(spark, data_dir))
        )
        parties = _resolve_parties(valid_rows, stored["clients"])
    # Apply roles from stored deals first, so that a dangling client id in a deal cannot match a new client.
    accounts = _append_missing_roles(
        stored["clients"], extract_client_roles(stored["transactions"])
    )
    accounts = _append_missing_roles(
        _with_inserts("client_accounts", accounts, parties.filter("is_new"), load_date),
        parties,
    )
    written = output_folder(spark, target).write("client_accounts", accounts)
    roles = project(
        written.join(
            project(stored["clients"], "client_id", held="roles.role_type"),
            "client_id",
            "left",
        ),
        "*",
        role_type="explode(array_compact(array_distinct(roles.role_type)))",
    )
    return project(
        roles,
        "client_id",
        "role_type",
        is_active=f"array_contains(roles, {_ACTIVE_ROLE}) IS TRUE",
        added="array_contains(held, role_type) IS NOT TRUE",
        buys_and_sells=f"({has_active_role('buyer')} AND {has_active_role('seller')}) IS TRUE",
    )


def _upsert(
    name: str,
    updates: DataFrame,
    parent_tables: list[str],
    exports: ExportFolder,
    target: str | None,
    today: date,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Upsert ``updates`` into table ``name`` by business key, inserting only the keys that a load would accept.

    If several stored rows share a key, the one with the lowest id is updated. Missing records that new rows reference
    are inserted into ``parent_tables``. Returns one row per key with its ``action`` and ``agent_email``, and the
    written tables.
    """
    key = BUSINESS_KEYS[name]
    id_column = TABLES[name].id
    spark = exports.spark
    stored = _select_stored_tables(exports, [name, *parent_tables])
    updates = keep(updates)
    max_ids = get_max_ids(stored)
    matched = updates.join(min_id_per_key(stored[name], key, id_column), key).drop(key)
    existing = stored | {name: update_rows(stored[name], matched, id_column)}
    with staging(spark) as stage:
        inserts = Normaliser(stage, stored, max_ids, today).new_records(
            repartition_to_cores(exports["deal_feed"]), list(stored)
        )
        if "clients" in inserts:
            inserts["clients"] = filter_by_keys(
                inserts["clients"], extract_client_roles(inserts[name]), ["client_id"]
            )
        inserts[name] = update_rows(inserts[name], updates, key, "inner")
        written = output_folder(spark, target).write_all(
            {
                EXPORT_NAMES[table]: _with_inserts(
                    EXPORT_NAMES[table], existing[table], inserts[table], today
                )
                for table in existing
            }
        )
    result = first_row_per_key(
        written[EXPORT_NAMES[name]].filter(f"{key} IS NOT NULL"), [key], [id_column]
    )
    agents = project(
        written["employees"], listing_agent_id="employee_id", agent_email="email"
    )
    result = result.join(project(updates, key, fed="true"), key, "full").join(
        agents, "listing_agent_id", "left"
    )
    action_conditions = {
        "refused": f"{id_column} IS NULL",
        "kept": "fed IS NULL",
        "inserted": f"{id_column} > {max_ids[name]}",
    }
    return (
        extend(result, action=first_matching_label(action_conditions, "updated")),
        written,
    )


def upsert_listings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Upsert the feed's listings by MLS number, updating only the price, status and ``updated_at`` of matched rows.

    A new listing is built from its first valid row, and its office and agent are inserted if missing. It is rejected
    if it has no valid row. Returns each MLS number with its action: kept, updated, inserted or refused.
    """
    update_columns = ("list_price", "current_status", "updated_at")
    updates = property_rows(read_parsed_feed(spark, data_dir).filter(IS_VALID_PROPERTY))
    updates = extend(updates, updated_at=start_of_day(load_date)).select(
        "mls_number", *update_columns
    )
    exports = ExportFolder(spark, data_dir)
    parent_tables = ["offices", "employees"]
    listings, written = _upsert(
        "properties", updates, parent_tables, exports, target, load_date
    )
    offices = project(written["offices"], "office_name", listing_office_id="office_id")
    return listings.join(offices, "listing_office_id", "left").select(
        "mls_number",
        "action",
        "property_id",
        "date_listed",
        *update_columns,
        "office_name",
        "agent_email",
    )


def upsert_deals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Upsert the feed's deals by transaction code, updating only the status and amount of matched rows.

    A new deal is built from its first valid row, and its listing, agents and parties are inserted if missing. It is
    rejected if it has no valid row. Returns each code with its action: kept, updated, inserted or refused.
    """
    update_columns = ("status", "transaction_amount")
    updates = transaction_rows(read_parsed_feed(spark, data_dir), load_date).select(
        "transaction_code", *update_columns
    )
    exports = ExportFolder(spark, data_dir)
    parent_tables = ["offices", "employees", "clients", "properties"]
    deals, written = _upsert(
        "transactions", updates, parent_tables, exports, target, load_date
    )
    deals = deals.join(
        project(exports["deals"], "transaction_id", previous_status="status"),
        "transaction_id",
        "left",
    )
    return deals.join(
        written["listings"].select("property_id", "mls_number"), "property_id", "left"
    ).select(
        *(
            "transaction_code",
            "action",
            "transaction_id",
            "transaction_type",
            "closing_date",
            "previous_status",
        ),
        *(*update_columns, "mls_number", "agent_email"),
    )


def _merge_into_exports(
    stored: dict[str, DataFrame], changes: Changes, stage: StagingArea, today: date
) -> dict[str, DataFrame]:
    """Merge a batch's changes into the exports, nesting roles and commissions and keeping ``FLAT_TABLES`` separate."""

    def merge_table(name: str) -> DataFrame:
        if name in FLAT_TABLES:
            inserts = TABLES[name].conform(changes.inserted[name], today)
            return stored[name].unionByName(inserts) if name in stored else inserts
        existing = stored[name]
        if name in changes.updated:
            existing = replace_rows(existing, changes.updated[name], [TABLES[name].id])
        return _with_inserts(
            EXPORT_NAMES[name], existing, changes.inserted[name], today
        )

    merged = map_concurrently(stage.spark, merge_table, [*EXPORT_NAMES, *FLAT_TABLES])
    commissions = nest_commissions(changes.inserted["commissions"], today)
    merged["transactions"] = update_rows(
        merged["transactions"], commissions, "transaction_id"
    )
    merged["clients"] = _append_missing_roles(
        merged["clients"], changes.inserted["client_roles"]
    )
    return {EXPORT_NAMES.get(name, name): df for name, df in merged.items()} | left_out(
        changes
    )


def load_into_stored_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_date: date = BUSINESS_DATE,
    roles: Roles = "first",
) -> DataFrame:
    """Run the full load against the ten exports. Returns each table's before, inserted, updated and after row counts.

    New rows can reference both existing and new ids. Roles and commissions are written to the nested columns.
    Features, media, documents and all quarantined records are written to separate tables; every feature reader
    includes those feature rows. With ``roles="all"``, an existing client is granted each role they have in the feed.
    """
    exports = ExportFolder(spark, data_dir)
    stored = _select_stored_tables(exports, EXPORT_NAMES)
    stored |= {
        name: df for name in FLAT_TABLES if (df := exports.flat(name)) is not None
    }
    max_ids = get_max_ids(stored)
    stored_commissions = {
        "commissions": stored["transactions"].filter("commission IS NOT NULL")
    }

    with staging(spark) as stage:
        normaliser = Normaliser(
            stage,
            stored | stored_commissions,
            max_ids,
            load_date,
            grants_all(roles),
            EXPORTS["listings"],
        )
        changes = normaliser.changes(repartition_to_cores(read_feed(spark, data_dir)))
        staged_updates = map_concurrently(
            spark,
            lambda name: stage.keep_with(changes.updated[name], rows="count(*)"),
            changes.updated,
        )
        changes = replace(
            changes, updated={name: df for name, (df, _) in staged_updates.items()}
        )
        rows_updated = {
            name: metrics["rows"] for name, (_, metrics) in staged_updates.items()
        }
        written = output_folder(spark, target).write_all(
            _merge_into_exports(stored, changes, stage, load_date)
        )

    def summarise_table(name: str) -> DataFrame:
        is_new = f"{TABLES[name].id} > {max_ids[name]}"
        return project(
            written[EXPORT_NAMES[name]],
            table_name=literal(EXPORT_NAMES[name]),
            rows_before=f"count_if(NOT {is_new})",
            rows_inserted=f"count_if({is_new})",
            rows_updated=f"{rows_updated.get(name, 0)}L",
            rows_after="count(*)",
        )

    return union_all(map(summarise_table, EXPORT_NAMES))

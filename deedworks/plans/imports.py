"""Import the operational database's nested exports into the flat tables of a store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from deedworks.concurrency import map_concurrently
from deedworks.feed.properties import describe_types
from deedworks.functions.expressions import extend, project
from deedworks.operators.ordering import number_rows
from deedworks.plans.load import append_records
from deedworks.schema import EXPORT_NAMES, EXPORTS, PROPERTY_FEATURES, TABLES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import keep
from deedworks.sources.store import Snapshot, Store
from deedworks.sources.tables import FLAT_TABLES, Tables

# Generates unique ids without a shuffle. It is retry-safe only in the last stage before a write, and only for
# ids that nothing else references.
_UNIQUE_ID_EXPR = "monotonically_increasing_id() + 1"


def _flatten_clients(clients: DataFrame, tidy: bool) -> dict[str, DataFrame]:
    roles = clients.selectExpr("client_id", "inline(roles)")
    if tidy:
        roles = project(
            clients.selectExpr(
                "*",
                "explode(array_compact(array_distinct(roles.role_type))) AS role_type",
            ),
            "client_id",
            "role_type",
            is_active="array_contains(roles, named_struct('role_type', role_type, 'is_active', true)) IS TRUE",
        )
    return {"client_roles": extend(roles, client_role_id=_UNIQUE_ID_EXPR)}


def _flatten_properties(
    properties: DataFrame, features: DataFrame, tidy: bool
) -> dict[str, DataFrame]:
    # Materialise the small lookup as Parquet so Spark knows its size and broadcasts it instead of shuffling listings.
    types = keep(
        number_rows(properties.select("type_name").distinct(), ["type_name"], "type_id")
    )
    features = features.select(
        "property_id", "feature_type", "feature_name", "feature_value"
    )
    if tidy:
        features = features.filter("feature_name IS NOT NULL")
    return {
        "property_types": describe_types(types, "type_id"),
        "properties": properties.join(
            types.withColumnRenamed("type_id", "property_type_id"), "type_name"
        ),
        "property_features": extend(features, feature_id=_UNIQUE_ID_EXPR),
    }


def _flatten_transactions(deals: DataFrame) -> dict[str, DataFrame]:
    columns = ("transaction_id", "listing_agent_id", "selling_agent_id", "commission.*")
    return {
        "commissions": project(
            deals.filter("commission IS NOT NULL"),
            *columns,
            commission_id=_UNIQUE_ID_EXPR,
        )
    }


def flatten_exports(
    exports: Tables, names: Collection[str] = EXPORTS, tidy: bool = False
) -> dict[str, DataFrame]:
    """Flatten the exports listed in ``names`` into normalised tables, keyed by model name.

    ``tidy`` drops features and roles with a null name, and deduplicates each client's roles.
    """
    tables = {
        name: exports[export_name]
        for name, export_name in EXPORT_NAMES.items()
        if export_name in names
    }
    if "clients" in tables:
        tables |= _flatten_clients(tables["clients"], tidy)
    if "properties" in tables:
        tables |= _flatten_properties(
            tables["properties"], exports.listing_features(), tidy
        )
    if "transactions" in tables:
        tables |= _flatten_transactions(tables["transactions"])
    return tables


def import_exports(
    exports: Tables,
    store: Store,
    today: date = BUSINESS_DATE,
    names: Collection[str] = EXPORTS,
) -> Snapshot:
    """Initialise an empty store from the exports, including any invalid data, ready for later loads and updates."""
    draft = store.draft()
    if draft.tables:
        raise ValueError(f"{store.root} is not empty.")
    draft.notes.update(last_ids={}, table_rows={})
    tables = flatten_exports(exports, names)
    if "properties" in tables:
        child_tables = {
            name: exports.flat(name)
            for name in FLAT_TABLES
            if name != PROPERTY_FEATURES.name
        }
        tables |= {name: df for name, df in child_tables.items() if df is not None}
    map_concurrently(
        store.spark,
        lambda name: append_records(draft, TABLES[name], tables[name], today),
        tables,
    )
    return draft.commit()

"""Deduplicate updates so that each is processed exactly once, however often or late it is redelivered."""

from pyspark.sql import DataFrame

from deedworks.sources.layout import Layout
from deedworks.sources.store import DraftVersion

SEEN_UPDATES = "seen_updates"


def filter_unseen_updates(change_log: DataFrame, draft: DraftVersion) -> DataFrame:
    """Return the distinct updates in ``change_log`` that the store has not processed yet."""
    draft.declare(SEEN_UPDATES, "update_id bigint", Layout("update_id"))
    return change_log.distinct().join(
        draft.rows_for(SEEN_UPDATES, change_log.select("update_id")),
        "update_id",
        "left_anti",
    )


def mark_seen(updates: DataFrame, draft: DraftVersion) -> None:
    """Record the updates as seen, atomically with the commit of their effects. Recorded ids never expire."""
    draft.append(SEEN_UPDATES, updates)

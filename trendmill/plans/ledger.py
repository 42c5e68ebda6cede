"""Maintain the store's ledger of quarantined records."""

from functools import reduce

from pyspark.sql import DataFrame

from trendmill.operators import ledger
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.staging import with_validation_errors
from trendmill.schemas import BIGINT, LEDGER_KEY, TEXT, schema_of
from trendmill.session import temporary_tables, written
from trendmill.sources.folders import VersionLog
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import empty_table

_VALID_DELIVERIES_SCHEMA = schema_of(subject=TEXT, delivery_id=BIGINT)


def record_deliveries(
    store: PriceStore,
    responses: DataFrame | None = None,
    staged: DataFrame | None = None,
    updates: DataFrame | None = None,
) -> DataFrame:
    """Record quarantined items, resolve those fixed by valid deliveries, and summarize the ledger.

    Recording is idempotent and order-independent, provided each delivery includes all its rows.
    To support this, valid deliveries are persisted so they can resolve items recorded later.
    """
    delivery_log = VersionLog(store.spark, store.path("sound_deliveries"))
    entries = [
        (
            store.quarantine_ledger.read(),
            empty_table(store.spark, _VALID_DELIVERIES_SCHEMA),
        )
    ]
    with temporary_tables(store.spark):
        if responses is not None:
            entries.append(
                ledger.split_load_entries(
                    written(ledger.collect_response_faults(responses))
                )
            )
        if staged is not None:
            entries.append(
                ledger.split_staged_entries(written(with_validation_errors(staged)))
            )
        items, valid_deliveries = (
            reduce(DataFrame.union, dfs) for dfs in zip(*entries)
        )
        if updates is not None:
            items = items.union(ledger.build_keyless_update_items(updates))
        delivery_log.add(
            valid_deliveries.distinct().write.format("parquet"), is_partial=True
        )
        paths = (version.path for version in delivery_log.current())
        all_valid_deliveries = store.spark.read.schema(
            _VALID_DELIVERIES_SCHEMA
        ).parquet(*paths)
        unique_items = written(first_row_per_key(items, LEDGER_KEY, ["reason"]))
        store.quarantine_ledger.publish(
            ledger.settled(unique_items, all_valid_deliveries)
        )
    return ledger.summarize_ledger(store.quarantine_ledger.read())

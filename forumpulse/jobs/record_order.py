"""Upsert pulled records sequenced by ``record_no``, regardless of run, batch or arrival order.

A ledger tracks the source record number of every stored value. A late-arriving record cannot overwrite a newer
value, but it fills in columns that all newer records omitted. Keys with no updates are not rewritten.

Record numbers are first saved in the notes of the upsert that writes the values, then synced to the ledger with
the next batch. Values and record numbers thus commit atomically, so an interruption cannot leave them inconsistent.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.kinds import KEY_COLUMNS, ContentKind
from forumpulse.operators.cells import get_latest_cells, version_cells
from forumpulse.schemas import BIGINT, STRING, TIMESTAMP, struct
from forumpulse.store.catalog import Store
from forumpulse.store.table import KeyedTable, TableSpec
from forumpulse.store.versions import Step

_LEDGER_SYNC_JOB = "copying notes"


def upsert_records(
    store: Store, kind: ContentKind, valid_df: DataFrame, step: Step
) -> None:
    """Upsert the values in ``valid_df`` that have a higher record number than the stored values.

    Each written row gets a new uuid, which marks it as pending for scoring.
    """
    items = store[kind.items]
    optional_columns = kind.optional_cells
    incoming = get_latest_cells(version_cells(valid_df, optional_columns))
    applied_type = struct(
        always_sent=incoming.schema["always_sent"].dataType,
        **dict.fromkeys(optional_columns, BIGINT),
    ).toNullable()
    ledger_schema = struct(
        subreddit=STRING, api_timestamp=TIMESTAMP, applied=applied_type
    )
    ledger = store.table(TableSpec(f"{kind}_ledger", ledger_schema, "api_timestamp"))
    _sync_ledger(ledger, items)

    def is_newer(struct_column: str, applied_no: str) -> Column:
        incoming_no = F.col(f"{struct_column}.record_no")
        applied_no = F.col(f"applied.{applied_no}")
        return F.col(struct_column).isNotNull() & (
            applied_no.isNull() | (incoming_no > applied_no)
        )

    is_latest_record = is_newer("always_sent", "always_sent.record_no")
    update_conditions = {
        column: is_newer(column, column) for column in optional_columns
    }
    record_numbers = [
        F.greatest(f"{column}.record_no", f"applied.{column}").alias(column)
        for column in optional_columns
    ]
    updates = (
        incoming.join(
            ledger.read_near(valid_df.select("api_timestamp", "subreddit")),
            KEY_COLUMNS[::-1],
            "left",
        )
        .filter(reduce(or_, update_conditions.values(), is_latest_record))
        .withColumn(
            "always_sent",
            F.when(is_latest_record, F.col("always_sent")).otherwise(
                F.col("applied.always_sent")
            ),
        )
        .select(
            F.uuid().alias("uuid"),
            *KEY_COLUMNS,
            "always_sent.*",
            *(
                F.when(should_update, F.col(f"{column}.{column}")).alias(column)
                for column, should_update in update_conditions.items()
            ),
            F.struct("always_sent", *record_numbers).alias("applied"),
        )
    )
    items.upsert(updates.drop("record_no"), keep_stored=optional_columns, step=step)


def _sync_ledger(ledger: KeyedTable, items: KeyedTable) -> None:
    current_version = items.version()
    last_synced_version = ledger.version().last_step(_LEDGER_SYNC_JOB) or 0
    if last_synced_version < current_version.number:
        applied_type = ledger.spec.schema["applied"].dataType
        unsynced_df = items.written_since(
            last_synced_version, current_version, notes=struct(applied=applied_type)
        ).filter(F.col("applied").isNotNull())
        latest_applied = F.struct(
            *(F.max(f"applied.{name}").alias(name) for name in applied_type.names)
        )
        ledger.upsert(
            unsynced_df.groupBy(KEY_COLUMNS).agg(latest_applied.alias("applied")),
            step=(_LEDGER_SYNC_JOB, current_version.number),
        )

"""Maintain a customer replica from CDC records that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadbay.operators.changelog import INSERT, get_net_changes
from loadbay.operators.membership import KeySet
from loadbay.plans.changes import CUSTOMER_LOG, get_table_records
from loadbay.plans.customers import MASTER
from loadbay.schemas import CUSTOMERS, LOGGED_CUSTOMER_VALUES
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Transaction
from loadbay.streaming.inbox import StreamJob

REPLICA_TABLE = "cliente_replica"


class ReplicaJob(StreamJob):
    """Merge change log batches into the replica, keeping the highest sequence number per customer.

    Deletes are stored as tombstones with their sequence number, so an older, late-arriving record
    cannot restore the customer. Only files containing customers in the batch are rewritten.
    """

    name = "replica"

    def source(self) -> DataFrame:
        return get_table_records(self.read_inbox("bitacora"), MASTER)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.once(self.label(batch_id), self._merge, batch_df)

    def result(self) -> DataFrame:
        """Return the non-deleted customers, each with its last applied sequence number."""
        replica_df = (
            self.warehouse.read(REPLICA_TABLE)
            if self._is_started()
            else self._initial()
        )
        active_df = replica_df.where(~CUSTOMER_LOG.deletes).drop(CUSTOMER_LOG.operation)
        return active_df.withColumnRenamed("secuencia", "last_secuencia")

    def _merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        changes_df = materialize(get_net_changes(batch_df, CUSTOMER_LOG))
        changed_keys = KeySet(changes_df, "idcliente")
        if self._is_started():
            affected_files = self.warehouse.files_holding(
                REPLICA_TABLE, changed_keys.select
            )
            existing_df = affected_files.rows
            replaced_files = affected_files.paths
        else:
            existing_df, replaced_files = self._initial(), ()
        candidates_df = changed_keys.select(existing_df).unionByName(changes_df)
        merged_df = changed_keys.reject(existing_df).unionByName(
            get_net_changes(candidates_df, CUSTOMER_LOG)
        )
        transaction.append(REPLICA_TABLE, merged_df, instead_of=replaced_files)

    def _is_started(self) -> bool:
        return self.warehouse.has(REPLICA_TABLE)

    def _initial(self) -> DataFrame:
        """Return the master table as inserts whose null sequence number precedes any log record."""
        return self.warehouse.read(MASTER, CUSTOMERS).select(
            "idcliente",
            *LOGGED_CUSTOMER_VALUES,
            lit(None).cast("bigint").alias("secuencia"),
            lit(INSERT).alias("operacion"),
        )

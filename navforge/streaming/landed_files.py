"""Incrementally ingest transaction files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from navforge.plans.transaction_files import append_files
from navforge.sources.transaction_files import list_empty_files, stream_files
from navforge.sources.warehouse import Warehouse
from navforge.streaming import runner


def start_file_ingestion(
    landing_dir: str,
    funds: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends new files in ``landing_dir`` to the warehouse's transactions table.

    Ingestion is idempotent because the table's ledger tracks which files have been loaded. Replayed micro-batches,
    redelivered files and files already loaded by the batch job add no rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_files(
            batch_df.union(list_empty_files(batch_df.sparkSession, landing_dir)),
            funds,
            warehouse,
        )

    files_df = stream_files(warehouse.spark, landing_dir, files_per_batch)
    return runner.start(
        files_df,
        write_batch,
        f"{warehouse.transactions.path}/_loads/progress",
        trigger_interval,
    )

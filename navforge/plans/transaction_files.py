"""File ingestion job: clean landed transaction files and append them to the fact table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, when

from navforge.datasets import TRANSACTIONS
from navforge.functions.money import exact_sum
from navforge.operators.cleaning import clean
from navforge.operators.ordering import add_row_numbers
from navforge.runtime import run_in_parallel, materialize
from navforge.sources.deliveries import cast_numeric_fields
from navforge.sources.transaction_files import (
    BAD_HEADER,
    BAD_RECORD,
    parse_file_lines,
    is_valid_record,
    get_quarantined_records,
)
from navforge.sources.warehouse import Warehouse

NO_INVESTOR = "no_investor"


def append_files(
    files: DataFrame,
    funds: DataFrame,
    warehouse: Warehouse,
    need_investor: bool = False,
) -> DataFrame:
    """Load the files not yet recorded in the fact table's ledger and return the appended rows.

    Transaction IDs continue from the table's last ID, ordered by landing time, file and record number. Existing
    rows are never rewritten. Malformed records and files are quarantined. If ``need_investor`` is set, records
    without an investor ID are quarantined too.
    """
    table = warehouse.transactions
    batch_id = max(table.last_batch(), 0) + 1
    lines = materialize(
        parse_file_lines(files.join(table.ledger.read(), "file_id", "left_anti"))
    )
    if need_investor:
        is_missing_investor = is_valid_record() & col("investor_id").isNull()
        lines = lines.withColumn(
            "status", when(is_missing_investor, NO_INVESTOR).otherwise(col("status"))
        )
    if not lines.isEmpty():
        steps = {
            "rows": lambda: table.write_batch(
                batch_id, _clean_and_number_transactions(lines, funds, table.last_id())
            ),
            "quarantine": lambda: table.quarantine.write_batch(
                batch_id, get_quarantined_records(lines)
            ),
        }
        written_dfs = run_in_parallel(files.sparkSession, steps)
        warehouse.add_dates(written_dfs["rows"].select("transaction_date"))
        table.ledger.write_batch(batch_id, _build_ledger(lines, written_dfs["rows"]))
    return table.read(batch_id, batch_id).select(
        "transaction_id", "file_id", "record_no", *TRANSACTIONS.columns
    )


def _clean_and_number_transactions(
    lines: DataFrame, funds: DataFrame, last_id: int
) -> DataFrame:
    sort_columns = ["landed_at", "file_id", "record_no"]
    records = cast_numeric_fields(
        lines.filter(is_valid_record()).select(*sort_columns, *TRANSACTIONS.columns),
        TRANSACTIONS,
    )
    return add_row_numbers(
        clean(records, TRANSACTIONS, funds),
        sort_columns,
        "transaction_id",
        start=last_id + 1,
    )


def _build_ledger(lines: DataFrame, loaded_records: DataFrame) -> DataFrame:
    status = col("status")
    received_stats = lines.groupBy("file_id", "file_name").agg(
        bool_and(status != BAD_HEADER).alias("accepted"),
        count_if(status.isin(BAD_RECORD, NO_INVESTOR)).alias("bad_records"),
        count_if(is_valid_record()).alias("good_records"),
    )
    loaded_stats = loaded_records.groupBy("file_id").agg(
        count("*").alias("loaded_records"), exact_sum("amount_inr").alias("loaded_inr")
    )
    return (
        received_stats.join(loaded_stats, "file_id", "left")
        .fillna({"loaded_records": 0, "loaded_inr": 0.0})
        .withColumn("dropped_records", col("good_records") - col("loaded_records"))
    )

"""Multi-batch streaming tests that simulate a failure between a batch's write and its checkpoint commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from navforge.datasets import NAV_HISTORY, TRANSACTIONS
from navforge.market import Market
from navforge.sources.deliveries import stream_raw
from navforge.sources.price_responses import stream_responses
from navforge.streaming.clean_prices import CleanPrices
from navforge.streaming.daily_flows import DailyFlows
from navforge.streaming.drawdown_alerts import DrawdownAlerts
from navforge.streaming.latest_prices import LatestPricesSink
from tests.builders import fund_codes, transaction
from tests.support import assert_matches_sql, rows

NUM_BATCHES = 3


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


def stream_in_batches(
    source_dir: str,
    table_name: str,
    work_dir: Path,
    start_query,
    sort_by: str | None = None,
) -> None:
    """Write the table in batches, restarting the query each time so that it replays the previous batch."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    source_table = source_table.sort_by(sort_by) if sort_by else source_table
    batch_size = -(-len(source_table) // NUM_BATCHES)
    (work_dir / f"{table_name}.parquet").mkdir()
    for batch_id in range(NUM_BATCHES):
        pq.write_table(
            source_table.slice(batch_id * batch_size, batch_size),
            work_dir / f"{table_name}.parquet/{batch_id}.parquet",
        )
        if batch_id:
            delete_checkpoint_commit(work_dir / "job/progress", batch_id - 1)
        start_query().awaitTermination()
    assert (work_dir / f"job/progress/commits/{NUM_BATCHES - 1}").exists()


@pytest.mark.parametrize(
    ("job_type", "dataset", "result", "sort_by"),
    [
        (CleanPrices, NAV_HISTORY, "stream_clean_nav", None),
        (DailyFlows, TRANSACTIONS, "stream_daily_flows", None),
        (DrawdownAlerts, NAV_HISTORY, "stream_drawdown_alerts", "arrival_no"),
    ],
)
def test_streaming_output_matches_batch_result_after_replay(
    spark, odd_dir, tmp_path, job_type, dataset, result, sort_by
):
    sink = job_type(spark, f"{tmp_path}/job")
    fund_codes_df = Market(spark, odd_dir).fund_codes

    def start_query():
        return sink.follow(stream_raw(spark, str(tmp_path), dataset), fund_codes_df)

    stream_in_batches(odd_dir, dataset.name, tmp_path, start_query, sort_by)
    assert_matches_sql(sink.read(), result, odd_dir)


def test_latest_prices_deduplicates_responses_across_batches(spark, odd_dir, tmp_path):
    sink = LatestPricesSink(spark, f"{tmp_path}/job")
    stream_in_batches(
        odd_dir,
        "nav_payloads",
        tmp_path,
        lambda: sink.follow(stream_responses(spark, str(tmp_path))),
    )
    assert_matches_sql(sink.read(), "stream_latest_nav", odd_dir)

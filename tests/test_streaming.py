"""Streaming jobs match batch results regardless of batching, redelivery, restarts and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tests.compare import as_tuples, assert_matches_sql, assert_rows_equal
from tests.made_up import create_df, transactions
from tests.measure import measured
from tillwatch.models.learners import GradientBoostingLearner
from tillwatch.plans import live_sql
from tillwatch.runtime import BUCKET_ROWS
from tillwatch.sources.folders import Folder, IncompleteStoreError
from tillwatch.sources.tables import FEED, TRAIN, read_table, table_path
from tillwatch.streaming.alerts import FraudScoring, OutlierAlerts
from tillwatch.streaming.feed import read_feed
from tillwatch.streaming.landing import FeedIngestion
from tillwatch.streaming.monitors import HourlyFraud, StatisticsRefresh
from tillwatch.streaming.sinks import AppendTable, UpsertTable
from tillwatch.streaming.velocity import CardVelocity


class FeedSimulator:
    """Delivers the edge-case feed to a job as three files, one per micro-batch."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.rows = pq.read_table(table_path(data_dir, FEED))
        self.inbox = work_dir / "inbox"
        self.output = str(work_dir / "job")
        self.inbox.mkdir()

    def send(self, *chunk_indices):
        chunk_size = len(self.rows) // 3 + 1
        for chunk_index in chunk_indices:
            filename = f"{len(list(self.inbox.iterdir()))}.parquet"
            # Write, then rename atomically, so a running job never reads a partial file.
            pq.write_table(
                self.rows.slice(chunk_index * chunk_size, chunk_size),
                self.inbox.parent / filename,
            )
            (self.inbox.parent / filename).rename(self.inbox / filename)
        return read_feed(self.spark, str(self.inbox), files_per_batch=1)

    def with_a_crash(self, job_factory):
        """Process one batch, crash between the second's write and commit, then restart and finish."""
        job_factory().catch_up(self.send(0))
        failing_job = job_factory()
        process_batch = failing_job._process

        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("simulated crash")

        failing_job._process = process_and_crash
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            failing_job.catch_up(self.send(1))
        return job_factory().catch_up(self.send(2))


@pytest.fixture
def delivery(spark, awkward_dir, tmp_path):
    return FeedSimulator(spark, awkward_dir, tmp_path)


@pytest.fixture
def train(spark, awkward_dir):
    return read_table(spark, awkward_dir, TRAIN)


def test_ingestion_is_idempotent_after_crash_and_full_redelivery(
    spark, delivery, awkward_dir
):
    ingested_df = delivery.with_a_crash(lambda: FeedIngestion(spark, delivery.output))
    assert_matches_sql(ingested_df, live_sql.STREAM_LAND_TRANSACTIONS, awkward_dir)
    reingested_df = FeedIngestion(spark, delivery.output).catch_up(
        delivery.send(2, 0, 1)
    )
    assert_matches_sql(reingested_df, live_sql.STREAM_LAND_TRANSACTIONS, awkward_dir)


def test_late_rows_update_hourly_aggregates_using_on_disk_state(
    spark, delivery, awkward_dir
):
    hourly_df = delivery.with_a_crash(lambda: HourlyFraud(spark, delivery.output))
    assert_matches_sql(hourly_df, live_sql.STREAM_FRAUD_BY_HOUR, awkward_dir)
    assert len(hourly_df.inputFiles()) == 3
    assert list(Path(delivery.output).glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_job_picks_up_new_files(spark, delivery, awkward_dir):
    job = HourlyFraud(spark, delivery.output)
    query = job.start(delivery.send(), every="1 second")
    try:
        for chunk_index in range(3):
            delivery.send(chunk_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), live_sql.STREAM_FRAUD_BY_HOUR, awkward_dir)


def test_job_reading_ingested_table_needs_no_state_store(
    spark, delivery, awkward_dir, tmp_path
):
    ingestion = FeedIngestion(spark, delivery.output)
    velocity = CardVelocity(spark, str(tmp_path / "velocity"))
    for chunk_indices in ([0, 1], [2]):
        ingestion.catch_up(delivery.send(*chunk_indices))
        velocity_df = velocity.catch_up(
            read_feed(spark, ingestion.table.path), distinct=True
        )
    assert_matches_sql(velocity_df, live_sql.STREAM_CARD_VELOCITY, awkward_dir)
    assert not (tmp_path / "velocity" / "checkpoint" / "state").exists()


def test_card_velocity_is_correct_when_old_activity_is_evicted(
    spark, delivery, awkward_dir
):
    velocity_df = delivery.with_a_crash(
        lambda: CardVelocity(spark, delivery.output, max_parts=1)
    )
    assert_matches_sql(velocity_df, live_sql.STREAM_CARD_VELOCITY, awkward_dir)


def test_statistics_are_merged_without_rereading_training_data(
    spark, delivery, train, awkward_dir
):
    StatisticsRefresh.set_up(train, delivery.output)
    merged_df = delivery.with_a_crash(
        lambda: StatisticsRefresh.set_up(train.limit(0), delivery.output)
    )
    assert_matches_sql(merged_df, live_sql.STREAM_REFRESH_STATISTICS, awkward_dir)


def test_each_outlier_raises_one_alert(spark, delivery, train, awkward_dir):
    OutlierAlerts.set_up(train, delivery.output)
    alerts_df = delivery.with_a_crash(lambda: OutlierAlerts(spark, delivery.output))
    assert_matches_sql(alerts_df, live_sql.STREAM_AMOUNT_OUTLIERS, awkward_dir)


def test_streaming_predictions_match_batch_predictions_of_first_saved_model(
    spark, delivery, train, awkward_dir
):
    first_job = FraudScoring.set_up(
        train, delivery.output, GradientBoostingLearner(trees=2, depth=3, rate=0.5)
    )
    predictions_df = delivery.with_a_crash(
        lambda: FraudScoring.set_up(train.limit(0), delivery.output)
    )
    expected_df = first_job.detector.predict(
        read_table(spark, awkward_dir, FEED).distinct().drop("is_fraud")
    )
    assert_rows_equal(predictions_df, as_tuples(expected_df))


@pytest.mark.parametrize("kind", [FraudScoring, OutlierAlerts, StatisticsRefresh])
def test_job_requiring_training_fails_to_start_without_setup(spark, delivery, kind):
    with pytest.raises(IncompleteStoreError):
        kind(spark, delivery.output).start(delivery.send())


def test_uncommitted_part_is_not_read(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)), {"id": "bigint"})
    spark.range(5).write.parquet(str(tmp_path / "part-000000000001-addition-crashed"))
    assert table.read().isEmpty()
    table.add(spark.range(2), batch=0)
    table.add(spark.range(2), batch=0)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_snapshots_keep_latest_rows_and_limit_parts_read(spark, tmp_path):
    table = UpsertTable(
        Folder(spark, str(tmp_path)), {"key": "int", "value": "int"}, ["key"], 2
    )
    for batch_id, changes in enumerate(
        [[(1, 1), (2, 1)], [(2, None)], [(3, 3)], [(1, 4)]]
    ):
        table.upsert(create_df(spark, "key int, value int", changes), batch_id)
    assert_rows_equal(table.read(), [(1, 4), (2, None), (3, 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compacts_small_parts_without_rewriting_large_part_or_listing_old_markers(
    spark, tmp_path
):
    table = AppendTable(Folder(spark, str(tmp_path)), {"id": "bigint"}, max_parts=3)
    table.add(spark.range(1000), batch=0)
    large_part_files = set(table.read().inputFiles())
    for batch_id in range(996, 1004):
        table.add(spark.range(batch_id + 4, batch_id + 5), batch_id)
    assert_rows_equal(table.read(), [(row_id,) for row_id in range(1008)])
    assert (
        large_part_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 3
    )
    assert table.has(1003) and not table.has(1004)
    assert sorted(
        marker.name for marker in tmp_path.glob("_finished/000/000/001/0*")
    ) == [f"00{n}" for n in range(5)]


@pytest.mark.parametrize("kind", [FeedIngestion, CardVelocity, StatisticsRefresh])
def test_small_batch_avoids_full_scan_and_shuffle_of_large_table(spark, tmp_path, kind):
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")
    session.conf.set(BUCKET_ROWS, "200")
    template_df = transactions(session, amt=[5.0])
    received_at = expr("trans_date_trans_time + make_dt_interval(0, 0, int(id * 5))")
    columns = {
        "trans_num": col("id").cast("string"),
        "cc_num": col("id"),
        "received_at": received_at,
    }
    job = (
        kind.set_up(template_df, output_dir)
        if kind is StatisticsRefresh
        else kind(session, output_dir)
    )

    def run_batch(first_id, last_id):
        batch_df = template_df.withColumn(
            "id", expr(f"explode(sequence({first_id}L, {last_id}L))")
        )
        batch_df.withColumns(columns).drop("id").write.mode("append").parquet(input_dir)
        with measured(session) as metrics:
            job.start(read_feed(session, input_dir)).awaitTermination()
        return metrics

    assert sum(run_batch(1, 10_000).read) >= 10_000
    small_batch_metrics = run_batch(10_000, 10_001)
    assert (
        sum(small_batch_metrics.read) < 1500 and sum(small_batch_metrics.shuffled) < 200
    )
    assert job.result().count() == 10_001 + 3 * (kind is StatisticsRefresh)
    assert session._jsparkSession.sharedState().cacheManager().isEmpty()

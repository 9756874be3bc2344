"""End-to-end tests for failure recovery, incremental sources and out-of-order events. All data is synthetic."""

import json
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktide.plans import (
    ingest,
    lateness,
    logins,
    orders,
    payments,
    predictions,
    rankings,
    tables,
    traffic,
    words,
)
from clicktide.session import overridden
from clicktide.sinks.keyvalue import RedisHash
from clicktide.sources.kafka import KafkaTopic
from clicktide.sources.topics import FolderTopic, open_topic
from clicktide.storage import get_shared_root
from clicktide.streaming.feeds import END
from clicktide.streaming.progress import LATE_ROWS
from clicktide.streaming.queries import MicroBatch, Outputs
from clicktide.streaming.replay import MIN_BATCHES_SETTING
from tests import brute_force, odd_tables
from tests.support import assert_rows, query_rows, run_sql
from tests.test_job_results import PYTHON_VERSIONS, SQL_VERSIONS


def get_expected_rows(job, data_dir):
    return (
        query_rows(data_dir, SQL_VERSIONS[job])
        if job in SQL_VERSIONS
        else list(PYTHON_VERSIONS[job](data_dir))
    )


def split_rows_in_half(data_dir, sql):
    rows = run_sql(data_dir, sql)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


@pytest.mark.parametrize(
    "job", [ingest.stream_topic_user_totals, logins.stream_disordered_login_alerts]
)
def test_restart_after_failure_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    original_close = MicroBatch.close
    call_counter = count(1)

    def close_and_fail_once(batch):
        original_close(batch)
        if next(call_counter) == 2:
            raise RuntimeError("lost before the commit")

    monkeypatch.setattr(MicroBatch, "close", close_and_fail_once)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        job(spark, odd_dir, output=str(tmp_path))
    assert_rows(
        job(spark, odd_dir, output=str(tmp_path)), get_expected_rows(job, odd_dir)
    )


def test_consumer_resumes_from_saved_offsets(spark, odd_dir, tmp_path):
    all_tables = odd_tables.build_tables()
    initial_records = [
        record
        for record in all_tables["topic_records"]
        if record[0] < 1_000 or record[1] > 1
    ]
    initial_dir = odd_tables.write(
        tmp_path,
        topic_records=initial_records,
        group_offsets=all_tables["group_offsets"],
    )
    for data_dir in (initial_dir, odd_dir):
        consumed_df = ingest.stream_topic_consume(
            spark, data_dir, output=str(tmp_path / "job")
        )
        assert_rows(consumed_df, brute_force.consumed_messages(data_dir))


def test_topic_totals_are_incrementally_upserted_into_redis_hash(
    spark, odd_dir, tmp_path
):
    class FakeRedisClient:
        def hset(self, name, mapping):
            (tmp_path / f"{name}-{time.time_ns()}").write_text(json.dumps(mapping))

        def hscan_iter(self, name):
            writes = (
                json.loads(file.read_text())
                for file in sorted(tmp_path.glob(f"{name}-*"))
            )
            return {
                key.encode(): value.encode()
                for write in writes
                for key, value in write.items()
            }.items()

        def close(self):
            pass

    (tmp_path / "topic").mkdir()
    store = RedisHash(FakeRedisClient, "totals")
    options = {
        "topic": str(tmp_path / "topic"),
        "store": store,
        "output": str(tmp_path / "job"),
    }
    for index, records in enumerate(
        split_rows_in_half(odd_dir, "FROM topic_records ORDER BY record_offset")
    ):
        pq.write_table(records, tmp_path / "topic" / f"{index}.parquet")
        totals = ingest.stream_topic_user_totals(spark, "", **options)
    assert_rows(totals, brute_force.user_totals(odd_dir))


def test_open_topic_resolves_type_from_location():
    assert open_topic("kafka://a:9092,b:9092/clicks") == KafkaTopic(
        "a:9092,b:9092", "clicks"
    )
    assert open_topic("/data/clicks") == FolderTopic("/data/clicks")


def test_count_export_resumes_when_feeds_grow_unevenly(spark, odd_dir, tmp_path):
    web_batches, other_batches = (
        split_rows_in_half(
            odd_dir, f"FROM click_lines WHERE feed {op} 'web' ORDER BY line_no"
        )
        for op in ("=", "!=")
    )
    dirs = {
        name: tmp_path / name for name in ("web_feed", "other_feed", "files", "output")
    }
    options = {name: str(path) for name, path in dirs.items()}

    def write_feed_file(feed, filename, lines):
        dirs[feed].mkdir(exist_ok=True)
        pq.write_table(lines, dirs[feed] / filename)

    write_feed_file("web_feed", "0.parquet", web_batches[0])
    write_feed_file("web_feed", "1.parquet", web_batches[1])
    write_feed_file("other_feed", "0.parquet", other_batches[0])
    expected = get_expected_rows(lateness.stream_feed_counts_export, odd_dir)
    assert (
        0
        < lateness.stream_feed_counts_export(spark, "", **options).count()
        < len(expected)
    )
    write_feed_file("other_feed", "1.parquet", other_batches[1])
    assert_rows(
        lateness.stream_feed_counts_export(spark, "", until=END, **options), expected
    )


def test_window_report_ingests_new_csv_files_with_multiple_input_splits(
    spark, odd_dir, tmp_path
):
    lines = [
        line
        for (line,) in query_rows(
            odd_dir, "SELECT line FROM click_lines ORDER BY line_no"
        )
    ]
    options = {"source": str(tmp_path / "csv"), "output": str(tmp_path / "job")}
    expected = get_expected_rows(tables.stream_sql_window_report, odd_dir)
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "8.csv").write_text("\n".join(lines[:300]))
    assert (
        0
        < tables.stream_sql_window_report(spark, "", **options).count()
        < len(expected)
    )
    (tmp_path / "csv" / "9.csv").write_text("\n".join(lines[300:600]))
    (tmp_path / "csv" / "10.csv").write_text("\n".join(lines[600:]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert_rows(
            tables.stream_sql_window_report(spark, "", until=END, **options), expected
        )


@pytest.mark.parametrize(
    "job, batches",
    [(traffic.stream_url_view_count, 4), (orders.stream_interval_join, 2)],
)
def test_out_of_order_rows_are_processed_or_reported_as_late(
    spark, odd_dir, tmp_path, job, batches
):
    is_join = job is orders.stream_interval_join
    sources = {"page_views": ("user_id NOTNULL" if is_join else "true", 3)}
    sources |= (
        {"order_events": ("user_id NOTNULL AND event_type = 'create'", 4)}
        if is_join
        else {}
    )
    with overridden(spark, {MIN_BATCHES_SETTING: str(batches)}):
        result_df = job(spark, odd_dir, disorder_ms=5_000, output=str(tmp_path / "job"))
    on_time_rows = {}
    for index, (table_name, (predicate, ts_index)) in enumerate(sources.items()):
        rows = query_rows(odd_dir, f"FROM {table_name} WHERE {predicate} ORDER BY seq")
        on_time_rows[table_name], late_rows = brute_force.split_late(
            rows, 5_000, ts_index
        )
        late_df = Outputs(spark, str(tmp_path / "job" / f"input-{index}")).read(
            LATE_ROWS
        )
        assert late_rows
        assert_rows(late_df.select("seq"), [row[:1] for row in late_rows])
    assert_rows(
        result_df, get_expected_rows(job, odd_tables.write(tmp_path, **on_time_rows))
    )


@pytest.mark.parametrize(
    "job",
    [
        lateness.state_window_count,
        logins.orders_after_failed_logins,
        payments.reconcile_payments,
        predictions.next_action_model,
        rankings.top_users_changelog,
        words.word_count,
    ],
)
def test_job_cleans_up_intermediate_files(spark, odd_dir, job):
    existing_dirs = set(get_shared_root(spark).names())
    result_files = job(spark, odd_dir).inputFiles()
    (result_dir,) = set(get_shared_root(spark).names()) - existing_dirs
    assert all(result_dir in file for file in result_files)

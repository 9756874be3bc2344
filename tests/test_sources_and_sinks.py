"""Tests for files, tables, stores and connectors. All lines, hosts and credentials are synthetic."""

import json
import time
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, MINUTE
from clicktide.operators.lateness import upsert_late_rows
from clicktide.operators.windows import BOUNDS
from clicktide.plans import ingest, lateness, rankings, rankings_sql, tables
from clicktide.session import overridden
from clicktide.sinks.files import export_lines
from clicktide.sinks.jdbc import resolve_jdbc_table
from clicktide.sinks.keyvalue import KeyValueTable, RedisHash
from clicktide.sinks.rolling import RollingArchive, RollingPolicy
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.kafka import KafkaTopic, to_topic_records
from clicktide.sources.lines import read_lines
from clicktide.sources.synthetic import generate_clicks, stream_clicks
from clicktide.sources.tables import from_rows, read_table, stream_views
from clicktide.storage import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    get_shared_root,
)
from clicktide.streaming.delivery import start_archive, watch_archive
from clicktide.streaming.queries import QUARANTINE, Outputs, drain
from tests import odd_tables
from tests.support import assert_rows, query_rows, collect_rows


def lines(spark, *texts):
    return from_rows(spark, [(text,) for text in texts], "line string")


def fake_cluster_session():
    """Return a minimal SparkSession stub for a cluster with no configuration set."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: None, getAll={})
    )


def test_materialize_uses_shared_folder_and_scratch_is_cleaned_up(spark):
    with scratch_folder(spark, "trial") as scratch_dir:
        files = materialize(spark.range(5), "numbers", scratch_dir).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )
    assert not scratch_dir.exists() and get_shared_root(spark).exists()


def test_cluster_requires_shared_folder_and_jdbc_url():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(fake_cluster_session())
    with pytest.raises(RuntimeError, match="jdbc.url"):
        resolve_jdbc_table(fake_cluster_session(), "clicks")


def test_text_file_round_trip_preserves_lines(spark):
    original = lines(spark, "\ufeffmarked", "", " ", "\x00\u2028\x85", "\ufeff")
    assert_rows(read_lines(spark, export_lines(original)), original)


def test_strict_parsing_fails_on_malformed_line_without_writing_output(
    spark, odd_dir, tmp_path
):
    with pytest.raises(Exception, match="bad click line"):
        ingest.parse_click_lines(spark, odd_dir, strict=True, output=str(tmp_path))
    assert not SnapshotTable(spark, str(tmp_path)).exists()


def test_event_whose_window_overflows_int64_is_counted_and_advances_watermark(
    spark, tmp_path
):
    min_line, max_line = (f"bo,./a,{time_ms}" for time_ms in (-(2**63), 2**63 - 1))
    data = odd_tables.write(
        tmp_path,
        click_lines=[
            (1, "web", min_line),
            (2, "web", max_line),
            (3, "web", "bo,./a,5"),
        ],
    )
    counts = lateness.stream_late_data_counts(spark, data, output=str(tmp_path / "job"))
    boundary_ms = 2**63 // 10_000 * 10_000
    assert_rows(
        counts, [("./a", None, -boundary_ms, 0, 1), ("./a", boundary_ms, None, 0, 1)]
    )
    outputs = Outputs(spark, str(tmp_path / "job"))
    assert_rows(outputs.read(QUARANTINE), [])
    assert_rows(outputs.read("too_late").select("line_no"), [(3,)])
    last_hour_ms = (2**63 - 1) // HOUR * HOUR
    assert_rows(
        ingest.hourly_traffic_report(spark, data).select("hour_start_ms"),
        [(None,), (0,), (last_hour_ms,)],
    )


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, tmp_path):
    source = export_lines(lines(spark, 'bo, "a\\, 1', "bo,,", "", "bo,a,1,", "bo,a,x"))
    exported = tables.csv_table_export(
        spark, "", user="bo", source=source, output=str(tmp_path)
    )
    assert_rows(exported, [("bo", '"a\\'), ("bo", None)])
    quarantine = SnapshotTable(spark, str(tmp_path / "quarantine")).read()
    assert_rows(
        quarantine,
        [
            ("", "too_few_fields"),
            ("bo,a,1,", "too_many_fields"),
            ("bo,a,x", "bad_time"),
        ],
    )


def test_backfill_overwrites_table_and_failed_overwrite_preserves_it(
    spark, odd_dir, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    expected = query_rows(odd_dir, rankings_sql.SLIDING_TOP_URLS)
    rankings.top_urls_backfill(spark, odd_dir, places=5, output=str(tmp_path))
    rankings.top_urls_backfill(spark, odd_dir, output=str(tmp_path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(3).select((1 / F.col("id")).alias("broken")))
    assert_rows(table.read(), expected)


def test_upsert_late_rows_is_idempotent(spark, odd_dir, tmp_path):
    expected = collect_rows(
        lateness.late_correction_merge(spark, odd_dir, output=str(tmp_path)).drop(
            "repair"
        )
    )
    table = KeyValueTable(spark, str(tmp_path / "counts"), ["url", *BOUNDS])
    upsert_late_rows(
        table, SnapshotTable(spark, str(tmp_path / "too_late")).read(), "url", 10_000
    )
    assert_rows(table.read(), expected)


def test_key_value_table_keeps_latest_values_after_compaction(spark, tmp_path):
    KeyValueTable(spark, str(tmp_path), ["key"]).upsert(
        from_rows(spark, [("old", 0)], "key string, value int")
    )
    store = KeyValueTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {"old": 0}
    for version, entry in enumerate(
        [("a", 1), (None, 2), ("a", None), (None, 4), ("b", 5)], start=1
    ):
        store.upsert(from_rows(spark, [entry], "key string, value int"))
        store.retire(version)
        assert_rows(store.read(before=version), expected.items())
        expected.update([entry])
    assert_rows(store.read(), expected.items())
    assert_rows(
        store.read(among=from_rows(spark, [(None,), (None,), ("x",)], "key string")),
        [(None, 4)],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "changes-0",
        "changes-5",
        "full-4",
    ]


def test_redis_hash_upsert_writes_all_entries(spark, tmp_path):
    class FakeRedisClient:
        def hset(self, name, mapping):
            (tmp_path / f"{name}-{uuid.uuid4()}").write_text(json.dumps(mapping))

        def close(self):
            pass

    entries = [(f"user-{i}", f"./{i}") for i in range(20)]
    RedisHash(FakeRedisClient, "clicks").upsert(
        from_rows(spark, entries, "user_id string, url string")
    )
    assert_rows(
        [
            entry
            for file in tmp_path.glob("clicks-*")
            for entry in json.loads(file.read_text()).items()
        ],
        entries,
    )


def test_jdbc_settings_are_read_from_session_config(spark):
    settings = {
        "spark.clicktide.jdbc.url": "jdbc:mysql://db.example/shop",
        "spark.clicktide.jdbc.password": "made-up",
    }
    with overridden(spark, settings):
        table = resolve_jdbc_table(spark, "clicks")
    assert (table.url, table.options, table.quote("url")) == (
        "jdbc:mysql://db.example/shop",
        {"password": "made-up"},
        "`url`",
    )
    assert "made-up" not in repr(table)


@pytest.mark.parametrize(
    "policy, due_after_ms",
    [(RollingPolicy(), 5 * MINUTE), (RollingPolicy(max_age_ms=3 * MINUTE), 3 * MINUTE)],
)
def test_in_progress_files_are_hidden_until_idle_timeout_or_max_age(
    spark, tmp_path, policy, due_after_ms
):
    RollingArchive(spark, str(tmp_path), policy).append(lines(spark, "a"), 0)
    restarted_archive = RollingArchive(spark, str(tmp_path), policy)
    restarted_archive.append(lines(spark, "a"), 0)
    restarted_archive.append(lines(spark, "b"), 1)
    due_ms = int(time.time() * 1_000) + due_after_ms
    restarted_archive.roll_if_due(due_ms - MINUTE)
    assert_rows(restarted_archive.read(), [])
    restarted_archive.roll_if_due(due_ms + 1)
    restarted_archive.append(lines(spark, "b"), 1)
    assert_rows(restarted_archive.read(), [("a",), ("b",)])
    restarted_archive.roll()
    assert_rows(restarted_archive.read(), [("a",), ("b",)])


def test_full_files_roll_immediately_and_respect_size_limit(spark, tmp_path):
    archive = RollingArchive(
        spark, str(tmp_path), RollingPolicy(max_bytes=1_000, writers=2)
    )
    lines_df = lines(spark, *(f"{i:09}" for i in range(450)))
    archive.append(lines_df.coalesce(1), 0)
    assert_rows(archive.read(), lines_df)
    sizes = [file.stat().st_size for file in tmp_path.glob("finished/*/part-*")]
    assert len(sizes) == 5 and max(sizes) <= 1_010


def test_backlog_rollover_uses_more_tasks_than_configured_writers(spark, tmp_path):
    archive = RollingArchive(spark, str(tmp_path), RollingPolicy(writers=1))
    archive.append(spark.range(140_000).select(F.lpad("id", 999, "0")), 0)
    assert archive.read().isEmpty()
    archive.roll()
    sizes = [file.stat().st_size for file in tmp_path.glob("finished/*/part-*")]
    assert (
        sum(sizes) == 140_000_000
        and len(sizes) == 2
        and max(sizes) <= 128 * 1024**2 + 1_000
    )


def test_lines_are_archived_without_caching(spark, odd_dir, tmp_path, capsys):
    archive = SimpleNamespace(append=lambda df, _: df.explain())
    drain(
        start_archive(
            stream_views(spark, odd_dir), F.upper("url"), archive, str(tmp_path)
        )
    )
    plan = capsys.readouterr().out
    assert "InMemory" not in plan and plan.count("upper(") == 1


def test_watch_archive_rolls_files_while_query_is_idle(spark, tmp_path):
    archive = RollingArchive(spark, str(tmp_path), RollingPolicy(max_idle_ms=1_500))
    archive.append(lines(spark, "a"), 0)
    deadline = time.monotonic() + 30
    idle_query = SimpleNamespace(
        awaitTermination=lambda _: not archive.read().isEmpty()
        or time.monotonic() > deadline
    )
    watch_archive(idle_query, archive)
    assert_rows(archive.read(), [("a",)])


def test_kafka_rows_are_converted_to_topic_records_schema(spark, empty_dir):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = to_topic_records(
        from_rows(spark, [(None, b"bo,./a,5", "clicks", 3, 70, 9)], schema)
    )
    assert records.dtypes == read_table(spark, empty_dir, "topic_records").dtypes
    assert_rows(records, [(70, 3, b"bo,./a,5", 9)])
    options = KafkaTopic(
        "broker.example:9092", "clicks", {"group.id": "audit"}
    ).options()
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "audit",
    }


def test_generated_clicks_are_uniform_and_deterministic(spark):
    clicks = generate_clicks(spark, 6_000, ["ann", "bo"], ["./a", "./b", "./c"])
    group_sizes = [
        size for *_, size in collect_rows(clicks.groupBy("user_id", "url").count())
    ]
    assert group_sizes == pytest.approx([1_000] * 6, rel=0.15)
    assert_rows(
        clicks, generate_clicks(spark, 6_000, ["ann", "bo"], ["./a", "./b", "./c"])
    )
    click_stream = stream_clicks(spark, 10, ["ann"], ["./a"])
    assert click_stream.isStreaming and click_stream.dtypes == clicks.dtypes

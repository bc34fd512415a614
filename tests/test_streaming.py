"""Tests that streams restarted after new files arrive produce the same results as the batch queries."""

import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.awkward_shop import make_edge_case_users
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_user,
    write_raw_tables,
)
from tillscope.plans import streams
from tillscope.plans.index import load_expected_sql
from tillscope.sources.batches import KeyedTable
from tillscope.sources.tables import PURCHASE_RECORDS, USER_RECORDS
from tillscope.streaming import users
from tillscope.streaming.runtime import read_stream

AS_OF = date(2025, 1, 1)


@pytest.mark.parametrize("stored_before_crash", [False, True])
def test_mid_batch_crash_does_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch, stored_before_crash
):
    data_dir = write_raw_tables(tmp_path / "shop", make_edge_case_users()[:100])
    append_parquet_file(
        tmp_path / "shop", USER_RECORDS, make_edge_case_users()[100:200]
    )
    append_parquet_file(tmp_path / "shop", USER_RECORDS, make_edge_case_users()[200:])
    stream = users.quality_report(
        read_stream(spark, USER_RECORDS, data_dir, files_per_batch=1),
        str(tmp_path / "out"),
    )
    original_upsert = KeyedTable.upsert

    def crash_in_second_batch(table, changes, batch_id):
        if batch_id == 0 or stored_before_crash:
            original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", crash_in_second_batch)
        stream.catch_up()
    assert_matches_sql(stream.catch_up(), load_expected_sql("quality_report"), data_dir)


def test_thresholds_and_as_of_date_persist_across_restarts(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path / "shop", [make_user(id=n, income=100.0 * n) for n in range(1, 6)]
    )

    def run_high_value_stream(as_of):
        records = read_stream(spark, USER_RECORDS, data_dir)
        history = USER_RECORDS.read(spark, data_dir)
        stream = users.high_value_users(records, history, str(tmp_path / "out"), as_of)
        return stream.catch_up().select("id", "income_cut")

    assert_same_rows(run_high_value_stream(AS_OF), [(4, 400.0), (5, 400.0)])
    new_users = [
        make_user(id=6, income=450.0),
        make_user(id=7, income=9e6),
        make_user(id=8, income=1.0),
    ]
    append_parquet_file(tmp_path / "shop", USER_RECORDS, new_users)
    assert_same_rows(
        run_high_value_stream(date(2026, 1, 1)), [(n, 400.0) for n in (4, 5, 6, 7)]
    )


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = write_raw_tables(tmp_path / "shop", [make_user(id=1)])
    output_dir = str(tmp_path / "out")
    streams.stream_current_users(spark, data_dir, output_dir)
    append_parquet_file(tmp_path / "shop", USER_RECORDS, [make_user(id=2)])
    os.utime(os.path.join(USER_RECORDS.path(data_dir), "part-1.parquet"), (1e9, 1e9))
    assert_same_rows(
        streams.stream_current_users(spark, data_dir, output_dir).select("id"),
        [(1,), (2,)],
    )


def test_read_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stream(spark, USER_RECORDS, str(tmp_path))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path / "shop", [make_user(event_time="2024-05-01", age=31)]
    )
    stream = users.current_users(
        read_stream(spark, USER_RECORDS, data_dir), str(tmp_path / "out"), AS_OF
    )
    query = stream.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(
            tmp_path / "shop",
            USER_RECORDS,
            [make_user(event_time="2024-04-30", age=99), make_user(id=2, age=50)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(stream.read().select("id", "age"), [(1, 31), (2, 50)])
    assert "rocksdb" in str(query.recentProgress).lower()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

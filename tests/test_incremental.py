"""Tests for upserts, incremental deliveries and resumable builds."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from riskloom import cli
from riskloom.plans import staged_build
from riskloom.plans.delay_store import DelayStore, build_refresh_report
from riskloom.plans.feature_tables import stack_splits
from riskloom.plans.staged_build import StageStore, build_features, build_report
from riskloom.queries.features_sql import FINAL_FEATURE_TABLES_SQL
from riskloom.queries.streams_sql import CLIENT_DELAYS_SQL
from riskloom.sources import keyed_table
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_raw_tables, read_table
from tests.support import Crash, assert_same_rows, crash_before_marker, rows, run_sql

LOAN_SCHEMA = "sk_id_bureau bigint, sk_id_curr bigint"
REPORT_SCHEMA = "sk_id_bureau bigint, months_balance bigint, status string"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_VERSIONS", 3)
    target_table = KeyedTable(
        spark, str(tmp_path), ["id"], table("id int, v string").schema
    )
    expected = {}
    snapshots = [(target_table.read(), [])]
    for step, updates in enumerate(
        [{1: "a", 2: "a"}, {2: None}, {}, {3: "d", 1: "d"}, {1: "e"}]
    ):
        assert target_table.upsert(
            table("id int, v string", *updates.items()), f"step-{step}"
        )
        expected |= updates
        snapshots.append((target_table.read(), sorted(expected.items())))
    assert not target_table.upsert(table("id int, v string", (1, "again")), "step-1")
    assert [rows(df) for df, _ in snapshots] == [
        expected_rows for _, expected_rows in snapshots
    ]
    assert rows(target_table.read(keys=table("id int", 1, 9))) == [(1, "e")]
    assert target_table.superseded_paths() == [
        str(path) for path in sorted(tmp_path.glob("version-*"))[:4]
    ]


def test_uncommitted_version_is_ignored_and_overwritten(spark, table, tmp_path):
    target_table = KeyedTable(spark, str(tmp_path), ["id"], table("id int").schema)
    with crash_before_marker(keyed_table, "lost"), pytest.raises(Crash):
        target_table.upsert(table("id int", 1), "lost")
    assert rows(target_table.read()) == []
    target_table.upsert(table("id int", 2), "kept")
    assert (
        rows(target_table.read()),
        target_table.has("lost"),
        target_table.has("kept"),
    ) == ([(2,)], False, True)


def test_only_full_buckets_are_compacted_and_listings_stay_bounded(
    spark, tmp_path, monkeypatch
):
    listings = []

    def spy_list_names(*args, list_names=keyed_table.list_names):
        listings.append(list_names(*args))
        return listings[-1]

    target_table = KeyedTable(
        spark, str(tmp_path), ["id"], spark.range(0).schema, buckets=4
    )
    target_table.upsert(spark.range(40), "all")
    monkeypatch.setattr(keyed_table, "MAX_LIVE_VERSIONS", 3)
    monkeypatch.setattr(keyed_table, "list_names", spy_list_names)
    for step in range(6):
        target_table.upsert(spark.range(1), f"step-{step}")
    assert sorted(target_table.manifest().live) == [[0], [0], [0], [6, 7, 8]]
    assert target_table.read().count() == 40 and max(map(len, listings)) <= 3


def test_delivery_rewrites_only_affected_clients_and_is_idempotent(
    spark, table, tmp_path
):
    bureau_df = table(LOAN_SCHEMA, (10, 1), (11, 1), (20, 2), (30, 3))
    store = DelayStore(spark, str(tmp_path), bureau_df)
    store.apply(
        table(REPORT_SCHEMA, (10, -1, "0"), (11, None, "2"), (20, -1, "1")), "history"
    )
    before_df = store.clients()
    delivery_df = table(REPORT_SCHEMA, (10, 0, "3"), (10, 0, "3"), (99, 0, "5"))

    assert store.apply(delivery_df, "month0")
    assert (
        spark.read.parquet(str(max((tmp_path / "clients").glob("version-*")))).count()
        == 1
    )
    mtimes = get_file_mtimes(tmp_path)
    assert (
        not store.apply(delivery_df, "month0") and get_file_mtimes(tmp_path) == mtimes
    )
    assert rows(build_refresh_report(store, before_df, delivery_df)) == [
        (1, 3, 2.0, pytest.approx(5 / 6), 1.0, True),
        (2, 1, 1.0, 1.0, 1.0, False),
        (3, 0, 0.0, 0.0, 0.0, False),
    ]


def test_retry_completes_partial_delivery_without_double_counting(
    spark, awkward_dir, tmp_path
):
    reports_df = read_table(spark, awkward_dir, "bureau_balance")
    store = DelayStore(spark, str(tmp_path), read_table(spark, awkward_dir, "bureau"))
    store.apply(reports_df.filter("(months_balance > 0) IS NOT TRUE"), "history")
    with crash_before_marker(keyed_table, "/clients/"), pytest.raises(Crash):
        store.apply(reports_df.filter("months_balance > 0"), "recent")
    store.apply(reports_df.filter("months_balance > 0"), "recent")
    assert_same_rows(store.clients(), run_sql(CLIENT_DELAYS_SQL, awkward_dir))


def test_next_delivery_recovers_partial_delivery_first(spark, table, tmp_path):
    store = DelayStore(spark, str(tmp_path), table(LOAN_SCHEMA, (10, 1), (20, 2)))
    with crash_before_marker(keyed_table, "/clients/"), pytest.raises(Crash):
        store.apply(table(REPORT_SCHEMA, (10, -1, "5")), "february")
    assert store.apply(table(REPORT_SCHEMA, (20, 0, "1")), "march")
    assert rows(store.clients()) == [(1, 1, 1, 5, 5.0, 1.0), (2, 1, 1, 1, 1.0, 1.0)]


def test_backfills_new_loans_and_rejects_removed_or_reassigned_loans(
    spark, table, tmp_path
):
    DelayStore(spark, str(tmp_path), table(LOAN_SCHEMA, (10, 1))).apply(
        table(REPORT_SCHEMA, (10, 0, "1"), (11, 0, "4")), "all"
    )
    updated_store = DelayStore(
        spark, str(tmp_path), table(LOAN_SCHEMA, (10, 1), (11, 1), (20, 2))
    )
    assert rows(updated_store.clients()) == [
        (1, 2, 2, 4, 2.5, 1.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]
    for changed_loans in ([], [(20, 3)]):
        with pytest.raises(
            ValueError, match="Loan 20 has left bureau or changed its client"
        ):
            DelayStore(
                spark,
                str(tmp_path),
                table(LOAN_SCHEMA, (10, 1), (11, 1), *changed_loans),
            )


def test_single_loan_delivery_reads_one_bucket_per_table(
    spark, table, tmp_path, monkeypatch
):
    store = DelayStore(
        spark,
        str(tmp_path),
        table(LOAN_SCHEMA, *((loan_id, loan_id % 99) for loan_id in range(300))),
    )
    buckets_read = set()

    def spy_parquet(reader, *paths, parquet=DataFrameReader.parquet, **options):
        buckets_read.update(
            (Path(path).parts[-3], Path(path).name)
            for path in paths
            if str(tmp_path) in path
        )
        return parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    store.apply(table(REPORT_SCHEMA, (7, 0, "2")), "one")
    assert sorted(table_name for table_name, _ in buckets_read) == [
        "clients",
        "loan_totals",
    ]
    assert rows(store.clients().filter("n_reports > 0")) == [
        (7, 3, 1, 2, pytest.approx(2 / 3), pytest.approx(1 / 3))
    ]


def test_restarted_build_skips_completed_stages_and_reruns_failed_stage(
    spark, awkward_dir, tmp_path
):
    raw_tables = read_raw_tables(spark, awkward_dir)
    store = StageStore(spark, str(tmp_path))
    with crash_before_marker(staged_build, "train_final"), pytest.raises(Crash):
        build_features(raw_tables, store)
    # Simulate a truncated Parquet file left by a killed writer.
    (tmp_path / "train_final" / "part-torn.parquet").write_bytes(b"PAR1")
    with pytest.raises(LookupError, match="train_final is not finished"):
        store.read("train_final")
    mtimes = get_file_mtimes(tmp_path / "bureau") | get_file_mtimes(
        tmp_path / "previous"
    )

    build_features(raw_tables, store)
    assert (
        get_file_mtimes(tmp_path / "bureau") | get_file_mtimes(tmp_path / "previous")
        == mtimes
    )
    stored_df = stack_splits(store.read("train_final"), store.read("test_final"))
    assert_same_rows(stored_df, run_sql(FINAL_FEATURE_TABLES_SQL, awkward_dir))
    assert rows(build_report(store).groupBy("stage", "finished_in_run").count()) == [
        ("bureau", 1, 8),
        ("previous", 1, 49),
        ("test_final", 2, 68),
        ("train_final", 2, 68),
    ]


def test_refresh_command_is_idempotent(spark, awkward_dir, tmp_path):
    table_paths = [
        f"{awkward_dir}/{name}.parquet" for name in ("bureau", "bureau_balance")
    ]
    for _ in range(2):
        cli.main(["refresh-delays", *table_paths, str(tmp_path), "--delivery=all"])
    store = DelayStore(spark, str(tmp_path), read_table(spark, awkward_dir, "bureau"))
    assert_same_rows(store.clients(), run_sql(CLIENT_DELAYS_SQL, awkward_dir))

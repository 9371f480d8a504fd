"""Test shared storage, warehouse loads and partitioned tables, with a focus on write failures."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.schemas import RAW_DAYS, STATION_DAY_KEY, WIND
from skyledger.session import override_conf
from skyledger.sinks.external import ExternalWarehouse
from skyledger.sinks.partitioned import AppendOnlyTable, by_month_of
from skyledger.sinks.updatable import UpdatableTable, upsert_by_key
from skyledger.sinks.warehouse import LoadError
from tests.support import (
    assert_rows,
    day,
    inject_task_failure,
    raw_table,
    reading,
    table,
)

TABLE = "raw.readings"


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    with override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_conf(spark, {storage.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = storage.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_cluster_without_shared_folder_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


@pytest.fixture
def warehouse(spark, workspace):
    workspace.warehouse.create_table(TABLE, StructType.fromDDL("B double, A long"))
    assert workspace.warehouse.read(TABLE).count() == 0
    workspace.warehouse.load(TABLE, table(spark, "a long, b double", [(0, 0.5)]))
    return workspace.warehouse


def test_load_resolves_columns_by_name_and_preserves_schema(spark, warehouse):
    df = table(spark, "a long, B double", [(1, 1.5), (1, 1.5)])
    assert [warehouse.load(TABLE, df) for _ in range(2)] == [2, 2]
    assert spark.table(warehouse.full_name(TABLE)).dtypes == [
        ("B", "double"),
        ("A", "bigint"),
    ]
    assert_rows(warehouse.read(TABLE), [(1.5, 1), (1.5, 1)])


def test_failed_load_preserves_existing_rows(spark, warehouse):
    with pytest.raises(PySparkException, match="on purpose"):
        warehouse.load(
            TABLE,
            inject_task_failure(table(spark, "a long, b double", [(1, 1.5)]), "b"),
        )
    assert_rows(warehouse.read(TABLE), [(0.5, 0)])
    remaining_tables = spark.catalog.listTables(warehouse.full_name("raw"))
    assert [entry.name for entry in remaining_tables] == ["readings"]

    reopened = replace(warehouse, prefix=storage.unique_name("reopened"))
    reopened.create_table(TABLE, StructType.fromDDL("B double, A long"))
    assert_rows(reopened.read(TABLE), [(0.5, 0)])


def test_successful_load_supersedes_earlier_and_failed_loads(spark, warehouse):
    df = table(spark, "a long, b double", [(1, 1.5)])
    with pytest.raises(PySparkException, match="on purpose"):
        warehouse.load(TABLE, inject_task_failure(df, "b"))
    assert [Path(folder).name for folder in warehouse.superseded_loads()] == ["000000"]
    warehouse.load(TABLE, df)
    superseded = replace(warehouse, prefix="unknown_").superseded_loads()
    assert superseded == [
        f"{warehouse.folder}/raw/readings/00000{version}" for version in range(3)
    ]


@pytest.mark.parametrize("columns", [["a"], ["a", "b", "c"], ["a", "b", "B"]])
def test_load_rejects_mismatched_columns(spark, warehouse, columns):
    with pytest.raises(LoadError, match="has the columns"):
        warehouse.load(
            TABLE, spark.range(1).select(*(lit(1).alias(name) for name in columns))
        )


def test_load_rejects_missing_and_partitioned_tables(spark, warehouse):
    with pytest.raises(LoadError, match="does not exist"):
        warehouse.load("raw.other", spark.range(1))
    name = warehouse.full_name("raw.other")
    spark.sql(
        f"CREATE TABLE {name} (b double, a long) USING parquet PARTITIONED BY (a)"
    )
    with pytest.raises(LoadError, match="partitioned"):
        warehouse.load("raw.other", warehouse.read(TABLE))


def test_loading_table_from_itself_updates_dependent_views(warehouse):
    warehouse.publish_view(
        "staging.readings", f"SELECT a FROM {warehouse.full_name(TABLE)}"
    )
    assert_rows(warehouse.read("staging.readings"), [(0,)])
    warehouse.load(TABLE, warehouse.read(TABLE).withColumn("a", col("a") + 1))
    assert_rows(warehouse.read("staging.readings"), [(1,)])


def test_external_load_materializes_rows_before_overwriting(spark, tmp_path):
    # The Parquet connector stands in for a database here.
    external = ExternalWarehouse(spark, {}, "parquet", "path")
    path = str(tmp_path / "readings")
    table(spark, "B double, A long", [(0.5, 0)]).write.parquet(path)
    df = table(spark, "a long, b double", [(1, 1.5)])
    assert external.load(path, df) == 1
    with pytest.raises(PySparkException, match="on purpose"):
        external.load(path, inject_task_failure(df, "b"))
    assert [row.asDict() for row in spark.read.parquet(path).collect()] == [
        {"B": 1.5, "A": 1}
    ]


STORED = [
    reading(1, day(0), 1.0),
    reading(2, day(0), 2.0),
    reading(1, day(40)),
    reading(1, None),
]
CHANGES = [reading(1, day(0), 9.0), reading(3, day(70))]


@pytest.fixture
def by_month(spark, tmp_path):
    folder = str(tmp_path / "days")
    merge = upsert_by_key(STATION_DAY_KEY)
    days_table = UpdatableTable(spark, folder, RAW_DAYS, by_month_of("date"), merge)
    assert days_table.read().count() == 0
    days_table.overwrite(raw_table(spark, STORED))
    return days_table


def test_compaction_rewrites_only_changed_partitions(spark, by_month):
    files_before = set(by_month.read().inputFiles())
    by_month.update(raw_table(spark, CHANGES))
    assert set(by_month.read_compacted().inputFiles()) == files_before
    assert_rows(by_month.read(), STORED[1:] + CHANGES)

    by_month.compact()
    assert_rows(by_month.read_compacted(), STORED[1:] + CHANGES)
    unchanged = {
        Path(file).parent.name
        for file in files_before & set(by_month.read().inputFiles())
    }
    assert unchanged == {"year_month=202402", "year_month=0"}


def test_compaction_defers_large_partitions_and_preserves_update_order(spark, by_month):
    by_month.update(raw_table(spark, [reading(1, day(0), 5.0)]))
    by_month.update(raw_table(spark, CHANGES))
    by_month.compact(min_share=2)
    assert_rows(by_month.read_compacted(), STORED + CHANGES[1:])
    assert_rows(by_month.read(), STORED[1:] + CHANGES)


def test_superseded_paths_cover_exactly_the_unreferenced_files(spark, by_month):
    by_month.update(raw_table(spark, CHANGES))
    by_month.compact()
    by_month.update(raw_table(spark, CHANGES))
    superseded = set(map(Path, by_month.superseded()))
    active_files = {
        file
        for file in Path(by_month.folder).rglob("*.parquet")
        if file.parent not in superseded
    }
    assert {f"file://{file}" for file in active_files} == set(
        by_month.read().inputFiles()
    )
    assert sorted(
        int(path.name) for path in superseded if path.parent.name == "versions"
    ) == [1, 2, 3]


def test_failed_update_or_merge_leaves_table_unchanged(spark, by_month):
    with pytest.raises(PySparkException, match="on purpose"):
        by_month.update(inject_task_failure(raw_table(spark, CHANGES), WIND))
    assert_rows(by_month.read(), STORED)
    by_month.update(raw_table(spark, CHANGES))
    with pytest.raises(PySparkException, match="on purpose"):
        replace(
            by_month,
            merge=lambda existing_df, _: inject_task_failure(existing_df, WIND),
        ).compact()
    assert_rows(by_month.read(), STORED[1:] + CHANGES)


def test_crash_between_write_and_commit_loses_no_data(spark, by_month, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    by_month.update(raw_table(spark, CHANGES))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "publish_note", simulate_crash)
        for operation in (
            by_month.compact,
            lambda: by_month.overwrite(raw_table(spark, [])),
        ):
            with pytest.raises(SystemExit):
                operation()
            assert_rows(by_month.read(), STORED[1:] + CHANGES)
    by_month.compact()
    assert_rows(by_month.read_compacted(), STORED[1:] + CHANGES)


def test_only_rows_with_new_keys_are_inserted(spark, tmp_path):
    days_table = AppendOnlyTable(
        spark, str(tmp_path / "days"), RAW_DAYS, by_month_of("date")
    )
    changes = [reading(1, day(0), 9.0), reading(3, day(0))]
    for rows in (STORED, changes, changes):
        days_table.insert_new(raw_table(spark, rows), STATION_DAY_KEY)
    assert_rows(days_table.read(), STORED + changes[1:])

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, raise_error

from tarn.sources.database import Database
from tarn.sources.filesystem import Location
from tarn.sources.lake import HiddenTableName, InvalidTableName, Lake, TableNotFound
from tests.storage import list_active_folders, reopen_with_empty_catalog


class SimulatedCrash(Exception):
    """Raised to simulate a writer crash."""


def make_numbers_df(spark, num_rows):
    return spark.range(num_rows).withColumn("parity", concat(lit("p"), col("id") % 2))


def crash_after_calls(monkeypatch, num_calls, target, method_name):
    original = getattr(target, method_name)
    results = []

    def wrapper(*args):
        if len(results) < num_calls:
            results.append(original(*args))
        if len(results) == num_calls:
            raise SimulatedCrash

    monkeypatch.setattr(target, method_name, wrapper)


def crash_after_renames(monkeypatch, num_renames):
    crash_after_calls(monkeypatch, num_renames, Database, "rename")


def test_replace_can_read_from_target_table(spark, lake):
    lake.replace("Numbers", make_numbers_df(spark, 4))
    assert lake.replace("numbers", lake.read("NUMBERS").filter("id > 0")).count() == 3
    assert lake.tables() == list_active_folders(lake) == ["numbers"]


def test_overview_counts_only_published_user_tables(spark, lake):
    assert lake.overview().collect() == []
    lake.replace_all(
        {
            "_few": make_numbers_df(spark, 2),
            "select": make_numbers_df(spark, 0),
            HiddenTableName("select"): make_numbers_df(spark, 1),
        }
    )
    lake.stage("_few", make_numbers_df(spark, 9))
    assert dict(lake.overview().collect()) == {"_few": 2, "select": 0}


@pytest.mark.parametrize(
    "name",
    ["", "x; DROP TABLE y", "../outside", "a.b", "2021_totals", "données", "a\n"],
)
def test_rejects_invalid_table_names(spark, lake, name):
    for operation in (
        lake.read,
        lake.drop,
        lambda table: lake.replace(table, make_numbers_df(spark, 1)),
    ):
        with pytest.raises(InvalidTableName):
            operation(name)


def test_drop_deletes_managed_data_but_not_external_data(spark, lake, tmp_path):
    make_numbers_df(spark, 3).write.parquet(str(tmp_path / "elsewhere"))
    lake.attach("attached", str(tmp_path / "elsewhere"))
    lake.replace("stored", lake.read("attached"))
    lake.create_view("odd", "stored", "parity = 'p1'", without="parity")
    assert lake.read("odd").collect() == [(1,)]

    for name in ("odd", "stored", "attached"):
        lake.drop(name)
    assert lake.tables() == list_active_folders(lake) == []
    assert spark.read.parquet(str(tmp_path / "elsewhere")).count() == 3
    lake.drop("stored", missing_ok=True)
    with pytest.raises(TableNotFound):
        lake.drop("stored")


def test_run_deletes_only_its_own_data(spark, lake, tmp_path):
    for name, partition_by in {
        "dropped": None,
        "replaced": "parity",
        "patched": "parity",
    }.items():
        lake.replace(name, make_numbers_df(spark, 1), partition_by)
        lake.replace(name, make_numbers_df(spark, 4), partition_by)
    assert lake.superseded() == []

    reopened = reopen_with_empty_catalog(lake, tmp_path)
    reopened.drop("dropped")
    for num_rows in (6, 8):
        reopened.replace("replaced", make_numbers_df(spark, num_rows))
        reopened.stage(
            "patched",
            make_numbers_df(spark, num_rows).filter("parity = 'p1'"),
            "parity",
        )
        reopened.publish_partitions("patched")
    assert dict(reopened.overview().collect()) == {"patched": 6, "replaced": 8}

    retained_ids = []
    for i, path in enumerate(reopened.superseded()):
        reopened.attach(f"version_{i}", path)
        retained_ids.append(
            sorted(row.id for row in reopened.read(f"version_{i}").collect())
        )
    assert retained_ids == [[0, 1, 2, 3], [0, 1, 2, 3], [1, 3]]


def test_open_rejects_non_lake_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not a lake"):
        Lake.open(spark, str(tmp_path))


def test_replace_all_publishes_nothing_if_any_write_fails(spark, lake):
    lake.replace("first", make_numbers_df(spark, 1))
    with pytest.raises(PySparkException):
        lake.replace_all(
            {
                "first": make_numbers_df(spark, 5),
                "second": spark.range(1).select(raise_error("no").cast("int")),
            }
        )
    assert dict(lake.overview().collect()) == {"first": 1}
    lake.recover()
    assert list_active_folders(lake) == ["first"]


@pytest.mark.parametrize("partition_by", [None, "parity"])
@pytest.mark.parametrize(("renames", "rows"), [(0, 2), (1, 2), (2, 5)])
def test_interrupted_table_swap_leaves_complete_version(
    spark, lake, tmp_path, monkeypatch, partition_by, renames, rows
):
    lake.replace("numbers", make_numbers_df(spark, 2), partition_by)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_renames(patch, renames)
        lake.replace("numbers", make_numbers_df(spark, 5), partition_by)

    for reopened in (reopen_with_empty_catalog(lake, tmp_path), lake):
        assert reopened.read("numbers").count() == rows
        assert reopened.overview().collect() == [("numbers", rows)]
        reopened.recover()
        assert (
            sorted(reopened.read("numbers").collect())
            == make_numbers_df(spark, rows).collect()
        )
        assert reopened.tables() == list_active_folders(reopened) == ["numbers"]


def test_partition_overwrite_preserves_other_partitions_and_recovers_from_crash(
    spark, lake, tmp_path, monkeypatch
):
    files_before = lake.replace(
        "numbers", make_numbers_df(spark, 4), "parity"
    ).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_renames(patch, 1)
        lake.stage("numbers", make_numbers_df(spark, 8).filter("id = 7"), "parity")
        lake.publish_partitions("numbers")

    for reopened in (reopen_with_empty_catalog(lake, tmp_path), lake):
        reopened.recover("numbers")
        assert sorted(row.id for row in reopened.read("numbers").collect()) == [0, 2, 7]
        assert list_active_folders(reopened) == ["numbers"]
    assert {path for path in files_before if "parity=p0" in path} <= set(
        lake.read("numbers").inputFiles()
    )


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_readers_see_complete_new_version_once_partition_moves_start(
    spark, lake, tmp_path, monkeypatch, moves
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id long, part string")

    lake.replace(
        "parts", make_df((1, "kept"), (2, "it's 50% a/b"), (3, "emptied")), "part"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, moves, Location, "move_to")
        lake.stage("parts", make_df((4, "it's 50% a/b"), (5, "007")), "part")
        lake.publish_partitions("parts", including=["emptied", "007"])

    expected = [(1, "kept"), (4, "it's 50% a/b"), (5, "007")]
    for reopened in (reopen_with_empty_catalog(lake, tmp_path), lake):
        assert sorted(reopened.read("parts").collect()) == expected
        reopened.recover()
        assert sorted(reopened.read("parts").collect()) == expected
        assert list_active_folders(reopened) == ["parts"]


def test_empty_tables_can_be_reopened(spark, lake, tmp_path):
    lake.replace("plain", make_numbers_df(spark, 0))
    lake.replace("partitioned", make_numbers_df(spark, 0), "parity")
    assert reopen_with_empty_catalog(lake, tmp_path).read("plain").columns == [
        "id",
        "parity",
    ]

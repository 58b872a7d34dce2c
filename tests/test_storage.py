"""Tests that stored tables survive failures and reruns, and that CSV exports are lossless."""

import os
import random
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from hazecast.operators.dedup import replace_by_key
from hazecast.plans.districts import catalogue_csv_round_trip
from hazecast.session import run_concurrently
from hazecast.storage import scratch, tables
from hazecast.storage.csv_files import read_csv, write_csv
from hazecast.storage.filesystem import compute_fingerprint
from hazecast.storage.output import OutputFolder
from hazecast.storage.tables import KeyedTable, PartitionedTable, StoredTable
from tests.support import assert_same_rows, load_table, table


def test_replace_overwrites_table_atomically(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(3))
    stored_table.replace(spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        stored_table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("stopped"))
            )
        )
    assert stored_table.read().count() == 5
    stored_table.replace(spark.range(0))
    assert stored_table.read().collect() == []


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), "year")
    make_df = partial(table, spark, "year int, key int, value int")
    merge = partial(replace_by_key, keys=["key"])
    partitioned_table.upsert(make_df([(2024, 1, 1), (2025, 2, 2), (None, 3, 3)]), merge)
    folders_before = set(partitioned_table.live_folders())
    partitioned_table.upsert(make_df([(2025, 2, 20), (2026, 4, 4)]), merge)
    partitioned_table.upsert(make_df([]), merge)
    assert set(partitioned_table.read().collect()) == {
        (2024, 1, 1),
        (2025, 2, 20),
        (None, 3, 3),
        (2026, 4, 4),
    }
    assert len(folders_before & set(partitioned_table.live_folders())) == 2

    partitioned_table.replace_partitions(make_df([]), ["2025"])
    assert partitioned_table.read().count() == 3
    with pytest.raises(ValueError, match="not partitioned by key"):
        PartitionedTable(spark, str(tmp_path), "key")


def test_deltas_are_merged_and_compacted_and_retention_keeps_live_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), "year", ["year", "key"])
    make_df = partial(table, spark, "year int, key int, value int")

    def vacuum_and_read() -> set:
        for folder in keyed_table.superseded_folders():
            shutil.rmtree(folder)
        return set(StoredTable(spark, str(tmp_path)).read().collect())

    keyed_table.append(make_df([(2024, 1, 1), (2024, 2, 2), (None, 3, 3)]))
    keyed_table.append(
        make_df([(2024, 1, 10), (None, 3, 30)]),
        removed=make_df([(2024, 1, 0), (2024, 2, 0), (1999, 9, 0)]),
    )
    assert (
        vacuum_and_read() == {(2024, 1, 10), (None, 3, 30)}
        and len(keyed_table.live_folders()) == 4
    )
    keyed_table.append(make_df([(2024, 4, 4)]))
    assert len(keyed_table.live_folders()) == 3
    keyed_table.compact()
    keyed_table.append(make_df([(2024, 4, 40)]))
    assert vacuum_and_read() == {(2024, 1, 10), (2024, 4, 40), (None, 3, 30)}
    assert sorted(os.listdir(tmp_path)) == ["v000004", "v000005", "v000006"]


def test_same_size_file_update_changes_fingerprint(spark, tmp_path):
    def write_and_fingerprint(text: str, mtime: int) -> str:
        (tmp_path / "part").write_text(text)
        os.utime(tmp_path / "part", (mtime, mtime))
        return compute_fingerprint(spark, [str(tmp_path)])

    assert (
        write_and_fingerprint("old", 1000)
        == write_and_fingerprint("old", 1000)
        != write_and_fingerprint("new", 2000)
    )


def test_leaves_only_result_removes_intermediate_data(spark):
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    result_df = scratch.leaves_only_result(
        lambda: scratch.checkpoint_eagerly(scratch.staged(spark.range(3)))
    )()
    assert len(set(shared_dir.iterdir()) - paths_before) == 1 and result_df.count() == 3


def test_saved_output_is_reused_only_when_stamp_matches(spark, tmp_path):
    def save_and_count(stamp, n_rows):
        return (
            OutputFolder(spark, str(tmp_path), stamp)
            .save("numbers", lambda: spark.range(n_rows))
            .count()
        )

    assert [
        save_and_count("a", 1),
        save_and_count("a", 2),
        save_and_count("b", 3),
        save_and_count(None, 4),
        save_and_count(None, 5),
    ] == [1, 1, 3, 4, 5]


def test_scratch_space_uses_shared_folder_and_rejects_local_folder_on_cluster(spark):
    assert (
        scratch.get_shared_folder(spark).partition(":")[2]
        in scratch.staged(spark.range(1)).inputFiles()[0]
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_local_folder("yarn")


def test_staging_scope_removes_only_files_staged_inside_it(spark):
    def stage_file() -> Path:
        return Path(
            scratch.staged(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = stage_file()
    with scratch.staging_scope():
        scoped_files = [stage_file(), *run_concurrently(spark, stage_file)]
        saved_df = OutputFolder(spark).save("numbers", spark.range(2))
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert saved_df.count() == 2


def test_csv_types_are_inferred_without_schema(spark, tmp_path):
    source_df = table(
        spark,
        "no int, day date, x double, name string",
        [(1, date(2024, 2, 29), 0.5, "a,\n東")],
    )
    write_csv(source_df, str(tmp_path / "export"))
    result_df = read_csv(spark, str(tmp_path / "export"))
    assert (result_df.dtypes, result_df.collect()) == (
        source_df.dtypes,
        source_df.collect(),
    )


def test_catalogue_round_trips_through_csv_with_bom_and_header_in_every_file(
    spark, mixed_dir, tmp_path
):
    catalogue_csv_round_trip(spark, mixed_dir, str(tmp_path))
    stations = load_table(mixed_dir, "air_stations")
    expected = [
        {name: None if value == "" else value for name, value in station.items()}
        for station in stations
    ]
    assert_same_rows(
        catalogue_csv_round_trip(spark, mixed_dir, str(tmp_path)), expected
    )

    (folder,) = OutputFolder(spark, str(tmp_path)).table("air_stations").live_folders()
    assert {file.read_bytes()[:13] for file in Path(folder).glob("*.csv")} == {
        b"\xef\xbb\xbfobject_id,"
    }


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    # Generate random strings that cover every character with special handling in CSV.
    rng = random.Random(4)
    alphabet = "a ,\"'\\\r\n\t#東\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{NEXT LINE}\N{GRINNING FACE}"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(6000)
    ] + ["x" * 2_000_000]
    df = table(
        spark,
        "first string, no int, last string",
        [(text, i, text) for i, text in enumerate(texts)],
    )
    output = OutputFolder(spark, str(tmp_path))
    output.export("texts", df.repartition(3))
    assert_same_rows(output.read("texts"), df)

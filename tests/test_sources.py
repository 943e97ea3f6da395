from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from slopeledger import open_database
from slopeledger.sources.scratch import (
    materialize,
    materialize_all,
    get_checkpoint_dir,
    replace_materialized,
    temporary_steps,
)
from tests.support.tables import collect_sorted_rows


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_partially_written_version_is_not_published(spark, output):
    with output.new_version() as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(
        Exception, match="made to fail"
    ), output.new_version() as version:
        failing_df = spark.sql("SELECT CAST(raise_error('made to fail') AS INT) AS id")
        version.write_all(numbers=spark.range(5), broken=failing_df)

    assert output.last_number() == 1
    assert collect_sorted_rows(output.latest().read("numbers")) == [(0,)]


def test_versions_support_overwrite_and_append_semantics(spark, output):
    initial_df = spark.range(1)
    assert (
        output.current("numbers", initial_df)
        is output.accumulated("numbers", initial_df)
        is initial_df
    )
    for table, number in (("numbers", 1), ("numbers", 2), ("other", 3)):
        with output.new_version() as version:
            version.write(table, spark.range(number, number + 1))

    assert collect_sorted_rows(output.current("numbers", initial_df)) == [(2,)]
    assert collect_sorted_rows(output.accumulated("numbers", initial_df)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_compaction_limits_directory_count_and_preserves_all_rows(spark, output):
    dir_counts = []
    for number in range(21):
        with output.new_version() as version:
            version.write("numbers", spark.range(number, number + 1, numPartitions=1))
            output.merge(version, "numbers", lambda df: df)
        numbers_df = output.accumulated("numbers", spark.range(0))
        dir_counts.append(len({file.parent for file in get_input_files(numbers_df)}))

    assert collect_sorted_rows(numbers_df) == [(number,) for number in range(21)]
    assert max(dir_counts) == 6 and dir_counts[15] == 1


def test_replace_materialized_deletes_previous_checkpoint_but_not_input_table(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))

    first_df = replace_materialized(input_df, input_df)
    second_df = replace_materialized(first_df, first_df)

    files_exist = [
        all(file.exists() for file in get_input_files(df))
        for df in (input_df, first_df, second_df)
    ]
    assert files_exist == [True, False, True]


def test_missing_inputs_and_outputs_raise_descriptive_errors(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="no rental tables"):
        open_database(spark, tmp_path)
    with pytest.raises(KeyError, match="no table 'rentals'"):
        open_database(spark, {"shops": spark.range(1)})["rentals"]
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        output.latest()


def test_materialize_writes_to_checkpoint_dir_and_only_temporary_files_are_deleted(
    spark,
):
    retained_files = get_input_files(materialize(spark.range(1)))
    with temporary_steps(spark):
        temp_files = get_input_files(materialize_all(numbers=spark.range(1))["numbers"])

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert retained_files and all(
        file.is_relative_to(checkpoint_dir) and file.exists() for file in retained_files
    )
    assert temp_files and not any(file.exists() for file in temp_files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_checkpoint_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))

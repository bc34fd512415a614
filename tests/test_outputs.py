"""Tests that output writers safely overwrite previous results and leave unrelated files untouched."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tillscope.sources.filesystem import RERUNS_DIR
from tillscope.sources.json_files import write_json_lines
from tillscope.sources.tables import write_parquet

pytestmark = pytest.mark.parametrize("write", [write_json_lines, write_parquet])


def test_overwrites_incomplete_previous_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    assert write(spark.range(2), str(tmp_path)).count() == 2


def test_reruns_archive_previous_output(spark, tmp_path, write):
    written_files = set()
    for n_rows in (5, 3, 4):
        assert write(spark.range(n_rows), f"{tmp_path}/").count() == n_rows
        written_files |= {file.name for file in tmp_path.glob("part-*")}
    current_files = {file.name for file in tmp_path.glob("part-*")}
    assert (
        {file.name for file in tmp_path.glob(f"{RERUNS_DIR}/*/replaced/part-*")}
        == written_files - current_files
        != set()
    )
    assert (tmp_path / "_SUCCESS").exists()


def test_failed_rerun_preserves_previous_output(spark, tmp_path, write):
    previous_df = write(spark.range(5), str(tmp_path))
    with pytest.raises(PySparkException, match="power cut"):
        write(spark.range(2).where(raise_error("power cut").isNull()), str(tmp_path))
    assert previous_df.count() == 5 and (tmp_path / "_SUCCESS").exists()


def test_can_overwrite_path_being_read(spark, tmp_path, write):
    previous_df = write(spark.range(5), str(tmp_path))
    assert sorted(write(previous_df.where("id > 2"), str(tmp_path)).collect()) == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    "name", ["notes.txt", ".profile", "user_records.parquet", "part-00000.csv"]
)
def test_rejects_output_path_with_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("mine")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match="more than an earlier result"):
            write(spark.range(2), str(path))
    assert (tmp_path / name).read_text() == "mine"

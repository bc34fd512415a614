"""Helpers for inspecting directories and replacing output on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Subdirectory that archives output replaced by reruns. Readers ignore names that start with "_".
RERUNS_DIR = "_reruns"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    children = (
        [status.getPath() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [
        child.getName() for child in children if fs.exists(child.suffix("/_SUCCESS"))
    ]


def check_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark output with the given ``extension``.

    New output replaces the directory's entire contents, so an incorrect path could otherwise hide input data.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    output_glob = f"{{part-*.{extension}*,_SUCCESS,_temporary,{RERUNS_DIR},.*.crc}}"
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(output_glob)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, output_filter)) < len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier result. Choose a new or empty folder"
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused write path whose contents become the contents of ``path`` when the block exits.

    Nothing is deleted. Existing output stays in place until the new write completes, so a failed rerun loses
    no data. It is then archived under ``RERUNS_DIR`` within ``path``, and cleanup is left to the owner.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        yield path
        return
    rerun_dir = posixpath.join(RERUNS_DIR, uuid.uuid4().hex)
    yield posixpath.join(path, rerun_dir, "new")
    # Move the old _SUCCESS marker out first and the new one in last, so partial output never appears committed.
    _move_paths(
        fs,
        _list_result_paths(fs, hadoop_path)[::-1],
        hadoop_path.suffix(f"/{rerun_dir}/replaced"),
    )
    _move_paths(
        fs, _list_result_paths(fs, hadoop_path.suffix(f"/{rerun_dir}/new")), hadoop_path
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no file system API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _list_result_paths(fs: JavaObject, output_dir: JavaObject) -> list[JavaObject]:
    """List the paths in ``output_dir``, excluding ``RERUNS_DIR``, with ``_SUCCESS`` last."""
    paths = (status.getPath() for status in fs.listStatus(output_dir))
    return sorted(
        (path for path in paths if path.getName() != RERUNS_DIR),
        key=lambda path: path.getName() == "_SUCCESS",
    )


def _move_paths(
    fs: JavaObject, paths: list[JavaObject], target_dir: JavaObject
) -> None:
    fs.mkdirs(target_dir)
    for path in paths:
        if not fs.rename(path, target_dir.suffix(f"/{path.getName()}")):
            raise OSError(f"Could not move {path} into {target_dir}")

"""Tests for streaming zip files by path. All archives are synthetic, and some are deliberately corrupted."""

import io
import random
import tracemalloc
import zipfile
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    col,
    isnotnull,
    spark_partition_id,
    substring_index,
    url_decode,
)

from starcast.plans import accuracy, ingestion, steps
from starcast.sources import archives
from starcast.sources.archives import ArchiveFolder
from starcast.toolkit import files
from starcast.toolkit.files import StorageError, WorkerFileSystem
from starcast.toolkit.scratch import materialize
from tests import brute_force
from tests.datasets import make_zip
from tests.helpers import assert_same_rows, collect_rows, run_sql

MAX_FILE_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"


def make_archive_folder(spark, path, contents):
    for name, content in contents.items():
        (path / name).parent.mkdir(exist_ok=True)
        (path / name).write_bytes(content)
    return ArchiveFolder(spark, str(path))


def with_archive_file_name(df):
    return df.withColumn("archive", url_decode(substring_index("archive", "/", -1)))


@pytest.mark.parametrize("reachable", [True, False])
def test_each_archive_is_fully_read_or_reported_as_corrupt(
    spark, settings, monkeypatch, tmp_path, reachable
):
    if reachable:
        settings({MAX_FILE_LENGTH_SETTING: "1"})
    else:
        monkeypatch.setattr(WorkerFileSystem, "reaching", lambda folder: None)
    text = "".join(f"{i}::é\r\n" for i in range(20_000))
    large_zip = make_zip(
        [
            ("ratings.dat", text),
            ("a/movies.dat", text + "last"),
            ("notes.txt", "third"),
        ],
        zipfile.ZIP_STORED,
    )
    readable = {
        "a 100% é#.zip": large_zip,
        "B.ZIP": large_zip.replace(b"third", b"THIRD"),
        "none.zip": make_zip([]),
    }
    corrupt = {
        "late.zip": large_zip.replace(b"last", b"LAST"),
        "cut.zip": large_zip[:-9],
        "empty.Zip": b"",
    }
    unpacked = make_archive_folder(
        spark, tmp_path / "drop 1", {**readable, **corrupt, "c.txt": large_zip}
    ).unpack()
    assert_same_rows(
        with_archive_file_name(unpacked.lines()),
        brute_force.extract_archive_lines(readable.items()),
    )
    errors = dict(with_archive_file_name(unpacked.damaged()).collect())
    assert errors.keys() == corrupt.keys() and "CRC" in errors["late.zip"]


def test_binary_file_max_length_does_not_affect_query_results(
    spark, settings, awkward_dir
):
    queries = steps.scan_zip_member, accuracy.archive_to_final_rmse
    baseline_results = [collect_rows(query(spark, awkward_dir)) for query in queries]
    settings({MAX_FILE_LENGTH_SETTING: "10"})
    for query, expected in zip(queries, baseline_results):
        assert_same_rows(query(spark, awkward_dir), expected)


def test_corrupt_byte_at_any_offset_does_not_fail_job(spark, tmp_path):
    valid_zip = make_zip([("ratings.dat", b"1::2::3::4\n" * 20)])
    contents = {
        f"{offset}.zip": valid_zip[:offset] + b"\xff" + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
    }
    line_counts_df = (
        make_archive_folder(spark, tmp_path, contents)
        .unpack()
        .lines()
        .groupBy("archive", "raw_line")
        .count()
    )
    assert collect_rows(line_counts_df.drop("archive").distinct()) == [
        ("1::2::3::4", 20)
    ]


def test_reads_archive_larger_than_4_gb(spark, tmp_path):
    with open(tmp_path / "huge.zip", "wb") as file:
        # Seeking creates a sparse file, so the gap before the member uses no disk space.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("ratings.dat", "first\nsecond")
    lines_df = ArchiveFolder(spark, str(tmp_path)).unpack().lines()
    assert_same_rows(
        lines_df.select("line_no", "raw_line"), [(1, "first"), (2, "second")]
    )


def test_streams_member_with_bounded_memory(tmp_path):
    text = random.Random(0).randbytes(20 << 20).hex("\n", 32)
    (tmp_path / "large.zip").write_bytes(
        make_zip([("ratings.dat", text)], zipfile.ZIP_STORED)
    )
    uri = (tmp_path / "large.zip").as_uri()
    tracemalloc.start()
    with WorkerFileSystem(uri).open(uri) as file:
        n_chars = sum(
            len(block["text"]) + 1
            for block in archives._read_blocks_or_error(file, ["ratings.dat"])
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_chars == len(text) + 1 and peak_bytes < len(text) / 10


def test_members_of_large_archive_are_distributed_across_tasks(spark, tmp_path):
    content = make_zip(
        [
            (f"{part}/ratings.dat", "x" * (archives.OPENING_BYTES + 1))
            for part in range(8)
        ]
    )
    folder = make_archive_folder(spark, tmp_path, {"one.zip": content})
    blocks_df = folder.unpack(
        store=lambda df: materialize(df.withColumn("task", spark_partition_id()))
    ).blocks
    assert blocks_df.select("task").distinct().count() == min(
        8, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("task_bytes", [archives.TASK_BYTES, 1 << 16])
def test_single_large_member_is_repartitioned_unless_it_already_saturates_cores(
    spark, monkeypatch, tmp_path, task_bytes
):
    monkeypatch.setattr(archives, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    content = make_zip(
        [("ratings.dat", "\n".join(f"{line_no:040d}" for line_no in range(1, 40_001)))]
    )
    unpacked = make_archive_folder(spark, tmp_path, {"one.zip": content}).unpack()
    row_counts = [
        pq.read_metadata(urlparse(uri).path).num_rows
        for uri in unpacked.blocks.inputFiles()
    ]
    assert sum(map(bool, row_counts)) == (1 if task_bytes == 1 << 16 else 4)
    assert (
        unpacked.lines()
        .filter(col("line_no") == col("raw_line").cast("long"))
        .distinct()
        .count()
        == 40_000
    )


def test_storage_error_fails_job_and_is_not_reported_as_corruption(spark, tmp_path):
    failing_file = mock.Mock(
        size=lambda: 1_000, read_at=mock.Mock(side_effect=OSError("connection reset"))
    )
    with pytest.raises(StorageError):
        archives._list_members(io.BufferedReader(files._RangeReader(failing_file)))
    folder = make_archive_folder(spark, tmp_path, {"gone.zip": make_zip([])})
    (tmp_path / "gone.zip").unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        folder.unpack()


def test_empty_folder_yields_no_lines(spark, tmp_path):
    assert ArchiveFolder(spark, str(tmp_path)).unpack().lines().isEmpty()


def test_archive_directory_matches_zipfile_listing(spark, larger_dir):
    expected = []
    for archive_id, content in collect_rows(
        run_sql(larger_dir, "SELECT archive_id, content FROM rating_archives")
    ):
        try:
            entries = {
                info.filename: info
                for info in zipfile.ZipFile(io.BytesIO(content or b"")).infolist()
            }.values()
            expected += [
                (
                    archive_id,
                    info.filename,
                    info.file_size,
                    info.compress_size,
                    info.CRC,
                    False,
                )
                for info in entries
            ]
        except zipfile.BadZipFile:
            expected.append((archive_id, None, None, None, None, True))
    actual_df = ingestion.archive_directory(spark, larger_dir)
    assert_same_rows(actual_df.withColumn("damage", isnotnull("damage")), expected)

"""Tests for readers and writers. The corrupt lines and archives are synthetic."""

import warnings
import zipfile
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from starcast.plans import accuracy
from starcast.session import create_small_df
from starcast.sources import archives, replay, tables
from starcast.sources.csv_files import CsvTable, parse_labelled_csv
from starcast.sources.delimited import (
    deduplicate_movies,
    parse_movies,
    parse_ratings,
    read_lines,
)
from starcast.sources.inputs import Inputs
from starcast.sources.tables import KeyedTable, Table
from starcast.toolkit import scratch
from starcast.toolkit.files import Folder
from tests import brute_force
from tests.datasets import make_line_rows, make_zip
from tests.helpers import (
    HYPOTHESIS_SETTINGS,
    Stopped,
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    collect_rows,
    fail_before_commit,
)


def unpack(spark, *contents, **options):
    archives_df = make_input_df(
        spark,
        "rating_archives",
        [(i, "drop.zip", content) for i, content in enumerate(contents)],
    )
    return archives.unpack(archives_df, "archive_id", **options)


def test_parse_ratings_assigns_first_matching_status(spark):
    expected = {
        " 01 ::2\t4.50:: 9": ("ok", 1, 2, 4.5, 9),
        "1::2::3.25::9": ("off_scale", 1, 2, 3.25, 9),
        **dict.fromkeys(
            ["1::2::-1::9", "1:::2::3::9", "1::::3::9", "1::2::3::9\r"],
            ("bad_number", *[None] * 4),
        ),
        **dict.fromkeys(
            ["", "1::2::3", "1::2::3::9::", "x::y::z"], ("field_count", *[None] * 4)
        ),
    }
    parsed = parse_ratings(
        make_input_df(spark, "rating_lines", make_line_rows(expected))
    )
    assert {row.raw_line: row[3:] for row in parsed.rows.collect()} == expected
    assert collect_rows(parsed.accepted) == [(1, "delivery.dat", 1, 2, 4.5, 9)]
    assert parsed.rejected.columns == ["line_id", "file_name", "raw_line", "reason"]
    assert parsed.rejected.count() == len(expected) - 1


def test_deduplicate_movies_keeps_last_line_across_files_and_file_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.dat").write_text(
        "".join(f"{i % 3}::Take {i}::Epic\r\n" for i in range(300))
    )
    (tmp_path / "b.dat").write_text('0::"Great" Film, The (1998)\nx::Bad::Epic')
    movies_df = parse_movies(read_lines(spark, str(tmp_path))).accepted
    expected = [
        (0, '"Great" Film, The (1998)', ""),
        (1, "Take 298", "Epic"),
        (2, "Take 299", "Epic"),
    ]
    assert_same_rows(deduplicate_movies(movies_df), expected)


def test_parse_labelled_csv_reports_rejection_reasons(spark):
    long_title = 'a,""' * 20_000
    expected = {
        f'"1",1,2,3,4,"{long_title}","G"': "ok",
        '"2","1",2e0,"",NA,,""': "ok",
        '"3",1,2,3,4,"T"x,"G"': "bad_quoting",
        '"4",1,2,3,4,"T","G': "bad_quoting",
        '"5",1,2,3,4,"T","G",': "field_count",
        "": "field_count",
        '"6",1,2,NaN,4,"T","G"': "bad_number",
        '"7",1,2.5,3,4,"T","G"': "bad_number",
    }
    parsed = parse_labelled_csv(
        make_input_df(
            spark, "saved_split_lines", make_line_rows(['"","userId"', *expected])
        )
    )
    assert dict(parsed.rows.select("raw_line", "status").collect()) == expected
    expected_accepted = [
        (1, 2, 3.0, 4, 'a,"' * 20_000, "G"),
        (1, 2, None, None, "", ""),
    ]
    assert (
        collect_rows(parsed.accepted.drop("line_id", "file_name")) == expected_accepted
    )


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.none() | strategies.text('",\\ \t\r\n#NA\x00\ufeff\u2028影😀'),
        min_size=20,
    )
)
@example(
    [
        None,
        "",
        "NA",
        '""',
        '"',
        "\\",
        " ",
        "\r",
        "\r\n",
        "\n",
        "null",
        "title",
        "x" * 100_000,
    ]
)
def test_csv_round_trip_preserves_text(spark, texts):
    rows = [*zip(texts, reversed(texts)), (None, None)]
    schema = "title string, genres string"
    table = CsvTable(spark, scratch.scratch_folder(spark, "csv"))
    assert_same_rows(
        table.replace(create_small_df(spark, rows, schema).coalesce(2)), rows
    )


@pytest.mark.parametrize("block_size", [archives.BLOCK_SIZE, 7])
def test_archive_lines_are_not_split_at_block_boundaries(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(archives, "BLOCK_SIZE", block_size)
    mixed_endings = b"".join(
        b"x" * length + ending
        for length in range(12)
        for ending in (b"\r\n", b"\r", b"\xe5\xbd\n")
    )
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        duplicate_member_zip = make_zip(
            [("ratings.dat", b"first"), ("ratings.dat", b"second")]
        )
    contents = [
        make_zip(
            [
                ("a/b/ratings.dat", mixed_endings + "影\u2028\x0c".encode()),
                ("movies.dat", b"\n"),
                ("c/movies.dat", b""),
            ]
        ),
        make_zip(
            [
                ("Ratings.dat", b"no"),
                ("ratings.dat.bak", b"no"),
                ("ratings.dat/notes", b"no"),
            ]
        ),
        duplicate_member_zip,
    ]
    expected = brute_force.extract_archive_lines(enumerate(contents))
    assert (0, "movies.dat", 1, "") in expected and (
        2,
        "ratings.dat",
        1,
        "second",
    ) in expected
    assert_same_rows(unpack(spark, *contents).lines(), expected)


@pytest.mark.parametrize("held_bytes", [archives.HELD_BYTES, 0])
def test_archive_is_fully_extracted_or_reported_as_damaged(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(archives, "HELD_BYTES", held_bytes)
    valid_zip = make_zip(
        [("ratings.dat", b"good"), ("movies.dat", b"second"), ("notes.txt", b"third")],
        zipfile.ZIP_STORED,
    )
    contents = [
        None,
        b"not a zip",
        valid_zip[:-9],
        valid_zip.replace(b"second", b"SECOND"),
        valid_zip.replace(b"third", b"THIRD"),
    ]
    unpacked = unpack(spark, *contents)
    assert sorted(row.archive_id for row in unpacked.damaged().collect()) == [
        0,
        1,
        2,
        3,
    ]
    assert_same_rows(
        unpacked.lines(),
        [(4, "ratings.dat", 1, "good"), (4, "movies.dat", 1, "second")],
    )
    assert collect_rows(unpack(spark, valid_zip, members=["notes.txt"]).lines()) == [
        (0, "notes.txt", 1, "third")
    ]


def test_single_byte_corruption_does_not_fail_job(spark):
    valid_zip = make_zip([("ratings.dat", b"1::2::3::4\n" * 20)])
    contents = [
        valid_zip[:i] + bytes([value]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for value in (1, 12, 14, 255)
    ]
    line_counts_df = (
        unpack(spark, *contents).lines().groupBy("archive_id", "raw_line").count()
    )
    assert collect_rows(line_counts_df.drop("archive_id").distinct()) == [
        ("1::2::3::4", 20)
    ]


def test_replay_as_text_files_preserves_lines_and_source_file_names(spark):
    lines = make_line_rows(
        ["\ufeff1::2::3::4", "1::2::3::4\n5::6::3::4", "", " a\r", "1::2::3::4"],
        "a b\n/é.dat",
    )
    assert_same_rows(
        replay.replay_as_text_files(make_input_df(spark, "rating_lines", lines)), lines
    )


def test_schema_validation_reports_all_errors(spark, tmp_path):
    bad_schema_df = create_small_df(
        spark, [], "user_id bigint, movie_id string, rating double"
    )
    bad_schema_df.write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(
        ValueError, match="movie_id should be bigint but is string; rated_at .* absent"
    ):
        Inputs(spark, str(tmp_path)).checked_table("ratings")


def test_split_by_log_time_assigns_each_row_to_exactly_one_batch(spark, awkward_dir):
    feed = Inputs(spark, awkward_dir).table("rating_feed")
    batches = dict(replay.split_by_log_time(feed, 7))
    assert len(batches) == 7
    assert_same_rows(
        [row for batch in batches.values() for row in collect_rows(batch)], feed
    )


def test_folder_listing_handles_special_characters_and_empty_or_missing_directories(
    spark, tmp_path
):
    folder, names = Folder(spark, str(tmp_path)), [
        " a, b",
        "100%25",
        "_write=x@1",
        "line\nbreak",
        "q#?",
    ]
    assert folder.names() == (folder / "absent").names() == []
    for name in names:
        (tmp_path / name).mkdir()
    assert folder.names() == names


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    for write in (table.replace, lambda df: table.append(df, "day 1/*")):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(5, 6), "day 1/*")
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    table.compact()
    table.append(spark.range(2), 0)
    assert table.read().count() == 2


def test_append_cost_is_independent_of_batch_count(spark, tmp_path):
    def measure_filesystem_cost(n_batches):
        table = Table(spark, f"{tmp_path}/{n_batches}")
        listed_entries = []
        original_names = Folder.names
        table.replace(spark.range(1))
        for batch_id in range(1, n_batches):
            for entry in (
                f"000001-full/_write=batch-{batch_id}@0",
                f"_batches/batch-{batch_id}/000001-full@0",
            ):
                (tmp_path / f"{n_batches}/{entry}").mkdir(parents=True)
        with mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as mock_has:
            with mock.patch.object(
                Folder,
                "names",
                lambda folder: listed_entries.extend(original_names(folder))
                or original_names(folder),
            ):
                table.append(spark.range(1), "new")
                table.append(spark.range(1), 2)
        assert table.read().count() == 2
        return mock_has.call_count, len(listed_entries)

    assert measure_filesystem_cost(3) == measure_filesystem_cost(3_000)


def test_readers_see_new_batches_and_compaction_merges_them_into_one_file(
    spark, tmp_path
):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    initial_df = writer.replace(spark.range(1))
    for batch_id in [*range(1, 11), 4]:
        assert reader.exists()
        writer.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(reader.read(), spark.range(11))
    writer.compact()
    assert_same_rows(reader.read(), spark.range(11))
    assert len(reader.read().inputFiles()) == 1
    assert collect_rows(initial_df) == [(0,)] and collect_rows(
        reader.read_batch(4)
    ) == [(4,)]


def test_read_prunes_partitions_and_skips_uncommitted_files(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", partition_by=["period"])
    batches = [
        spark.range(-batch_id, batch_id).selectExpr("id AS period", "2 * id AS value")
        for batch_id in range(4)
    ]
    with fail_before_commit("table", "batch-3"), pytest.raises(Stopped):
        table.append(batches[3], 3)
    uncommitted_files = list(tmp_path.rglob("*.parquet"))
    for batch_id, batch_df in enumerate(batches):
        table.append(batch_df, batch_id)
    assert table.read().count() == 12 and table.read_batch(0).isEmpty()
    for path in [*uncommitted_files, *tmp_path.rglob("period=0/*.parquet")]:
        path.write_text("corrupted for the test")
    filtered_df = table.read().filter(col("period").isin(-1, 2))
    assert uncommitted_files and "PartitionFilters: []" not in get_physical_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, [(-1, -2)] * 3 + [(2, 4)])
    assert table.read().filter("period = 9").isEmpty()


def test_recent_partition_read_cost_is_independent_of_older_batch_count(
    spark, tmp_path
):
    def measure_filesystem_cost(n_batches):
        table = Table(spark, f"{tmp_path}/{n_batches}/table", ["week"])
        listed_entries = []
        original_names = Folder.names
        df = spark.range(-1, 2).selectExpr("id AS week", "2 * id AS value")
        table.replace(df)
        with fail_before_commit("table", "batch-new"), pytest.raises(Stopped):
            table.append(df, "new")
        table.append(df, "new")
        for batch_id in range(5, n_batches):
            (
                tmp_path
                / f"{n_batches}/table/000001-full/week=-{batch_id}/_write=batch-{batch_id}@0"
            ).mkdir(parents=True)
        with mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as mock_has:
            with mock.patch.object(
                Folder,
                "names",
                lambda folder: listed_entries.extend(original_names(folder))
                or original_names(folder),
            ):
                recent_df = table.read_partitions([-1, 1, 1, 2])
        assert_same_rows(recent_df, [(-1, -2), (1, 2)] * 2)
        return mock_has.call_count, len(listed_entries)

    assert measure_filesystem_cost(6) == measure_filesystem_cost(3_000)


@pytest.mark.parametrize("kind", [Table, CsvTable])
def test_partitioned_table_reads_consistently_when_empty_compacted_or_opened_without_partition_columns(
    spark, tmp_path, kind
):
    table = kind(spark, str(tmp_path), ["week", "label"])
    rows = [(1, 7, "a=b/c"), (2, None, "100%"), (3, 7, None)]
    df = create_small_df(spark, rows, "value int, week long, label string")
    assert (
        table.replace(df.limit(0)).isEmpty()
        and table.read_partitions([]).columns == df.columns
    )
    table.append(df, 1)
    table.compact()
    table.append(df.filter("value = 1"), 2)
    assert_same_rows(kind(spark, str(tmp_path)).read(), rows + rows[:1])
    assert_same_rows(table.read_batch(1), rows)
    assert_same_rows(table.read_partitions([7]), rows[::2] + rows[:1])


@pytest.mark.parametrize("pending", [tables.MAX_PENDING_UPSERTS, 1])
def test_upsert_keeps_latest_record_per_key(spark, tmp_path, monkeypatch, pending):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", pending)
    table = KeyedTable(spark, str(tmp_path / "2024-01"), ["a", "b"])
    schema = "value string, a int, b int"
    table.replace(
        create_small_df(spark, [("kept", 1, 1), ("old", 1, 2), ("old", 2, 1)], schema)
    )
    table.upsert(
        create_small_df(spark, [("newer", 1, 2), ("added", 3, 1)], schema), "z"
    )
    table.upsert(create_small_df(spark, [(None, 1, 2)], schema), "a")
    expected = [("kept", 1, 1), (None, 1, 2), ("old", 2, 1), ("added", 3, 1)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(create_small_df(spark, [(1,)], "a int")), expected[:2])
    table.compact()
    assert_same_rows(table.read(), expected)


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark, tmp_path):
    scratch_dir = scratch.scratch_folder(spark, "anything")
    assert scratch_dir.startswith(spark.conf.get(scratch.CHECKPOINT_SETTING, "file://"))
    scratch_root = Path(urlparse(scratch_dir).path).parent
    initial_paths = set(scratch_root.glob("*"))
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scratch.materialize(external_df)
        assert len(set(scratch_root.glob("*")) - initial_paths) == 2
    assert materialized_df.count() == 3
    scratch.release(materialized_df, external_df)
    assert set(scratch_root.glob("*")) == initial_paths and external_df.count() == 3


@pytest.mark.parametrize(
    "query", [accuracy.final_model_rmse, accuracy.holdout_seed_stability]
)
def test_query_cleans_up_scratch_copies_of_ratings(spark, sample_dir, query):
    scratch_root = Path(urlparse(scratch.scratch_folder(spark, "anything")).path).parent
    initial_files = set(scratch_root.rglob("*.parquet"))
    result_df = query(spark, sample_dir)
    assert (
        spark.read.parquet(
            *map(str, set(scratch_root.rglob("*.parquet")) - initial_files)
        ).count()
        == result_df.count()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )

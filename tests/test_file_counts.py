"""Tests for the partitioning and storage of per-file word counts."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hantally import Dictionary
from hantally.jobs.incremental import FileCounts
from hantally.sources.tables import SCHEMAS
from tests.compare import collect_rows
from tests.frames import make_dictionary, make_df, get_physical_plan, get_shuffle_keys

MODIFIED_AT = datetime(2024, 1, 1)


def make_files_df(spark, contents):
    return make_df(
        spark,
        [(path, MODIFIED_AT, content) for path, content in contents.items()],
        SCHEMAS["text_files"],
    )


@pytest.mark.parametrize("n_files", [400, 1200])
def test_partition_count_scales_with_file_count(spark, configure, tmp_path, n_files):
    configure({"spark.hantally.portionBytes": "1000"})
    file_counts = FileCounts(spark, str(tmp_path), Dictionary())
    file_counts.start_from(
        make_files_df(spark, {f"file{n}": b"a b\na" for n in range(n_files)}),
        n_buckets=2,
    )
    part_files = list(tmp_path.glob("*/per_file/*/*.parquet"))
    row_counts = [pq.read_metadata(part).num_rows for part in part_files]
    assert sum(row_counts) == 2 * n_files and max(row_counts) <= 150
    # Each part file name contains the partition ID of the task that wrote it.
    assert len({part.name.split("-")[1] for part in part_files}) == len(part_files)
    assert dict(collect_rows(file_counts.read())) == {"a": 2 * n_files, "b": n_files}


def test_small_files_are_shuffled_once_before_splitting_into_lines(spark, tmp_path):
    files = make_files_df(
        spark, {"lines": b"a b\r\n\na", "unreadable": None, "empty": b"", None: b"c"}
    )
    counts = FileCounts(spark, str(tmp_path), Dictionary())._count(
        files.union(files), n_buckets=2
    )
    _, before_shuffle = get_physical_plan(counts).split("Exchange")
    assert "Generate" not in before_shuffle
    assert Counter(collect_rows(counts.drop("bucket"))) == Counter(
        [("lines", "a", 4), ("lines", "b", 2), (None, "c", 2)]
    )


def test_large_file_is_repartitioned_by_line_and_stored_once(
    spark, configure, tmp_path
):
    configure({"spark.hantally.portionBytes": "1000"})
    file_counts = FileCounts(spark, str(tmp_path), Dictionary())
    files = make_files_df(
        spark, {"large": b"a b\n" * 1000, "small": b"a", "unreadable": None}
    )
    assert "file_path, line_no" in get_shuffle_keys(
        file_counts._count(files, n_buckets=2)
    )
    file_counts.start_from(files, n_buckets=2)
    per_file = sorted(collect_rows(file_counts.store.read("per_file").drop("bucket")))
    assert per_file == [("large", "a", 1000), ("large", "b", 1000), ("small", "a", 1)]
    assert file_counts.apply(
        make_df(
            spark,
            [(1, "large", "put", MODIFIED_AT, b"b c\n" * 500)],
            SCHEMAS["file_changes"],
        )
    )
    assert dict(collect_rows(file_counts.read())) == {"a": 1, "b": 500, "c": 500}


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_edge_case_files_and_duplicate_changes(
    spark, configure, tmp_path, broadcast_limit
):
    configure({"spark.hantally.broadcastLimit": broadcast_limit})
    file_counts = FileCounts(
        spark, str(tmp_path), make_dictionary(spark, stop_words=["the"])
    )
    # The invalid UTF-8 byte is synthetic test data.
    files = make_files_df(
        spark,
        {
            "unreadable": None,
            "empty": b"",
            "damaged": b"a\xffb",
            None: b"the c",
            "twice": b"a",
        },
    )
    file_counts.start_from(
        files.union(make_files_df(spark, {"twice": b"a"})), n_buckets=3
    )
    assert Counter(
        collect_rows(file_counts.store.read("per_file").drop("bucket"))
    ) == Counter(
        [("damaged", "a", 1), ("damaged", "b", 1), (None, "c", 1), ("twice", "a", 2)]
    )
    changes = [
        (1, "damaged", "put", MODIFIED_AT, None),
        (2, "empty", "put", MODIFIED_AT, b"d"),
        (3, "unknown", "delete", MODIFIED_AT, None),
    ]
    assert file_counts.apply(make_df(spark, changes * 2, SCHEMAS["file_changes"]))
    assert dict(collect_rows(file_counts.read())) == {"a": 2, "c": 1, "d": 1}


def test_changes_apply_to_empty_snapshot(spark, tmp_path):
    file_counts = FileCounts(spark, str(tmp_path), Dictionary())
    file_counts.start_from(make_files_df(spark, {}))
    assert collect_rows(file_counts.read()) == []
    assert file_counts.apply(
        make_df(spark, [(1, "new", "put", MODIFIED_AT, b"a")], SCHEMAS["file_changes"])
    )
    assert collect_rows(file_counts.read()) == [("a", 1)]

"""Streaming job tests. The stream restarts after each input batch, so the tests also cover restarts."""

import os
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hantally import Dictionary, streaming
from hantally.plans.inputs import DataFolder
from hantally.sources.tables import SCHEMAS
from tests import naive_reports
from tests.compare import assert_same_rows, read_rows, collect_rows
from tests.frames import make_arrow_table, make_df, get_physical_plan, make_words_df


def make_timestamp(hours, microseconds=0):
    return datetime(2024, 1, 1) + timedelta(hours=hours, microseconds=microseconds)


def make_line(line_id, text, published_at=None, received_at=None, corpus=None):
    return line_id, corpus, published_at, received_at or make_timestamp(0), text


class StreamFeeder:
    def __init__(self, spark, folder, table):
        self.folder, self.table = folder, table
        folder.mkdir()
        self.stream = streaming.stream_table(spark, str(folder), table)

    def deliver(self, *rows):
        temp_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(rows, SCHEMAS[self.table]), temp_path)
        temp_path.rename(self.folder / f"{len(os.listdir(self.folder))}.parquet")

    def run(self, job, *batches):
        for rows in batches:
            self.deliver(*rows)
            job.catch_up(self.stream)
        return collect_rows(job.read())


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path / "inbox", "corpus_lines")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_folder_top_words_counts_each_file_once_regardless_of_age(
    spark, tmp_path, root
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = streaming.FolderTopWords(spark, root, limit=2)
    stream = streaming.stream_text_files(spark, str(input_dir))
    (input_dir / "first.txt").write_bytes(b"a b\r\nb")
    job.catch_up(stream)
    assert collect_rows(job.read()) == [(1, "b", 2), (2, "a", 1)]

    # The invalid UTF-8 byte is synthetic test data.
    for name in ("copy.txt", "ancient.txt"):
        (input_dir / name).write_bytes(b"c\xffc")
    os.utime(input_dir / "ancient.txt", (1000, 1000))
    job.catch_up(stream)
    assert collect_rows(job.read()) == [(1, "c", 4), (2, "b", 2)]


def test_redelivered_lines_are_deduplicated_after_crash(spark, feed, root):
    class CrashAfterCommitJob(streaming.WordCounts):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise RuntimeError("stopped before Spark saved its progress")

    feed.deliver(make_line(1, "a a b"), make_line(1, "a a b"), make_line(2**60, None))
    with pytest.raises(Exception, match="stopped before"):
        CrashAfterCommitJob(spark, root).catch_up(feed.stream)
    counts = feed.run(
        streaming.WordCounts(spark, root),
        [make_line(2**60 + 1, "a a b")],
        [make_line(1, "a a b"), make_line(3, "b")],
    )
    assert_same_rows(counts, [("a", 4, 2), ("b", 3, 3)])
    changes = streaming.WordCounts(spark, root).changes(
        spark.read.parquet(str(feed.folder))
    )
    assert not any(
        operator in get_physical_plan(changes["counts"])
        for operator in ("Python", "Arrow")
    )


def test_single_day_batch_appends_only_to_its_partition(spark, feed, root):
    job = streaming.DailyCounts(spark, root)
    feed.run(
        job,
        [
            make_line(1, "a", make_timestamp(0)),
            make_line(2, "a", make_timestamp(24), make_timestamp(24)),
            make_line(3, "undated"),
        ],
    )
    files_before = {name: set(job.read(name).inputFiles()) for name in job.TABLES}
    feed.run(
        job,
        [
            make_line(4, "a", make_timestamp(25), make_timestamp(25)),
            make_line(5, "undated"),
        ],
    )
    assert all(
        files_before[name] < set(job.read(name).inputFiles()) for name in job.TABLES
    )
    assert [
        path.name for path in Path(root).glob("tables/v00000002/counts/pub_day=*")
    ] == ["pub_day=2024-01-02"]
    assert pq.read_table(f"{root}/tables/v00000002/set_aside")[
        "line_id"
    ].to_pylist() == [5]


def test_daily_counts_quarantines_late_and_undated_lines(spark, feed, root):
    job = streaming.DailyCounts(spark, root)
    counts = feed.run(
        job,
        [
            make_line(1, "a", make_timestamp(240), make_timestamp(230)),
            make_line(2, "a", None),
            make_line(3, "a", make_timestamp(0), make_timestamp(24, microseconds=1)),
        ],
        [
            make_line(4, "a", make_timestamp(0), make_timestamp(24)),
            make_line(4, "a", make_timestamp(0), make_timestamp(24)),
            make_line(5, "a", make_timestamp(241), make_timestamp(241)),
        ],
    )
    assert_same_rows(counts, [(date(2024, 1, 1), "a", 2), (date(2024, 1, 11), "a", 2)])
    assert sorted(collect_rows(job.read("set_aside").select("line_id", "reason"))) == [
        (2, "undated"),
        (3, "late"),
    ]
    assert all("/pub_day=2024-01-" in file for file in job.read().inputFiles())


def test_partial_counts_are_aggregated_and_invalid_rows_quarantined(
    spark, tmp_path, root
):
    job = streaming.PartialCountTotals(spark, root)
    batches = [(7, "a", 2**31), (7, None, 1), (1, "Z", 0)], [
        (3, "a", 1),
        (3, "a", 1),
        (9, "a", -1),
    ]
    totals = StreamFeeder(spark, tmp_path / "inbox", "partial_counts").run(
        job, *batches
    )
    assert_same_rows(totals, [("a", 2**31 + 2, 3, 7), ("Z", 0, 1, 1)])
    assert sorted(collect_rows(job.read("quarantine").select("reason"))) == [
        ("negative_count",),
        ("null_word",),
    ]


def test_out_of_order_line_updates_first_seen_record(spark, feed, root):
    job = streaming.FirstSeenWords(spark, root)
    feed.run(
        job,
        [make_line(5, "a b c", make_timestamp(48), corpus="wire"), make_line(1, "d")],
        [
            make_line(9, "a", make_timestamp(0)),
            make_line(4, "b", make_timestamp(48), corpus="desk"),
            make_line(6, "c", make_timestamp(48)),
        ],
    )
    expected = [
        ("a", make_timestamp(0).date(), 9, None),
        ("b", make_timestamp(48).date(), 4, "desk"),
        ("c", make_timestamp(48).date(), 5, "wire"),
    ]
    assert_same_rows(collect_rows(job.first_days()), expected)


def test_late_mention_merges_two_episodes(spark, feed, root):
    job = streaming.WatchEpisodes(
        spark, root, Dictionary(), make_words_df(spark, ["Ａ", None])
    )
    just_past_gap = make_timestamp(18, microseconds=1)
    episodes = feed.run(
        job,
        [
            make_line(1, "a a b", make_timestamp(0)),
            make_line(2, "a", make_timestamp(12)),
            make_line(3, "a", just_past_gap),
            make_line(4, "a"),
        ],
    )
    assert len(episodes) == 3
    assert_same_rows(
        feed.run(job, [make_line(5, "a", make_timestamp(6))]),
        [
            ("a", make_timestamp(0), make_timestamp(12), 4),
            ("a", just_past_gap, just_past_gap, 1),
        ],
    )


def test_dictionary_edits_apply_to_running_stream(spark, feed, root):
    edits, schema = [], SCHEMAS["dictionary_edits"]
    word_lists = {"lexicon": make_words_df(spark, ["公司"])}
    job = streaming.LiveDictionaryCounts(
        spark, root, word_lists, lambda: make_df(spark, edits, schema)
    )
    with job.running(feed.stream) as query:
        feed.deliver(make_line(1, "上市公司", received_at=make_timestamp(1)))
        query.processAllAvailable()
        edits.append((1, "lexicon", "上市", "add", make_timestamp(3)))
        feed.deliver(
            make_line(2, "上市", received_at=make_timestamp(3)),
            make_line(3, "上市", received_at=make_timestamp(3, microseconds=-1)),
        )
        query.processAllAvailable()
    assert dict(collect_rows(job.read())) == {"公司": 1, "上市": 1, "上": 2, "市": 2}


def test_live_dictionary_counts_match_reference_on_edge_cases(
    spark, feed, root, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    job = streaming.LiveDictionaryCounts(
        spark, root, data.word_lists(), lambda: data.table("dictionary_edits")
    )
    rows = [tuple(row.values()) for row in read_rows(awkward_dir, "corpus_lines")]
    counts = feed.run(job, rows[::2], rows[1::2])
    assert Counter(dict(counts)) == naive_reports.counts_with_live_dictionaries(
        awkward_dir
    )

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hantally import Dictionary, plans
from hantally.jobs import exchange, staged, word_count
from hantally.jobs.dictionaries import DictionaryStore
from hantally.jobs.incremental import CorpusCounts, FileCounts, FrequencyTable
from hantally.operators.saved_runs import audit_runs
from hantally.sources.listings import read_listing
from hantally.sources.sequence_file import read_sequence_counts
from hantally.sources.tables import SCHEMAS
from hantally.sources.versions import VersionedFolder
from tests.compare import assert_same_rows, collect_rows
from tests.frames import (
    make_counts_df,
    make_dictionary,
    make_df,
    make_lines_df,
    read_part_file_lines,
    get_physical_plan,
    make_words_df,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))


def read_saved_rows(path, *columns):
    return sorted(
        zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()), key=repr
    )


class TestTopWords:
    def test_saves_full_ranking_and_returns_top_n(self, spark, tmp_path):
        lines_df = make_lines_df(spark, ["bb aa BB x cc", None])
        output = f"{tmp_path}/out"
        assert collect_rows(
            word_count.top_words(lines_df, output, length=2, limit=2)
        ) == [("bb", 2, 1, 3), ("aa", 1, 2, 3)]
        assert read_part_file_lines(f"{output}/tuple") == ["(bb,2)", "(aa,1)", "(cc,1)"]
        assert read_part_file_lines(f"{output}/colon") == ["bb:2", "aa:1", "cc:1"]
        assert sorted(collect_rows(word_count.read_ranking(spark, output))) == [
            ("aa", 1, 2),
            ("bb", 2, 1),
            ("cc", 1, 3),
        ]

    def test_does_not_overwrite_existing_output(self, spark, tmp_path):
        (tmp_path / "precious").write_text("keep")
        with pytest.raises(FileExistsError):
            word_count.top_words(make_lines_df(spark, ["a"]), str(tmp_path))
        assert [path.name for path in tmp_path.iterdir()] == ["precious"]

    @pytest.mark.parametrize("argument", ["length", "limit"])
    def test_rejects_negative_argument_before_reading_input(self, tmp_path, argument):
        with pytest.raises(ValueError, match=argument):
            word_count.top_words(None, f"{tmp_path}/out", **{argument: -1})


class TestStages:
    @pytest.fixture
    def paths(self, tmp_path):
        (tmp_path / "text").write_text("b a b\nlong")
        return [str(tmp_path / name) for name in ("text", "counts", "ranked")]

    def test_restart_resumes_from_stored_counts(self, spark, paths):
        text_path, counts_path, ranked_path = paths
        staged.run_count_stage(spark, text_path, counts_path)
        Path(text_path).write_text("changed")
        staged.count_and_rank(spark, text_path, counts_path, ranked_path)
        assert read_part_file_lines(ranked_path) == ["2\tb", "1\ta", "1\tlong"]

        with pytest.raises(FileExistsError):
            staged.count_and_rank(spark, text_path, counts_path, ranked_path)
        staged.count_and_rank(spark, text_path, counts_path, f"{ranked_path}-again")
        assert read_part_file_lines(f"{ranked_path}-again") == ["1\tchanged"]

    def test_ignores_partially_written_counts(self, spark, paths):
        text_path, counts_path, ranked_path = paths
        # Simulate the partial output of a run that failed mid-write.
        Path(counts_path, "v00000001").mkdir(parents=True)
        Path(counts_path, "v00000001", "part-r-00000").write_text("cut off")
        staged.count_and_rank(spark, text_path, counts_path, ranked_path)
        assert read_part_file_lines(ranked_path) == ["2\tb", "1\ta", "1\tlong"]

    def test_rerun_replaces_previous_output(self, spark, paths):
        text_path, counts_path, ranked_path = paths
        assert collect_rows(staged.recount_top_words(spark, *paths, length=4)) == [
            ("long", 1, 1)
        ]
        Path(text_path).write_text("next y y")
        assert collect_rows(staged.recount_top_words(spark, *paths, length=4)) == [
            ("next", 1, 1)
        ]
        assert read_part_file_lines(
            VersionedFolder(spark, ranked_path).current().path
        ) == ["2\ty", "1\tnext"]
        assert sorted(collect_rows(read_listing(spark, ranked_path, "tsv"))) == [
            (1, "y", 2),
            (2, "next", 1),
        ]
        assert dict(collect_rows(read_sequence_counts(spark, counts_path))) == {
            "y": 2,
            "next": 1,
        }

    def test_restart_recomputes_counts_when_dictionary_changes(self, spark, paths):
        text_path, counts_path, ranked_path = paths
        Path(text_path).write_text("上市公司")
        staged.run_count_stage(
            spark, text_path, counts_path, make_dictionary(spark, ["公司"])
        )
        staged.count_and_rank(
            spark,
            text_path,
            counts_path,
            ranked_path,
            make_dictionary(spark, ["上市公司"]),
        )
        assert read_part_file_lines(ranked_path) == ["1\t上市公司"]


def test_export_requires_overwrite_to_replace_output(spark, tmp_path):
    output = f"{tmp_path}/export"
    first_export_path = exchange.export_listings(
        make_counts_df(spark, {"old": 1, "two\nlines": 2}), output
    )
    assert read_saved_rows(f"{first_export_path}/unwritable", "word", "cnt") == [
        ("two\nlines", 2)
    ]
    with pytest.raises(FileExistsError):
        exchange.export_listings(make_counts_df(spark, {"new": 1}), output)
    exchange.export_listings(make_counts_df(spark, {"new": 1}), output, overwrite=True)
    assert read_part_file_lines(
        f"{VersionedFolder(spark, output).current().path}/tuple"
    ) == ["(new,1)"]
    assert collect_rows(read_listing(spark, f"{output}/tsv", "tsv")) == [(1, "new", 1)]


@pytest.mark.parametrize(
    ("report", "table", "column", "expected"),
    [
        (
            "merge_partial_counts",
            "quarantine",
            "reason",
            ["empty_word", "negative_count", "null_count", "null_word"],
        ),
        ("sequence_file_round_trip", "overflow", "cnt", [2**31]),
        (
            "parse_saved_listings",
            "quarantine",
            "run_id",
            [10] * 4 + [11] + [4] * 3 + [5] * 9,
        ),
        ("audit_text_files", "quarantine", "status", ["not_utf8"] * 3 + ["unreadable"]),
        (
            "mixed_encoding_word_counts",
            "undecodable",
            "file_path",
            ["/in/a/deep/报告 (8).txt", "/in/b/报告 (7).txt"],
        ),
        (
            "answer_count_requests",
            "rejected",
            "rejection",
            ["bad_length", "bad_limit"] + ["no_input"] * 4,
        ),
        (
            "audit_dictionaries",
            "unit_words.parquet",
            "word",
            sorted("家 元 年 月 日 只 万元 元整 k米".split()),
        ),
    ],
)
def test_side_outputs(spark, awkward_dir, tmp_path, report, table, column, expected):
    getattr(plans, report)(spark, awkward_dir, output=f"{tmp_path}/out")
    assert [
        value for (value,) in read_saved_rows(f"{tmp_path}/out/{table}", column)
    ] == expected


def test_detects_sort_order_across_blocks(spark):
    runs = {1: [9, 8, 8, 7, 1], 2: [1, 1, 2, 2, 3], 3: [9, 8, 9, 8], 4: [5, 5, 5]}
    rows = [
        (run_id, n, "colon", f"w{n}:{cnt}")
        for run_id, counts in runs.items()
        for n, cnt in enumerate(counts)
    ]
    audit_df = audit_runs(
        make_df(spark, rows, SCHEMAS["saved_listings"]), lines_per_block=2
    )
    sort_orders = dict(collect_rows(audit_df.select("run_id", "sort_order")))
    assert sort_orders == {
        1: "descending",
        2: "ascending",
        3: "unsorted",
        4: "descending",
    }


def test_corpus_counts_resume_without_recounting(spark, tmp_path):
    corpora = [None, "", "a", "b"]

    def make_corpus_lines_df(word):
        return make_df(
            spark,
            [(corpus, word) for corpus in corpora] + [("silent", None)],
            "corpus string, text string",
        )

    assert (
        CorpusCounts(spark, str(tmp_path)).count(
            make_corpus_lines_df("early"), Dictionary(), steps=2, stop_after=1
        )
        == 1
    )
    resumed_job = CorpusCounts(spark, str(tmp_path))
    finished = {corpus for (corpus,) in collect_rows(resumed_job.finished())}
    assert None in finished and "b" not in finished

    assert resumed_job.count(make_corpus_lines_df("late"), Dictionary(), steps=2) > 0
    assert resumed_job.count(make_corpus_lines_df("never"), Dictionary()) == 0
    assert_same_rows(
        collect_rows(resumed_job.read()),
        [(name, "early" if name in finished else "late", 1) for name in corpora],
    )
    assert collect_rows(resumed_job.read_corpus(None)) == [("early", 1)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
        resumed_job.read_corpus("b")
    )


def test_incremental_load_is_idempotent(spark, tmp_path):
    table = FrequencyTable(spark, str(tmp_path))
    for is_new in (True, False):
        assert table.start_from(make_counts_df(spark, {"a": 2**31, "B": 0})) == is_new
        assert (
            table.add_load("january", make_lines_df(spark, ["a b"]), Dictionary())
            == is_new
        )
    assert_same_rows(
        collect_rows(table.read()),
        [("a", 2**31, 2**31 + 1), ("B", 0, 0), ("b", None, 1)],
    )


def test_monthly_load_appends_new_lines_and_rejects_backdated_lines(spark, tmp_path):
    def load_and_read_counts(*daily_lines):
        rows = [(datetime(2024, 3, day), text) for day, text in daily_lines]
        table.add_by_month(
            make_df(spark, rows, "received_at timestamp_ntz, text string"), Dictionary()
        )
        return dict(collect_rows(table.read().select("word", "cnt")))

    table = FrequencyTable(spark, str(tmp_path))
    assert load_and_read_counts((1, "a")) == {"a": 1}
    assert (
        load_and_read_counts((1, "a"), (20, "a b"))
        == load_and_read_counts((1, "a"), (20, "a b"))
        == {"a": 2, "b": 1}
    )
    assert load_and_read_counts((25, "c")) == {"a": 2, "b": 1, "c": 1}
    with pytest.raises(ValueError, match="other lines"):
        load_and_read_counts((1, "a"), (10, "backdated"), (20, "a b"))


def test_file_change_reads_only_affected_bucket(spark, tmp_path):
    file_counts = FileCounts(spark, str(tmp_path), Dictionary())
    file_counts.start_from(
        make_df(
            spark,
            [(f"file{n}", MONDAY, b"a") for n in range(40)],
            SCHEMAS["text_files"],
        )
    )
    affected_bucket = (
        file_counts.store.read("per_file").where("file_path = 'file0'").first().bucket
    )
    # Corrupt the other buckets so that reading any of them would fail.
    for part_file in tmp_path.glob("*/per_file/*/*.parquet"):
        if part_file.parent.name != f"bucket={affected_bucket}":
            part_file.write_bytes(b"damaged")
    assert file_counts.apply(
        make_df(spark, [(1, "file0", "put", TUESDAY, b"b")], SCHEMAS["file_changes"])
    )
    assert dict(collect_rows(file_counts.read())) == {"a": 39, "b": 1}


def test_file_counts_handle_late_and_duplicate_changes(spark, tmp_path):
    def make_changes_df(*rows):
        return make_df(spark, rows, SCHEMAS["file_changes"])

    file_counts = FileCounts(spark, str(tmp_path), Dictionary())
    file_counts.start_from(
        make_df(
            spark,
            [("one", MONDAY, b"a b"), ("two", MONDAY, b"b c")],
            SCHEMAS["text_files"],
        )
    )
    upsert_df = make_changes_df((5, "one", "put", TUESDAY, b"b d"))
    assert file_counts.apply(upsert_df)
    assert not file_counts.apply(upsert_df)
    assert not file_counts.apply(make_changes_df((6, "one", "delete", MONDAY, None)))
    assert dict(collect_rows(file_counts.read())) == {"b": 2, "c": 1, "d": 1}
    assert file_counts.apply(make_changes_df((7, "one", "delete", WEDNESDAY, None)))
    assert dict(collect_rows(file_counts.read())) == {"b": 1, "c": 1}


def test_dictionary_store_handles_late_and_duplicate_edits(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path))
    store.start_from({"lexicon": make_words_df(spark, ["公司", "上市"])})
    newer_edits = [
        (2, "lexicon", "上市", "remove", TUESDAY),
        (3, "stop_words", "Ａ", "add", MONDAY),
    ]
    newer_edits.append((4, "x", "y", "add", MONDAY))
    for edits in (newer_edits, [(9, "lexicon", "上市", "add", MONDAY)], newer_edits):
        store.apply(make_df(spark, edits, SCHEMAS["dictionary_edits"]))
        assert_same_rows(
            collect_rows(store.words()),
            [("lexicon", "公司", None), ("stop_words", "a", 3)],
        )
    assert collect_rows(store.invalid_edits().select("edit_id", "reason")) == [
        (4, "unknown_dictionary")
    ]
    assert collect_rows(store.dictionary().entries("lexicon")) == [("公司",)]

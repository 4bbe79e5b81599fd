import shutil

import pyarrow.parquet as pq
import pytest

from hantally.cli import main
from hantally.sources.store import TableStore
from hantally.streaming import (
    DailyCounts,
    LiveDictionaryCounts,
    PartialCountTotals,
    WatchEpisodes,
)
from tests.compare import collect_rows
from tests.frames import read_part_file_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@` to a temporary folder containing a preset and a lexicon."""
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "full.txt").write_text(
        "上市公司\r\n公司 IPO", encoding="utf-8"
    )
    (tmp_path / "words.txt").write_text("\ufeff公司\r\n上市\r\n", encoding="utf-8")

    def run_command(command):
        exit_code = main(
            [argument.replace("@", str(tmp_path)) for argument in command.split()]
        )
        return exit_code, capsys.readouterr().out.split()

    return run_command


def test_rank_reads_default_preset(run, tmp_path):
    assert run(
        "rank --base @/texts --lexicon @/words.txt --output @/out --ascending"
    ) == (0, [])
    assert read_part_file_lines(tmp_path / "out" / "tuple") == [
        "(ipo,1)",
        "(上市,1)",
        "(公司,2)",
    ]


@pytest.mark.parametrize(
    "command",
    [
        "top --input @/texts --output @/out",
        "staged-top --input @/texts --counts @/counts --ranked @/ranked",
        "watch --folder @/texts --state @/state",
    ],
)
def test_top_words_are_printed(run, command):
    assert run(f"{command} --lexicon @/words.txt --limit 2") == (0, ["公司:2", "ipo:1"])


def test_unlimited_ranking_is_saved_but_not_printed(run, tmp_path, caplog):
    assert run(
        "top --input @/texts --output @/out --lexicon @/words.txt --limit 0"
    ) == (0, [])
    assert read_part_file_lines(tmp_path / "out" / "colon") == [
        "公司:2",
        "ipo:1",
        "上市:1",
    ]
    assert f"the whole ranking is in {tmp_path}/out" in caplog.text


def test_staged_rank_fails_if_output_exists(run):
    command = "staged-rank --input @/texts --counts @/counts --ranked @/ranked"
    assert [run(command)[0] for _ in range(2)] == [0, 1]


@pytest.mark.parametrize(
    "arguments", ["--input @/missing", "--input @/texts --limit -1", "--preset news"]
)
def test_failure_exits_with_1_and_writes_no_output(run, tmp_path, arguments):
    assert run(f"top {arguments} --output @/out") == (1, [])
    assert not (tmp_path / "out").exists()


def test_lines_are_loaded_and_counted_as_table(run, tmp_path):
    assert run("load-lines --input @/texts --output @/lines")[0] == 0
    assert (
        run(
            "count-table --parquet @/lines --by line_no --lexicon @/words.txt --output @/counts"
        )[0]
        == 0
    )
    counts = sorted(
        tuple(row.values()) for row in pq.read_table(tmp_path / "counts").to_pylist()
    )
    assert counts == [(1, "上市", 1), (1, "公司", 1), (2, "ipo", 1), (2, "公司", 1)]


def test_report_is_saved(run, tmp_path, awkward_dir):
    assert run(f"report numeral_tokens --data {awkward_dir} --save @/numerals")[0] == 0
    assert "二〇二四" in pq.read_table(tmp_path / "numerals")["word"].to_pylist()


def test_only_reports_that_write_files_accept_output_folder(run, tmp_path, awkward_dir):
    assert (
        run(f"report merge_partial_counts --data {awkward_dir} --output @/merged")[0]
        == 0
    )
    assert sorted(path.name for path in (tmp_path / "merged").iterdir()) == [
        "counts",
        "quarantine",
    ]
    assert (
        run(f"report numeral_tokens --data {awkward_dir} --output @/numerals")[0] == 1
    )


def test_legacy_encoded_files_are_flagged_and_counted(run, tmp_path):
    (tmp_path / "texts" / "old.txt").write_text("上市公司", encoding="gbk")
    assert run("audit-files --input @/texts --output @/audit")[0] == 0
    assert pq.read_table(tmp_path / "audit/quarantine")["file_path"].to_pylist() == [
        f"file:{tmp_path}/texts/old.txt"
    ]
    assert (
        run("count-mixed --input @/texts --lexicon @/words.txt --output @/mixed")[0]
        == 0
    )
    assert {"word": "公司", "cnt": 3, "legacy_cnt": 1} in pq.read_table(
        tmp_path / "mixed/counts"
    ).to_pylist()


@pytest.mark.parametrize(
    ("command", "table", "job", "word"),
    [
        (
            "follow-lines --keep daily --lexicon @/words.txt",
            "corpus_lines",
            DailyCounts,
            "公司",
        ),
        (
            "follow-episodes --lexicon @/words.txt --watch-words @/words.txt",
            "corpus_lines",
            WatchEpisodes,
            "上市",
        ),
        (
            "follow-edits --lexicon @/words.txt --edits @/edits",
            "corpus_lines",
            LiveDictionaryCounts,
            "蓝鲸湾",
        ),
        ("follow-partials", "partial_counts", PartialCountTotals, "大"),
    ],
)
def test_streaming_commands_ingest_feed(
    spark, run, tmp_path, awkward_dir, command, table, job, word
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / "feed")
    shutil.copy(f"{awkward_dir}/dictionary_edits.parquet", tmp_path / "edits")
    assert (
        run(f"{command} --folder @/feed --state @/state --max-batch-bytes 1000000")[0]
        == 0
    )
    stored_df = TableStore(spark, f"{tmp_path}/state/tables", job.TABLES).read(
        next(iter(job.TABLES))
    )
    assert (word,) in collect_rows(stored_df.select("word"))

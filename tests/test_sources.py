from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hantally import merge_counts, read_lines
from hantally.operators.files import audit_files
from hantally.sources import store as store_module
from hantally.sources.listings import read_listing, write_listings, write_single_listing
from hantally.sources.sequence_file import read_sequence_counts, write_sequence_counts
from hantally.sources.storage import get_shared_dir
from hantally.sources.store import TableSpec, TableStore
from hantally.sources.text import read_all_files, read_numbered_lines, resolve_input
from tests import naive
from tests.compare import collect_rows
from tests.frames import make_counts_df, read_part_file_lines


def test_resolves_input_from_path_or_preset():
    assert resolve_input("/some/file", base="/presets") == "/some/file"
    assert resolve_input(base="/presets/") == "/presets/full.txt"
    assert resolve_input(preset="news", base="/presets") == "/presets/news.txt"
    with pytest.raises(ValueError):
        resolve_input()


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "missing.txt"))


def test_handles_line_endings_bom_and_invalid_utf8(spark, tmp_path):
    # The invalid byte sequences are synthetic test data.
    files = {
        "mixed a+b (1).txt": b"a\r\nb\rc\n\nd",
        "marked.txt": "\ufeff\ufeff公\u2028司\n".encode(),
        "only-mark.txt": "\ufeff".encode(),
        "empty.txt": b"",
        "damaged.txt": b"x\xff\xfe\xef\xbf\xbdy\xe5\x85\nz",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines = sorted(
        (Path(path).name, *line)
        for path, *line in collect_rows(read_numbered_lines(spark, str(tmp_path)))
    )
    assert lines == [
        ("damaged.txt", 1, "x\ufffdy\ufffd"),
        ("damaged.txt", 2, "z"),
        ("marked.txt", 1, "\ufeff公\u2028司"),
        *(
            ("mixed a+b (1).txt", line_no, text)
            for line_no, text in enumerate(["a", "b", "c", "", "d"], start=1)
        ),
    ]


def test_audit_includes_zero_byte_files(spark, tmp_path):
    files = {"full a+b 100%.txt": b"text", "空 (1)+%.txt": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    statuses = dict(
        collect_rows(
            audit_files(read_all_files(spark, str(tmp_path))).select(
                "file_path", "status"
            )
        )
    )
    assert statuses == {
        f"file:{tmp_path}/{name}": "ok" if content else "blank"
        for name, content in files.items()
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in "ab":
        (tmp_path / name).write_bytes(b"".join(b"%d\r\n" % i for i in range(1, 1001)))
    lines = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(lines) == 2000 and all(
        line_no == int(text) for _, line_no, text in lines
    )


def test_writes_tuple_colon_and_tsv_layouts(spark, tmp_path):
    counts_df = make_counts_df(spark, {"1,242.18": 1, "公司": 3, "%s": 2**40})
    write_listings(
        counts_df, {layout: f"{tmp_path}/{layout}" for layout in ("tuple", "colon")}
    )
    write_single_listing(counts_df.repartition(3), f"{tmp_path}/tsv")
    assert read_part_file_lines(tmp_path / "tuple") == [
        "(%s,1099511627776)",
        "(公司,3)",
        "(1,242.18,1)",
    ]
    assert read_part_file_lines(tmp_path / "colon") == [
        "%s:1099511627776",
        "公司:3",
        "1,242.18:1",
    ]
    assert read_part_file_lines(tmp_path / "tsv") == [
        "1099511627776\t%s",
        "3\t公司",
        "1\t1,242.18",
    ]
    assert len(list(tmp_path.glob("tsv/part-*"))) == 1


def test_reads_multi_file_listing_in_rank_order(spark, tmp_path, as_if_large):
    counts = {f"w,{i}": i % 7 for i in range(500)} | {"\ufffd\ufffd": 3}
    write_listings(make_counts_df(spark, counts), {"tuple": f"{tmp_path}/list"})
    assert len(list(tmp_path.glob("list/part-*"))) > 1
    expected = [(rank, *row) for rank, row in enumerate(naive.ranked(counts), start=1)]
    assert (
        sorted(collect_rows(read_listing(spark, f"{tmp_path}/list", "tuple")))
        == expected
    )


def test_single_file_listing_preserves_global_sort_order(spark, tmp_path, as_if_large):
    counts = {f"w{i}": i % 7 for i in range(500)}
    write_single_listing(make_counts_df(spark, counts), f"{tmp_path}/list")
    assert len(list(tmp_path.glob("list/part-*"))) == 1
    assert read_part_file_lines(tmp_path / "list") == [
        f"{cnt}\t{word}" for word, cnt in naive.ranked(counts)
    ]


@pytest.mark.parametrize("counts", [{}, {"公司": 2**31 - 1, " Ａ\n𠮟": 0, "1,2": 5}])
def test_sequence_file_round_trip(spark, tmp_path, counts):
    write_sequence_counts(
        make_counts_df(spark, counts).repartition(2), f"{tmp_path}/counts"
    )
    assert (
        dict(collect_rows(read_sequence_counts(spark, f"{tmp_path}/counts"))) == counts
    )
    for part_file in tmp_path.glob("counts/part-*"):
        assert part_file.read_bytes().startswith(
            b"SEQ\x06\x19org.apache.hadoop.io.Text org.apache.hadoop.io.IntWritable"
        )


def test_sequence_file_write_fails_on_int32_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit 32 bits"):
        write_sequence_counts(
            make_counts_df(spark, {"big": 2**31}), f"{tmp_path}/counts"
        )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


class TestTableStore:
    SCHEMA = "word string, cnt bigint"
    TABLES = {"totals": TableSpec(SCHEMA, merge_counts), "log": TableSpec(SCHEMA)}

    @pytest.fixture
    def store(self, spark, tmp_path):
        return TableStore(spark, str(tmp_path), self.TABLES)

    def test_ignores_replayed_commit(self, spark, store):
        changes = {"totals": make_counts_df(spark, {"a": 1})}
        assert collect_rows(store.read("totals")) == []
        assert [
            store.commit(changes, "feed", batch_id) for batch_id in (0, 1, 1, 0)
        ] == [True, True, False, False]
        assert collect_rows(store.read("totals")) == [("a", 2)]
        assert store.superseded_versions() == []

    def test_failed_commit_leaves_all_tables_unchanged(self, spark, store):
        counts_df = make_counts_df(spark, {"a": 1})
        store.commit({"totals": counts_df, "log": counts_df}, "feed", 0)
        failing_df = spark.range(1).select(
            F.raise_error("lost").cast("string").alias("word"), F.col("id").alias("cnt")
        )
        with pytest.raises(Exception, match="lost"):
            store.commit({"totals": counts_df, "log": failing_df}, "feed", 1)
        assert collect_rows(store.read("totals")) == [("a", 1)]

        assert store.commit({"totals": counts_df, "log": counts_df}, "feed", 1)
        assert collect_rows(store.read("totals")) == [("a", 2)]
        assert collect_rows(store.read("log")) == [("a", 1)] * 2

    def test_commit_does_not_overwrite_concurrent_commit(self, spark, store, tmp_path):
        def merge_with_concurrent_commit(df):
            store.commit({"totals": make_counts_df(spark, {"fast": 1})}, "other feed")
            return merge_counts(df)

        slow_writer = TableStore(
            spark,
            str(tmp_path),
            {"log": TableSpec(self.SCHEMA, merge_with_concurrent_commit)},
        )
        with pytest.raises(RuntimeError, match="another writer"):
            slow_writer.commit({"log": make_counts_df(spark, {"slow": 1})}, "feed")
        assert collect_rows(store.read("totals")) == [("fast", 1)]
        assert collect_rows(store.read("log")) == []

    def test_compacts_only_when_max_parts_is_reached(self, spark, store, monkeypatch):
        monkeypatch.setattr(store_module, "MAX_PARTS", 3)
        part_counts = []
        for batch_id in range(5):
            store.commit({"totals": make_counts_df(spark, {"a": 1})}, "feed", batch_id)
            assert collect_rows(store.read("totals")) == [("a", batch_id + 1)]
            part_counts.append(
                len({Path(file).parent for file in store.read("totals").inputFiles()})
            )
        assert part_counts == [1, 2, 1, 2, 1]
        assert [Path(path).name for path in store.superseded_versions()] == [
            f"v0000000{n}" for n in range(1, 5)
        ]

    def test_compaction_skips_other_partitions_and_larger_size_tiers(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(store_module, "MAX_PARTS", 3)
        monkeypatch.setattr(store_module, "_SMALLEST_TIER_BYTES", 2000)
        store = TableStore(
            spark,
            str(tmp_path),
            {"log": TableSpec("id bigint, day int", partition_by="day")},
        )
        store.commit(
            {"log": spark.range(20_000).selectExpr("id", "if(id = 0, 1, 2) AS day")},
            "history",
        )
        initial_files = set(store.read("log").inputFiles())
        for batch_id in range(3):
            store.commit(
                {"log": spark.range(1).selectExpr("id", "2 AS day")}, "feed", batch_id
            )
        current_files = set(store.read("log").inputFiles())
        assert initial_files < current_files and len(current_files - initial_files) == 1
        assert dict(collect_rows(store.read("log").groupBy("day").count())) == {
            1: 1,
            2: 20_002,
        }

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hantally.llm.fingerprints import compare_fingerprints, compare_versions
from tests.frames import make_df, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_texts,
    with_conflicting_columns,
)


def digests(text):
    lines = filter(None, (text or "").replace("\r", "\n").split("\n"))
    return {
        (xxh64_intdigest(line.encode(), 42) + 2**63) % 2**64 - 2**63 for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_text_pairs(spark, pairs, **options):
    pairs_df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id bigint, old string, new string",
    )
    return compare_versions(
        with_conflicting_columns(pairs_df, "fingerprint", "change"),
        "old",
        {"change": "new"},
        **options,
    )


@pytest.mark.parametrize("width", [1, 16])
def test_peeling_recovers_exact_paragraph_diff(spark, width):
    texts = [*EDGE_CASE_TEXTS, *random_texts(150, [*"abcd\n\n", "\r\n"], 200)]
    pairs = list(zip(texts, texts[1:]))
    for (old, new), row in zip(
        pairs,
        collect_sorted_by_id(compare_text_pairs(spark, pairs, width=width)),
        strict=True,
    ):
        old = digests(old)
        new = digests(new)
        change = row["change"]
        assert (change["removed"], change["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert change["likeness"] == pytest.approx(
            2 * len(old & new) / (len(old) + len(new)) if old | new else 1
        )
        assert (row["fingerprint"] == change["fingerprint"]) == (old == new)


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 20_001))),
        (long_text, make_paragraphs(range(5000, 25_000))),
    ]
    small_diff, large_diff = collect_sorted_by_id(compare_text_pairs(spark, pairs))
    assert small_diff["fingerprint"].count(",") == 47
    assert (
        small_diff["change"]["n_cells"],
        len(small_diff["change"]["removed"]),
        len(small_diff["change"]["added"]),
    ) == (48, 2, 1)
    assert 10_000 < large_diff["change"]["n_cells"] < 60_000
    assert large_diff["change"]["likeness"] == 0.75


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    old_text = make_paragraphs(range(1000))
    fingerprints_df = compare_text_pairs(
        spark,
        [
            (old_text, make_paragraphs(range(3, 1002))),
            (old_text, make_paragraphs(range(500))),
            (None, ""),
        ],
    )
    diff_col = compare_fingerprints(
        F.col("fingerprint"), F.col("change.fingerprint")
    ).alias("found")
    assert [
        row["found"]
        for row in collect_sorted_by_id(fingerprints_df.select("doc_id", diff_col))
    ] == [
        {
            "removed": sorted(digests(make_paragraphs(range(3)))),
            "added": sorted(digests(make_paragraphs([1000, 1001]))),
        },
        None,
        {"removed": [], "added": []},
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert compare_text_pairs(spark, []).collect() == []


def test_comparison_uses_no_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        compare_versions(
            spark.read.parquet(f"{sample_dir}/documents.parquet"),
            "text",
            {"to": "source"},
        )
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))

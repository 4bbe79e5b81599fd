"""Compare n-gram counting in packed blocks with brute-force counts."""

import random
import re
from collections import Counter

import pytest

from hantally.operators import blocks, grams
from tests.compare import collect_rows
from tests.frames import make_lines_df, get_shuffle_keys

_RNG = random.Random(0)
TEXTS = [
    "".join(_RNG.choices("一乙鿿，a𠀀", [20, 6, 4, 1, 1, 1], k=_RNG.randrange(40)))
    for _ in range(400)
]
CHINESE_RUNS = [run for text in TEXTS for run in re.findall("[一-鿿]+", text)]


@pytest.mark.parametrize(
    ("keys_per_bucket", "shuffles"), [(10**6, ["bucket"]), (50, ["gram", "bucket"])]
)
def test_frequent_ngrams_are_exact_and_shuffled_once_unless_buckets_overflow(
    spark, monkeypatch, keys_per_bucket, shuffles
):
    monkeypatch.setattr(blocks, "KEYS_PER_BUCKET", keys_per_bucket)
    counts = Counter(
        run[i : i + size]
        for run in CHINESE_RUNS
        for size in range(5, 17)
        for i in range(len(run) - size + 1)
    )
    result = grams.find_frequent_ngrams(
        make_lines_df(spark, [*TEXTS, None]), 5, 16, min_count=10
    )
    assert get_shuffle_keys(result) == shuffles
    assert sorted(collect_rows(result)) == sorted(
        item for item in counts.items() if item[1] >= 10
    )


@pytest.mark.parametrize("texts", [[], [None, "", "latin", "甲乙"]])
def test_text_without_long_runs_has_no_frequent_ngrams(spark, texts):
    assert (
        collect_rows(
            grams.find_frequent_ngrams(make_lines_df(spark, texts), 5, 16, min_count=1)
        )
        == []
    )

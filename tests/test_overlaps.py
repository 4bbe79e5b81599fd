"""Compare operators on related tokens with brute-force results, using text that covers every kind of token overlap."""

import math
import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from hantally import Dictionary, plans
from hantally.operators import coverage
from hantally.operators.itemsets import find_frequent_itemsets
from tests import naive
from tests.awkward import make_random_case
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_dictionary, make_lines_df, get_physical_plan


class OverlapCase:
    def __init__(self, spark, seed):
        texts, *word_lists = make_random_case(seed)
        lines_df = make_lines_df(spark, [*texts, None])
        self.lines = lines_df.unionByName(lines_df.where("line_id < 10"))
        self.texts = [naive.normalize(text) for text in texts + texts[:10]]
        self.dictionary = make_dictionary(spark, *word_lists)
        self.splitter = naive.ReferenceTokenizer(*word_lists)

    def run(self, operator):
        return collect_rows(operator(self.lines, self.dictionary))

    def placed(self, text):
        return [
            (start, start + len(word), word)
            for start, word in self.splitter.tokens(text)
        ]


@pytest.fixture(scope="module", params=[10, 11])
def case(spark, request):
    return OverlapCase(spark, request.param)


def test_uncovered_characters(case):
    total, uncovered = Counter(), Counter()
    for text in case.texts:
        covered = {
            index
            for start, end in case.splitter.spans(text)
            for index in range(start, end)
        }
        total.update(text)
        uncovered.update(
            char
            for index, char in enumerate(text)
            if naive.is_han(char) and index not in covered
        )
    assert_same_rows(
        case.run(coverage.count_uncovered),
        [(char, cnt, total[char]) for char, cnt in uncovered.items()],
    )


def test_line_with_thousands_of_frequent_words_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)][:2100]
    triples = [words[i : i + 3] for i in range(0, len(words), 3)]
    lines_df = make_lines_df(spark, [" ".join(words), *map(" ".join, triples)])
    itemsets = [
        (*itemset, "")[:3]
        for triple in triples
        for size in (2, 3)
        for itemset in combinations(triple, size)
    ]
    assert_same_rows(
        collect_rows(find_frequent_itemsets(lines_df, Dictionary(), min_lines=2)),
        [(*itemset, 2, 2 / 701) for itemset in itemsets],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(2)
    words = [
        "".join(letters) for size in (2, 3) for letters in product("abcd", repeat=size)
    ]
    baskets = [
        {"zz", *rng.choices(words, [1 / (rank + 1) for rank in range(len(words))], k=6)}
        for _ in range(2000)
    ]
    baskets += [set(words)] * 3
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (*(*itemset, "")[:3], n_lines, n_lines / len(baskets))
        for itemset, n_lines in support_counts.items()
        if n_lines >= math.ceil(len(baskets) / 20)
        and not any(a in b or b in a for a, b in combinations(itemset, 2))
    ]
    assert {bool(row[2]) for row in expected} == {True, False}
    lines_df = make_lines_df(spark, [*map(" ".join, baskets), None, "x"])
    assert_same_rows(
        collect_rows(
            find_frequent_itemsets(
                lines_df.unionByName(lines_df), Dictionary(), one_in=20
            )
        ),
        expected,
    )


def test_concordance_filters_lines_before_shuffle(spark, awkward_dir):
    pre_shuffle_plan = get_physical_plan(
        plans.watch_word_concordance(spark, awkward_dir)
    ).split("hashpartitioning(line_id")[1]
    assert re.search(r"Filter \(?exists\(", pre_shuffle_plan.split("FileScan")[0])

import random
from collections import Counter
from itertools import combinations

from hantally.operators.itemsets import find_frequent_pairs
from tests.compare import collect_rows
from tests.frames import make_df, get_shuffle_keys


def test_frequent_pairs_are_exact_across_basket_sizes_without_per_pair_shuffle(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample(range(100), size))
        for size in (1, 2, 31, 32, 33, 64, 65, 90)
        for _ in range(3)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    result = find_frequent_pairs(
        make_df(spark, list(enumerate(baskets)), "line_id bigint, ids array<int>"),
        needed=6,
    )
    assert "a, b" not in get_shuffle_keys(result)
    assert sorted(collect_rows(result)) == sorted(
        (*pair, n_lines) for pair, n_lines in pair_counts.items() if n_lines >= 6
    )

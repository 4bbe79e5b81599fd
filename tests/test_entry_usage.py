from hantally.operators.coverage import compute_entry_usage
from tests.compare import collect_rows
from tests.frames import make_dictionary, make_lines_df, get_repartition_counts


def test_partition_count_scales_with_input_size(spark, n_portions):
    lines = make_lines_df(spark, ["甲乙 ab " * 10] * n_portions).selectExpr(
        "*", "timestamp(NULL) AS published_at"
    )
    usage = compute_entry_usage(lines, make_dictionary(spark, ["甲乙", "丙"]))
    assert get_repartition_counts(usage) == [n_portions]
    assert sorted(collect_rows(usage)) == [
        ("丙", 0, 0, None),
        ("甲乙", 10 * n_portions, n_portions, None),
    ]

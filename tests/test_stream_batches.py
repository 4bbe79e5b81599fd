from hantally.streaming import WordCounts
from tests.compare import collect_rows
from tests.frames import make_lines_df, get_repartition_counts


def test_partition_count_scales_with_batch_size(spark, n_portions, tmp_path):
    job = WordCounts(spark, str(tmp_path))
    batch_df = make_lines_df(spark, ["abcd " * 20] * n_portions)
    job.apply_batch(batch_df.where("line_id = 0"), 0)
    counts_df = job.changes(batch_df)["counts"]
    assert get_repartition_counts(counts_df) == [n_portions]
    assert collect_rows(counts_df) == [("abcd", 20 * (n_portions - 1), n_portions - 1)]

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hantally import (
    Dictionary,
    drop_blank,
    summarize,
    to_lines,
    tokenize,
    top_n,
    word_frequencies,
)
from hantally.functions.text import normalize_width, lowercase, normalize
from hantally.operators.cursors import WINDOW_COL, explode_cursors
from hantally.sources.tables import read_table
from tests import naive
from tests.awkward import (
    LEXICON,
    EDGE_CASE_ENTRIES,
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    UNIT_WORDS,
    make_random_case,
)
from tests.compare import collect_rows
from tests.frames import (
    make_dictionary,
    make_lines_df,
    get_physical_plan,
    get_shuffle_keys,
    make_words_df,
)

EXPECTED_TOKENS_BY_TEXT = {
    "股份有限公司公告": "股份有限公司 股份有限 股份 有限公司 有限 限 公司公告 公司 公告",
    "10家公司的A股上市": "10 家 家公 公司 a股 上市",
    "上市公司2016年一季度3.75亿元": "上市公司 上市 公司 2016 年 一季度 季度 3.75 亿元 亿 元",
    "C919 P2P TFT-LCD Inc.": "c919 c 919 p2p p p tft-lcd tft lcd inc. inc",
    "1,242.18": "1,242.18 242.18",
    "二十八只，二十只": "二十八 二十 只 二十 只",
    "Ａ股涨": "a股 涨",
    "": "",
    " \t": "",
    None: "",
    "，。！": "",
}


@pytest.fixture(scope="module")
def dictionary(spark):
    return make_dictionary(spark, LEXICON, UNIT_WORDS, STOP_WORDS)


def assert_tokens_match_brute_force(spark, texts, *word_lists):
    prepared_dictionary = (
        make_dictionary(spark, *word_lists) if word_lists else Dictionary()
    )
    reference_tokenizer = naive.ReferenceTokenizer(*word_lists)
    expected = [
        (line_id, *token)
        for line_id, text in enumerate(texts)
        for token in reference_tokenizer.tokens(text)
    ]
    assert (
        sorted(
            collect_rows(
                tokenize(
                    make_lines_df(spark, texts),
                    prepared_dictionary,
                    ["line_id"],
                    positions=True,
                )
            )
        )
        == expected
    )


def test_tokenizes_examples(spark, dictionary):
    tokens = collect_rows(
        tokenize(
            make_lines_df(spark, EXPECTED_TOKENS_BY_TEXT), dictionary, keep=["line_id"]
        )
    )
    expected = [
        (line_id, word)
        for line_id, words in enumerate(EXPECTED_TOKENS_BY_TEXT.values())
        for word in words.split()
    ]
    assert Counter(tokens) == Counter(expected)


def test_summarize_and_top_n_on_examples(spark, dictionary):
    counts_df = word_frequencies(
        make_lines_df(spark, EXPECTED_TOKENS_BY_TEXT), dictionary
    )
    assert collect_rows(summarize(counts_df)) == [(46, 39)]
    assert collect_rows(summarize(counts_df, length=2)) == [(46, 11)]
    assert collect_rows(top_n(counts_df, 3)) == [
        ("公司", 3, 1),
        ("a股", 2, 2),
        ("p", 2, 3),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_random_text_matches_reference(spark, seed):
    assert_tokens_match_brute_force(spark, *make_random_case(seed))


def test_random_text_matches_reference_when_dictionary_exceeds_broadcast_limit(
    spark, as_if_large
):
    texts, *word_lists = make_random_case(3)
    assert "Broadcast" not in get_physical_plan(
        tokenize(make_lines_df(spark, texts), make_dictionary(spark, *word_lists))
    )
    assert_tokens_match_brute_force(spark, texts, *word_lists)


def test_small_tables_of_large_dictionary_are_still_broadcast(spark, configure):
    configure({"spark.hantally.broadcastLimit": "1500"})
    plan = get_physical_plan(
        tokenize(
            make_lines_df(spark, EXPECTED_TOKENS_BY_TEXT),
            make_dictionary(spark, LEXICON, UNIT_WORDS, STOP_WORDS),
        )
    )
    assert plan.count("SortMergeJoin") == plan.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize(
    "word_lists", [(), ([], [], []), (["ipo", None], [], ["甲", "a"])]
)
def test_tokenizes_without_usable_dictionary_entries(spark, word_lists):
    assert_tokens_match_brute_force(
        spark, make_random_case(4)[0] + EDGE_CASE_TEXTS, *word_lists
    )


def test_edge_case_texts_and_entries_match_reference(spark):
    assert_tokens_match_brute_force(
        spark,
        EDGE_CASE_TEXTS,
        LEXICON + EDGE_CASE_ENTRIES,
        UNIT_WORDS + EDGE_CASE_ENTRIES,
        STOP_WORDS,
    )


def test_very_long_texts_are_tokenized_without_truncation(spark):
    texts = [
        "股份有限公司x" * 30_000,
        "1," * 100_000,
        "1." * 100_000 + "a",
        "a" * 500_000 + "股",
        "十" * 200_000 + "只",
    ]
    assert_tokens_match_brute_force(spark, texts, LEXICON, UNIT_WORDS, [])


def test_entries_have_no_length_limit(spark):
    entry = "".join(chr(0x5000 + offset) for offset in range(300))
    assert_tokens_match_brute_force(
        spark, ["公司" * 200 + entry * 3, entry[:-1]], [entry, "公司"], [], []
    )


def test_oversized_entry_adds_no_overhead_to_unrelated_lines(spark, dictionary):
    entry = "".join(chr(0x5000 + offset) for offset in range(10_000))
    extended_dictionary = make_dictionary(
        spark, [*LEXICON, entry], UNIT_WORDS, STOP_WORDS
    )
    assert sum(extended_dictionary.part_bytes.values()) < 3 << 20
    texts = ["股份有限公司" * 3000, f"公司{entry}上市", entry[:-1] + "上市"]
    assert "SortMergeJoin" not in get_physical_plan(
        tokenize(make_lines_df(spark, texts), extended_dictionary)
    )

    def get_max_window_bytes(reach):
        return (
            explode_cursors(make_lines_df(spark, texts[:1]), F.col("text"), reach)
            .agg(F.max(F.length(WINDOW_COL)))
            .first()[0]
        )

    assert get_max_window_bytes(extended_dictionary.reach) == get_max_window_bytes(
        dictionary.reach
    )
    assert_tokens_match_brute_force(
        spark, texts, [*LEXICON, entry], UNIT_WORDS, STOP_WORDS
    )


def test_matches_many_oversized_entries(spark):
    text = "".join(chr(0x5000 + offset) for offset in range(400))
    assert_tokens_match_brute_force(
        spark,
        [text, text[5:40], "涨"],
        [text[start : start + 40] for start in range(300)],
        [],
        [],
    )


def test_shuffled_dictionary_join_has_no_null_keys(spark, as_if_large, dictionary):
    shuffle_keys = get_shuffle_keys(
        tokenize(make_lines_df(spark, EXPECTED_TOKENS_BY_TEXT), dictionary)
    )
    assert shuffle_keys and not any("null" in key for key in shuffle_keys)


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 1), (2, None), (3, 3), (4, 9), (6, None)]
)
def test_length_bounds_are_equivalent_to_filtering_tokens(spark, shortest, longest):
    texts, *word_lists = make_random_case(5)
    reference_tokenizer = naive.ReferenceTokenizer(*word_lists)
    allowed_lengths = range(shortest, (longest or 1000) + 1)
    all_tokens = [
        (line_id, *token)
        for line_id, text in enumerate(texts)
        for token in reference_tokenizer.tokens(text)
    ]
    tokens_df = tokenize(
        make_lines_df(spark, texts),
        make_dictionary(spark, *word_lists),
        ["line_id"],
        True,
        shortest,
        longest,
    )
    assert sorted(collect_rows(tokens_df)) == [
        token for token in all_tokens if len(token[-1]) in allowed_lengths
    ]


@pytest.mark.parametrize("n_splits", [1, 30])
def test_compound_entries_are_not_keyed_on_shared_word(spark, n_splits):
    compounds = [
        pattern.format(chr(0x5000 + offset))
        for offset in range(200)
        for pattern in ("公司{}", "{}公司")
    ]
    dictionary = Dictionary.of(
        make_words_df(spark, ["公司"] * 200 + compounds).repartition(n_splits)
    )
    shared_key_df = dictionary.words.where(
        "substring(entry, anchor + 1, 2) = '公司' OR first_own < last_own"
    )
    assert collect_rows(shared_key_df.select("entry")) == [("公司",)]
    text = "".join(compounds[::7]) + "公司涨"
    counts_df = word_frequencies(make_lines_df(spark, [text]), dictionary)
    assert dict(collect_rows(counts_df)) == naive.ReferenceTokenizer(
        ["公司", *compounds]
    ).count([text])


def test_code_point_hashes_have_no_collisions(spark):
    hashes_df = spark.range(0x110000).selectExpr("hash(unhex(lpad(hex(id), 8, '0')))")
    assert hashes_df.distinct().count() == 0x110000


@pytest.mark.parametrize("positions", [False, True])
def test_codegen_method_size_stays_below_jit_limit(
    spark, awkward_dir, dictionary, configure, positions
):
    configure({"spark.sql.adaptive.enabled": "false"})
    tokens_df = tokenize(
        read_table(spark, awkward_dir, "corpus_lines"),
        dictionary,
        ["line_id", "corpus"],
        positions,
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(tokens_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_normalizes_width_and_case(spark):
    texts = ["Ａｂ\u3000１！～", "İΟΔΟΣ Ж", "｟ｸ\xa0"]
    result_df = make_lines_df(spark, texts).select(
        normalize_width("text"), lowercase("text"), normalize(normalize("text"))
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 3
    assert collect_rows(result_df) == [
        ("Ab 1!~", "ａｂ\u3000１！～", "ab 1!~"),
        ("İΟΔΟΣ Ж", "i\u0307οδος ж", "i\u0307οδος ж"),
        ("｟ｸ\xa0",) * 3,
    ]


def test_drops_blank_lines_and_splits_on_line_breaks(spark):
    assert drop_blank(make_lines_df(spark, EXPECTED_TOKENS_BY_TEXT)).count() == 8
    lines_df = to_lines(make_lines_df(spark, ["a\r\nb\rc\n\nd", None]), "text")
    assert collect_rows(lines_df) == [("a",), ("b",), ("c",), ("",), ("d",)]


def test_word_frequencies_uses_single_pruned_scan_and_shuffles_only_partial_counts(
    spark, awkward_dir, dictionary
):
    counts_df = word_frequencies(
        read_table(spark, awkward_dir, "corpus_lines").where(F.col("line_id") > 0),
        dictionary,
    )
    plan = get_physical_plan(counts_df)
    assert get_shuffle_keys(counts_df) == ["word"]
    assert plan.count("FileScan") == plan.count("translate(") == 1
    assert (
        "struct<line_id:bigint,text:string>" in plan
        and "GreaterThan(line_id,0)" in plan
    )
    assert "partial_count" in plan and "Python" not in plan

"""Test helpers for building small document DataFrames. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.frames import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Hello, World. Hello,  world.\n\nHELLO\tworld ",
    "Hello, World. Hello,  world.\n\nHELLO\tworld ",
    "  leading and trailing  ",
    "it's we'll they've 'quoted' a.b,c",
    "Ünïcödé ÉTÉ İstanbul straße ﬁne ＦＵＬＬ ①",
    "中文没有空格，但是有标点。😀𝒳 é",
    "no-break  space  x 　 y \n\u0085z \x1c w",
    "nul\x00byte \x01 and ▁ mark ▁",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>y",
    "12345 67.89 !!! ???",
    "z" * 20_000,
    "many short words\n" * 8000,
]


def make_docs_df(spark, texts, doc_ids=None):
    """Create a DataFrame of documents. `doc_id` defaults to a sequence starting at 0."""
    return make_df(
        spark,
        list(zip(range(len(texts)) if doc_ids is None else doc_ids, texts)),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(docs_df, *extra_names):
    """Add dummy columns named `extra_names`, plus others likely to collide with an operator's internal columns."""
    internal_names = (
        "key",
        "row",
        "word",
        "place",
        "rank",
        "node",
        "digest",
        "content",
        "range_no",
        "row_no",
        "a.b",
    )
    return docs_df.withColumns(
        {name: F.lit("unrelated") for name in (*internal_names, *extra_names)}
    )


def collect_sorted_by_id(df):
    """Collect the rows as dicts, sorted by `doc_id` with nulls last."""
    return df.orderBy(F.asc_nulls_last("doc_id")).toArrow().to_pylist()


def random_texts(n_texts, fragments, max_fragments=40, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(n_texts)
    ]


def random_prose(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["an", "er", "in", "on", "st", "th", "re"], k=4))
        for _ in range(n_words)
    )

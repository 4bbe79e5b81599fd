"""Test helpers for building small DataFrames and inspecting query plans and output files."""

import contextlib
import io
import re
from pathlib import Path

import pyarrow as pa

from hantally import Dictionary

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_lines_df(spark, texts):
    """Create a DataFrame of texts with a sequential `line_id` starting at 0."""
    return make_df(spark, list(enumerate(texts)), "line_id bigint, text string")


def make_words_df(spark, words):
    return make_df(spark, [(word,) for word in words], "word string")


def make_counts_df(spark, counts):
    return make_df(spark, list(dict(counts).items()), "word string, cnt bigint")


def make_dictionary(spark, lexicon=(), unit_words=(), stop_words=()):
    return Dictionary.of(
        *(make_words_df(spark, words) for words in (lexicon, unit_words, stop_words))
    )


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text, before adaptive query execution (AQE) changes it."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_shuffle_keys(df):
    """Return the partition keys of each hash shuffle in the plan, outermost first."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def get_repartition_counts(df):
    """Return the partition count of each fixed-size repartition by `line_id`, which AQE does not coalesce."""
    return list(
        map(
            int,
            re.findall(
                r"hashpartitioning\(line_id#\d+L, (\d+)\), REPARTITION_BY_NUM",
                get_physical_plan(df),
            ),
        )
    )


def read_part_file_lines(directory):
    """Read the lines of all part files in a directory, in filename order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(directory).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )

"""Word-frequency analytics for Chinese and mixed-script text on Apache Spark."""

import sys

from pyspark import cloudpickle

from hantally.operators.counts import (
    count_words,
    invert,
    merge_counts,
    summarize,
    with_length,
    word_frequencies,
)
from hantally.operators.dictionary import Dictionary
from hantally.operators.lines import drop_blank, to_lines
from hantally.operators.ranking import sort_counts, top_n
from hantally.operators.tokens import tokenize
from hantally.session import get_session
from hantally.sources.text import read_lines

# Pickle the few helpers used in Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Dictionary",
    "count_words",
    "drop_blank",
    "get_session",
    "invert",
    "merge_counts",
    "read_lines",
    "sort_counts",
    "summarize",
    "to_lines",
    "tokenize",
    "top_n",
    "with_length",
    "word_frequencies",
]

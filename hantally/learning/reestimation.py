"""Estimate non-overlapping word counts from unlabelled text by expectation-maximization (EM) of a unigram model.

A piece is a Han character or an all-Han lexicon word. Each iteration weights the possible segmentations
of every run of Han text by their probability and recomputes the expected piece counts.

A gap that no piece spans is a boundary in every segmentation, so its two sides are independent. Runs are
therefore split at those gaps first. The resulting segments (the `stretch` column) are mostly single words
and repeat heavily, so EM iterates over the deduplicated segments and never rescans the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.text import HAN_BYTES, extract_han_runs, is_han_word
from hantally.operators.cursors import explode_cursors
from hantally.operators.dictionary import Dictionary, han_characters
from hantally.operators.joins import LookupTable, grand_total
from hantally.operators.matching import drop_continuations, match_entries
from hantally.operators.spans import Spans, numbered_lines, relate_spans
from hantally.sources.storage import checkpoint

# Not a Han character, but has the same byte length in UTF-8.
_SEPARATOR = "、"
# Keeps the logarithm finite for a piece whose count has underflowed.
_MIN_EXPECTED_COUNT = 1e-280
_SEGMENTS_PER_TASK = 1 << 14


def expected_counts(
    lines: DataFrame, lexicon: DataFrame, iterations: int = 3
) -> DataFrame:
    """Return `word` and `expected_cnt` for each piece in the text, initializing EM with overlapping match counts."""
    words = (
        lexicon.select("word")
        .where(is_han_word("word"))
        .unionByName(han_characters(lines.sparkSession))
    )
    dictionary = Dictionary.of(lexicon=words)
    segments = checkpoint(
        _count_independent_segments(lines, dictionary).withColumn(
            "stretch", F.monotonically_increasing_id()
        )
    )
    lattice = checkpoint(
        match_entries(segments, dictionary, keep=["stretch", "weight"])
    )

    counts = lattice.groupBy("word").agg(
        F.sum("weight").cast("double").alias("expected_cnt")
    )
    for _ in range(iterations):
        # There is at most one count per dictionary entry, so the dictionary's measured size is an upper bound.
        counts = _run_em_step(
            lattice,
            LookupTable(checkpoint(counts), sum(dictionary.part_bytes.values())),
        )
    return counts


def _count_independent_segments(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Split at gaps that no piece spans and return each distinct segment `text` with its count as `weight`."""
    texts = numbered_lines(lines.where("text IS NOT NULL"), dictionary).withColumn(
        "runs",
        F.array(
            F.concat(
                F.array_join(extract_han_runs("text"), _SEPARATOR), F.lit(_SEPARATOR)
            )
        ),
    )
    cursors_df = explode_cursors(
        texts, F.col("runs")[0], dictionary.reach, keep=["row_no"], riders=["runs"]
    )
    cuts = drop_continuations(cursors_df, dictionary).selectExpr(
        "row_no", "coalesce(start_pos, 1) AS start_pos", "coalesce(runs, '') AS word"
    )
    segments = relate_spans(cuts, dictionary, _split_at_cuts, "text string").where(
        F.col("text") != _SEPARATOR
    )
    return segments.groupBy("text").agg(F.count("*").alias("weight"))


def _split_at_cuts(spans: Spans) -> list[pa.Array]:
    """Split lines into segments. Each line is one span with its full text, followed by an empty span per boundary."""
    lengths = spans.ends - spans.starts
    cuts = (np.cumsum(lengths) - (spans.reached - spans.starts))[lengths == 0]
    offsets = (np.append(cuts, lengths.sum()) * HAN_BYTES).astype(np.int32)
    text = "".join(spans.where(lengths > 0).words.to_pylist()).encode()
    return [
        pa.StringArray.from_buffers(
            len(cuts), pa.py_buffer(offsets), pa.py_buffer(text)
        )
    ]


def _run_em_step(lattice: DataFrame, counts: LookupTable) -> DataFrame:
    total = grand_total(counts.table, "expected_cnt")
    log_p = F.ln(F.greatest("expected_cnt", F.lit(_MIN_EXPECTED_COUNT)) / total).alias(
        "log_p"
    )
    return (
        counts.view(lambda df: df.select("word", log_p))
        .join(lattice, ["word"])
        .groupBy(F.expr(f"stretch div {_SEGMENTS_PER_TASK}"))
        .applyInArrow(_compute_expected_counts, "word string, uses double")
        .groupBy("word")
        .agg(F.sum("uses").alias("expected_cnt"))
    )


def _compute_expected_counts(arcs: pa.Table) -> pa.Table:
    """Compute the expected count of each piece from the lattice arcs of a batch of segments.

    Runs the forward-backward algorithm in log space, vectorized across all segments.
    """
    words = arcs["word"].combine_chunks().dictionary_encode()
    start = arcs["start_pos"].to_numpy() - 1
    log_p = arcs["log_p"].to_numpy()
    end = start + pc.utf8_length(arcs["word"]).to_numpy()
    segment_ids, segment_idx = np.unique(
        arcs["stretch"].to_numpy(), return_inverse=True
    )

    # Number the lattice nodes (gaps) consecutively across segments. Each segment runs from `first_node` to `last_node`.
    lengths = np.zeros(len(segment_ids), np.int64)
    np.maximum.at(lengths, segment_idx, end)
    last_node = np.cumsum(lengths + 1) - 1
    first_node = last_node - lengths
    from_node = first_node[segment_idx] + start
    to_node = first_node[segment_idx] + end

    def propagate_log_probs(
        initial_nodes: np.ndarray,
        sort_key: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        node_log_probs = np.full(last_node[-1] + 1, -np.inf)
        node_log_probs[initial_nodes] = 0.0
        sorted_arcs = np.argsort(sort_key, kind="stable")
        for arc_group in np.split(
            sorted_arcs, np.flatnonzero(np.diff(sort_key[sorted_arcs])) + 1
        ):
            np.logaddexp.at(
                node_log_probs,
                targets[arc_group],
                node_log_probs[sources[arc_group]] + log_p[arc_group],
            )
        return node_log_probs

    forward = propagate_log_probs(first_node, end, from_node, to_node)
    backward = propagate_log_probs(last_node, -start, to_node, from_node)
    posterior = np.exp(
        forward[from_node] + log_p + backward[to_node] - forward[last_node][segment_idx]
    )
    piece_counts = np.bincount(
        words.indices.to_numpy(), weights=posterior * arcs["weight"].to_numpy()
    )
    return pa.table({"word": words.dictionary, "uses": piece_counts})

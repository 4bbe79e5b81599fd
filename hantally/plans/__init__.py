"""Predefined reports over a data directory. Each is a function of `(spark, data_dir)`.

Reports that write files also accept an `output` directory, which defaults to a new directory
in the cluster's shared storage.
"""

from hantally.plans.dictionaries import (
    apply_dictionary_edits,
    audit_dictionaries,
    dictionary_edit_impact,
    lexicon_coverage,
    lexicon_usage,
    missed_hand_words,
    new_word_candidates,
)
from hantally.plans.estimates import (
    approx_count_quantiles,
    approx_frequent_words,
    approx_rolling_vocabulary,
    approx_vocabulary_size,
    approx_watch_word_counts,
    sampled_top_words,
)
from hantally.plans.files import (
    audit_text_files,
    file_keywords,
    mixed_encoding_word_counts,
    refresh_changed_files,
    word_file_index,
)
from hantally.plans.models import (
    file_topics,
    learned_word_boundaries,
    line_topic_classifier,
    reestimated_word_counts,
    similar_words,
)
from hantally.plans.rankings import (
    answer_count_requests,
    count_request_outcomes,
    rarest_words_first,
    table_column_word_counts,
    top_words_by_length,
    top_words_of_length,
    top_words_per_corpus,
    word_counts,
)
from hantally.plans.statistics import (
    corpus_keywords,
    corpus_similarity,
    corpus_totals,
    cumulative_coverage,
    frequency_spectrum,
    overall_totals,
    top_list_turnover,
    trending_words,
    vocabulary_growth,
    watch_word_concordance,
    watch_word_timeline,
    word_dispersion,
    word_length_profile,
    zipf_fit,
)
from hantally.plans.stored_counts import (
    audit_saved_listings,
    compare_saved_runs,
    export_count_listings,
    merge_partial_counts,
    nested_count_violations,
    parse_saved_listings,
    resumable_corpus_counts,
    sequence_file_round_trip,
    upsert_frequency_table,
)
from hantally.plans.tokens import (
    compound_tokens,
    letter_tokens,
    lexicon_matches,
    normalize_lines,
    number_tokens,
    numeral_tokens,
    stop_word_removals,
    tokenize_lines,
    uncovered_characters,
    unit_tokens,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))

"""Brute-force implementations of reports that SQL cannot express. Each takes a data folder and returns rows."""

import math
import re
from collections import Counter, defaultdict

from tests.compare import read_rows
from tests.naive import HAN, ReferenceTokenizer, normalize, filter_usable_words

BOM = b"\xef\xbb\xbf"


def read_words(folder, table):
    return [row["word"] for row in read_rows(folder, table)]


def load_tokenizer(folder):
    return ReferenceTokenizer(
        *(
            read_words(folder, table)
            for table in ("lexicon", "unit_words", "stop_words")
        )
    )


def read_texts(folder):
    return [row["text"] or "" for row in read_rows(folder, "corpus_lines")]


def try_decode(content, encoding):
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return None


def audit_text_files(folder):
    for row in read_rows(folder, "text_files"):
        content = row["file_bytes"]
        if content is None:
            yield row["file_path"], "unreadable", None, None, None, None, None
            continue
        body = content.removeprefix(BOM)
        lines = body.splitlines()
        n_invalid = sum(try_decode(line, "utf-8") is None for line in lines)
        endings = {
            {b"\n": "lf", b"\r": "cr", b"\r\n": "crlf"}[end]
            for end in re.findall(rb"\r\n|\r|\n", body)
        }
        line_ending = "mixed" if len(endings) > 1 else min(endings, default="none")
        status = (
            "not_utf8"
            if n_invalid
            else "blank" if max(body, default=0) <= 0x20 else "ok"
        )
        yield row["file_path"], status, len(content), content.startswith(BOM), len(
            lines
        ), n_invalid, line_ending


def mixed_encoding_word_counts(folder):
    utf8_texts, legacy_texts = [], []
    for row in read_rows(folder, "text_files"):
        content = row["file_bytes"] or b""
        if (
            try_decode(content, "utf-8") is None
            and try_decode(content, "gb18030") is not None
        ):
            legacy_texts.append(content.decode("gb18030"))
        else:
            utf8_texts.append(content.decode("utf-8", "replace"))
    tokenizer = load_tokenizer(folder)
    legacy_counts = tokenizer.count(legacy_texts)
    return [
        (word, cnt, legacy_counts[word])
        for word, cnt in (tokenizer.count(utf8_texts) + legacy_counts).items()
    ]


def longest_match_counts(folder):
    tokenizer = load_tokenizer(folder)
    return Counter(
        word for text in read_texts(folder) for word in tokenizer.longest_matches(text)
    ).items()


def word_families(folder):
    counts = load_tokenizer(folder).count(read_texts(folder))
    counts = {
        word: cnt
        for word, cnt in counts.items()
        if re.fullmatch(f"[{HAN}]{{2,}}", word)
    }
    families = {word: {word} for word in counts}
    for outer in counts:
        for inner in {
            outer[start:end]
            for start in range(len(outer))
            for end in range(start + 2, len(outer) + 1)
        }:
            if (
                inner in counts
                and 2 * counts[outer] >= counts[inner]
                and families[inner] is not families[outer]
            ):
                merged = families[inner] | families[outer]
                families.update(dict.fromkeys(merged, merged))
    for word, members in families.items():
        yield word, counts[word], min(
            members, key=lambda member: (-counts[member], -len(member), member)
        ), len(members)


def word_graph_rank(folder):
    tokenizer = load_tokenizer(folder)
    adjacency = defaultdict(Counter)
    for text in read_texts(folder):
        words_by_start = defaultdict(list)
        tokens = [
            (start, word) for start, word in tokenizer.tokens(text) if len(word) > 1
        ]
        for start, word in tokens:
            words_by_start[start].append(word)
        for start, word in tokens:
            for next_word in set(words_by_start[start + len(word)]) - {word}:
                adjacency[word][next_word] += 1
                adjacency[next_word][word] += 1
    strength = {word: weights.total() for word, weights in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(20):
        scores = {
            word: 0.15
            + 0.85
            * sum(
                scores[other] * weight / strength[other]
                for other, weight in weights.items()
            )
            for word, weights in adjacency.items()
        }
    return [(word, strength[word], score) for word, score in scores.items()]


def reestimated_word_counts(folder):
    lexicon = {word for word in read_words(folder, "lexicon") if word}
    lengths = {1} | set(map(len, lexicon))
    run_counts = Counter(
        run for text in read_texts(folder) for run in re.findall(f"[{HAN}]+", text)
    )
    arcs = {
        run: [
            (start, start + size)
            for start in range(len(run))
            for size in lengths
            if start + size <= len(run)
            and (size == 1 or run[start : start + size] in lexicon)
        ]
        for run in run_counts
    }
    counts = Counter()
    for run, weight in run_counts.items():
        for start, end in arcs[run]:
            counts[run[start:end]] += weight

    def log_add_exp(left, right):
        return max(left, right) + math.log1p(math.exp(-abs(left - right)))

    for _ in range(3):
        total = counts.total()
        log_p = {
            word: math.log(max(cnt, 1e-280) / total) for word, cnt in counts.items()
        }
        counts = Counter()
        for run, weight in run_counts.items():
            forward = [0.0] + [-math.inf] * len(run)
            backward = [-math.inf] * len(run) + [0.0]
            for start, end in arcs[run]:
                forward[end] = log_add_exp(
                    forward[end], forward[start] + log_p[run[start:end]]
                )
            for start, end in reversed(arcs[run]):
                backward[start] = log_add_exp(
                    backward[start], backward[end] + log_p[run[start:end]]
                )
            for start, end in arcs[run]:
                word = run[start:end]
                counts[word] += weight * math.exp(
                    forward[start] + log_p[word] + backward[end] - backward[0]
                )
    return [(word, cnt) for word, cnt in counts.items() if cnt >= 0.01]


def counts_with_live_dictionaries(folder):
    """Count words, replaying dictionary edits and lines in timestamp order. On a tie, the edit is applied first."""
    tokenizer = load_tokenizer(folder)
    counts = Counter()
    dictionaries = {
        "lexicon": tokenizer.lexicon,
        "unit_words": tokenizer.units,
        "stop_words": tokenizer.stop_words,
    }
    edits = sorted(
        read_rows(folder, "dictionary_edits"),
        key=lambda edit: (edit["edited_at"], edit["edit_id"]),
    )
    for line in sorted(
        read_rows(folder, "corpus_lines"), key=lambda row: row["received_at"]
    ):
        while edits and edits[0]["edited_at"] <= line["received_at"]:
            edit = edits.pop(0)
            words = (
                {normalize(edit["word"])}
                if edit["dict_name"] == "stop_words"
                else filter_usable_words([edit["word"]])
            )
            tokenizer.lengths |= set(map(len, words))
            if edit["dict_name"] in dictionaries and edit["op"] == "add":
                dictionaries[edit["dict_name"]] |= words
            elif edit["dict_name"] in dictionaries and edit["op"] == "remove":
                dictionaries[edit["dict_name"]] -= words
        counts.update(tokenizer.count([line["text"]]))
    return counts


REPORTS = (
    audit_text_files,
    longest_match_counts,
    mixed_encoding_word_counts,
    reestimated_word_counts,
    word_families,
    word_graph_rank,
)

"""Brute-force reference implementation of the tokenization rules, used to verify the Spark operators."""

import re
from collections import Counter

HAN = "一-鿿"
LETTER = "a-zß-öø-ɏ"
NUMERAL = "零〇一二两三四五六七八九十百千万亿"

_WIDTH_FOLD_TABLE = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)} | {
    0x3000: 0x20
}


def normalize(text):
    return (text or "").translate(_WIDTH_FOLD_TABLE).lower()


def is_han(character):
    return "一" <= character <= "鿿"


def filter_usable_words(words):
    pattern = re.compile(f"[{HAN}{NUMERAL}{LETTER}0-9]+")
    return {
        word
        for word in map(normalize, words)
        if pattern.fullmatch(word) and re.search(f"[{HAN}{NUMERAL}]", word)
    }


class ReferenceTokenizer:
    def __init__(self, lexicon=(), unit_words=(), stop_words=()):
        self.lexicon = filter_usable_words(lexicon)
        self.units = filter_usable_words(unit_words)
        self.stop_words = set(map(normalize, stop_words))
        self.lengths = {len(word) for word in self.lexicon | self.units}

    def spans(self, text):
        """Return the zero-based (start, end) spans of lexicon matches, numeral runs and unit words."""
        spans = {match.span() for match in re.finditer(f"[{NUMERAL}]+", text)}
        for start in range(len(text)):
            after_number = start > 0 and text[start - 1] in NUMERAL + "0123456789"
            for length in self.lengths:
                word = text[start : start + length]
                if word in self.lexicon or (after_number and word in self.units):
                    spans.add((start, start + len(word)))
        return spans

    def all_tokens(self, text):
        """Return (start_pos, word) for every token, including stop words."""
        text = normalize(text)
        tokens = [
            (match.start(), match[0]) for match in re.finditer(f"[{LETTER}]+", text)
        ]
        for match in re.finditer("[0-9]+(?:[.,][0-9]+)*", text):
            tokens.append((match.start(), match[0]))
            if "," in match[0]:
                tokens += [
                    (match.start() + part.start(), part[0])
                    for part in re.finditer("[^,]+", match[0])
                ]
        for match in re.finditer(f"[{LETTER}0-9][{LETTER}0-9.&+-]*", text):
            if not re.fullmatch(f"[{LETTER}]+|[0-9]+(?:[.][0-9]+)*", match[0]):
                tokens.append((match.start(), match[0]))
        spans = self.spans(text)
        covered = {index for start, end in spans for index in range(start, end)}
        tokens += [(start, text[start:end]) for start, end in spans]
        tokens += [
            (index, char)
            for index, char in enumerate(text)
            if is_han(char) and index not in covered
        ]
        return sorted((start + 1, word) for start, word in tokens)

    def tokens(self, text):
        return [
            (start, word)
            for start, word in self.all_tokens(text)
            if word not in self.stop_words
        ]

    def longest_matches(self, text):
        """Yield words by forward maximum matching: scan left to right, always taking the longest token."""
        text, position = normalize(text), 1
        longest_by_start = dict(self.all_tokens(text))
        while position <= len(text):
            word = longest_by_start.get(position) or (
                text[position - 1] if is_han(text[position - 1]) else ""
            )
            position += len(word) or 1
            if word and word not in self.stop_words:
                yield word

    def count(self, texts):
        return Counter(word for text in texts for _, word in self.tokens(text))


def ranked(counts):
    """Return (word, cnt) pairs sorted by descending count, breaking ties by word."""
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))

"""Pure-Python reference implementations that compute the expected output of selected operators."""

import math
import re
from collections import Counter
from itertools import groupby

from tests.llm.corpora import sort_rows, words

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text):
    spans = (
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def without_repeats(rows, min_length):
    """Deduplicate substrings across rows given in corpus order.

    Return the removed spans and retained bytes of each row.
    """
    seen, results = set(), {}
    for row in dict.fromkeys(rows):
        data = (row[1] or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = [True] * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results[row] = (row[0], len(data), sum(duplicate_mask), spans, retained_bytes)
    return sort_rows(results[row] for row in rows)


def quantized(probability):
    if not probability:
        return 0
    return 10 ** (
        -16 * (round(254 * math.sqrt(-math.log10(probability) / 16)) / 254) ** 2
    )


class LanguageModel:
    """Reference n-gram model with the production model's smoothing and dictionary-based counts."""

    def __init__(self, texts, order, stored=quantized):
        self.order, self.stored = order, stored
        self.seen = Counter(
            (history[start:], word)
            for text in texts
            for history, word in self.steps(text)
            for start in range(len(history) + 1)
        )
        self.totals = Counter(history for history, _ in self.seen.elements())
        self.words = [word for history, word in self.seen if not history]

    def steps(self, text):
        tokens = ("", *words(text), "")
        return [
            (tokens[max(n + 1 - self.order, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, history, word):
        history_count = self.totals[history]
        ngram_count = self.seen[history, word]
        if not history:
            return (ngram_count + 0.5) / (history_count + 0.5 * (len(self.words) + 1))
        backoff_mass = 5 * history_count**0.8 or 1
        discounted_prob, backoff_weight = (
            self.stored(count / (history_count + backoff_mass))
            for count in (ngram_count, backoff_mass)
        )
        return discounted_prob + backoff_weight * self.chance(history[1:], word)

    def figures(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.seen[(), word] > 0 for _, word in ngrams),
            sum(math.log10(self.chance((), word)) for _, word in ngrams),
            sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        )

"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text, lower=True):
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def shingle_set(text, width=5):
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def duplicate_groups(texts, width=5, percent=75):
    """Return (index, shingle count, lowest index in its duplicate group) for each text."""
    sets = [shingle_set(text, width) for text in texts]
    inverted_index, group_ids = defaultdict(list), list(range(len(texts)))
    for index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if (
            group_ids[a] != group_ids[b]
            and 100 * intersection_size >= percent * union_size
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [(index, len(sets[index]), group_ids[index]) for index in range(len(texts))]


def remove_repeats(texts, window):
    """Remove repeated byte windows and return (removed spans, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        spans = []
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window))
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        )
    return results


def find_repeated_word_ranges(texts, window):
    """Return the word ranges in each text covered by repeated n-grams of `window` words."""
    ngrams_by_text = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in map(words, texts)
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    results = []
    for ngrams in ngrams_by_text:
        spans = []
        for i, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window))
        results.append(spans)
    return results


def trigram_scores(texts, train_mask, quantize=lambda probability: probability):
    """Return (tokens, known tokens, training tokens, unigram score, trigram score) per text."""
    streams = [[None, *words(text), None] for text in texts]
    counts = Counter()
    for stream in (stream for stream, is_train in zip(streams, train_mask) if is_train):
        counts.update(zip(stream[1:]))
        counts.update(zip(stream, stream[1:]))
        counts.update(zip(stream, stream[1:], stream[2:]))
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = counts[ngram[:-1]]
        total = context_count + 4 * max(context_count, 1) ** 0.75
        backoff = (
            quantize(1 - context_count / total)
            if len(ngram) == 3
            else 1 - context_count / total
        )
        return (
            counts[ngram] and quantize(counts[ngram] / total)
        ) + backoff * probability(ngram[1:])

    def log_likelihood(stream, order):
        ngrams = (
            tuple(stream[max(end - order, 0) : end])
            for end in range(2, len(stream) + 1)
        )
        return sum(math.log10(min(probability(ngram), 1.0)) for ngram in ngrams)

    known_counts = [
        sum(counts[token,] > 0 for token in stream[1:]) for stream in streams
    ]
    return [
        (len(s) - 1, k, sum(unigram_counts), log_likelihood(s, 1), log_likelihood(s, 3))
        for s, k in zip(streams, known_counts)
    ]


def quality_counts(text):
    """Count (words, characters in words, symbols, duplicate lines, words in repeated trigrams)."""
    text = text or ""
    tokens = words(text, lower=False)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_chars = sum(len(token.decode()) for token in tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )

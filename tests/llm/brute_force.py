"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


def encode_texts(path, texts, eos_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def split_power_of_two_chunks(size, max_length):
    start = 0
    while start < size:
        length = min(max_length, 1 << ((size - start).bit_length() - 1))
        yield start, length
        start += length


def statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text, width=3):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = ["01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)]
    return int("".join(majority_bits) or "0", 2)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids


def close(fingerprints, max_distance):
    """Return the key pairs whose fingerprints are within Hamming distance ``max_distance``."""
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def contamination(texts, benchmark_items, width=13):
    """Yield each text's word count, contaminated word count and sorted matching item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, tokens in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index[tuple(tokens[i : i + width])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids
        yield len(tokens), len(matched_positions), sorted(matched_ids)


def personal_data(text):
    """Return PII spans as ``(start, end, kind)``, grouped by kind and then ordered by start."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def disclosing_terms(texts, max_disclosure, min_texts):
    """Yield ``(start, end, kind)`` spans of PII-disclosing terms for each lowercase ASCII text."""
    parsed, inverted_index = [], defaultdict(set)
    for doc_id, text in enumerate(texts):
        spans = personal_data(text)
        entities = {(kind, text[start:end]) for start, end, kind in spans}
        for start, end, _ in spans:
            text = text[:start] + " " * (end - start) + text[end:]
        matches = list(re.finditer("[a-z0-9]+", text))
        terms = {match[0] for match in matches}
        terms |= {f"{term[:3]}*" for term in terms if len(term) > 3}
        for key in entities | terms:
            inverted_index[key].add(doc_id)
        parsed.append((entities, terms, matches))

    def discloses(term, entity):
        shared_docs = inverted_index[term] & inverted_index[entity]
        prior = len(inverted_index[entity]) / len(texts)
        if prior == 1 or len({texts[doc_id] for doc_id in shared_docs}) < min_texts:
            return False
        pmi = math.log(len(shared_docs) / len(inverted_index[term]) / prior)
        return pmi / -math.log(prior) > max_disclosure

    def get_redaction_kind(term, unsafe_terms):
        return (
            "generalised"
            if len(term) > 3 and f"{term[:3]}*" not in unsafe_terms
            else "removed"
        )

    for entities, terms, matches in parsed:
        unsafe_terms = {
            term for term, entity in product(terms, entities) if discloses(term, entity)
        }
        yield [
            (*match.span(), get_redaction_kind(match[0], unsafe_terms))
            for match in matches
            if match[0] in unsafe_terms
        ]


def secrets(text):
    """Return detected secrets as ``(start, end, kind)``, sorted by start, then detector order."""
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = {"assign": (assignment, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18)}
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in {
            **detectors,
            "hex": ("[0-9a-f]+", 0, 16),
        }.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def segmentations(data, vocab):
    if not data:
        yield ()
    for size in range(1, len(data) + 1):
        if data[:size] in vocab:
            yield from (
                (data[:size], *rest) for rest in segmentations(data[size:], vocab)
            )


def text_log_probability(text, token_probs):
    """Return the text's log10 probability, marginalized over segmentations and including EOS."""

    @cache
    def marginal(data):
        prefixes = (data[:size] for size in range(1, len(data) + 1))
        path_probs = (
            token_probs[prefix] * marginal(data[len(prefix) :])
            for prefix in prefixes
            if prefix in token_probs
        )
        return sum(path_probs) if data else 1.0

    word_probs = (marginal(b" " + word.encode()) for word in words(lower(text)))
    return math.log10(token_probs[b""]) + sum(map(math.log10, word_probs))


def compute_unigram_scores(texts, holdout_mask):
    """Yield token, in-vocabulary and total training counts and the add-one log10 score per text."""
    docs = [[*words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_holdout in zip(docs, holdout_mask)
        if not is_holdout
        for token in tokens
    )
    total = counts.total()
    for tokens in docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(counts[token] > 0 for token in tokens), total, score

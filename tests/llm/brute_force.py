"""Brute-force reference implementations of the operators."""

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64

from starmill.llm.support.tokens import Tokenization

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id: int | None, fold: int, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@cache
def token_ids(tokenization: Tokenization, text: str | None) -> list[int]:
    return [
        *_tokenizer(tokenization).encode(text or "", add_special_tokens=False).ids,
        tokenization.end_id,
    ]


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(char) for char in match if char in string.digits]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def simhash(text: str | None, size: int = 4) -> int:
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(size, len(tokens))) if tokens else []
    hashes = [
        f"{xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def groups(fingerprints: Iterable[int], max_distance: int) -> list[set[int]]:
    components: list[set[int]] = []
    for fingerprint in set(fingerprints):
        connected = [
            group
            for group in components
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        ]
        components = [group for group in components if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    return components


def measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class BruteForceBenchmarkMatcher:
    """Find benchmark overlap by looking up every word n-gram of a text."""

    def __init__(self, items: Iterable[tuple], size: int = 13):
        self.items = defaultdict(set)
        for item_id, text in items:
            if tokens := self._words(text):
                for ngram in sliding_windows(tokens, min(size, len(tokens))):
                    self.items[ngram].add(item_id)

    def overlap(self, text: str | None) -> tuple[int, set[int], list[str]]:
        tokens = self._words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, self.items)):
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in self.items:
                    matched_positions.update(range(start, start + size))
                    item_ids |= self.items[ngram]
        return len(tokens), matched_positions, sorted(map(str, item_ids - {None}))

    def contaminates(self, text: str | None) -> bool:
        n_words, matched_positions, _ = self.overlap(text)
        return bool(matched_positions) and 20 * len(matched_positions) >= n_words

    @staticmethod
    def _words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


class KneserNey:
    """Textbook recursive modified Kneser-Ney model, with a single start token before each text."""

    START, END = " start", " end"

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order, sentences = order, [self.sentence(text) for text in texts]
        raw_counts = Counter(
            ngram
            for tokens in sentences
            for size in range(1, order + 1)
            for ngram in sliding_windows(tokens, size)
        )
        del raw_counts[(self.START,)]
        self.unigrams = Counter(
            {ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.counts = {
            g: c if len(g) == order or g[0] == self.START else continuation_counts[g]
            for g, c in raw_counts.items()
        }
        self.discounts = {size: self._discounts(size) for size in range(1, order + 1)}
        self.totals, self.freed = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def sentence(self, text: str | None) -> tuple[str, ...]:
        return (self.START, *words(ascii_lower(text)), self.END)

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts.get(ngram, 0)
        if not total:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[ngram[:-1]] * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        tokens = self.sentence(text)
        return sum(
            math.log10(self.probability(tokens[max(0, end - self.order) : end]))
            for end in range(2, len(tokens) + 1)
        )

    def _discounts(self, size: int) -> list[float]:
        n = Counter(count for ngram, count in self.counts.items() if len(ngram) == size)
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


@cache
def _tokenizer(tokenization: Tokenization) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenization.path)
    tokenizer.encode_special_tokens = tokenization.specials_as_text
    return tokenizer

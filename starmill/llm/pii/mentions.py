"""Extract candidate tokens and their features from texts, and build the graph that the CRF labels.

Every token containing an uppercase letter, a digit or an @ is a node. A plain token (lowercase, or in a caseless
script) is a node if it follows a learned cue, continues a plain token that does, or repeats a word tagged as PII in
the same document. All other tokens contribute only through their neighbours' features. Chain edges connect adjacent
tokens of the same type. Skip edges connect each token to the first similar token in its document, at any distance:
the same word ignoring case, or a number with the same trailing digits.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence, Set
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

from starmill.llm.pii.crf import Graph
from starmill.llm.pii.patterns import KINDS, Span, extract_digits

Feature = tuple[str | int, ...]

# The first features of a token encode its preceding words.
NUM_CUE_FEATURES = 2

_UPPERCASE_CHARS = "".join(filter(str.isupper, map(chr, range(0x10000))))
_CANDIDATE_SUFFIX_PATTERN = re.compile(
    rf"[{_UPPERCASE_CHARS}0-9@]\w*+(?:[.@+/-]\w++)*+"
)
# ``re`` does not treat the vowel signs of many caseless scripts as word characters.
_COMBINING_MARKS = "".join(
    char
    for char in map(chr, range(0x10000))
    if unicodedata.category(char).startswith("M")
)
_TOKEN_PATTERN = re.compile(
    rf"\w[\w{_COMBINING_MARKS}]*+(?:[.@+/-]\w[\w{_COMBINING_MARKS}]*+)*+"
)
# These three patterns run on reversed text, to scan left from a token.
_TOKEN_PREFIX_PATTERN = re.compile(r"(?:[.+/-]?\w)*+")
_LEFT_CONTEXT_PATTERN = re.compile(r"\W{0,5}(\w{0,16})\W{0,5}(\w{0,16})")
_LEFT_CONTEXT_AND_GAP_PATTERN = re.compile(r"(\W{0,5})(\w{0,16})\W{0,5}(\w{0,16})")
_CHAIN_SEPARATORS = frozenset([" ", "-", "'", " (", ") ", ")"])
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_EMPTY_SHAPE_FEATURES = (0,) * 5
_FEATURES_PER_TOKEN = NUM_CUE_FEATURES + 1 + len(_EMPTY_SHAPE_FEATURES)


@dataclass(frozen=True)
class Mentions:
    """The CRF graph and, for each token, its text index, its offsets and whether pattern matches fully cover it."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The ``cues`` after which a plain token may be PII, and the ``common`` words of ordinary text."""

    cues: frozenset[Feature]
    common: frozenset[str]

    def cues_of(
        self, token: str, start: int, reversed_text: str
    ) -> tuple[Feature, Feature]:
        """Return the cue features of a plain token.

        Its shape is uninformative, so the features also distinguish ``token: ring`` from ``token ring``.
        """
        separator, *left_context = _LEFT_CONTEXT_AND_GAP_PATTERN.match(
            reversed_text, len(reversed_text) - start
        ).groups()
        token_type = "common" if token.casefold() in self.common else "rare"
        return _build_cue_features(
            (
                f"assigned {token_type}"
                if ":" in separator or "=" in separator
                else token_type
            ),
            *left_context,
        )

    def introduced(self, text: str, reversed_text: str) -> Iterator[tuple[int, int]]:
        """Yield the offsets of each plain token after a cue, and of the uncommon plain tokens that continue it."""
        last_end = 0
        for cue_match in self._leads.finditer(text) if self.cues else ():
            token = cue_match.end() >= last_end and _TOKEN_PATTERN.match(
                text, cue_match.end()
            )
            if not token:
                continue
            last_end = token.end()
            if self.cues.isdisjoint(
                self.cues_of(token[0], token.start(), reversed_text)
            ):
                continue
            while is_plain_token(token[0]):
                yield token.span()
                last_end = token.end()
                token = text[
                    last_end : last_end + 1
                ] in _CHAIN_SEPARATORS and _TOKEN_PATTERN.match(text, last_end + 1)
                if not token or token[0].casefold() in self.common:
                    break

    @cached_property
    def _leads(self) -> re.Pattern:
        last_words = "|".join(sorted({re.escape(cue[-1]) for cue in self.cues}))
        return re.compile(rf"\b(?:{last_words})\W{{1,5}}", re.IGNORECASE)


def learn_lexicon(
    examples: Iterable[tuple[str, Sequence[Span]]], min_doc_freq: int
) -> Lexicon:
    """Learn the cues of labelled plain tokens, and the non-PII words, found in at least ``min_doc_freq`` texts."""
    word_counts = Counter()
    cue_counts = Counter()
    plain_tokens_by_text = []
    for text, spans in examples:
        kinds = kinds_by_position(text, spans)
        word_counts.update(
            {
                token[0].casefold()
                for token in _TOKEN_PATTERN.finditer(text)
                if not kinds[token.start()]
            }
        )
        first_tokens = (_TOKEN_PATTERN.match(text, span.start) for span in spans)
        plain_tokens_by_text.append(
            (
                text[::-1],
                [token for token in first_tokens if token and is_plain_token(token[0])],
            )
        )
    lexicon = Lexicon(
        frozenset(),
        frozenset(
            word for word, doc_freq in word_counts.items() if doc_freq >= min_doc_freq
        ),
    )
    for reversed_text, tokens in plain_tokens_by_text:
        cue_counts.update(
            {
                cue
                for token in tokens
                for cue in lexicon.cues_of(token[0], token.start(), reversed_text)
            }
        )
    return Lexicon(
        frozenset(
            cue
            for cue, doc_freq in cue_counts.items()
            if doc_freq >= min_doc_freq and cue[-1]
        ),
        lexicon.common,
    )


def find_mentions(
    texts: Iterable[tuple[str, Sequence[Span]]],
    get_feature_id: Callable[[Feature], int],
    lexicon: Lexicon,
    pii_words: Sequence[Set[str]] = (),
) -> Mentions:
    """Build one graph for a batch of texts, each paired with its pattern matches. Feature id 0 means no feature.

    ``pii_words`` holds, for each text, the case-folded node tokens whose plain repeats should also become nodes.
    """
    features, nodes, chain_edges, skip_edges = [], [], [], []
    for text_idx, (text, spans) in enumerate(texts):
        reversed_text = text[::-1]
        kinds = kinds_by_position(text, spans)
        first_by_key, last_type, last_end, chain_position, repeat_nodes = (
            {},
            None,
            0,
            0,
            [],
        )
        tokens = list(_find_candidate_tokens(text, reversed_text))
        plain_repeats = set()
        tokens += _filter_non_overlapping(
            tokens, list(lexicon.introduced(text, reversed_text)), len(text)
        )
        if pii_words:
            occurrences = [
                match.span()
                for match in _TOKEN_PATTERN.finditer(text)
                if match[0].casefold() in pii_words[text_idx]
            ]
            plain_repeats = set(_filter_non_overlapping(tokens, occurrences, len(text)))
        for start, end in sorted([*tokens, *plain_repeats]):
            token_idx, pattern_labels = len(nodes), kinds[start:end] if spans else b"\0"
            token_type, skip_key, shape_features = _extract_token_features(
                text[start:end]
            )
            if (
                is_chained := token_type == last_type
                and start - last_end <= 2
                and text[last_end:start] in _CHAIN_SEPARATORS
            ):
                chain_edges.append((token_idx - 1, token_idx))
            nodes.append((text_idx, start, end, min(pattern_labels)))
            last_type = token_type
            last_end = end
            chain_position = chain_position + 1 if is_chained else 0
            if plain_repeats and (start, end) in plain_repeats:
                repeat_nodes.append((skip_key, token_idx))
                features += (0,) * _FEATURES_PER_TOKEN
                continue
            if (
                is_repeat := skip_key
                and first_by_key.setdefault(skip_key, token_idx) < token_idx
            ):
                skip_edges.append((first_by_key[skip_key], token_idx))
            if token_type == "plain":
                cues = lexicon.cues_of(text[start:end], start, reversed_text)
                chain_feature = chain_position
            else:
                cues = _build_cue_features(
                    token_type,
                    *_LEFT_CONTEXT_PATTERN.match(
                        reversed_text, len(text) - start
                    ).groups(),
                )
                chain_feature = is_chained
            features += map(get_feature_id, cues)
            features.append(
                get_feature_id(("pattern", token_type, max(pattern_labels)))
                if any(pattern_labels)
                else 0
            )
            # Only the first mention gets shape features. Counted on every mention, they would eventually outweigh any cue.
            features += (
                _EMPTY_SHAPE_FEATURES
                if is_repeat
                else map(
                    get_feature_id,
                    (*shape_features, ("joined", token_type, chain_feature)),
                )
            )
        skip_edges += [
            sorted((first_by_key[skip_key], token_idx))
            for skip_key, token_idx in repeat_nodes
        ]
    edges = [
        np.array(pairs, np.int64).reshape(-1, 2).T
        for pairs in (chain_edges, skip_edges)
    ]
    text_indices, starts, ends, min_pattern_labels = (
        np.array(nodes, np.int64).reshape(-1, 4).T
    )
    graph = Graph(np.array(features, np.int64).reshape(-1, _FEATURES_PER_TOKEN), edges)
    return Mentions(graph, text_indices, starts, ends, min_pattern_labels > 0)


def kinds_by_position(text: str, spans: Iterable[Span]) -> bytearray:
    """Return the label of each code point: 0 outside the spans, otherwise 1 plus its kind's index in ``KINDS``."""
    kinds = bytearray(len(text))
    for span in spans:
        kinds[span.start : span.end] = bytes([1 + KINDS.index(span.kind)]) * (
            span.end - span.start
        )
    return kinds


def _find_candidate_tokens(text: str, reversed_text: str) -> Iterator[tuple[int, int]]:
    length, last_end = len(text), 0
    for match in _CANDIDATE_SUFFIX_PATTERN.finditer(text):
        start, end = match.span()
        if text[start - 1] not in " \n":
            start = (
                length
                - _TOKEN_PREFIX_PATTERN.match(
                    reversed_text, length - start, length - last_end
                ).end()
            )
        yield start, end
        last_end = end


def is_plain_token(token: str) -> bool:
    return not _CANDIDATE_SUFFIX_PATTERN.search(token)


def _filter_non_overlapping(
    existing: list[tuple[int, int]], candidates: list[tuple[int, int]], length: int
) -> list[tuple[int, int]]:
    """Return the candidate tokens that do not overlap any existing token."""
    if not candidates:
        return []
    covered = bytearray(length)
    for start, end in existing:
        covered[start:end] = b"\1" * (end - start)
    return [(start, end) for start, end in candidates if not any(covered[start:end])]


def _build_cue_features(
    token_type: str, prev_reversed: str, second_prev_reversed: str
) -> tuple[Feature, Feature]:
    prev_word = prev_reversed[::-1].lower()
    second_prev_word = second_prev_reversed[::-1].lower()
    return ("previous", token_type, prev_word), (
        "previous two",
        token_type,
        second_prev_word,
        prev_word,
    )


@lru_cache(maxsize=20_000)
def _extract_token_features(token: str) -> tuple[str, str, tuple[Feature, ...]]:
    """Return a token's type, its skip-edge matching key (empty for short numbers), and its word and shape features."""
    digits = extract_digits(token)
    word = token.casefold()
    if "@" in token:
        token_type, skip_key = "address", word
    elif is_plain_token(token):
        token_type, skip_key = "plain", word
    elif not digits:
        token_type, skip_key = "word", word
    elif any(map(str.isalpha, token)):
        token_type, skip_key = "code", word
    else:
        token_type = "number"
        skip_key = digits[-7:] if len(digits) >= 7 else ""
    char_classes = (
        (
            "X"
            if char.isupper()
            else "x" if char.isalpha() else "0" if char.isdigit() else char
        )
        for char in token
    )
    shape = _REPEATED_CHAR_PATTERN.sub(r"\1", "".join(char_classes))[:6]
    length_bucket = str(min(len(token), 24) // 3)
    return (
        token_type,
        skip_key,
        (
            ("form", token_type),
            ("word", word),
            ("shape", shape),
            ("size", token_type, length_bucket),
        ),
    )

"""Train the PII tagger and use it to detect or redact PII. Inference is a single scan with no shuffle."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, octet_length, when

from starmill.llm.pii import crf
from starmill.llm.pii.examples import Example, generate_synthetic_examples
from starmill.llm.pii.mentions import (
    NUM_CUE_FEATURES,
    Feature,
    Mentions,
    Lexicon,
    find_mentions,
    is_plain_token,
    kinds_by_position,
    learn_lexicon,
)
from starmill.llm.pii.patterns import KINDS, Span, find_patterns, sort_spans
from starmill.llm.support.documents import sample_texts
from starmill.llm.support.tasks import map_texts

TRAINING_BYTES = 512 * 1024
TRAINING_EXAMPLES = 1000

_MAX_CARRIER_BYTES = 1200
_MIN_FEATURE_DOC_FREQUENCY = 12
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Tagger:
    """A fitted skip-chain CRF, with its feature ids (0 for unknown features) and its lexicon for plain tokens."""

    features: Counter[Feature]
    weights: crf.Weights
    wording: Lexicon

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern matches, plus runs of other tokens with probability above 0.5 for one PII kind."""
        spans_by_text, pii_words = self._label(texts)
        # Plain repeats have no features of their own, so only repeats of tagged words need to be added to the graph.
        if pii_words:
            second_pass_spans, _ = self._label(
                [texts[text_idx] for text_idx in pii_words], list(pii_words.values())
            )
            for text_idx, spans in zip(pii_words, second_pass_spans, strict=True):
                spans_by_text[text_idx] = spans
        return spans_by_text

    def _label(
        self, texts: Sequence[str], pii_words: Sequence[Set[str]] = ()
    ) -> tuple[list[list[Span]], dict[int, set[str]]]:
        """Return each text's spans and, keyed by text index, the tagged words that can repeat as plain tokens."""
        spans_by_text = [find_patterns(text) for text in texts]
        tagged_words = defaultdict(set)
        texts_with_matches = zip(texts, spans_by_text, strict=True)
        mentions = find_mentions(
            texts_with_matches, self.features.__getitem__, self.wording, pii_words
        )
        labels = (crf.compute_marginals(mentions.graph, self.weights) > 0.5).argmax(
            axis=1
        ) * ~mentions.matched
        left, right = mentions.graph.edges[crf.CHAIN]
        continues_span = np.zeros(len(labels), bool)
        continues_span[right] = labels[left] == labels[right]
        for token_idx in np.flatnonzero(labels):
            text_idx = int(mentions.owners[token_idx])
            spans, word = (
                spans_by_text[text_idx],
                texts[text_idx][
                    mentions.starts[token_idx] : mentions.ends[token_idx]
                ].casefold(),
            )
            start = (
                spans.pop().start
                if continues_span[token_idx]
                else int(mentions.starts[token_idx])
            )
            spans.append(
                Span(start, int(mentions.ends[token_idx]), KINDS[labels[token_idx] - 1])
            )
            if is_plain_token(word):
                tagged_words[text_idx].add(word)
        return [sort_spans(spans) for spans in spans_by_text], tagged_words


def fit_tagger(examples: Iterable[Example]) -> Tagger:
    """Fit a tagger on example texts, each labelled with all of its PII spans."""
    examples = list(examples)
    texts = [(text, find_patterns(text)) for text, _ in examples]
    vocabulary = {}
    lexicon = learn_lexicon(examples, _MIN_FEATURE_DOC_FREQUENCY)
    mentions = find_mentions(
        texts,
        lambda feature: vocabulary.setdefault(feature, 1 + len(vocabulary)),
        lexicon,
    )
    char_labels = [kinds_by_position(*example) for example in examples]
    token_positions = zip(mentions.owners, mentions.starts, mentions.ends, strict=True)
    labels = np.array(
        [
            max(char_labels[text_idx][start:end])
            for text_idx, start, end in token_positions
        ],
        np.int64,
    )

    is_informative = _select_informative_features(mentions, labels, len(texts))
    feature_ids = is_informative.cumsum() * is_informative
    features = Counter(
        {
            feature: int(feature_ids[index])
            for feature, index in vocabulary.items()
            if is_informative[index]
        }
    )
    graph = crf.Graph(feature_ids[mentions.graph.features], mentions.graph.edges)
    weights = crf.fit(graph, labels, 1 + len(features), 1 + len(KINDS))
    return Tagger(
        features, weights, replace(lexicon, cues=lexicon.cues.intersection(features))
    )


def train_tagger(
    docs: DataFrame,
    max_bytes: int = TRAINING_BYTES,
    n_examples: int = TRAINING_EXAMPLES,
) -> Tagger:
    """Train a tagger for an unlabelled corpus by inserting synthetic PII into at most ``max_bytes`` of its texts.

    The corpus supplies the examples of ordinary text. If it has no short texts, only synthetic data is used.
    """
    short_docs = docs.filter(octet_length("text") <= _MAX_CARRIER_BYTES)
    carriers = (
        sample_texts(short_docs, lit("carrier"), max_bytes)
        .select("text")
        .distinct()
        .collect()
    )
    return fit_tagger(
        generate_synthetic_examples(sorted(row.text for row in carriers), n_examples)
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` of its full text: ``start``, ``end``, ``kind``, ``by_pattern``.

    Offsets are in code points. Spans are sorted by start, then by the order of ``KINDS``, and may overlap if pattern
    matches do. Null and empty texts have no spans, and a very long text is still processed as one graph. Null ids,
    duplicate ids and duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.
    """
    spans = map_texts(
        lambda texts: pa.array(
            tagger.tag(texts.to_pylist()), pa.list_(_SPAN_ARROW_TYPE)
        ),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans use the first span's kind.

    All rows, all other columns and null texts are preserved.
    """

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(map(_redact_spans, texts, tagger.tag(texts)), pa.string())

    return docs.withColumn(
        "text", when(isnotnull("text"), map_texts(redact_batch, "string"))
    )


def _select_informative_features(
    mentions: Mentions, labels: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a mask of features that meet the minimum document frequency and, for cues, have at least 90% precision."""
    features = mentions.graph.features
    doc_freq = np.bincount(
        np.unique(features * n_texts + mentions.owners[:, None]) // n_texts, minlength=1
    )
    cues = features[:, :NUM_CUE_FEATURES]
    cue_counts, false_positives = (
        np.bincount(ids.ravel(), minlength=len(doc_freq))
        for ids in (cues, cues[labels == 0])
    )
    return (
        (doc_freq >= _MIN_FEATURE_DOC_FREQUENCY)
        & (10 * false_positives <= cue_counts)
        & (np.arange(len(doc_freq)) > 0)
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            segments += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*segments, text[last_end:]])

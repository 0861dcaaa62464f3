"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken), with built-in functions only.

A passage is a window of consecutive words of a benchmark item, or the whole item if it is shorter. Words are runs
of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

1. Winnow: select the minimum k-gram hash in each sliding window as a fingerprint. The window fits inside a
   passage, so a document that contains a passage always shares a fingerprint with it.
2. Join documents and passages on fingerprint. Each match gives a candidate passage position in the document.
3. Extend each match to the full passage length and compare the actual words to rule out hash collisions.
"""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from starmill.llm.support.documents import document_key, select_by_key
from starmill.llm.support.files import materialize_compacted
from starmill.operators.joins import skew_aware_join

PASSAGE_WORDS = 13
NGRAM_WORDS = 6
CONTAMINATION_THRESHOLD_PERCENT = 5

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_POSITION_MASK = 2**31 - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Report the overlap of each document's full, untruncated text with benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a passage), their ``spans`` (zero-based
    word positions, end exclusive), the matched ``item_ids`` (distinct, sorted as strings) and ``contaminated``: true
    if at least one word, and at least ``threshold_percent`` percent of all words, matched.

    Null and empty texts have no words in either input. Every document row is reported, including null and duplicate
    ids. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Other columns are ignored.
    With an empty benchmark no document is contaminated, and empty input produces empty output.
    """
    overlaps = _compute_overlaps(docs, benchmark, passage_words, threshold_percent)
    word_counts = docs.select(
        document_key().alias("key"),
        regexp_count(_text_or_empty(), lit(_WORD_PATTERN)).alias("n_words"),
    )
    return skew_aware_join(word_counts, overlaps, ["key"], "left").select(
        "key.doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, and return the rest unchanged with all their columns."""
    return select_by_key(
        docs,
        _compute_overlaps(docs, benchmark, passage_words, threshold_percent).filter(
            "contaminated"
        ),
        "anti",
    )


def winnow(words: Column, gram_words: int, guarantee: int) -> Column:
    """Return the ``position`` and ``fingerprint`` of each selected k-gram, in order. Ties go to the leftmost k-gram.

    Two arrays that share ``guarantee`` consecutive words select the same k-gram from that run.
    """
    window_size = guarantee - gram_words + 1

    def select_fingerprints(hashes: Column) -> Column:
        # Pack the position into the low bits so it can be recovered from the minimum hash.
        packed_hashes = transform(
            hashes,
            lambda value, position: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                position
            ),
        )
        window_minima = (
            _evaluate_once(
                packed_hashes,
                lambda values: _map_sliding_windows(values, window_size, least),
            )
            if window_size > 1
            else packed_hashes
        )
        positions = transform(
            array_distinct(window_minima),
            lambda packed_hash: packed_hash.bitwiseAND(_POSITION_MASK).cast("int"),
        )
        return transform(
            positions,
            lambda position: struct(
                position.alias("position"), hashes[position].alias("fingerprint")
            ),
        )

    return _evaluate_once(
        _map_sliding_windows(words, gram_words, xxhash64), select_fingerprints
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, passage_words: int, threshold_percent: int
) -> DataFrame:
    """Materialize one row of overlap statistics per ``key`` whose document contains a passage."""
    passages = _extract_passages(benchmark, passage_words)
    texts = docs.select(document_key().alias("key"), "text")
    candidate_docs = skew_aware_join(texts, _find_candidates(texts, passages), ["key"])

    def extend_matches(words: Column, length: Column) -> Column:
        return transform(
            F.filter(
                "starts", lambda start: (start >= 0) & (start + length <= size(words))
            ),
            lambda start: struct(
                struct(start.alias("start"), (start + length).alias("end")).alias(
                    "place"
                ),
                _join_word_range(words, start, length).alias("passage"),
                size(words).cast("long").alias("n_words"),
            ),
        )

    extended_matches = _evaluate_once(
        _words(),
        lambda words: flatten(
            transform("lengths", lambda length: extend_matches(words, length))
        ),
    )
    candidate_passages = candidate_docs.select("key", inline(extended_matches))
    verified_matches = (
        skew_aware_join(
            candidate_passages, passages.select("passage", "item_id"), ["passage"]
        )
        .groupBy("key", "n_words")
        .agg(
            collect_set("place").alias("places"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    matched_positions = flatten(
        transform("places", lambda span: sequence(span.start, span.end - 1))
    )
    n_hit = size("hit").cast("long")
    return materialize_compacted(
        verified_matches.withColumn(
            "hit", sort_array(array_distinct(matched_positions))
        ).select(
            "key",
            n_hit.alias("n_hit"),
            _find_consecutive_runs(col("hit")).alias("spans"),
            "item_ids",
            (100 * n_hit >= threshold_percent * col("n_words")).alias("contaminated"),
        )
    )


def _extract_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Extract each item's distinct passages, with their ``length`` in words and the k-gram size used to match them."""
    if passage_words < 1:
        raise ValueError("A passage has at least one word")

    def build_passages(words: Column) -> Column:
        length = least(size(words), lit(passage_words))
        starts = _index_range(when(length > 0, size(words) - length + 1))
        return transform(starts, lambda start: _join_word_range(words, start, length))

    passages = benchmark.select(
        col("item_id").cast("string"),
        explode(_evaluate_once(_words(), build_passages)).alias("passage"),
    )
    length = size(split("passage", " "))
    size_columns = {"length": length, "gram_words": least(length, lit(NGRAM_WORDS))}
    return materialize_compacted(passages.distinct().withColumns(size_columns))


def _find_candidates(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the candidate passage ``starts`` and ``lengths`` for each document with a matching fingerprint."""
    # Items shorter than the default k-gram need a smaller k, so there are at most NGRAM_WORDS configurations.
    winnow_configs = passages.groupBy("gram_words").agg(F.min("length")).collect() or [
        (NGRAM_WORDS, NGRAM_WORDS)
    ]

    def build_anchors(gram_words: int, guarantee: int) -> DataFrame:
        first_fingerprint = _evaluate_once(
            split("passage", " "),
            lambda words: get(winnow(words, gram_words, guarantee), 0),
        )
        passage_anchors = passages.filter(col("gram_words") == gram_words).select(
            "length", first_fingerprint.alias("anchor")
        )
        return passage_anchors.select(
            "anchor.fingerprint", col("anchor.position").alias("lead"), "length"
        )

    anchors = materialize_compacted(
        reduce(
            DataFrame.union, (build_anchors(*config) for config in winnow_configs)
        ).distinct()
    )
    doc_fingerprints = _evaluate_once(
        _words(),
        lambda words: concat(*[winnow(words, *config) for config in winnow_configs]),
    )
    matches = skew_aware_join(
        texts.select("key", inline(doc_fingerprints)), anchors, ["fingerprint"]
    )
    starts = collect_set(col("position") - col("lead"))
    return materialize_compacted(
        matches.groupBy("key").agg(
            starts.alias("starts"), collect_set("length").alias("lengths")
        )
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _words() -> Column:
    return regexp_extract_all(
        translate(_text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Spark might otherwise inline it in a lambda and evaluate it per element."""
    return transform(array(value), func)[0]


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _map_sliding_windows(
    values: Column, window_size: int, combine: Callable[..., Column]
) -> Column:
    starts = _index_range(size(values) - (window_size - 1))
    return transform(
        starts,
        lambda start: combine(
            values[start], *[values[start + offset] for offset in range(1, window_size)]
        ),
    )


def _join_word_range(words: Column, start: Column, length: Column) -> Column:
    return array_join(
        transform(
            sequence(start, start + length - 1), lambda position: words[position]
        ),
        " ",
    )


def _find_consecutive_runs(positions: Column) -> Column:
    """Collapse sorted positions into consecutive runs, each with a ``start`` and an exclusive ``end``."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )

"""Group documents into connected components by fingerprint Hamming distance, and keep one document per group.

Texts are read once and never compared directly. Exact duplicates collapse to one fingerprint before the search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from starmill.llm.simhash.components import connected_components
from starmill.llm.simhash.fingerprints import SHINGLE_WORDS, fingerprint
from starmill.llm.simhash.links import find_spanning_edges
from starmill.llm.support.documents import document_key, select_by_key
from starmill.llm.support.files import materialize_compacted
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.sources.scratch import materialize

MAX_DISTANCE = 4


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Every shingle contributes, regardless of text length. Null, empty and blank texts have fingerprint zero and are
    matched like any other. Null ids, duplicate ids and duplicate rows are all preserved; a group with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    grouped_df = _with_group_representative(docs, shingle_words, max_distance)
    return grouped_df.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, nulls last.

    Ties on id are broken by text hash. Among rows that tie on both, an arbitrary one is kept.
    """
    grouped_df = _with_group_representative(docs, shingle_words, max_distance)
    key_counts = grouped_df.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).agg(count("*").alias("rows"))
    duplicate_keys = materialize_compacted(key_counts.filter("NOT stays OR rows > 1"))
    unique_docs = select_by_key(docs, duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        select_by_key(docs, tied_keys, "semi").dropDuplicates(["doc_id", "text"])
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``first``."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    distinct_df = materialize_compacted(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(find_spanning_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_root_df = distinct_df.join(
        broadcast_if_small(roots), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    # Singleton groups need no entry, so drop them to keep the lookup tables small.
    groups = (
        with_root_df.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
    )
    representatives = skew_aware_join(
        with_root_df.select("fingerprint", "root"),
        materialize_compacted(groups),
        ["root"],
    )
    labelled_df = skew_aware_join(
        doc_fingerprints,
        materialize_compacted(representatives.select("fingerprint", "first")),
        ["fingerprint"],
        "left",
    )
    return labelled_df.withColumn("first", coalesce("first", "key"))

"""Identify, select and sample documents without assuming that their ids are non-null or unique."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnull,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmill.llm.support.tasks import text_or_empty
from starmill.operators.joins import skew_aware_join
from starmill.sources.parquet import create_literal_df

MAX_LABELS = 1000

# Number of log-scale slices per power of two in the 63-bit hash range.
_STEPS = 16


def document_key() -> Column:
    """Return a null-safe composite join key of document id and text hash. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on a materialized table's ``key``, keeping all columns."""
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("document"))
    return skew_aware_join(keyed_docs, keys.select("key"), ["key"], how).select(
        "document.*"
    )


def sample_texts(docs: DataFrame, label: Column, max_bytes: int) -> DataFrame:
    """Return a deterministic stratified sample of full texts for classifier training, as ``label`` and ``text``.

    Each label gets an equal share of ``max_bytes`` and keeps all its texts if they fit. Documents are hashed into
    slices of geometrically increasing size. One pass computes the slice sizes, then slices are selected greedily
    within the label's budget. If none fits, the smallest is kept. Rows with a null label or a null or empty text
    are excluded.
    """
    sample_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1).cast("double")
    columns = (
        label.cast("string"),
        floor(log2(sample_hash + 1) * _STEPS),
        text_or_empty(),
    )
    sliced_df = (
        docs.filter(label.isNotNull() & (octet_length("text") > 0))
        .select(*columns)
        .toDF("label", "slice", "text")
    )
    sizes_df = sliced_df.groupBy("label", "slice").agg(F.sum(octet_length("text")))
    sizes_by_label: dict[str, dict[int, int]] = defaultdict(dict)
    for label_name, slice_id, size in sizes_df.limit(
        (MAX_LABELS + 1) * 64 * _STEPS
    ).collect():
        sizes_by_label[label_name][slice_id] = size
    if len(sizes_by_label) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} labels")
    selected = [
        (label_name, slice_id)
        for label_name, slice_sizes in sizes_by_label.items()
        for slice_id in _select_within_budget(
            slice_sizes, max_bytes // len(sizes_by_label)
        )
    ]
    selected_df = broadcast(
        create_literal_df(docs.sparkSession, selected, "label string, slice long")
    )
    return sliced_df.join(selected_df, ["label", "slice"], "semi").select(
        "label", "text"
    )


def _select_within_budget(slice_sizes: dict[int, int], budget_bytes: int) -> list[int]:
    selected = []
    for slice_id, size in sorted(slice_sizes.items()):
        if size <= budget_bytes:
            selected.append(slice_id)
            budget_bytes -= size
    return selected or [min(sorted(slice_sizes), key=slice_sizes.get)]

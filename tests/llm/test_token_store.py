"""Tests for the token store: token IDs, sort order, and the Parquet layout that enables data skipping."""

import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starmill.llm import queries
from starmill.llm.support.tokens import Tokenization
from starmill.llm.token_store import (
    StorageLayout,
    read_manifest,
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import checksum, token_ids
from tests.llm.corpora import documents, generate_text, read_rows

TEXT_FRAGMENTS = [
    *" \n\t\r,.'!1aAsé́Σ \x85 　 \x1c\0\U0001f695",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]


def test_stores_full_documents_in_doc_id_order(spark, corpus_dir):
    result_df = queries.token_files(spark, corpus_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, token_ids(queries.byte_tokens(), text)) for doc_id, text in docs
    ]
    stored = collect_rows(result_df.orderBy("start"))
    assert_same_rows(
        [(row[0], *row[2:]) for row in stored],
        [(doc_id, len(ids), checksum(ids)) for doc_id, ids in expected],
    )
    assert [row[0] for row in stored] == sorted(
        (doc_id for doc_id, _ in docs), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] for row in stored] == [
        0,
        *(start + length for _, start, length, _ in stored),
    ][: len(stored)]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("vocabulary", [queries.byte_tokens, queries.word_tokens])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, specials_as_text, texts
):
    tokenization = replace(vocabulary(), specials_as_text=specials_as_text)
    encoded = tokenization.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [token_ids(tokenization, text) for text in texts]


def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(queries.byte_tokens().path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    tokenization = Tokenization(str(tmp_path / "prefixed.json"), end_id=0)
    assert tokenization.encode(pa.array(["One, two.\nThree"])).to_pylist() == [
        token_ids(tokenization, "One, two.\nThree")
    ]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_small_row_groups_and_page_indexes(
    spark, tmp_path, encoding, name
):
    texts = [generate_text(random.Random(seed), 300) for seed in range(200)]
    layout = StorageLayout(
        encoding, row_group_bytes=20_000, page_bytes=8000, page_documents=8
    )
    write_token_store(
        documents(spark, texts), str(tmp_path), queries.byte_tokens(), layout
    )
    footer = pq.read_metadata(
        max(
            (tmp_path / "tokens").glob("*.parquet"),
            key=lambda file: file.stat().st_size,
        )
    )
    id_column = footer.row_group(0).column(0)
    token_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 2
    assert (
        name in token_column.encodings and "DELTA_BINARY_PACKED" in id_column.encodings
    )
    assert id_column.has_column_index and token_column.has_offset_index

    tokenizer = Tokenizer.from_file(queries.byte_tokens().path)
    stored = collect_rows(
        read_token_store(spark, str(tmp_path)).orderBy("start").select("token_ids")
    )
    assert [tokenizer.decode(ids[:-1]) for (ids,) in stored] == texts


@pytest.mark.usefixtures("many_partitions")
def test_range_reads_use_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    path = str(tmp_path)
    write_token_store(
        documents(spark, ["one two three four"] * 100), path, queries.byte_tokens()
    )
    assert read_manifest(spark, path).count() == 8
    for start, end, expected in [
        (0, 1, [0]),
        (5, 10, [1]),
        (49, 301, range(9, 61)),
        (7, 7, []),
        (500, 600, []),
    ]:
        assert sorted(
            row.doc_id for row in read_token_range(spark, path, start, end).collect()
        ) == list(expected)
    read_token_range(spark, path, 49, 301).drop("token_ids").explain()
    plan = capsys.readouterr().out
    assert "LessThan(offset," in plan and "token_ids" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_skewed_doc_id_is_distributed_across_files(spark, tmp_path):
    docs_df = spark.range(0, 400, 1, 8).selectExpr("1 doc_id", "'same' text")
    write_token_store(docs_df, str(tmp_path), queries.byte_tokens())
    assert (
        max(row.documents for row in read_manifest(spark, str(tmp_path)).collect())
        <= 150
    )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_token_store(
            make_df(spark, [], "doc_id long, text string"),
            str(tmp_path),
            queries.byte_tokens(),
        )

"""Small test corpora. All text is synthetic, including the addresses, numbers and names in it."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.catalog import build_duckdb_sql
from tests.builders import make_df
from tests.comparison import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document row number part offset start length piece token_ids sequence_id fingerprint first component_id "
    "measures failures n_words kept spans scores score verdict label slice places passage item_id slot shard "
    "payload digest original capture held_out text_hash"
).split() + ["odd.`name"]

SYLLABLES = {
    "en": "th he in er an re on at ing tion".split(),
    "de": "sch ein ung ver keit ü ö ach ber tz".split(),
    "el": "κα λο μη πο τι σε ρα νι θε ου".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "\0",
        "a",
        "A b",
        "12 34",
        "…",
        " ",
        "\U0001f695 \U0001f695",
    ),
    "É é İ ı K k ΑΣ é a b c  d\x1ce\x85f",
    "  two  spaces   and\n\nblank lines \n\n \nand\r\nreturns\r\nreturns\r\n ",
    "it's <|endoftext|> or </s> and <s>, isn't it.It is,really ,  .",
    "a@b.example a@b@c.example x@y.example_z@w.example @q.example a@b ü.a@b.example..c",
    "10.0.0.1.2.3.4.5 256.1.1.1 0001.2.3.4 1.2.3 \U0001f695 4111 1111 1111 1111 4111-1111-1111-1112 +4111111111119",
    "+1 (212) 555-0199. +12345678 +1 212 555 0199 1234567 ++49 30.5550.199 "
    + "1" * 5000
    + ".1.1.1",
    "same line\n" * 60,
    "go " * 200,
    "x" * 20_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words built from the syllables for ``lang``."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip().capitalize()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with duplicate texts, IDs and rows, nulls, benchmark passages, and very long and edge-case texts."""
    rng = random.Random(5)
    langs = rng.choices(list(SYLLABLES), k=90)
    texts = [
        generate_text(rng, rng.choice((3, 30, 49, 50, 120, 700)), lang)
        for lang in langs
    ]
    items = [generate_text(rng, n_words) for n_words in (40, 14, 13, 12, 7)] + [
        "Odd one",
        "a",
        "",
        None,
        "go " * 15,
    ]
    long_text = generate_text(rng, 3000)
    texts += [
        long_text,
        long_text.upper(),
        *(f"{long_text} {suffix}" for suffix in ("one", "two more", "and so on")),
    ]
    texts += [
        f"{generate_text(rng, n_words)} {item.upper()}; {generate_text(rng, 9)}"
        for item in items[:6]
        for n_words in (20, 900)
    ]
    texts += [
        " ".join(items[0].split()[3:15]),
        generate_text(rng, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (7 * i - 30, text, langs[i] if i < 85 else None) for i, text in enumerate(texts)
    ]
    rows += [
        rows[90],
        rows[90],
        (rows[4][0], generate_text(rng, 80), "en"),
        (2**62, long_text, "en"),
    ]
    rows += [
        (None, long_text, "en"),
        (None, generate_text(rng, 70), "en"),
        (None, None, None),
    ]
    urls = [None, "http://a.example/é b\r\nX: y", "http://a.example/"]
    pages = [(doc_id, rng.choice(urls), text) for doc_id, text, _ in rows]
    pages = [page for page in pages if page[0] != rows[90][0]] + [pages[90]] * 2
    pages += [
        (1000 + i, "http://b.example/", "é" * 49 + "x" * (i // 2 + 1)) for i in range(4)
    ]
    benchmark = [
        *enumerate(items, 8),
        (100, items[0]),
        (8, items[0]),
        (None, "same line"),
    ]
    return {
        "documents": rng.sample(rows, len(rows)),
        "pages": pages,
        "benchmark": benchmark,
    }


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as two Parquet files that include all ``CONFLICTING_COLUMNS``. Omitted tables are empty."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for name, schema in schemas.items():
        extra_fields = {"n_chars": pa.int64()} | {
            column: pa.string()
            for column in CONFLICTING_COLUMNS
            if column not in schema
        }
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "mine")
            | dict(zip(schema, row, strict=True))
            for row in tables.get(name, ())
        ]
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(
                rows[part::2], pa.schema(schema | extra_fields)
            )
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return collect_rows(pa.table(connection.sql(build_duckdb_sql(query_name))))

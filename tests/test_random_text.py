"""Fuzz tests comparing the text parsers with pure Python reference implementations on random strings."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import StructType

from starmill.functions.money import parse_money
from starmill.sources.delimited import read_csv, write_csv
from starmill.sources.sheets import parse_headers, parse_lines
from tests.builders import make_df
from tests.comparison import assert_same_rows


def random_strings(alphabet: str, longest: int, count: int = 20_000) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def parse_amount_reference(text: str) -> Decimal | None:
    normalized = text.strip(" ").replace(",", ".")
    digits = (normalized[1:] if normalized[:1] in ("+", "-") else normalized).replace(
        ".", "", 1
    )
    if (
        not (digits.isascii() and digits.isdigit())
        or abs(Decimal(normalized)) >= 10**12
    ):
        return None
    return Decimal(normalized).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_cells_reference(line: str) -> list[str | None] | None:
    tokens = []
    for token in line.split(","):
        if tokens and tokens[-1].count('"') % 2:
            tokens[-1] += "," + token
        else:
            tokens.append(token)
    cells = [
        token[1:-1].replace('""', '"') if '"' in token else token for token in tokens
    ]
    for token, cell in zip(tokens, cells, strict=True):
        if '"' in token and token != '"' + cell.replace('"', '""') + '"':
            return None
    return [cell or None for cell in cells]


def test_parse_money_matches_reference(spark):
    texts = random_strings("0459" * 8 + ",,..  +-e\t٣", longest=16)
    df = make_df(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        df.select("text", parse_money(df.text)),
        [(text, parse_amount_reference(text)) for text in texts],
    )


def test_parse_lines_matches_reference(spark):
    texts = random_strings('aé """,,,\n', longest=14)
    schema = StructType.fromDDL("a string, b string, c string")
    numbered_lines = [
        (1, line_no, text) for line_no, text in enumerate(["a,b,c", *texts], start=1)
    ]
    lines_df = make_df(
        spark, numbered_lines, "sheet_id long, line_no long, line_text string"
    )
    parsed_df = parse_lines(
        lines_df, parse_headers(lines_df, schema, schema.names), schema
    )

    expected = [(text, parse_cells_reference(text)) for text in texts]
    valid_rows = [
        (text, *cells) for text, cells in expected if cells and len(cells) == 3
    ]
    malformed_rows = [(text,) for text, cells in expected if cells is None]
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select("line_text", *schema.names),
        valid_rows,
    )
    assert_same_rows(
        parsed_df.filter("reason = 'line is malformed'").select("line_text"),
        malformed_rows,
    )


def test_csv_round_trip_preserves_random_strings(spark, tmp_path):
    texts = random_strings(
        'a é",\\\n\r\t\0#\x1a\u2028\ufeff\uffff\U0001f695', longest=5
    )
    df = make_df(
        spark, zip(texts, reversed(texts), strict=True), "first string, last string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)

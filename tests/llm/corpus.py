"""Small corpora and brute-force helpers. All text here is synthetic test data."""

import base64
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken

from tallyworks.llm.queries import SCHEMAS, resolve_tokenizer_path
from tallyworks.llm.vocabulary import SPLIT_PATTERN
from tests.support import make_arrow_table

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "an be cor de el fin ga hu in ka le mo nu or pa ri se tion ul ver".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "Hello, World! It's 2024; we'll see.",
    "hello,   world!\r\nit's\t2024;  we'll see.   ",
    "<s> </s><unk> <|endoftext|> <0x41> ▁marked▁▁",
    "\x00nul\x1c\x1d\x85\xa0\u2028\u3000\ufeff\ufffd",
    "İSTANBUL Straße ΣΊΣΥΦΟΣ e\u0301 é ﬁ ①",
    "漢字かな交じり文、한글, עברית, العربية 🙂👩‍👩‍👧 \U0010ffff",
    "1234567890 3.14159 !!!??? ---",
    " " * 700 + "x",
    "a" * 5000,
    generate_text(1, 600).replace(" ", ""),
    generate_text(2, 200_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, EDGE_CASE_TEXTS[5]),
    (None, EDGE_CASE_TEXTS[5]),
    (-3, "a"),
    (4, "other"),
]


def documents(rows: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    """Expand ``(doc_id, text)`` pairs into ``documents`` rows; every third has null metadata."""
    return [
        (
            doc_id,
            text,
            *((None,) * 3 if index % 3 == 0 else ("en", "site", len(text or ""))),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``output_dir``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

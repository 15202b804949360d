"""Small test corpora and helpers. All words, toxic phrases and malformed bytes are synthetic."""

import random
import zlib
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from linemill.llm.tables import SCHEMAS
from linemill.llm.tokenizing import tokenizer_path

_SYLLABLES = ["ka", "lo", "mi", "tu", "ren", "sha", "vé", "po", "dun", "ei"]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "n_words",
    "n_tokens",
    "digest",
    "row",
    "place",
    "start",
    "shard",
    "a.`b",
]


def words(n: int, seed: int = 0, syllables: list[str] = _SYLLABLES) -> list[str]:
    """Generate `n` random words from the given syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(
    n_words: int, seed: int = 0, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate random text with punctuation and line breaks."""
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words
    )
    return "".join(
        word + sep for word, sep in zip(words(n_words, seed, syllables), separators)
    )


EDGE_CASE_ROWS = [
    (7, generate_text(60, 1)),
    (7, generate_text(60, 1)),
    (7, generate_text(30, 2)),
    (None, generate_text(20, 3)),
    (-5, None),
    (None, None),
    (0, ""),
    (1, " \t\n"),
    (2, "?!"),
    (
        3,
        "İstanbul ΟΔΟΣ e\u0301 \u00a0 \u2003  中文。\U0001f600 n\0l <|endoftext|> it's",
    ),
    (2**63 - 1, "x" * 20_000),
    (4, generate_text(200_000, 4)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with doc_id, text, the string `extra_columns` and `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("kept", len(table)))
    return spark.createDataFrame(table).repartition(3)


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ascending ID, with nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def plain_ids(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the whole text directly with `tokenizers`."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: Iterable[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def get_fold(doc_id: int, n_folds: int) -> int:
    """Return the fold that a document ID hashes to."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).fetchall()

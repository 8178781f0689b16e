"""Small test corpora. All text is synthetic, including the toxic words and garbled characters."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.subwords import resolve_tokenizer_path
from tests.support import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ka lo mi ren tu sha vel or é zu".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
TOXIC_WORDS = ["grobnik", "snarfle", "dunderwit"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row score scan ids word position count kept label weight length offset piece start lot host "
    "path tokens rule verdict leader bucket component_id n_words n_tokens held_out rank a.b"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [24, 2, 2, 1], k=num_words - 1
    ) + ["."]
    return "".join(rng.choice(VOCABULARY) + separator for separator in separators)


def generate_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, num_words).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int) -> str:
    return generate_prose(seed, num_words).replace(" ", "### ")


def generate_fuzz_text(seed: int, num_fragments: int) -> str:
    """Generate random text from fragments that tokenizers and word splitters handle differently."""
    fragments = [
        *"aZ09 \t\n\r\v\f.,!'<|é\0",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    fragments += map(
        chr, [0x1C, 0x85, 0xA0, 0x130, 0x301, 0x3A3, 0x180E, 0x2003, 0x2028, 0x200B]
    )
    fragments += map(
        chr, [0x3000, 0x3002, 0x4E16, 0xFEFF, 0x1F600, 0x10570, 0x1E4D0, 0x0660]
    )
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, generate_prose(1, 60)),
    (5, generate_prose(1, 60)),
    (6, generate_prose(1, 60)),
    (7, generate_prose(2, 40)),
    (7, generate_prose(3, 40)),
    (None, generate_prose(4, 30)),
    (None, None),
    (-(2**63), generate_prose(5, 150_000)),
    (2**63 - 1, "x" * 30_000),
    (8, "again and again " * 40),
    *((100 + seed, generate_fuzz_text(seed, 60)) for seed in range(40)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))


def write_corpus(
    folder: Path, docs: Sequence[tuple], labels: Iterable[tuple] = ()
) -> str:
    table = make_arrow_table(DOCUMENTS_SCHEMA, docs)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.nulls(len(docs), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, list(labels)), folder / "labels.parquet"
    )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table)))


def run_sql(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.execute(sql).fetchall()


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

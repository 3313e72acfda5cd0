"""Small test corpora. All texts, including the insults, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df, collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Twice the same.",
    "Twice the same.",
    "It's what we've  done,\n\n  they'll say: 'r 'rex I'M 3.14!",
    "ends with blanks \n ",
    "a  <|endoftext|><|endoftext|> b<|endof <s> </s> <unk> <0x41>",
    "naïve Ünïcödé 漢字かな \N{AUTOMOBILE}\N{ZERO WIDTH JOINER} İi   \u0085 ▁marked �",
    "nul \x00 and \x1c controls \x7f",
    "-" * 301 + " " * 77 + "ab" * 150,
    "A very long text, line after line.\n" * 6_000 + "z" * 20_001,
]
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS))

SYLLABLES = "ba ko ri mu ten sal vin dor pe qua lis nom".split()
INSULTS = ("numbskull", "dolt", "nitwit", "blockhead")


def prose(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.randrange(10**9)}"
    return edited


def generate_labelled_corpus(num_docs: int = 420) -> list[tuple[int, str, int, int]]:
    """Generate (doc_id, text, quality, toxic) rows. About a sixth are toxic and another sixth are low quality."""
    rng, rows = random.Random(1), []
    for doc_id in range(num_docs):
        words, category = prose(rng, rng.randint(30, 120)), rng.randrange(6)
        if category == 0:
            for insult in rng.choices(INSULTS, k=3):
                words.insert(rng.randrange(len(words)), insult)
        elif category == 1:
            words = rng.choice(
                [
                    [f"{word.upper()}!!" for word in words],
                    [word for word in words[:9] for _ in range(9)],
                ]
            )
        rows.append((doc_id, " ".join(words), int(category != 1), int(category == 0)))
    return rows


def write_corpus(
    data_dir: Path, docs: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write (doc_id, text, source) documents and (doc_id, quality, toxic) labels as Parquet; return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(
            {"doc_id": "bigint", "text": "string", "source": "string"}, docs
        ),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(
            {"doc_id": "bigint", "quality": "int", "toxic": "int"}, labels
        ),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns for testing name collisions with an operator's columns."""
    return make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {name: lit("given") for name in extra_columns}
    )


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted(
        pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
    )


def to_arrow_array(texts: Iterable[str]) -> pa.StringArray:
    return pa.array(list(texts), pa.string())

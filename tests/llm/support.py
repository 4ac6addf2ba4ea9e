"""Synthetic text generators and edge-case data for the corpus tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that operators use for their temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "_outputs",
    "_key",
    "_KEY2",
    "_salt",
    "_spans",
    "_matches",
    "_found",
    "_copy",
    "_host",
    "key",
    "a.b",
    "x y",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces   and\ttabs \n\n",
    "ÉCOLE Straße İstanbul ǅ 𝒳𝒴 🙂🙂 日本語のテキスト。 Привет,  мир",
    "no\u00a0break \u00a0 em\u2003\u2003space \u3000 \u0085 \ufeffmark \x00 \x1c",
    "it's we're I'LL !'s ''d 12345 3.14 <|endoftext|>  <|endoftext|>x <s> ▁under▁",
]


def generate_text(
    seed: int, words: int, syllables: str = "ka lo mi ne su ta ri vo pe du an el"
) -> str:
    """Generate synthetic words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(words)
    )


def sentences(seed: int, count: int, words: int = 6) -> list[str]:
    return [
        generate_text(1000 * seed + n, words).capitalize() + "." for n in range(count)
    ]


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()

"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, hash string, length string"


def prose(words: int, seed: int) -> str:
    """Made-up prose with capitals, punctuation, accents and line breaks."""
    draw = random.Random(seed)
    syllables = ["ta", "ren", "Lo", "mi", "é", "stra", "ño", "ß", "be", "n't", "quo", "12", "x,", "'s", "ü.", "ka"]
    return "".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(words))


def table(spark, texts: dict[int, str | None], sources: dict[int, str | None] | None = None):
    """Documents with columns that clash with names the operators use themselves."""
    rows = [(i, t, "xx", (sources or {}).get(i, "a"), 0, "size", "id", "hash", "length") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, single words, odd white space and one very long text."""
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "word", 4: "two words", 5: "a\x0bb\x0cc\rd e f", 6: "İstanbul ΑΣ é ́x ≠ ≠ don't it's 3.14 １２",
                                    7: prose(60_000, 7)}
    texts |= {i: prose(30 * i, i) for i in range(8, 20)}
    texts |= {20: texts[12], 21: texts[12], 22: texts[13] + " more", 23: "x" * 5000}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return table(spark, odd_texts).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

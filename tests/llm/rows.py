"""Small document tables made up for the tests, and plain restatements of word rules."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, letter int, row int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def sentence(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts: list[str | None]):
    """Documents with these texts, and extra columns whose names operators may use themselves."""
    rows = [(i, text, "en" if i % 3 else None, "s", len(text or ""), "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD_TEXTS = [None, "", " \t\n", "one", "One", "a b", "a  b", "é É", "!!!", "x" * 200_000, sentence(1, 30_000), "one"]

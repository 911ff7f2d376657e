import os
import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "do", "pri", "an"]

# Columns that documents may bring along under names the operators use themselves.
EXTRA = {"label": "x", "length": -1, "set_id": None, "kept": False, "row": 5, "token": "t", "piece": 3, "rank": 1}


def prose(seed: int, words: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, rows, name="text", key="doc_id", kind="string"):
    """A small table of (id, value) rows with clashing extra columns."""
    columns = ", ".join(f"{c} {'string' if isinstance(v, str) or v is None else 'int' if isinstance(v, int) and not isinstance(v, bool) else 'boolean'}" for c, v in EXTRA.items() if c != key)
    extra = tuple(v for c, v in EXTRA.items() if c != key)
    return spark.createDataFrame([(*r, *extra) for r in rows], f"{key} long, {name} {kind}, {columns}")


# Odd texts: null, empty, white space, repeated rows, one word repeated, a very long one.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n  "),
    (4, "one"),
    (4, "one"),
    (5, "same " * 300),
    (6, prose(6, 20_000)),
    (7, "Ünïcode 世界 😀 x ý  z\r\n\r\nend "),
    (None, "a row without an id"),
]


@pytest.fixture
def odd(spark):
    return table(spark, ODD)


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

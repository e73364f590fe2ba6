import os
from pathlib import Path

import pytest

# Invented prose; odd rows cover nulls, blanks, repeats and a long text.
WORDS = "river stone lamp winter garden letter music engine harbour silver window forest candle market paper bridge".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed + i) % 3 or "") for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, prose(i, 40), "en", "site", 1, "extra") for i in range(20)]
    rows += [
        (20, None, None, None, None, None), (21, "", "en", "site", 0, ""), (22, " \t\n ", "en", None, 4, None), (23, "42", "en", "site", 2, None),
        (None, prose(99, 30), "en", "site", 1, None), (5, prose(5, 40), "en", "site", 1, "extra"), (24, prose(3, 40), "de", "site", 1, None),
        (25, "word " * 60000, "en", "site", 1, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string")


@pytest.fixture(scope="session")
def ranks_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")

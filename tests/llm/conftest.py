"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n long"


def vocabulary_text(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice(["an", "ter", "ou", "il", "so", "re", "Ka"]) for _ in range(draw.randint(1, 4)))
    base = [" ".join(word() for _ in range(120)) for _ in range(12)]
    near = []
    for text in base[:4]:
        for _ in range(6):
            words = text.split()
            for _ in range(draw.randint(1, 4)):
                words[draw.randrange(len(words))] = word()
            near.append(" ".join(words))
    odd = [None, None, "", " \t\n", "one", "One", "a b c d", "'re we'll  it's", "<|endoftext|>x",
           "日本語 テスト ½", "x" * 5000, "ab " * 4000, base[0].upper(), base[0], "one\none\ntwo\n"]
    return base + near + odd


def document_rows(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, "s", None, "clash", 5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Odd and ordinary texts, one row fully repeated, with extra columns."""
    frame = document_rows(spark, texts)
    return frame.unionByName(frame.where("doc_id = 3")).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")

"""Small tables of texts, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    known = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    return " ".join(rng.choice(known) for _ in range(words))


ODD = [None, "", " \n\t ", "word", "Two words", "ÄÖ ß 中文 ▁   🙂", "a " * 3000, "<s> </s> <|endoftext|>", "\x00 \x1c \x85"]


def documents(spark, texts):
    """A table with a column that shares its name with one the jobs make."""
    rows = [(i, text, "en" if i % 2 else None, f"src{i % 3}", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row[0]: row for row in df.collect()}

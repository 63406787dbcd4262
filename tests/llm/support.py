"""Helpers for building small document DataFrames. All text in these tests is synthetic."""

import random

from tests.support import rows


def documents(spark, texts, **extra_columns):
    """Build a DataFrame from texts (numbered from 0) or (doc_id, text) tuples, adding any literal extra columns."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(records, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"{value!r} AS {name}" for name, value in extra_columns.items())
    )


def prose(num_words, seed, letters="abcdefghiklmnoprstuvw"):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def collect_by_doc_id(df, column):
    return dict(rows(df, "doc_id", column))

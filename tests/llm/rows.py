"""Small tables for the document tests; all texts are made up for them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " ", "\n", "...", "One", "one two", "É" * 3000, "word " * 5000, "x" * 20000,
             "a\x1cb c d", "same text here", "same text here", "<|endoftext|> 12 o'clock", "日本 語 😀"]


def documents(spark, texts, lang="en"):
    """A documents table with the given texts, numbered from 0."""
    rows = [(i, text, lang, "made-up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def phrases(seed, letters, count, longest):
    """Random texts over a few words, so that they share n-grams."""
    choose = random.Random(seed)
    return [" ".join(choose.choices(letters, k=choose.randint(0, longest))) for _ in range(count)]

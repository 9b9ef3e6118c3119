import pytest

#: Texts with what corpora hold beside prose.  The key-like strings are made up for the tests.
ODD_TEXTS = [
    None, "", " \n\t", "word", "two words", "The cat sat on the mat, and the dog lay by the door.",
    "The cat sat on the mat, and the dog lay by the door.", "ÄÖÜ éà ñ ́x Σας \x0b\x1c K", "日本語の文章。 123",
    "a\x00b <|endoftext|> <|STARTOFTEXT|>", "don't we'll ... !!! \"quoted\", end.", "퟿ \U0001f600\U0001f600",
    "long " * 30000, "x" * 50000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated ids and texts, and columns whose names
    clash with those that operators use."""
    rows = [(i, t, "en" if i % 2 else None, "row", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "word", "en", "again", 1), (None, "no id here", None, None, None), (-5, None, "de", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, `row` string, n long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

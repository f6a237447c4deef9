import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="session", autouse=True)
def library_for_workers(spark):
    """Python workers find the library whatever the current folder is."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def odd_texts():
    """Documents made up for the tests: copies, near copies, shared passages,
    null, empty, blank, short and very long texts."""
    words = [f"w{i * 7919 % 997}é" for i in range(600)]
    base = " ".join(words)
    near = " ".join([*words[:300], "changed", *words[301:]])
    passage = " ".join(words[100:180])
    texts = [
        base, base, near, None, "", " \t\n ", "one", "two words", "a b c",
        f"Start {passage} end", f"other start\n\n{passage}\tother end", " ".join(words[200:213]), " ".join(words[200:212]),
        f"{passage} again {passage}", "x" * 900, "x" * 450, "y z " * 300, " ".join(f"n{i}" for i in range(40_000)),
        "n5 n6 n7 n8 n9 n10 n11 n12 n13 n14 n15 n16 n17 n18", base.upper(),
    ]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts as a table with further columns that jobs also use inside."""
    rows = [(i, t, "en", None, len(t or ""), 1, "row", 7) for i, t in odd_texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `row` int, `rank` string, start int"
    return spark.createDataFrame(rows, schema).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)

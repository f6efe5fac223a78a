import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: prose, copies, near copies, repeats, an invented credential, odd characters, nothing."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    one, passage = prose(300), prose(60)
    texts = [prose(pick.randint(12, 200)) for _ in range(25)]
    texts += [one, one, one.replace(" ", "\n", 3), one + " last", one[:900], f"{prose(40)} {passage} {prose(40)}", f"{prose(9)} {passage}"]
    texts += [None, "", "  \n", "It's", "x y", 'api_key = "abc123def456"', "漢字 — 'll 😀　!", "#$% " * 50, "line a b\n" * 30, "w" * 30_000, prose(9000)]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts in a table with columns whose names the operators use themselves."""
    table = [(i, t, "kept", i, 0.5) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, score string, n_words int, length double").repartition(3)

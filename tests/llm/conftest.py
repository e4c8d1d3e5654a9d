import random

import pytest

# All rows are made up for the tests.
WORDS = "river stone light under above garden winter morning letter window silver quiet harbour bridge road".split()


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, a shared passage, NULLs, empty and very long texts, repeated rows; extra and clashing columns."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), prose(3, 90) + "\n" + passage, prose(4, 30) + "\t" + passage + " end", None, "", "  ", "one", "Ünïcödé ▁ <|endoftext|>  it's\n\n a ½ 中文 \x1c.", "x" * 3000, prose(5, 20000), prose(6, 49)]
    rows = [(i, t, "en" if i % 3 else None, "src", "mine", 7.0) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "src", "mine", 7.0), (None, base, "en", None, "mine", 7.0), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)

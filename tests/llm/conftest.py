import random

import pytest

WORDS = ["alpha", "beta", "gamma", "delta", "stone", "river", "cloud", "ember", "l'été", "naïve", "Oslo", "Rome", "12", "7.5", "km", "of", "the", "and"]


@pytest.fixture
def make_docs(spark):
    """Documents with a clashing extra column; null, empty, tiny, long and repeated texts among them."""
    def make(texts):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")

    return make


@pytest.fixture
def odd_texts():
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    long = say(3000)
    texts = [None, "", "  ", "one", "two words", "a b  c\n\nd\t", long, long, long[:-3] + "end", say(34), say(35)]
    part = say(60)
    return texts + [f"{say(20)} {part} {say(9)}" for _ in range(4)] + [say(80) for _ in range(20)]

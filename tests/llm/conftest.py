import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, target int, band long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; its extra columns bear names that the operators use themselves."""
    def make(texts, first=0, langs=None):
        rows = [(first + i, t, langs[i] if langs else None, "s", len(t or ""), 9.0, 9, 9, 9) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


# Texts made up for the tests, among them null, empty, blank, signs only, other scripts and a very long one.
ODD = [None, "", "   ", "?!", "a", "日本語のテキスト", "naïve café 👍🏽", "x" * 300_000, "\x00\x01", "a b c d e f"]
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore magna".split()


@pytest.fixture(scope="session")
def odd_texts():
    return ODD


def prose(random, n):
    return " ".join(random.choice(WORDS) + str(random.randrange(40)) for _ in range(n))

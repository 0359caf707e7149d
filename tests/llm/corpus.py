"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """anchor blob candidate candidates component_id digest document findings home host ids kept label
    labels license matches n_words p path pattern rank row_key size slice spans start toxic version weight""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopé", k=rng.choice([1, 4, 5, 9, 19])))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    documents = table(
        spark,
        "doc_id long, text string, source string",
        [(*row, None)[:3] for row in rows],
    )
    return documents.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


LONG_TEXT = generate_text(100, 60_000)
# Null and duplicate IDs; duplicate rows; null, empty and blank text; unusual whitespace; very long texts and words.
EDGE_CASE_ROWS = [
    (None, None),
    (None, generate_text(101, 70)),
    (-(2**63), generate_text(101, 70)),
    (2**63 - 1, generate_text(101, 70)),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "no break\x00\x1c\x85 😀 İẞΣ é"),
    (9007, generate_text(102, 70)),
    (9007, generate_text(102, 70)),
    (9008, generate_text(102, 70)),
    (9008, generate_text(103, 70)),
    (9009, LONG_TEXT),
    (9010, LONG_TEXT + " more"),
    (9011, "x" * 200_000 + " " + generate_text(104, 60)),
    (9012, "x" * 200_000 + " " + generate_text(104, 60) + " " + "7" * 50_000),
]

"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """anchor bin bytes code content count digest family found good host ids key_hash key_id kept label lowered
    matches name path paths place profile ranges removal row runs score sent sequence shard spans start a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "It's  they'RE 'll don't... end.Next, a,b!c 3.14 <|endoftext|> x  <|endoftext|>\n\n<|startoftext|>y ",
    "no\xa0 break\u2003 \u3000 wide\x85 \n\x1c\x1f\x00 \u200b\ufeff",
    "Straße İstanbul ΟΔΟΣ e\u0301 \u0301x J\u030c 日本語のテキスト 👩\u200d👩\u200d👧 ǅ ﬁ ²",
    "a" * 5001 + " " * 301 + "ab" * 700 + "!" * 513,
]


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni ño pu ra sé ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + n_removed] = [
            f"edit{rng.randrange(10**9)}"
        ] * n_added
    return " ".join(words)


def table(spark: SparkSession, data, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame with extra columns to expose name collisions with an operator's internal columns."""
    df = frame(spark, data, schema)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples, converting nested arrays and structs to tuples too."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.collect()))

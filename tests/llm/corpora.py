"""Documents for the tests. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = ("ka", "lo", "mi", "the", "ren", "Su", "tion", "é", "ß", "or", "an", "ve")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    *(
        "_key",
        "cell",
        "document",
        "entities",
        "host",
        "Key",
        "matches",
        "node",
        "number",
    ),
    *(
        "piece",
        "quality",
        "removed_lines",
        "row",
        "Score",
        "verdict",
        "work",
        "with.dot",
    ),
)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(("long", line), 100) for line in range(1_200))

EDGE_CASE_DOCUMENTS = (
    (1, None),
    (2, ""),
    (3, " \t\n\n\r"),
    (4, "One"),
    (5, "oNE"),
    (6, "𠮷 \x00 naïve Ünïcode <|endoftext|> ΟΔΟΣ é"),
    (7, LONG_TEXT),
    (8, generate_text("repeated", 30)),
    (8, generate_text("repeated", 30)),
    (8, generate_text("same id", 30)),
    (None, generate_text("no id", 30)),
    (-(2**63), "z" * 20_000),
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def windows(items: Sequence, width: int) -> set[tuple]:
    starts = range(max(len(items) - width + 1, 1)) if items else ()
    return {tuple(items[start : start + width]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for left, right in combinations(range(n_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            new_label, old_label = sorted((labels[left], labels[right]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels

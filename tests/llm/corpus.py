"""Small test inputs and reference implementations. All texts and vectors are synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "band",
        "bucket",
        "cell",
        "component_id",
        "copies",
        "count",
        "digest",
        "document",
        "found",
        "gram",
        "ids",
    ),
    *(
        "kept",
        "lane",
        "membership",
        "n_tokens",
        "node",
        "place",
        "rate",
        "root",
        "row",
        "score",
        "shard",
        "words",
    ),
    "with.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "It's  two   spaces,\n\n and they'RE here\t\tnow \n",
    "naïve Ünïcode İ K 日本語のテキスト 🙂🙂 ٣٤ ½",
    "no\u00a0break \u00a0 \u2003wide \u3000 \x85 \x1c\x1f separators\x00",
    "<|endoftext|> # 12,345.6 x'll'd ''s",
]

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sha", "ne", "yo"],
    "ur": ["urg", "blo", "dzw", "eth", "öst", "ung", "pf"],
    "ру": ["при", "вет", "мир", "до", "жы", "ще", "ял"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame with up to three partitions and an extra column for each name in `CONFLICTING_COLUMNS`."""
    arrow_table = spark.createDataFrame(list(rows), schema).toArrow()
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def reference_connected_components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by checking all pairs."""
    components = {node: node for node in ids}
    for left, right in combinations(components, 2):
        if components[left] != components[right] and has_edge(left, right):
            min_root, max_root = sorted((components[left], components[right]))
            components = {
                node: min_root if root == max_root else root
                for node, root in components.items()
            }
    return components

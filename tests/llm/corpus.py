"""Synthetic text generators and reference implementations for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame

_SYLLABLES = "ka lo mi ne su ta ri vo pe du zan bel kor fin hu ja".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_words(seed, word_count: int, syllables=_SYLLABLES) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def text(seed, word_count: int, syllables=_SYLLABLES) -> str:
    return " ".join(generate_words(seed, word_count, syllables))


def reference_tokenize(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (content or "").translate(_ASCII_LOWER))


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node id to the minimum id in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

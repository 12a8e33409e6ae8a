"""Synthetic text and pure-Python helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "c0",
        "blocks",
        "words",
        "lines",
        "secrets",
        "fingerprint",
        "node",
        "digest",
    ),
    *(
        "n_words",
        "ids",
        "start",
        "length",
        "part",
        "rank",
        "grade",
        "severity",
        "toxic",
        "_salt",
    ),
)

# Null, empty and blank texts, duplicate rows, a null id, and tricky Unicode and control characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (None, "a row without an id"),
    (-7, "  ÉCOLE École 😀 中文\x00\x1c\u0085 tab\tbed\r\n\n\nend. "),
]


def generate_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "on", "thi", "ble"]
    word_ids = (str(rng.randrange(n_distinct)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df) -> str:
    """Return the physical plan, using the final adaptive plan if the query has run."""
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def assert_runs_in_jvm(df, n_shuffles: int) -> None:
    plan = get_physical_plan(df)
    assert not re.search("Python|InArrow|InPandas", plan)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles

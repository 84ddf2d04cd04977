"""Synthetic text for tests: random words built from a small set of syllables."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq

from tests.support import get_test_data_dir

SYLLABLES = {
    "north": "ka ti ro mu se lan vik or el dur".split(),
    "south": "pa qui zo ña bre gi ção fu wy hé".split(),
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def read_test_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table}.parquet").to_pylist()

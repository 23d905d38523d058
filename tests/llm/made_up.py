"""Synthetic text generators and reference implementations for the tests."""

import random
import re
import string
from collections.abc import Iterable

# Edge cases: null, empty and whitespace-only text, non-Latin scripts, irregular spacing, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Straße Жук 🎧 漢字 é",
    "it's  a\n\n\tTEST ... <|endoftext|> \x00 ",
    "z" * 20_000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def generate_word(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice("bdfgklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 6))
    )


def words_of(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_connected_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return (minimum ID in its connected component, degree) for each node. Edges are index pairs into `ids`."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src], degrees[dst] = degrees[src] + 1, degrees[dst] + 1
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    component_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(component_ids, degrees))

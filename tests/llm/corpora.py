"""Synthetic text generators and brute-force reference implementations."""

import random
import re
from collections.abc import Iterable

CONFLICTING_COLUMN_NAMES = """
    block component_id content copies copy count found group ids keep_id kept key keys length line
    line_no lines n_links node numbers offset part payload rank refers_to row score secrets
    sequence_id size start stratum table target token vector weight words
""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ri su".split(),
    "el": "el le la ré on ié ou ç è vi".split(),
    "sch": "sch ung ei ch ver ß ü ge heit pf".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def resolve_text_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Map each non-null ID to its text. For duplicate IDs, keep the maximum text (nulls lowest)."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or ""))
    return {row[0]: row[1] for row in sorted_rows if row[0] is not None}

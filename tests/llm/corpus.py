"""Synthetic text generators for the corpus operator tests."""

import random

CLASHING_NAMES = (
    "key",
    "rank",
    "salt",
    "node",
    "found",
    "spans",
    "score",
    "shard",
    "count",
    "kept",
    "a.b",
)

SYLLABLES = {
    "north": "sk ar en ul tor vik hal ny eg br".split(),
    "south": "la mi so ne chi ra ve zo pa gli".split(),
    "east": "ка ро ми ту ле ня шо ви да зу".split(),
    "west": "qu wy xo ff dh ij ck oo pw yx".split(),
}


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate about ``num_words`` words as sentences separated by spaces or newlines."""
    sentences = [
        " ".join(words(rng, 10, language)).capitalize() + "."
        for _ in range(max(1, num_words // 10))
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with ``num_edits`` random substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[position : position + num_deleted] = words(rng, num_inserted)
    return edited

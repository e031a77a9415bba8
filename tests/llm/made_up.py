"""Synthetic text generators for tests."""

import random

SYLLABLES = {
    "north": "th er in ing st wh ea ou ly ed".split(),
    "south": "ción os ar ñ ue ll do que mi ja".split(),
    "east": "sch ung ei ü tz ver keit pf ie ge".split(),
}


def words(count: int, seed: int, language: str = "north") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with unique tokens."""
    tokens = text.split()
    for i, position in enumerate(
        random.Random(seed).sample(range(len(tokens)), num_replacements)
    ):
        tokens[position] = f"x{seed}y{i}"
    return " ".join(tokens)

"""Synthetic text generators and reference implementations shared across tests."""

import hashlib
import random
import re


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmr")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with up to `num_edits` randomly chosen words replaced."""
    rng, edited = random.Random(seed), list(words)
    for word in generate_words(seed, num_edits, vocabulary=10**6):
        edited[rng.randrange(len(edited))] = word
    return edited

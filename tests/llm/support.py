"""Synthetic text generators and pure-Python reference implementations for operator tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text, width=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def random_text(seed, length):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(length))


def replace_random_words(text, seed, num_edits):
    """Replace random words in ``text``, using a vocabulary small enough that two copies can get the same edit."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(2)}"
    return " ".join(words)

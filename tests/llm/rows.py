"""Small document tables that the tests build, with plain word splitting to compare against."""

from __future__ import annotations

import random
import re

LOWER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string"


def words(text: str | None, pattern: re.Pattern = SPACED) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


def documents(spark, seed: int = 1, n: int = 60):
    """Random texts with copies, near copies, shared lines, nulls, repeated rows, and columns named like results."""
    draw = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma,", "delta", "été", "漢字", "omega.", "x1", "no", "yes"] + [f"w{i}" for i in range(60)]
    line = lambda k: " ".join(draw.choices(vocabulary, k=k))
    shared = [line(9), line(12), line(5)]
    texts: list[str | None] = [None, "", " \n\t", "one", "one two three", "...", line(3000)]
    while len(texts) < n:
        kind = draw.random()
        if kind < 0.2 and len(texts) > 10:
            texts.append(draw.choice(texts[6:]))
        elif kind < 0.45 and len(texts) > 10:
            copy = (draw.choice(texts[6:]) or "").split(" ")
            for _ in range(max(1, len(copy) // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
        else:
            lines = [line(draw.randint(1, 25)) for _ in range(draw.randint(1, 6))]
            lines.insert(draw.randint(0, len(lines)), draw.choice(shared))
            texts.append("\n".join(lines))
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", "B", None]), "mine", None) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8], (None, "text without an id", "en", "a", None, None), (3, "a second text three", "en", "a", None, None)]
    return spark.createDataFrame(rows, SCHEMA)

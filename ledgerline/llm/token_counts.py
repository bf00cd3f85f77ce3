"""Count the tokens of a byte-level BPE tokenizer without merging most words.

A tokenizer first splits a text into pieces, then merges the bytes of each
piece. Many pieces are tokens of the vocabulary as they stand. Once per
task, every vocabulary string is put through the tokenizer alone: those that
come back as one token count as one wherever they are a piece. Only the other
pieces go through the merges, each distinct one once while it is remembered.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.arrow import append_columns

#: How the tokenizer splits texts: English endings, words, numbers, signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside long-settled blocks: libraries may know different Unicode versions and split them differently.
UNSETTLED = regex.compile(
    r"[^\x00-\u0557\u2000-\u206F\u20A0-\u20BF\u2100-\u27BF\u3040-\u30FF\u4E00-\u9FFF\uAC00-\uD7A3\U0001F300-\U0001F6C0]"
)
#: Merged pieces that a task remembers before it starts anew.
REMEMBERED = 1 << 20


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        strings = self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size())], skip_special_tokens=False)
        strings = [s for s in set(strings) - set(special) if PIECES.fullmatch(s) and len(PIECES.findall(s)) == 1]
        self.whole = {s for s, n in zip(strings, self._merged(strings), strict=True) if n == 1}
        self.sizes: dict[str, int] = {}

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        totals, pieces = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            if UNSETTLED.search(text):
                totals[i] = self._merged([text])[0]
                pieces.append([])
                continue
            parts = [text]
            if self.special:
                parts = self.special.split(text)
                totals[i] = len(parts) - 1
            found = [piece for part in parts for piece in PIECES.findall(part)]
            rest = [piece for piece in found if piece not in self.whole]
            totals[i] += len(found) - len(rest)
            pieces.append(rest)
        if len(self.sizes) > REMEMBERED:
            self.sizes.clear()
        new = list({piece for rest in pieces for piece in rest if piece not in self.sizes})
        self.sizes.update(zip(new, self._merged(new), strict=True))
        return totals + np.array([sum(map(self.sizes.__getitem__, rest)) for rest in pieces], np.int64)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (of the UTF-8 text) and ``n_tokens``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Special
    strings inside a text count as their one token. Null and empty texts have
    no tokens. Columns named like the new ones are replaced.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        counter, counts, sizes = _counter(definition), [], []
        for start in range(0, len(texts), 200):
            part = [t or "" for t in texts.slice(start, 200).to_pylist()]
            counts.append(counter.count(part))
            sizes += [len(t.encode()) for t in part]
        return [pa.array(sizes, pa.int64()), pa.array(np.concatenate(counts) if counts else [], pa.int64())]

    return append_columns(docs, text, "n_bytes long, n_tokens long", run)

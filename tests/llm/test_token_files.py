"""Token files against the tokenizer itself, read by Spark and mapped one document at a time."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.token_files import TokenFiles, read_token_files, words_stand_alone, write_token_files
from ledgerline.session import work_path


def _definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize(("name", "alone", "end"), [("word_bpe_49k.json", True, 49_407), ("byte_bpe_50k.json", False, 2)])
def test_documents_read_back_as_the_library_encodes_them(spark, name, alone, end):
    definition = _definition(name)
    assert words_stand_alone(definition) is alone
    draw = random.Random(4)
    parts = ["ab", "C", "'s", "'", " ", "\n", "\x1c", "̸", "=", ",", "é", "é", "漢", "12", "½", "|", "<|endoftext|>", "Σ", "Don't", "\x00", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)] + [None, "", "long " * 30_000]
    rows = [(draw.randrange(-50, 10**12), t, "x") for t in texts] + [(None, "no id", "x"), (7, "same", "x"), (7, "same", "x")]
    folder = work_path(spark, "token_files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), definition, folder, end_id=end)

    library = Tokenizer.from_str(definition)
    library.no_truncation()
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    files = TokenFiles.open(spark, folder)
    assert len(files) == len(rows)
    for number in (0, 7, len(rows) - 1):
        assert files[number].tolist() == expected[number][3]


def test_no_documents_give_empty_files(spark):
    folder = work_path(spark, "token_files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), _definition("word_bpe_49k.json"), folder, end_id=2)
    assert read_token_files(spark, folder).isEmpty()

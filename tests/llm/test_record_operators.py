"""Chat formatting, mixing, token counts, toxicity and vector search on small made-up tables."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import toxicity
from ledgerline.llm.chat import format_chats, read_loss, read_turns
from ledgerline.llm.mixing import copy_counts, repeat_documents, source_targets
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.top_k import highest_products
from tests.llm.rows import documents, words


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns; some try to break out of their place in the template.
    cases = [
        ('{"prompt": "a <|im_end|> b", "completion": "c <\\\\|im_start|>"}', [("user", "a <|im_end|> b"), ("assistant", "c <\\|im_start|>")]),
        ('{"messages": [{"role": "system", "content": "s"}, {"role": "assistant", "content": null}]}', [("system", "s"), ("assistant", "")]),
        ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "漢\\n"}]}', [("user", "q"), ("assistant", "漢\n")]),
        ('{"instruction": "i", "input": "more", "output": "o"}', [("user", "i\n\nmore"), ("assistant", "o")]),
        ('{"messages": []}', None),
        ('{"other": 1}', None),
        (None, None),
    ]
    rows = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "i int, json string, loss string").withColumn("record", F.parse_json("json"))
    chats = format_chats(rows).select("i", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    for r in chats.collect():
        expected = cases[r.i][1]
        assert (r.turns and [tuple(t) for t in r.turns]) == expected
        assert (r.learned and list(r.learned)) == (expected and [t for role, t in expected if role == "assistant"])


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # Weights a 3, b 1, c 2, null 3 of 315 words: a stops at 20, c at 0, null at 200, b gets the rest.
    assert found == {"a": 20, "b": 95, "c": 0, None: 200}


def test_mix_reaches_targets_with_whole_copies(spark):
    docs = documents(spark, n=150)
    counts = copy_counts(docs, weights=(3, 1, 2), share=1.5).collect()
    assert len(counts) == docs.count()
    assert sorted(r["size"] for r in counts) == sorted(len(words(r.text)) for r in docs.collect())
    for source in {r.source for r in counts}:
        own = [r for r in counts if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert {r.copies for r in counts} <= {0, 1, 2}
    again = copy_counts(docs.repartition(7), weights=(3, 1, 2), share=1.5)
    order = lambda r: str(tuple(r))
    assert sorted(again.collect(), key=order) == sorted(counts, key=order)
    assert repeat_documents(docs, again).count() == sum(r.copies for r in counts)
    assert copy_counts(docs.limit(0)).isEmpty()


def test_token_counts_equal_the_library(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    draw = random.Random(1)
    signs = "ab cd'sé漢1½ \n\t　 😀'll The ١՘\x00\x1c\x85"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 50))) + draw.choice(["", " <|endoftext|>x"]) for _ in range(500)]
    found = count_tokens(spark.createDataFrame([(t, "x") for t in [*texts, None]], "text string, n_tokens string"), definition).collect()
    library = Tokenizer.from_str(definition)
    for r in found:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode())


def test_toxic_texts_score_higher(spark):
    # Made-up insults among made-up words.
    draw = random.Random(2)
    plain = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(400):
        text = draw.choices(plain, k=30)
        if i % 4 == 0:
            text[5:5] = ["you", draw.choice(["blorgface", "Blorgfaces", "snaffwit"])]
        rows.append((" ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.train(docs.limit(300))
    copies = docs.limit(1).crossJoin(spark.range(500)).drop("id")
    for own, other in zip(model.lexicon, toxicity.train(docs.limit(300).union(copies)).lexicon, strict=True):
        assert np.array_equal(own, other)  # a text that is copied often weighs no more than others
    odd = spark.createDataFrame([(None, None), ("", None)], "text string, toxic int")
    found = toxicity.score(docs.union(odd).withColumn("score", F.lit("x")), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert min(r.score for r in found if r.toxic) > max(r.score for r in found if r.toxic == 0)
    assert toxicity.score(docs, toxicity.train(docs.limit(0))).first().score == 0


def test_highest_products_are_exact(spark):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(0, 40, (600, 8)) * draw.choice([0, 1, 3], (600, 1)))
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(700, None), (None, [1.0]), (750, [1.0, None]), (800, [float("nan")]), (850, [float("inf")])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>")
    found = highest_products(frame, F.col("vec_id") % 50 == 0, k=5).collect()
    expected = []
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert highest_products(frame.limit(0), F.lit(True)).isEmpty()
    assert highest_products(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2

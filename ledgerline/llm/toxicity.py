"""Score texts for toxicity with boosted trees over a few dense features.

The features are densities of a lexicon, how close its words stand to a second
person, and rates of capitals, punctuation and words that hide letters behind
signs or digits. The lexicon is learned with the labels: words, and word
beginnings that catch inflected forms, which toxic texts use far more often
than others. Isotonic regression on rows kept from the trees turns their
output into probabilities.

Learning uses a bounded sample of labelled rows; scoring reads each text once,
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.words import LETTERS, NOT_SPACE, hash_words, range_hashes, text_blocks
from ledgerline.session import cut_lineage

#: Second person pronouns of English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros voi tuo tua você vocês seu sua"
STEM_BYTES = 5
NEAR = 5
LEXICON = 5_000
PUNCTUATION = np.isin(np.arange(256), list(b"!?*#@$%&"))
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))


@dataclass
class ToxicityModel:
    """The lexicon (hashes and weights), the trees and their calibration; without trees, a constant score."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def _terms(data: np.ndarray, bounds: np.ndarray):
    """The words of a block, with the hash of each one's beginning."""
    words = hash_words(data, bounds, LETTERS)
    folded = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8).astype(np.uint64)
    stems = range_hashes(folded, words.starts, np.minimum(words.starts + STEM_BYTES, words.ends))
    return words, stems ^ np.uint64(0x5555555555555555)


def _learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms by the log of how much more often toxic texts hold them."""

    def count(batches):
        for batch in batches:
            toxic, terms, labels = batch["toxic"].to_numpy(), [], []
            for first, data, bounds in text_blocks(batch["text"]):
                words, stems = _terms(data, bounds)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.offsets))
                pairs = np.unique(np.stack([np.concatenate([words.hashes, stems]), np.concatenate([text, text]).astype(np.uint64)]), axis=1)
                terms.append(pairs[0])
                labels.append(toxic[first + pairs[1].astype(np.int64)])
            terms, labels = np.concatenate(terms or [np.zeros(0, np.uint64)]), np.concatenate(labels or [np.zeros(0)])
            known, at = np.unique(terms, return_inverse=True)
            hits, all_texts = np.bincount(at, labels, len(known)), np.bincount(at, minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(hits), pa.array(all_texts - hits)], names=["term", "toxic", "clean"])

    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = sample.select("toxic", "text").mapInArrow(count, "term long, toxic double, clean double")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3")
    weight = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    rows = counts.select("term", weight.alias("weight"), "toxic").where("weight > 2").orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(LEXICON)
    table = rows.orderBy("term").toArrow()
    terms, weights = table["term"].to_numpy().view(np.uint64), table["weight"].to_numpy()
    order = np.argsort(terms)
    return terms[order], weights[order]


def _features(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray], persons: np.ndarray) -> list[pa.Array]:
    terms, weights = lexicon
    rows = [np.zeros((0, 9))]
    for _, data, bounds in text_blocks(texts):
        n = len(bounds) - 1
        words, stems = _terms(data, bounds)
        text = np.repeat(np.arange(n), np.diff(words.offsets))
        weight = np.zeros((2, len(text)))
        for k, keys in enumerate((words.hashes, stems)):
            if len(terms):
                at = np.minimum(np.searchsorted(terms, keys), len(terms) - 1)
                weight[k] = np.where(terms[at] == keys, weights[at], 0)
        best = weight.max(0) if len(text) else weight[0]
        # Lexicon words with a second person at most NEAR words away in the same text.
        person = np.concatenate([[0], np.cumsum(np.isin(words.hashes, persons))])
        place = np.arange(len(text))
        low, high = np.maximum(place - NEAR, words.offsets[text]), np.minimum(place + NEAR + 1, words.offsets[text + 1])
        close = (best > 0) & (person[high] > person[low])

        tokens = hash_words(data, bounds, NOT_SPACE)
        inner = np.concatenate([[0], np.cumsum(np.frombuffer(data.tobytes().translate(LETTERS), np.uint8) == 0)])
        # A sign between two letters of a word: its runs of letters are more than one.
        runs = np.searchsorted(words.starts, tokens.ends) - np.searchsorted(words.starts, tokens.starts)
        hidden = (runs > 1) & (inner[tokens.ends] > inner[tokens.starts])
        token_text = np.repeat(np.arange(n), np.diff(tokens.offsets))

        size, chars = np.maximum(np.diff(words.offsets), 1), np.maximum(np.diff(bounds), 1)
        top = np.zeros(n)
        np.maximum.at(top, text, best)
        capitals, signs = (np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds]) / chars for kind in (CAPITALS, PUNCTUATION))
        rows.append(np.stack([
            np.bincount(text, best > 0, n),
            np.bincount(text, best, n),
            np.bincount(text, best, n) / size,
            top,
            np.bincount(text, close, n),
            capitals,
            signs,
            np.bincount(token_text, hidden, n) / size,
            np.log1p(size),
        ], 1))
    values = np.concatenate(rows)
    return [pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * 9, pa.int32()), pa.array(values.ravel()))]


def _with_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], text: str) -> DataFrame:
    said = pa.array([SECOND_PERSON])
    persons = np.concatenate([hash_words(data, bounds, LETTERS).hashes for _, data, bounds in text_blocks(said)])
    return append_columns(docs, text, "_features array<double>", lambda t: _features(t, lexicon, persons)).withColumn("_features", array_to_vector("_features"))


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``most_rows`` labelled documents, chosen by a hash of their ids.

    They are chosen among the labels, which hold no texts, and sent to the
    documents; no text moves but theirs. A document with several labels is
    toxic if one of them says so.
    """
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = int(min(1.0, most_rows / max(labels.count(), 1)) * 1_000_003)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share)
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")


def train(labelled: DataFrame, most_rows: int = 20_000, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from about ``most_rows`` texts of ``labelled``, chosen by a hash of their content.

    Copies with the same label count once. Rows without a label or text are left out. If no two classes remain, the
    score is the share of toxic rows, or 0 without any.
    """
    rows = labelled.select(F.col(label).cast("double").alias("toxic"), F.col(text).alias("text")).dropna()
    n = rows.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    share = int(min(1.0, most_rows / max(n, 1)) * 1_000_003)
    sample = cut_lineage(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share).dropDuplicates(["toxic", "text"]), "labelled")
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return ToxicityModel((np.zeros(0, np.uint64), np.zeros(0)), None, None, float((toxic or 0) / max(n, 1)))
    # A quarter of the texts is kept for calibration, which neither the lexicon nor the trees see.
    sample = sample.withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)))
    lexicon = _learn_lexicon(sample.where("part > 0"))
    sample = cut_lineage(_with_features(sample, lexicon, "text").select("toxic", "_features", "part"), "features")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1)
    trees = trees.setPredictionCol("_class").setProbabilityCol("_odds").setRawPredictionCol("_raw").fit(sample.where("part > 0"))
    raw = trees.transform(sample.where("part = 0")).select("toxic", vector_to_array("_odds")[1].alias("_odds"))
    calibration = IsotonicRegression(featuresCol="_odds", labelCol="toxic", predictionCol="_calibrated").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    Null and empty texts are scored like any text without words. A column
    named ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.constant))
    odds = model.trees.transform(_with_features(docs, model.lexicon, text)).withColumn("_odds", vector_to_array("_odds")[1])
    scored = model.calibration.transform(odds)
    # Calibrated steps tie many texts; a small share of the trees' own output keeps their order.
    return scored.select(*[F.col(f"`{c}`") for c in docs.columns], (0.95 * F.col("_calibrated") + 0.05 * F.col("_odds")).alias("score"))

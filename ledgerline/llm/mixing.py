"""Mix the documents of several sources so that each source takes its share of the words.

A source's target divided by its size is the number of copies that every one
of its documents should get, usually not a whole number. Pivotal rounding
settles the fractions: two documents meet, one gives the other some of its
expected words, in a random direction that keeps both expectations, until one
of them holds a whole number of copies. It is then settled, and the other
meets the next document. The expected words of a source never change in a
meeting, so the words taken miss the target by less than one document.

Documents meet in buckets of bounded size. What is left of each bucket, one
document at most, meets the others' rests in the next level of a tree, so a
source of any size is settled in a few small steps spread over all tasks. All
of it runs as DataFrame expressions. Random draws are hashes of the documents
that meet, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

#: Documents that meet in one bucket, on average.
BUCKET = 64
WORDS = r"[^\x20\x09-\x0D]+"

_DOC = "struct<row:{row},size:bigint,copies:bigint,part:double>"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with each source's ``target``.

    The sources, ordered by name with null last, weigh ``weights``, repeating.
    Together they get ``share`` times all words by weight. None gets more than
    ``most`` times its size; the others share what it leaves, by weight.

    There is one row per source, so ranking them is a small sort.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their cap in the order of cap / weight. With all before it capped, each source sees a number of
    # words per weight left for itself and the rest; it rises up to the first source below its cap, then falls.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / heavy)
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return ranked.withColumn("target", target).drop("rank", "weight", "cap", "level")


def _draw(*values: Column) -> Column:
    """A number from 0 up to 1 that depends on ``values`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*values, F.lit("mix")), 11) / F.lit(float(1 << 53))


def _meet(state: Column, other: Column) -> Column:
    """One meeting: the held document and the next one; one is settled, the other held."""
    held = state["held"]
    p, q, s, t = held["part"], other["part"], held["size"], other["size"]
    up, down = F.least((1 - p) * s, q * t), F.least(p * s, (1 - q) * t)
    rises = _draw(held["row"], other["row"], held["size"]) * (up + down) < down
    # Which of the two is settled, whether it gets the extra copy, and the fraction the other is left with.
    outcome = (
        F.when(rises & ((1 - p) * s <= q * t), F.struct(F.lit(True).alias("held"), F.lit(1).alias("extra"), (q - (1 - p) * s / t).alias("part")))
        .when(rises, F.struct(F.lit(False).alias("held"), F.lit(0).alias("extra"), (p + q * t / s).alias("part")))
        .when(p * s <= (1 - q) * t, F.struct(F.lit(True).alias("held"), F.lit(0).alias("extra"), (q + p * s / t).alias("part")))
        .otherwise(F.struct(F.lit(False).alias("held"), F.lit(1).alias("extra"), (p - (1 - q) * t / s).alias("part")))
    )

    def settle(o: Column) -> Column:
        done, rest = F.when(o["held"], held).otherwise(other), F.when(o["held"], other).otherwise(held)
        settled = F.struct(done["row"].alias("row"), done["size"].alias("size"), (done["copies"] + o["extra"]).alias("copies"))
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), o["part"]))
        return F.struct(
            F.array_append(state["settled"], settled).alias("settled"),
            F.struct(rest["row"].alias("row"), rest["size"].alias("size"), rest["copies"].alias("copies"), part.alias("part")).alias("held"),
        )

    return F.element_at(F.transform(F.array(outcome), settle), 1)


def copy_counts(
    docs: DataFrame,
    weights: Sequence[float] = (1,),
    share: float = 1.0,
    most: float = 2.0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns a row per row of ``docs``: ``doc_id``, ``text_hash``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``copies``. See
    ``source_targets`` for the parameters.

    A null or empty text has size 0 and gets the whole number of copies below
    its source's rate. Null sources form one source. Repeated rows are drawn
    each for itself. An empty table gives no rows.
    """
    rows = docs.select(
        F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("row"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    )
    rows = cut_lineage(rows, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = cut_lineage(source_targets(sizes, weights, share, most).withColumnRenamed("source", "name"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name")))
    bucket = F.pmod(F.xxhash64("row", "size"), F.ceil(F.col("n") / BUCKET))
    part = F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0)
    docs = rows.select(
        "source",
        bucket.alias("bucket"),
        F.struct("row", "size", F.floor(rate).alias("copies"), part.alias("part")).alias("doc"),
    )
    settled = [docs.where("doc.part = 0").select("source", F.struct("doc.row", "doc.size", "doc.copies").alias("doc"))]
    level = docs.where("doc.part > 0")

    kind = _DOC.format(row=rows.schema["row"].dataType.simpleString())
    largest = targets.agg(F.max("n")).first()[0] or 0
    while True:
        # The largest documents meet first, so that the last one left over tends to be small.
        met = F.reverse(F.array_sort(F.collect_list(F.struct(F.col("doc.size").alias("size"), "doc"))))["doc"]
        start = F.struct(F.array().cast("array<struct<row:{0},size:bigint,copies:bigint>>".format(rows.schema["row"].dataType.simpleString())).alias("settled"), F.element_at("met", 1).cast(kind).alias("held"))
        level = level.groupBy("source", "bucket").agg(met.alias("met"))
        level = level.select("source", "bucket", F.aggregate(F.slice("met", 2, F.greatest(F.size("met") - 1, F.lit(0))), start, _meet).alias("state"))
        level = cut_lineage(level, "meetings")
        settled.append(level.select("source", F.explode("state.settled").alias("doc")))
        if largest <= BUCKET:
            break
        largest = -(-largest // BUCKET)
        level = level.select("source", F.floor(F.col("bucket") / BUCKET).alias("bucket"), F.col("state.held").alias("doc"))
    last = F.col("state.held")
    extra = F.when(last["part"] > 0.5, 1).otherwise(0)  # the last one has nobody to meet
    settled.append(
        level.select("source", F.struct(last["row"].alias("row"), last["size"].alias("size"), (last["copies"] + extra).alias("copies")).alias("doc"))
    )
    counts = settled[0]
    for more in settled[1:]:
        counts = counts.unionByName(more)
    counts = counts.join(targets, F.col("source").eqNullSafe(F.col("name")))
    return counts.select("doc.row.*", "source", "doc.size", "source_size", "target", "doc.copies")


def repeat_documents(docs: DataFrame, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``counts`` says, with ``copy`` numbering them from 1.

    Repeated rows are matched with their counts one by one. A column of
    ``docs`` named ``copy`` is replaced.
    """
    docs = docs.drop("copy").withColumns({"_id": F.col(f"`{doc_id}`"), "_text_hash": F.xxhash64(f"`{text}`")})
    docs = docs.withColumn("_nth", F.row_number().over(Window.partitionBy("_id", "_text_hash").orderBy(F.lit(1))))
    counts = counts.where("copies > 0").select(F.col("doc_id").alias("c_id"), F.col("text_hash").alias("c_hash"), F.col("copies").alias("c_copies"))
    counts = counts.withColumn("c_nth", F.row_number().over(Window.partitionBy("c_id", "c_hash").orderBy(F.desc("c_copies"))))
    same = F.col("_id").eqNullSafe(F.col("c_id")) & (F.col("_text_hash") == F.col("c_hash")) & (F.col("_nth") == F.col("c_nth"))
    taken = docs.join(counts, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("c_copies").cast("int"))))
    return taken.drop("_id", "_text_hash", "_nth", "c_id", "c_hash", "c_copies", "c_nth")

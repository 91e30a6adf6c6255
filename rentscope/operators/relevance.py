"""Ranking listings by how well their text fits a question.

The score of a listing adds up, over the question's different words found in it, how rare
a word is among all listings times how often the listing has it; repeats count less and
less, and long listings need more of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.html import ship_by_value
from rentscope.operators.matching import share_number, spread
from rentscope.operators.search import TEXT_COLUMNS, distinct_requests

#: How fast repeats of a word lose weight, and how much the length of a listing matters.
REPEATS, LENGTH = 1.2, 0.75

#: Listings that are scored in one task at once.
BLOCK = 20_000


def words(text: Column) -> Column:
    """All runs of letters and digits in lower case; none for a null text."""
    found = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    return F.coalesce(found, F.array().cast("array<string>"))


def _best_of_block(found: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` best listings of one block for every wording: its words' parts are added up listing by listing."""
    ids, words = pc.unique(found["id"]).sort(), pc.unique(found["word"])
    listing, word = (pc.index_in(found[c], values).to_numpy() for c, values in (("id", ids), ("word", words)))
    order = np.argsort(word, kind="stable")
    listing, fit = listing[order], found["fit"].to_numpy()[order]
    start = np.searchsorted(word[order], np.arange(len(words) + 1))
    asked = asked.filter(pc.is_in(asked["word"], words)).sort_by("wording")
    wording, rarity = asked["wording"].to_numpy(), asked["rarity"].to_numpy()
    which = pc.index_in(asked["word"], words).to_numpy()
    out = []
    numbers, first = np.unique(wording, return_index=True)
    for number, lo, hi in zip(numbers, first, [*first[1:], len(wording)]):
        spans = [slice(start[w], start[w + 1]) for w in which[lo:hi]]
        parts = np.concatenate([fit[span] * r for span, r in zip(spans, rarity[lo:hi])])
        scores = np.bincount(np.concatenate([listing[span] for span in spans]), parts).round(6)
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.argsort(-scores[best], kind="stable")][:k]
        out.append((np.full(len(best), number), best, scores[best]))
    number, best, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.table({"wording": number, "id": ids.take(pa.array(best)), "score": score})


def relevant_listings(requests: DataFrame, listings: DataFrame, k: int = 50, shown: int = 20) -> DataFrame:
    """request_id, rank, id, score and shown for the ``k`` listings that fit each question best.

    Only words that some question asks for are looked up, and questions with the same words are
    answered together. Listings are dealt into blocks of about ``BLOCK``; each block meets all
    questions and passes on its ``k`` best for each, so no row per question and listing is ever kept.
    """
    ship_by_value()
    asked_words = F.sort_array(F.array_distinct(words(F.col("question"))))
    questions = share_number(requests.select("request_id", asked_words.alias("words")), ["words"], "wording")
    asked = questions.dropDuplicates(["wording"]).select("wording", F.explode("words").alias("word"))
    texts = (spread(listings.select("id", *TEXT_COLUMNS))
             .select("id", F.concat(*(words(F.col(c)) for c in TEXT_COLUMNS)).alias("words")).withColumn("length", F.size("words")))
    total, mean = texts.agg(F.count(F.lit(1)), F.coalesce(F.avg("length"), F.lit(0.0))).first()
    blocks = total // BLOCK + 1
    saturation = F.col("times") + REPEATS * (1 - LENGTH) + REPEATS * LENGTH * F.col("length") / F.lit(mean or 1.0)
    found = (texts.select("id", "length", F.explode("words").alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("times"))
             .select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "word",
                     ((REPEATS + 1) * F.col("times") / saturation).alias("fit")).checkpoint())
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    rarity = F.log(1 + (total - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weighed = (asked.join(held, "word").select("wording", "word", rarity.alias("rarity"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))))
    scores = found.groupBy("block").cogroup(weighed.groupBy("block")).applyInArrow(
        lambda left, right: _best_of_block(left, right, k), "wording long, id string, score double")
    best = F.row_number().over(Window.partitionBy("wording").orderBy(F.desc("score"), "id"))
    ranked = scores.withColumn("rank", best).where(F.col("rank") <= k)
    return (distinct_requests(questions).select("request_id", "wording").join(ranked, "wording")
            .select("request_id", "rank", "id", "score", (F.col("rank") <= shown).alias("shown")))

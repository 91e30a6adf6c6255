"""Toxicity scores from the nearest labelled documents.

Documents are vectors of TF-IDF weights over the terms that set toxic and clean examples
apart. The examples nearest by cosine vote with their likeness, and a monotone curve fitted
on the examples themselves turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.files import sample_rows, store
from rentscope.llm.spans import hash_spans, prefix_sums, runs, slices, text_bytes

#: Labelled documents that the classifier is fitted on, at most.
EXAMPLES = 20_000
#: Documents are compared by telling terms. Such a term is in this share of toxic examples at least, and this much rarer in clean ones.
LEAST_SHARE, LEAST_ODDS = 0.005, 10
#: Least chi-squared statistic, so that rare terms don't pass by chance.
LEAST_SURPRISE = 20
NEIGHBOURS = 25
BLOCK = 64
#: A score from here on means toxic.
TOXIC_FROM = 0.7

_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, term hash and count for each distinct lower-case run of letters in each text."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    starts, ends, text = runs(_LETTERS[data], offsets)
    terms = hash_spans(prefix_sums(data), starts, ends)
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])))) if len(text) else np.zeros(0, int)
    return text[first], terms[first], np.diff(np.append(first, len(text)))


class Examples:
    """Labelled vectors in an inverted index whose blocks know their greatest weight per term."""

    def __init__(self, doc_ids: np.ndarray, toxic: np.ndarray, terms: np.ndarray, held: np.ndarray, text: np.ndarray, found: np.ndarray, counts: np.ndarray):
        """`held` is the number of examples with each of the telling `terms`; `text`, `found` and `counts` say which example has which term how often."""
        total, bad = len(doc_ids), int(toxic.sum())
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], np.log((1 + total) / (1 + held[order])) + 1

        row, term, weight = self.vectors(text, found, counts)
        filled, row = np.unique(row, return_inverse=True)
        without = np.setdiff1d(np.arange(total), filled)
        self.rate_without = (toxic[without].sum() + bad / max(1, total)) / (len(without) + 1) if total else 0.5
        # Examples with the same strongest term stand together, which keeps the blocks' bounds tight.
        strongest = np.zeros(len(filled), int)
        by_weight = np.argsort(weight, kind="stable")
        strongest[row[by_weight]] = term[by_weight]
        place = np.empty(len(filled), int)
        place[np.argsort(strongest, kind="stable")] = np.arange(len(filled))
        self.doc_ids, self.toxic = np.empty(len(filled), np.int64), np.empty(len(filled), bool)
        self.doc_ids[place], self.toxic[place] = doc_ids[filled], toxic[filled]

        order = np.lexsort((place[row], term))
        self.example, self.weight, term = place[row][order], weight[order], term[order]
        self.blocks = -(-len(filled) // BLOCK)
        self.greatest = np.zeros((len(self.terms), self.blocks))
        np.maximum.at(self.greatest, (term, self.example // BLOCK), self.weight)
        keys = term * self.blocks + self.example // BLOCK
        self.begins = np.searchsorted(keys, np.arange(len(self.terms) * self.blocks + 1))

        ends = np.searchsorted(np.sort(place[row]), np.arange(len(filled) + 1))
        by_example = np.argsort(self.example, kind="stable")
        votes = [self.vote(term[i], self.weight[i], leave_out=n)[0] for n, i in enumerate(np.split(by_example, ends[1:-1]))] if len(filled) else []
        self.votes, self.chances = monotone_curve(np.array(votes), self.toxic)

    def vectors(self, text: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, known term and weight; the weights of each text have length 1."""
        if not len(self.terms) or not len(terms):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[at] == terms
        text, at = text[found], at[found]
        weight = (1 + np.log(counts[found])) * self.idf[at]
        return text, at, weight / np.sqrt(np.bincount(text, weight**2))[text]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The examples of greatest cosine, exactly: blocks that can't reach the worst so far are skipped."""
        bound = weights @ self.greatest[terms]
        near, likeness = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(near) == count and bound[block] <= likeness[-1]:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                part = slice(*self.begins[term * self.blocks + block : term * self.blocks + block + 2])
                scores[self.example[part] - block * BLOCK] += weight * self.weight[part]
            hit = np.flatnonzero(scores)
            near, likeness = np.concatenate((near, hit + block * BLOCK)), np.concatenate((likeness, scores[hit]))
            best = np.argsort(-likeness, kind="stable")[:count]
            near, likeness = near[best], likeness[best]
        return near, likeness

    def vote(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic among the nearest examples, weighted by likeness, and those examples."""
        near, likeness = self.nearest(terms, weights, NEIGHBOURS + (leave_out >= 0))
        near, likeness = near[near != leave_out], likeness[near != leave_out]
        return float((likeness * self.toxic[near]).sum() / likeness.sum()) if len(near) else self.rate_without, near

    def score(self, texts: pa.Array) -> tuple[list[float], list[list[int]]]:
        """Chance that each text is toxic, and the doc_ids of up to five nearest examples."""
        text, term, weight = self.vectors(*term_counts(texts))
        scores, evidence = [self.rate_without] * len(texts), [[] for _ in range(len(texts))]
        filled, first = np.unique(text, return_index=True)
        for row, part in zip(filled.tolist(), np.split(np.arange(len(text)), first[1:]), strict=False):
            vote, near = self.vote(term[part], weight[part])
            scores[row] = float(np.interp(vote, self.votes, self.chances))
            evidence[row] = self.doc_ids[near[:5]].tolist()
        return scores, evidence


def monotone_curve(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from vote to share of toxic examples (pooled adjacent violators)."""
    pools: list[list[float]] = []
    for vote in np.unique(votes).tolist():
        same = votes == vote
        pools.append([vote * same.sum(), float(toxic[same].sum()), float(same.sum())])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    at, bad, size = np.array(pools).T
    return at / size, (bad + 0.5) / (size + 1)


def _telling(held: str, bad: str, examples: int, toxic: int) -> Column:
    """Whether a term that `held` examples have, `bad` of them toxic, sets toxic and clean ones apart."""
    held, bad = F.col(held), F.col(bad)
    rate = toxic / max(1, examples)
    odds = (bad / max(1, toxic)) / ((held - bad + 1) / max(1, examples - toxic))
    surprise = F.pow(bad - held * rate, F.lit(2)) / F.greatest(held * rate * (1 - rate), F.lit(1e-9))
    return (bad >= max(3, LEAST_SHARE * toxic)) & (odds >= LEAST_ODDS) & (surprise >= LEAST_SURPRISE)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Learn from at most `examples` labelled documents, chosen by a hash of doc_id.

    Labels whose document is not in `docs` take no places. Labels without a value are left out; a document
    labelled twice counts as toxic if once so. Telling terms are found where the examples are, and
    only they come to the driver.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = sample_rows(known.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"), examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, terms, counts = term_counts(part.column("text"))
                ends = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64))) for values in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *lists], ["doc_id", "toxic", "terms", "counts"])

    # At most `examples` rows of two numbers: small enough to send to every executor.
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    found = store(rows.mapInArrow(count, "doc_id long, toxic int, terms array<long>, counts array<long>").withColumn("example", F.monotonically_increasing_id()), "examples")
    total, toxic = found.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"), F.sum("toxic").alias("bad"))
    # Each is in a certain share of all toxic examples, so their number doesn't grow with the corpus.
    telling = held.where(_telling("held", "bad", total, toxic)).select("term", "held").toArrow()
    wanted = held.sparkSession.createDataFrame(telling.select(["term"]))
    entries = found.select("example", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("count"))))
    entries = entries.join(F.broadcast(wanted), "term").toArrow()
    shown = found.select("example", "doc_id", "toxic").orderBy("doc_id", F.xxhash64("terms"), "example").toArrow()

    column = lambda table, name: table.column(name).to_numpy()
    place = np.argsort(column(shown, "example"))
    text = place[np.searchsorted(column(shown, "example")[place], column(entries, "example"))]
    return Examples(column(shown, "doc_id"), column(shown, "toxic") > 0, column(telling, "term").view(np.uint64), column(telling, "held"), text, column(entries, "term").view(np.uint64), column(entries, "count"))


def held_out() -> Column:
    """A third of the documents, by doc_id: their labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and evidence (doc_ids of near examples) of every text.

    Only labels of documents that are not held out are used. Texts without a telling term,
    missing and empty ones too, get the share of toxic among such examples.
    """
    model = fit(docs, labels.where(~held_out()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores, evidence = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")

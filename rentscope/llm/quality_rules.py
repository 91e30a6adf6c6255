"""Quality filter for documents: text statistics and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.files import sample_rows, store
from rentscope.llm.spans import BLANK, hash_spans, mix, prefix_sums, slices, text_bytes, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks")

#: What the rules may test: each a ratio of two counts, so that no rule depends on length alone.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}

#: Labelled rows that the list is learned from, at most.
TRAINING_ROWS = 20_000


def _is_any(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _MARKS = _is_any(b"#*$%&|<>"), _is_any(b"!?")
_CAPITALS = _is_any(bytes(range(65, 91)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one stands before it, and whether any other equals it."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order], any_other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, any_other


def count_text(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The COUNTS of each text in the flat bytes."""
    n = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])

    sums = prefix_sums(data)
    starts, ends, text = words(data, offsets)
    salt = mix(np.arange(n, dtype=np.uint64))
    word = hash_spans(sums, starts, ends)

    triple = np.flatnonzero(text[2:] == text[:-2])
    key = mix(mix(mix(word[triple]) + word[triple + 1]) + word[triple + 2]) + salt[text[triple]]
    found = triple[_repeats(key)[1]]
    repeated = np.zeros(len(word), bool)
    for step in range(3):
        repeated[found + step] = True

    breaks = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    first = breaks[:-1]
    last = breaks[1:] - (data[breaks[1:] - 1] == 10)
    filled = np.searchsorted(starts, first) < np.searchsorted(starts, last)
    first, last = first[filled], last[filled]
    line_text = np.searchsorted(offsets, first, side="right") - 1
    again = _repeats(hash_spans(sums, first, last) + salt[line_text])[0]

    def of(owner: np.ndarray, flags: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner if flags is None else owner[flags], minlength=n)

    return {
        "n_words": of(text),
        "word_chars": per_text(~BLANK[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[data]),
        "n_dup_lines": of(line_text, again),
        "n_repeat_words": of(text, repeated),
        "n_lines": of(line_text),
        "n_distinct_words": of(text, ~_repeats(word + salt[text])[0]),
        "n_capitals": per_text(_CAPITALS[data]),
        "n_marks": per_text(_MARKS[data]),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every whole text; a missing or empty text counts 0 throughout."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = count_text(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        over, under = FEATURES[self.feature]
        value = F.col(over) / F.greatest(F.col(under), F.lit(1))
        return value >= self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(len(next(iter(table.values()))), bool))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the threshold that gains most information until only bad rows are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any():
        hits, rows = (inside & bad).sum(), inside.sum()
        best, gain = None, 0.0
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))).tolist():
                for above in (True, False):
                    held = inside & Condition(feature, above, threshold).holds(table)
                    if p := (held & bad).sum():
                        won = p * (np.log2(p / held.sum()) - np.log2(hits / rows))
                        if won > gain:
                            best, gain = Condition(feature, above, threshold), won
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 0, least_precision: float = 0.9, least_rows: int = 5, most_conditions: int = 4) -> list[Rule]:
    """Sequential covering: each rule is grown on two thirds of the rows that no rule covers yet.

    It is pruned on the other third to the leading conditions that separate best there, and kept
    if at least `least_rows` rows and `least_precision` of all it covers are bad.
    """
    rng, rules = np.random.default_rng(seed), []
    while bad.sum() >= least_rows:
        growing = rng.random(len(bad)) < 2 / 3
        if not (growing & bad).any():
            break
        rule = _grow({k: v[growing] for k, v in table.items()}, bad[growing], most_conditions)

        def worth(size: int, rule: Rule = rule, held_out: np.ndarray = ~growing) -> float:
            covered = _covers(rule[:size], table) & held_out
            return (2 * (covered & bad).sum() - covered.sum()) / max(1, covered.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covers(rule, table)
        if not rule or (covered & bad).sum() < least_rows or (covered & bad).sum() < least_precision * covered.sum():
            break
        rules.append(rule)
        table, bad = {k: v[~covered] for k, v in table.items()}, bad[~covered]
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules for documents labelled quality 0, from at most `rows` labelled documents."""
    ratios = [(F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(name) for name, (a, b) in FEATURES.items()]
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    sample = sample_rows(statistics.join(known, "doc_id").select("doc_id", "quality", *ratios), rows).collect()
    table = {name: np.array([row[name] for row in sample], float) for name in FEATURES}
    return learn_rules(table, np.array([row["quality"] == 0 for row in sample], bool))


def accepted(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression over COUNTS: false at the first rule that holds."""
    verdict = reduce(lambda done, rule: done.when(reduce(Column.__and__, (c.column() for c in rule)), False), rules[1:], F.when(reduce(Column.__and__, (c.column() for c in rules[0])), False)) if rules else None
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """COUNTS of every document with base_failed and kept, by rules learned from `labels`.

    Without usable labels only the base rules decide.
    """
    statistics = store(text_statistics(docs), "text-statistics")
    verdict = accepted(fit_rules(statistics, labels))
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict)

"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts.

The filter stores a count c as the levels 1 to 1 + floor(log2 c): the n-gram is put in once
per level. A query asks for level 1, 2, ... until one is missing, and so reads a quantised
count from membership probes alone. The filter grows with the text. Its segments are built
by separate tasks and sent to all workers in blocks of bounded size; a worker holds one
block at a time. Pair probabilities are smoothed towards those of single words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import id_and_text, slices, stored, with_workers
from hirelens.llm.word_hashes import hash_words, mix, sequences

SEGMENT_BITS = 1 << 19
PROBES = 4
#: The hash that stands for the end of a text.
END = np.uint64(0x656E642D746578)


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with one end after each text, and where each text's tokens begin."""
    words, begins = hash_words(texts)
    return np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def _pairs(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    before[begins[:-1]] = END
    return sequences(np.column_stack([before, tokens]).ravel(), 2)[::2]


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each n-gram."""
    return ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _bits(hashes: np.ndarray, level: int) -> np.ndarray:
    """The bits of each n-gram's probes for one level, in its segment."""
    seeds = mix(hashes + np.uint64(level * 0xD1342543DE82EF95 % (1 << 64)))
    step = mix(seeds) | np.uint64(1)
    places = seeds[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return places & np.uint64(SEGMENT_BITS - 1)


@dataclass(frozen=True)
class CountFilter:
    """Quantised counts of n-grams by membership probes.

    ``blocks`` are broadcast bitmaps of ``block_segments`` segments each, the last one of
    what is left of ``segments``. Every n-gram has its segment, so one block knows its count.
    """

    blocks: list[Broadcast]
    block_segments: int
    segments: int

    def levels(self, grams: list[np.ndarray]) -> list[np.ndarray]:
        """The highest level of each n-gram of each array; 0 for one that was not put in.

        Every block is read once, however many arrays there are.
        """
        found = [np.zeros(len(hashes), np.uint8) for hashes in grams]
        places = [(_segment(hashes, self.segments) // np.uint64(self.block_segments)).astype(np.uint32)
                  for hashes in grams]
        for i, shared in enumerate(self.blocks):
            bits = shared.value
            for hashes, place, levels in zip(grams, places, found):
                own = np.flatnonzero(place == i)
                levels[own] = self._levels_in(bits, i * self.block_segments, hashes[own])
            if len(self.blocks) > 1:
                _forget(shared)
        return found

    def _levels_in(self, bits: np.ndarray, first: int, hashes: np.ndarray) -> np.ndarray:
        found, level, left = np.zeros(len(hashes), np.uint8), 1, np.arange(len(hashes))
        while len(left):
            segment, places = _segment(hashes[left], self.segments) - np.uint64(first), _bits(hashes[left], level)
            at = segment[:, None] * np.uint64(SEGMENT_BITS) + places
            hit = np.ones(len(left), bool)
            for probe in at.T:
                hit &= (bits[probe >> np.uint64(3)] >> (probe & np.uint64(7)).astype(np.uint8)) & 1 > 0
            left = left[hit]
            found[left] = level
            level += 1
        return found


def _forget(shared: Broadcast) -> None:
    """Free a worker's copy of a broadcast value that it can read again from its local file."""
    if getattr(shared, "_path", None):
        vars(shared).pop("_value", None)


@dataclass(frozen=True)
class LanguageModel:
    """Counts of the training text: tokens, distinct tokens, exact word counts and the filter.

    ``counts`` (``token``, ``n``) is a table that stays in Spark. ``head`` holds the most
    frequent tokens, sorted by hash, and ``head_counts`` theirs.
    """

    tokens: int
    distinct: int
    counts: DataFrame
    head: np.ndarray
    head_counts: np.ndarray
    filter: CountFilter
    strength: float


def _counted(docs: DataFrame, hashes) -> DataFrame:
    """Sum the counts of what ``hashes`` takes from each frame; repeats are added up before they move."""
    def count(frames):
        for frame in slices(frames, 16_000_000):
            values, n = np.unique(hashes(*_tokens(frame["text"])), return_counts=True)
            yield pd.DataFrame({"token": values.view(np.int64), "n": n})

    return docs.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def learn_language_model(docs: DataFrame, head_size: int = 1 << 18, bits_per_entry: int = 12,
                         most_bits: int = 1 << 29, strength: float = 50.0) -> LanguageModel:
    """Count the words and word pairs of all ``docs`` and build the filter.

    The filter has ``bits_per_entry`` bits for each level of each count, in blocks of at most
    ``most_bits``; ``head_size`` bounds the exact counts that are sent to workers.
    ``strength`` is the weight of a word's own frequency against what follows its
    predecessor. Null and empty texts count as one end each.
    """
    texts = with_workers(id_and_text(docs))
    words = stored(_counted(texts, lambda tokens, _: tokens), "word-counts")
    pairs = stored(_counted(texts, _pairs), "pair-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    grams = words.unionByName(pairs)
    entries = grams.agg(F.coalesce(F.sum(F.length(F.bin("n"))), F.lit(0))).first()[0]
    segments = -(-max(1, entries * bits_per_entry) // SEGMENT_BITS)

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, levels = frame["token"].to_numpy().view(np.uint64), np.log2(frame["n"].to_numpy()).astype(int) + 1
        full = np.zeros(SEGMENT_BITS, bool)
        for level in range(1, levels.max() + 1):
            full[_bits(hashes[levels >= level], level).ravel()] = True
        return pd.DataFrame({"segment": frame["segment"].iloc[:1],
                             "bits": [np.packbits(full, bitorder="little").tobytes()]})

    high = F.shiftrightunsigned("token", 32)
    built = stored(grams.withColumn("segment", F.shiftright(high * segments, 32))
                   .groupBy("segment").applyInPandas(build, "segment long, bits binary"), "count-filter")
    block_segments = max(1, most_bits // SEGMENT_BITS)
    top = words.orderBy(F.desc("n"), "token").limit(head_size).toPandas()
    head = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(head)
    return LanguageModel(total, distinct, words, head[order], top["n"].to_numpy(np.int64)[order],
                         CountFilter(_blocks(built, segments, block_segments), block_segments, segments),
                         strength)


def _blocks(built: DataFrame, segments: int, size: int) -> list[Broadcast]:
    """Send the filter's segments to the workers, ``size`` at a time; a segment without a row is empty."""
    context, rows, blocks = built.sparkSession.sparkContext, built.orderBy("segment").toLocalIterator(), []
    row = next(rows, None)
    for first in range(0, segments, size):
        bits = np.zeros((min(size, segments - first), SEGMENT_BITS // 8), np.uint8)
        while row is not None and row["segment"] < first + len(bits):
            bits[row["segment"] - first] = np.frombuffer(row["bits"], np.uint8)
            row = next(rows, None)
        blocks.append(context.broadcast(bits.ravel()))
    return blocks


def _counts(levels: np.ndarray) -> np.ndarray:
    """The least count of each level; 0 for level 0."""
    return np.where(levels > 0, np.exp2(levels.astype(float) - 1), 0)


@dataclass(frozen=True)
class _Words:
    """What scoring needs of some texts: each token's place in the model's head, or -1, and the n-grams to look up."""

    doc_id: pd.Series
    begins: np.ndarray
    place: np.ndarray
    rare: np.ndarray
    pairs: np.ndarray


def _read(frame: pd.DataFrame, head: np.ndarray) -> _Words:
    tokens, begins = _tokens(frame["text"])
    place = np.searchsorted(head, tokens).astype(np.int32)
    inside = place < len(head)
    inside[inside] = head[place[inside]] == tokens[inside]
    place[~inside] = -1
    return _Words(frame["doc_id"], begins, place, tokens[~inside], _pairs(tokens, begins))


def _batches(parts, tokens: int):
    """Lists of parts that reach ``tokens`` tokens, and what is left."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part.place)
        if size >= tokens:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def score_texts(docs: DataFrame, model: LanguageModel, tokens_at_once: int = 1 << 23) -> DataFrame:
    """Score each text by the model and by exact counts of single words.

    Words are separated by ASCII white space, with A-Z in lower case; one end follows each
    text. Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score``, the sum of log10((c + 1) / (N + V + 1)) over
    the tokens, and ``score``, the model's log10 probability of the text. Rows that repeat
    an id must repeat its text.

    A task reads each block of the filter once per ``tokens_at_once`` tokens, of which it
    holds about 20 bytes each meanwhile.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.head, model.head_counts, model.tokens, model.distinct, model.strength))
    counts = model.filter

    def finish(part: _Words, rare_levels: np.ndarray, pair_levels: np.ndarray) -> pd.DataFrame:
        _, head_counts, total, distinct, strength = shared.value
        begins, ends, known = part.begins[:-1], part.begins[1:], part.place >= 0
        exact = np.zeros(len(known))
        exact[known] = head_counts[part.place[known]]
        base, single = np.log10(exact + 1), exact
        single[~known] = _counts(rare_levels)
        before = np.concatenate([[0.0], single[:-1]])
        before[begins] = single[ends - 1]
        pair = np.minimum(_counts(pair_levels), np.minimum(before, single))
        chance = (pair + strength * (single + 1) / (total + distinct + 1)) / (before + strength)
        sums = [np.add.reduceat(x, begins) for x in (base, known.astype(int), np.log10(chance))]
        cuts = np.cumsum(ends - begins - sums[1])[:-1]
        return pd.DataFrame({"doc_id": part.doc_id, "n_tokens": ends - begins, "known": sums[1], "base": sums[0],
                             "score": sums[2], "rare": np.split(part.rare.view(np.int64), cuts)})

    def score(frames):
        parts = (_read(frame, shared.value[0]) for frame in slices(frames, 8_000_000))
        for batch in _batches(parts, tokens_at_once):
            levels = counts.levels([grams for part in batch for grams in (part.rare, part.pairs)])
            yield from map(finish, batch, levels[::2], levels[1::2])

    rows = stored(with_workers(id_and_text(docs)).mapInPandas(
        score, "doc_id long, n_tokens long, known long, base double, score double, rare array<long>"), "text-scores")
    rare = (rows.dropDuplicates(["doc_id"]).select("doc_id", F.explode("rare").alias("token"))
            .join(model.counts, "token").groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    rows, rare = rows.drop("rare").alias("r"), rare.alias("o")
    size = F.lit(float(model.tokens + model.distinct + 1))
    return (rows.join(rare, F.col("r.doc_id").eqNullSafe(F.col("o.doc_id")), "left")
            .select("r.doc_id", "n_tokens", (F.col("known") + _or_zero("more")).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + _or_zero("rest") - F.col("n_tokens") * F.log10(size)).alias("base_score"),
                    "score"))


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))

"""Language identification of spans in mixed-language text.

Each word gets a score per language from its letter trigrams. The script of a word
narrows the languages it may belong to. A Viterbi pass over the words, with a penalty for
changing the language, then labels every word, and so the spans of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import id_and_text, slices, with_workers
from hirelens.llm.word_hashes import buffer, pieces, word_spans

BINS = 1 << 15
#: First bytes of the UTF-8 code of letters, from the given byte on: other, Latin, Greek, Cyrillic,
#: Hebrew, Arabic, Indic and Thai, Chinese and Japanese, Hangul, rarer scripts.
SCRIPT_STARTS = [(0x00, 0), (0x41, 1), (0x80, 0), (0xC3, 1), (0xCD, 2), (0xD0, 3), (0xD6, 4), (0xD8, 5),
                 (0xE0, 6), (0xE3, 7), (0xEA, 8), (0xEE, 7), (0xF0, 9)]
SCRIPTS = 10
_SCRIPT = np.zeros(256, np.uint8)
for _from, _script in SCRIPT_STARTS:
    _SCRIPT[_from:] = _script
_SCRIPT[[*range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """A bin for the three bytes that end at each byte; one white space stands before the first."""
    wide = np.concatenate([[32, 32], codes]).astype(np.uint32)
    mixed = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77)
             + wide[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, trigram log-probabilities (bin, language) and which scripts each was seen in."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray
    switch: float = 6.0

    def word_scores(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words of the texts: scores per language, letters' bytes; and where each text begins."""
        data, offsets = buffer(texts)
        rows, sizes, places = [np.zeros((0, len(self.languages)), np.float32)], [np.zeros(0, int)], [np.zeros(0, int)]
        for at, piece in pieces(data.lower()):
            codes = np.frombuffer(piece, np.uint8)
            starts, ends = word_spans(codes)
            if not len(starts):
                continue
            letter = np.concatenate([[0], np.cumsum(_SCRIPT[codes] > 0)])
            by_byte = self.scores[_trigrams(codes)]
            by_byte[_SCRIPT[codes] == 0] = 0
            total = np.add.reduceat(by_byte, starts, axis=0)
            script = np.maximum.reduceat(_SCRIPT[codes], starts)
            total += np.where(self.allowed[script], 0, -50).astype(np.float32)
            rows.append(total)
            sizes.append(letter[ends] - letter[starts])
            places.append(starts + at)
        return np.concatenate(rows), np.concatenate(sizes), np.searchsorted(np.concatenate(places), offsets)

    def paths(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The best language of each word of each text; all texts advance together."""
        lengths = np.diff(begins)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = begins[:-1][order], lengths[order]
        number = np.min_scalar_type(-scores.shape[1])
        path = np.zeros(len(scores), number)
        if not len(lengths) or not lengths[0]:
            return path
        running = np.bincount(lengths, minlength=lengths[0] + 1)[::-1].cumsum()[::-1]
        back = np.zeros(scores.shape, number)
        best = scores[first[:running[1]]].copy()
        same = np.arange(scores.shape[1], dtype=number)
        for t in range(1, lengths[0]):
            n = running[t + 1]
            ended = best[n:]
            path[first[n:len(best)] + t - 1] = ended.argmax(1)
            best = best[:n]
            top = best.argmax(1)
            jump = best[np.arange(n), top][:, None] - self.switch
            at = first[:n] + t
            back[at] = np.where(best >= jump, same, top[:, None])
            best = np.maximum(best, jump) + scores[at]
        path[first[:len(best)] + lengths[0] - 1] = best.argmax(1)
        for t in range(lengths[0] - 1, 0, -1):
            at = first[:running[t + 1]] + t
            path[at - 1] = back[at, path[at]]
        return path


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every document that has a text and a ``lang``.

    The counts are summed by Spark; what reaches the driver is one number per language
    and bin. Without such documents the model knows no language.
    """
    def count(frames):
        total: dict[str, np.ndarray] = {}
        for frame in slices(frames, 16_000_000):
            for lang, part in frame.groupby("lang"):
                sums = total.setdefault(lang, np.zeros(BINS + SCRIPTS, np.int64))
                for _, piece in pieces(buffer(part["text"])[0].lower()):
                    codes = np.frombuffer(piece, np.uint8)
                    letter = _SCRIPT[codes] > 0
                    sums[:BINS] += np.bincount(_trigrams(codes)[letter], minlength=BINS)
                    starts, _ = word_spans(codes)
                    if len(starts):
                        sums[BINS:] += np.bincount(np.maximum.reduceat(_SCRIPT[codes], starts), minlength=SCRIPTS)
        for lang, sums in total.items():
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "bin": used, "n": sums[used]})

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = (with_workers(known).mapInPandas(count, "lang string, bin int, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BINS + SCRIPTS, len(languages)))
    counts[rows["bin"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    letters, scripts = counts[:BINS], counts[BINS:]
    scores = np.log((letters + 0.5) / (letters.sum(0) + 0.5 * BINS)).astype(np.float32)
    allowed = scripts >= 0.001 * scripts.sum(0)
    allowed[0] = True
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, scores, allowed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each document with the language of most of its letters.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (``und`` for a text that is
    null or has no letter, or when the model knows no language), ``score`` (the share of
    the letters in that language, 0 for ``und``) and ``spans``, the runs of one language
    as ``language:first word:words``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(frames):
        own = shared.value
        for frame in slices(frames, 16_000_000):
            if not own.languages:
                yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": "und", "score": 0.0,
                                    "spans": [[] for _ in range(len(frame))]})
                continue
            scores, sizes, begins = own.word_scores(frame["text"])
            path = own.paths(scores, begins)
            names, shares, spans = [], [], []
            for a, b, lettered in zip(begins[:-1], begins[1:], frame["lettered"]):
                by = np.bincount(path[a:b], sizes[a:b], len(own.languages)) * lettered
                top = int(by.argmax())
                names.append(own.languages[top] if by[top] else "und")
                shares.append(by[top] / by.sum() if by[top] else 0.0)
                cuts = np.flatnonzero(np.diff(path[a:b])) + 1 if by[top] else []
                edges = [0, *cuts, b - a] if by[top] else [0]
                spans.append([f"{own.languages[path[a + i]]}:{i}:{j - i}" for i, j in zip(edges, edges[1:])])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": names, "score": shares, "spans": spans})

    # Dashes, curly quotes and emoji begin with the same bytes as some letters.
    texts = id_and_text(docs).withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return with_workers(texts).mapInPandas(
        label, "doc_id long, lang_pred string, score double, spans array<string>")

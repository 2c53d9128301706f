"""Exact token counts of every prefix of a text, for truncation and budget questions.

Words between white space are encoded alone by this kind of tokenizer, so the count of a
prefix is the count at the start of its last word plus the tokens of the piece of that
word it holds. Counts at word ends are a running sum over memoised words; inside a word,
the tokens of a prefix follow from those of the prefix before it.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hirelens.llm.frames import id_and_text, slices, with_workers

#: Runs without white space; the four control characters are none for the tokenizer.
WORD = re.compile(r"(?:\S|[\x1c-\x1f])+")
#: Characters that str.split() takes for white space and the tokenizer does not.
_ODD_SPACE = re.compile(r"[\x1c-\x1f]")
MEMO_WORDS = 600_000


def split_words(text: str) -> list[str]:
    """The text's words, as the tokenizer's white space separates them."""
    return WORD.findall(text) if _ODD_SPACE.search(text) else text.split()


class WordCounter:
    """Token counts of words, memoised up to a bound."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        #: Characters in which the tokenizer may see a word of its own, such as 'll or a marker.
        self.reach = max(4, *(len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), 0)

    def learn(self, words: set[str]) -> None:
        """Count the words not seen before."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MEMO_WORDS:
            self.known.clear()
            new = list(words)
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            for word, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = len(coded)

    def ends(self, words: list[str]) -> np.ndarray:
        """Token counts of the prefixes that end with each word; the words must be known."""
        return np.cumsum(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))

    def inside(self, word: str) -> np.ndarray:
        """Token counts of the word's prefixes of 0, 1, ... characters.

        Tokens are the encoding of their text if each two neighbours are that of theirs. So
        a prefix keeps the tokens of the one before it up to a token with which the encoding
        of all that follows begins as well; mostly that is one of the last few.
        """
        counts = np.zeros(len(word) + 1, np.int64)
        tokens: list[int] = []
        spans: list[tuple[int, int]] = []
        for end in range(1, len(word) + 1):
            keep, back = len(tokens) - 2, 1
            while True:
                while keep > 0 and (spans[keep][0] > end - self.reach or spans[keep][0] < spans[keep - 1][1]
                                    or unicodedata.combining(word[spans[keep][0]])):
                    keep -= 1
                keep = max(keep, 0)
                start = spans[keep][0] if keep else 0
                coded = self.tokenizer.encode(word[start:end], add_special_tokens=False)
                if not keep or len(coded.ids) > 1 and coded.ids[0] == tokens[keep]:
                    break
                keep, back = keep - back, 2 * back
            tokens[keep:] = coded.ids
            spans[keep:] = [(start + a, start + b) for a, b in coded.offsets]
            counts[end] = len(tokens)
        return counts

    def fitting(self, text: str, ends: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        crossing = int(np.searchsorted(ends, limit, "right"))
        if crossing == len(ends):
            return len(text)
        for i, word in enumerate(WORD.finditer(text)):
            if i == crossing:
                room = limit - (ends[i - 1] if i else 0)
                return word.start() + int(np.flatnonzero(self.inside(word[0]) <= room)[-1])
        raise AssertionError("a word was lost")


@functools.lru_cache(2)
def _counter(tokenizer_json: str) -> WordCounter:
    return WordCounter(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Count each document's tokens and find where it would have to be cut.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens never cross white space.
    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` and ``fit_chars``, the length of the longest prefix within ``limit``
    tokens. Empty and null texts have no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(frames):
        counter = _counter(spec.value)
        for frame in slices(frames):
            texts = frame["text"].tolist()
            words = [split_words(t) for t in texts]
            counter.learn(set().union(*words))
            ends = [counter.ends(w) for w in words]
            totals = np.array([e[-1] if len(e) else 0 for e in ends], np.int64)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": totals,
                "over_limit": totals > limit,
                "fit_chars": [counter.fitting(t, e, limit) for t, e in zip(texts, ends)]})

    return with_workers(id_and_text(docs)).mapInPandas(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Store the token count of every prefix of each document.

    Returns ``doc_id`` and ``counts``, an array whose element ``i`` (from 0) is the number
    of tokens of the first ``i`` characters.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def table(text: str, counter: WordCounter, seen: dict[str, np.ndarray]) -> np.ndarray:
        counts, total, at = np.zeros(len(text) + 1, np.int32), 0, 0
        for word in WORD.finditer(text):
            counts[at:word.start()] = total
            if word[0] not in seen:
                seen[word[0]] = counter.inside(word[0])
            counts[word.start():word.end() + 1] = total + seen[word[0]]
            total, at = counts[word.end()], word.end()
        counts[at:] = total
        return counts

    def build(frames):
        counter = _counter(spec.value)
        for frame in slices(frames):
            seen: dict[str, np.ndarray] = {}
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "counts": [table(t, counter, seen) for t in frame["text"]]})

    return with_workers(id_and_text(docs)).mapInPandas(build, "doc_id long, counts array<int>")

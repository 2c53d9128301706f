"""Benchmark items in training text, also with other numbers, names and units.

Words become a template: numbers, names and units of measure turn into typed placeholders.
Windows of template words are looked up in a hash table of the benchmark's windows. Where a
document covers an item this way, what stands in the placeholders is compared: a
re-parameterised question replaces equal values by equal ones throughout.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import batch_slices, id_and_text, released, with_workers
from hirelens.llm.word_hashes import HASHED, WHITE, buffer, hash_words, pieces, sequences, span_hashes, word_spans

#: Units of measure that count as such after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons "
         "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "l ml litre litres liter liters gallon gallons dollar dollars euro euros cent cents percent degrees").split()

NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_BREAK = WHITE.copy()
_BREAK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?:;\n\""])
_DIGIT = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
#: Capitals of two bytes in UTF-8: the first byte, and the range of the second (Latin, Greek, Cyrillic).
WIDE_CAPITALS = [(0xC3, 0x80, 0x9E), (0xCE, 0x91, 0xAB), (0xD0, 0x90, 0xAF)]


def _wide_capitals(codes: np.ndarray) -> np.ndarray:
    """Whether each byte is the second one of a capital."""
    found = np.zeros(len(codes), bool)
    for first, low, high in WIDE_CAPITALS:
        found[1:] |= (codes[:-1] == first) & (codes[1:] >= low) & (codes[1:] <= high)
    return found


def _lower(piece: bytes, wide: np.ndarray) -> np.ndarray:
    """The bytes in lower case. From 0xA0 on, the small letter has the next first byte."""
    codes = np.frombuffer(piece.lower(), np.uint8).copy()
    over = wide & (codes >= 0xA0)
    codes[wide & ~over] += np.uint8(0x20)
    codes[over] -= np.uint8(0x20)
    codes[:-1][over[1:]] += np.uint8(1)
    return codes


FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.float64()), ("changed", pa.bool_())])


@dataclass
class Template:
    """Template words of many texts: their hashes, the hashes of what stood there, and where texts begin."""

    words: np.ndarray
    values: np.ndarray
    begins: np.ndarray


def templates(texts) -> Template:
    """Canonicalise the texts; a run of numbers or of names is one placeholder."""
    data, offsets = buffer(texts)
    unit_hashes = hash_words([" ".join(UNITS)])[0]
    words, values, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # Whether the last word of the piece before is a number, and whether a sentence ended after it.
    numbered, ended = False, True
    for at, piece in pieces(data, HASHED):
        codes = np.frombuffer(piece, np.uint8)
        starts, ends = word_spans(codes, _BREAK)
        if not len(starts):
            ended = ended or bool(_STOP[codes].any())
            continue
        wide = _wide_capitals(codes)
        own = span_hashes(_lower(piece, wide), starts, ends)
        digits, stops = (np.concatenate([[0], np.cumsum(t[codes])]) for t in (_DIGIT, _STOP))
        number = digits[ends] > digits[starts]
        opens = np.full(len(starts), ended or stops[starts[0]] > 0)
        opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
        upper = (_UPPER[codes] | wide).astype(int)
        big = np.add.reduceat(upper, starts)
        upper = (upper[starts] + upper[np.minimum(starts + 1, len(codes) - 1)] > 0) & (big == 1) & (ends - starts > 2)
        after_number = np.concatenate([[numbered], number[:-1]])
        numbered, ended = bool(number[-1]), bool(stops[-1] > stops[ends[-1]])
        template = np.where(number, NUMBER, np.where(after_number & np.isin(own, unit_hashes), UNIT,
                                                     np.where(upper & ~opens, NAME, own)))
        words.append(template)
        values.append(own)
        places.append(starts + at)
    words, values, places = map(np.concatenate, (words, values, places))
    begins = np.searchsorted(places, offsets)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (words[1:] <= NAME)
    again[begins[:-1][begins[:-1] < len(words)]] = False
    kept = np.concatenate([[0], np.cumsum(~again)])
    return Template(words[~again], values[~again], kept[begins])


@dataclass
class Windows:
    """The benchmark's windows by hash, and its items' templates."""

    size: int
    items: list[int]
    template: Template
    at: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self):
        for length in self.lengths:
            runs = sequences(self.template.words, length)
            for i, (a, b) in enumerate(zip(self.template.begins, self.template.begins[1:])):
                if min(self.size, b - a) == length:
                    for j in range(a, b - length + 1):
                        self.at[int(runs[j])].append((i, j - a))
        self.known = np.sort(np.fromiter(self.at, np.uint64, len(self.at)))
        self.quick = np.zeros(1 << 16, bool)
        self.quick[self.known >> np.uint64(48)] = True

    @property
    def lengths(self) -> list[int]:
        """Window sizes in use: items of fewer words have one window."""
        return sorted({int(n) for n in np.minimum(np.diff(self.template.begins), self.size) if n > 0})

    def matches(self, texts: Template) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
        """The windows that each (text, item) share: (shift from item to text, place in the item, words)."""
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for length in self.lengths:
            runs = sequences(texts.words, length)
            likely = np.flatnonzero(self.quick[runs >> np.uint64(48)])
            likely = likely[np.isin(runs[likely], self.known)]
            text = np.searchsorted(texts.begins, likely, "right") - 1
            inside = likely + length <= texts.begins[text + 1]
            for j, k in zip(likely[inside].tolist(), text[inside].tolist()):
                for item, i in self.at[int(runs[j])]:
                    found[k, item].append((j - i, i, length))
        return found

    def places(self, item: int, shared: list[tuple[int, int, int]]) -> Iterator[dict[int, int]]:
        """For each place where a text may hold the item: the text's word for each covered word.

        The windows of a place are in the item's order, with at most half as many other words
        between them as the item has: their shifts differ by no more than that.
        """
        shared = sorted(shared)
        shifts, slack, seen = [s[0] for s in shared], int(np.diff(self.template.begins)[item]) // 2, 0
        for a, first in enumerate(shifts):
            b = bisect_right(shifts, first + slack)
            if b > seen:
                seen, cover = b, {}
                for shift, i, length in shared[a:b]:
                    for word in range(i, i + length):
                        cover.setdefault(word, shift + word)
                yield cover

    def judge(self, texts: Template, item: int, cover: dict[int, int]) -> tuple[float, bool]:
        """The share of the item that is covered with consistent slots, and whether a slot's value differs."""
        begin, end = self.template.begins[item:item + 2]
        slots: dict[int, set[int]] = defaultdict(set)
        good = 0
        for i, j in cover.items():
            if self.template.words[begin + i] <= UNIT:
                slots[int(self.template.values[begin + i])].add(int(texts.values[j]))
            else:
                good += 1
        firm = {value for value, put in slots.items() if len(put) == 1}
        good += sum(int(self.template.values[begin + i]) in firm for i in cover
                    if self.template.words[begin + i] <= UNIT)
        return good / (end - begin), any(slots[v] != {v} for v in firm)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8,
                           least: int = 5, block_bytes: int = 64_000_000) -> DataFrame:
    """Find the documents that hold a benchmark item or a re-parameterised copy of one.

    ``benchmark`` has ``item_id`` and ``text``. A document holds an item when, at one place in
    the document, windows of ``window`` template words and consistent slots cover ``share`` of
    the item's template.
    Items of fewer than ``least`` words, null ones included, are too common to look for.
    The benchmark is sent to the workers in blocks of about ``block_bytes``, one after the
    other, however large it is. Returns one row per document and item found: ``doc_id``,
    ``item_id``, ``covered`` and ``changed`` (whether values in slots differ).
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .where(F.size(F.split(F.trim("text"), r"\s+")) >= least).distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    texts, result = with_workers(id_and_text(docs)), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        table = docs.sparkSession.sparkContext.broadcast((part["item_id"].to_pylist(), part["text"].to_pylist()))

        @released
        def search(batches, table=table):
            ids, words = table.value
            known = Windows(window, ids, templates(words))
            for part in (part for batch in batches for part in batch_slices(batch)):
                own, rows = templates(part["text"].to_pylist()), []
                for (k, item), shared in known.matches(own).items():
                    judged = (known.judge(own, item, cover) for cover in known.places(item, shared))
                    covered, changed = max(judged, key=lambda found: (found[0], not found[1]))
                    if covered >= share:
                        rows.append({"doc_id": part["doc_id"][k].as_py(), "item_id": ids[item],
                                     "covered": float(covered), "changed": changed})
                yield pa.RecordBatch.from_pylist(rows, FOUND)

        found = texts.mapInArrow(search, "doc_id long, item_id long, covered double, changed boolean")
        result = found if result is None else result.unionByName(found)
    return result

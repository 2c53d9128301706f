"""Byte-level BPE encoding with one encoding per distinct word of the corpus, and decoding.

A word begins at a space before other characters than white space, or with its text; no match
of the split pattern crosses that. Documents are read in frames of bounded size. Each frame sends its
distinct words to the parts of the vocabulary that their hashes name; there every distinct
word of the corpus is encoded once, and its ids return to the frames in the words' order.
They meet the frames' compressed texts, whose ids are then put together by position, a few texts at a time.
Words, ids and texts stay in Arrow arrays; only distinct words become Python objects.
"""

from __future__ import annotations

import base64
import functools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import batch_slices, id_and_text, released, with_workers

#: The split pattern that belongs to the rank files; its matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a frame, which is the unit that meets the ids of its words.
FRAME_BYTES = 24_000_000
_WHITE = np.array([code < 128 and chr(code).isspace() for code in range(256)])
#: White space beyond ASCII as the number that its two or three bytes in UTF-8 make.
_WIDE_WHITE = np.array([int.from_bytes(chr(c).encode()) for c in range(128, 1 << 16) if chr(c).isspace()])


def _content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array, and where in them each value begins; the last number is their end."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int32)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _binary(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The binary array with this ``_content``."""
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1,
                                 [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data)])


def _each(values: pa.Array):
    """The values of a binary array as bytes; much faster than ``to_pylist``."""
    data, begins = _content(values)
    data, begins = data.tobytes(), begins.tolist()
    return (data[a:b] for a, b in zip(begins, begins[1:]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, which joined give the texts again, and at which of them each text begins."""
    data, begins = _content(texts.cast(pa.binary()))
    cut = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(data[:-1] == 0x20)
    at = at[~_WHITE[data[at + 1]]]
    wide = np.flatnonzero(np.isin(data[at + 1], _WIDE_WHITE >> 8) | np.isin(data[at + 1], _WIDE_WHITE >> 16))
    two, three = (sum(data.take(at[wide] + i, mode="clip").astype(int) << 8 * (n - i) for i in range(1, n + 1)) for n in (2, 3))
    cut[np.delete(at, wide[np.isin(two, _WIDE_WHITE) | np.isin(three, _WIDE_WHITE)])] = True
    # The last space of a text has nothing behind it, whatever the next text begins with.
    cut[begins[begins > 0] - 1] = False
    cut[begins] = True
    edges = np.flatnonzero(cut)
    return _binary(data, edges), np.searchsorted(edges, begins)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The token-byte table of a rank file: the bytes of each id."""
    with open(path, "rb") as f:
        rows = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
    if [r for r, _ in rows] != list(range(len(rows))):
        raise ValueError(f"{path}: the ranks are not 0, 1, 2, ...")
    return tuple(token for _, token in rows)


@functools.lru_cache(2)
def _encoder(table: tuple[bytes, ...]):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={token: i for i, token in enumerate(table)}).encode_ordinary


def _word_encoder(table: tuple[bytes, ...]):
    """A function from a word in UTF-8 to the bytes of its ids."""
    encode_text = _encoder(table)
    return lambda word: np.asarray(encode_text(word.decode()), "<u4").tobytes()


def _frames(batches):
    """Cut record batches with a ``text`` column into frames and number them; the same input gives the same numbers."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for frame in batch_slices(batch, "text", FRAME_BYTES):
            yield number, frame
            number += 1


def _pack(**columns) -> bytes:
    """Columns of one length as compressed bytes."""
    batch, sink = pa.record_batch(list(columns.values()), list(columns)), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _rows(batch: pa.RecordBatch, *names: str):
    """The rows of a batch with packed ``data``, which is not copied."""
    return zip(*(batch[name].to_pylist() for name in names), (value.as_buffer() for value in batch["data"]))


def _unpack(data: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _by_part(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of distinct words by part and then by themselves, and where in it each part begins."""
    order = pa.compute.sort_indices(words).to_numpy()
    part = np.fromiter((zlib.crc32(word) % parts for word in _each(words.take(pa.array(order)))), np.int64, len(words))
    by_part = np.argsort(part, kind="stable")
    return order[by_part], np.searchsorted(part[by_part], np.arange(parts + 1))


def _stamp(words: pa.Array) -> int:
    data, begins = _content(words)
    return zlib.crc32(begins.astype("<i4"), zlib.crc32(data))


def _encoded(words: pa.Array, encoder) -> pa.Array:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    return pa.array(list(map(encoder, _each(words))), pa.binary())


def _ids_of(distinct: pa.Array, coded: dict[int, tuple[int, pa.Buffer]], parts: int, encoder) -> pa.Array:
    """The ids of each distinct word of a frame, from those of each part's words in their order."""
    order, begins = _by_part(distinct, parts)
    own, found = distinct.take(pa.array(order)), []
    for part, (a, b) in enumerate(zip(begins, begins[1:])):
        words = own.slice(a, b - a)
        stamp, data = coded.get(part, (None, None))
        found.append(_unpack(data)["ids"] if len(words) and stamp == _stamp(words) else _encoded(words, encoder))
    return pa.concat_arrays(found).take(pa.array(np.argsort(order)))


def _put_together(rows: pa.RecordBatch, coded: dict[int, tuple[int, pa.Buffer]], parts: int, encoder):
    """The ids of each text from those of its words, by position."""
    slices, split = batch_slices(rows), []
    for part in slices:
        words, texts = split_words(part["text"])
        words = words.dictionary_encode()
        # Places in the few distinct words of a slice mostly fit into two bytes.
        places = words.indices.to_numpy().astype(np.min_scalar_type(len(words.dictionary)))
        split.append((words.dictionary, places, texts))
    distinct = pa.chunked_array([words for words, _, _ in split if len(words)], pa.binary()).dictionary_encode()
    ids = _ids_of(distinct.chunk(0).dictionary, coded, parts, encoder) if len(distinct) else pa.array([], pa.binary())
    chunks = iter(distinct.chunks)
    for part, (words, places, texts) in zip(slices, split):
        data, ends = _content(ids.take(next(chunks).indices.take(pa.array(places))) if len(words) else ids[:0])
        yield pa.record_batch([part["doc_id"], pa.array(np.diff(ends[texts]).astype(np.int64) // 4), _binary(data, ends[texts])],
                              ["doc_id", "n_tokens", "token_ids"])


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode each text by the ranks in ``ranks_file``, without special tokens.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``token_ids``, the ids as
    little-endian unsigned 32-bit integers. Empty and null texts have no tokens. Should a
    rerun of a lost task read other rows than before, its words are encoded on the spot.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(read_ranks(ranks_file))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = with_workers(id_and_text(docs))

    @released
    def words_of(batches):
        for number, frame in _frames(batches):
            words = pa.chunked_array([split_words(part["text"])[0].unique() for part in batch_slices(frame)]).unique()
            order, begins = _by_part(words, parts)
            words = words.take(pa.array(order))
            own = [(part, _pack(word=words.slice(a, b - a))) for part, (a, b) in enumerate(zip(begins, begins[1:])) if a < b]
            yield pa.record_batch([pa.array([part for part, _ in own], pa.int32()), pa.array([number] * len(own), pa.int64()),
                                   pa.array([words for _, words in own], pa.binary())], ["part", "frame", "data"])

    @released
    def encode_words(batches):
        encoder = functools.cache(_word_encoder(table.value))
        for batch in batches:
            for part, frame, data in _rows(batch, "part", "frame"):
                words = _unpack(data)["word"]
                coded = _pack(ids=_encoded(words, encoder))
                yield pa.record_batch([pa.array([frame]), pa.array([part], pa.int32()), pa.array([_stamp(words)], pa.int64()),
                                       pa.array([coded])], ["frame", "part", "stamp", "data"])

    @released
    def packed(batches):
        for number, frame in _frames(batches):
            yield pa.record_batch([pa.array([number]), pa.array([_pack(doc_id=frame["doc_id"], text=frame["text"])])], ["frame", "data"])

    @released
    def assemble(batches):
        coded, own_frame = {}, None
        for batch in batches:
            for frame, part, stamp, data in _rows(batch, "frame", "part", "stamp"):
                if frame != own_frame:
                    own_frame, coded = frame, {}
                if part is not None:
                    coded[part] = stamp, data
                else:
                    yield from _put_together(_unpack(data), coded, parts, _word_encoder(table.value))

    words = texts.mapInArrow(words_of, "part int, frame long, data binary").repartitionById(parts, "part")
    coded = words.mapInArrow(encode_words, "frame long, part int, stamp long, data binary")
    rows = texts.mapInArrow(packed, "frame long, data binary")
    # The ids of a frame's words come first, then its texts.
    return (coded.unionByName(rows, allowMissingColumns=True).repartition("frame")
            .sortWithinPartitions("frame", F.col("part").asc_nulls_last())
            .mapInArrow(assemble, "doc_id long, n_tokens long, token_ids binary"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Join each id with its bytes in the token-byte table.

    ``encoded`` has ``token_ids`` as ``encode`` returns them; null counts as no tokens.
    Returns its columns with ``decoded`` (binary), the text in UTF-8, added or replaced.
    """
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    @released
    def join(batches):
        tokens = pa.array(table.value, pa.binary())
        for whole in batches:
            for batch in batch_slices(whole, "token_ids"):
                ids, begins = _content(batch["token_ids"].cast(pa.binary()).fill_null(b""))
                data, ends = _content(tokens.take(pa.array(ids.view("<u4"))))
                yield pa.record_batch([*batch.columns, _binary(data, ends[begins // 4])], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return with_workers(kept).mapInArrow(join, f"{fields}, decoded binary")

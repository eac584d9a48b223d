"""Token ids of documents in compressed shard files, each a wavelet matrix.

A wavelet matrix keeps one bit of every token per plane, from the highest bit
down; each plane sorts the tokens stably by its bit for the next one.  Counting
the set bits of a plane then answers, without unpacking the ids: which token is
at a place, how often a token occurs before a place, and where its n-th
occurrence is.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.operators.merge import exclusive_prefix_sums
from clinicalflow.session import work_root
from clinicalflow.llm.tables import read

FILE_SCHEMA = ("shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
               "ones array<long>, planes array<binary>")
SHARD_TOKENS = 2 << 20
CACHED_WORDS = 900_000

# UTF-8 of the letters A to Z and U+00C0 to U+023F, which no normalisation changes but lower-casing; not U+0130, which that splits.
_PLAIN_LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|[\xc5-\xc8][\x80-\xbf])+")


def _moves(bit: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Where a plane's stable sort takes its tokens: a block, places in it, and their range below.

    Blocks fit the processor's cache, which saves a third of the time when all cores are busy.
    """
    ends = [0, len(bit) - int(np.count_nonzero(bit))]
    for start in range(0, len(bit), 1 << 15):
        block = slice(start, start + (1 << 15))
        for value, places in enumerate((np.flatnonzero(~bit[block]), np.flatnonzero(bit[block]))):
            ends[value] += len(places)
            yield block, places, slice(ends[value] - len(places), ends[value])


class WaveletMatrix:
    """Token ids as bit planes with rank and select."""

    def __init__(self, length: int, ones: list[int], planes: list[bytes]):
        self.length, self.zeros = length, [length - n for n in ones]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        bits, planes, ones = max(1, int(tokens.max(initial=0)).bit_length()), [], []
        for level in range(bits - 1, -1, -1):
            bit = (tokens >> level) & 1 != 0
            planes.append(np.packbits(bit).tobytes())
            ones.append(int(np.count_nonzero(bit)))
            if level:
                lower = np.empty_like(tokens)
                for block, places, below in _moves(bit):
                    lower[below] = tokens[block][places]
                tokens = lower
        return cls(len(tokens), ones, planes)

    def _rank(self, plane: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        whole, part = divmod(end, 8)
        rest = (int(self.planes[plane][whole]) >> (8 - part)).bit_count() if part else 0
        return int(self._ranks[plane][whole]) + rest

    def __getitem__(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3]) >> (7 - at % 8) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``token`` before ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end``."""
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, n: int = 0) -> int:
        """The place of the n-th occurrence of ``token``, from 0."""
        start, stop = self._range(token, self.length)
        if not 0 <= n < stop - start:
            raise IndexError(f"token {token} occurs {stop - start} times")
        at = start + n
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.length
            while low < high:  # the first end by which the plane has more than ``wanted`` such bits
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All tokens, rebuilt from the last plane up."""
        out = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.length).view(bool)
            upper = np.empty_like(out)
            out[self.zeros[level]:] |= 1 << (len(self.planes) - 1 - level)
            for block, places, below in _moves(bit):
                upper[block][places] = out[below]
            out = upper
        return out


class WordEncoder:
    """Encode texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once by the tokenizer and then looked up.
    New words go to it in one text, without the marks after their last letter,
    where the tokenizer allows that.  The words kept are bounded.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer, model = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)["model"]
        alone = lambda *words: [i for word in words for i in self.encode(word)]
        if any(self.encode(f"The{space}cat ") != alone("The", "cat") for space in " \n\t"):
            raise ValueError("the tokenizer joins characters across white space")
        self.folds = '"Lowercase"' in tokenizer_json and self.encode("<|A|>") == self.encode("<|a|>")
        # A tokenizer that splits before the marks after a word needn't see each word with each of them.
        cuts = all(self.encode(f"the{m}{n}") == alone("the", m + n) for m in punctuation for n in punctuation)
        self.marks = punctuation.encode() if cuts else b"\n"  # no word ends in a line break
        # In a vocabulary that marks word ends, the ids of many words can be told apart in one text.
        suffix = model.get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
            self.plain = self._without_patterns(tokenizer_json, [t.removesuffix(suffix) for t in model["vocab"]])
        self.ids: dict[bytes, bytes] = {}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _without_patterns(self, tokenizer_json: str, vocabulary: list[str]):
        """The tokenizer without its search for pieces, which plain words in lower case don't need, if both agree on such words."""
        from tokenizers import Tokenizer, pre_tokenizers as pieces
        plain = Tokenizer.from_str(tokenizer_json)
        plain.normalizer = None
        plain.pre_tokenizer = pieces.Sequence([pieces.WhitespaceSplit(), pieces.ByteLevel(add_prefix_space=False, use_regex=False)])
        sample = " ".join([word for word in vocabulary if word.isascii() and word.isalpha()][::10] + ["\u00e9t\u00e9", "\u0161\u0142o"])
        sample = sample.lower() if self.folds else sample
        return plain if plain.encode(sample, add_special_tokens=False).ids == self.encode(sample) else self.tokenizer

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Look up words of plain letters, each one piece for the tokenizer, so that many can share a text; return those left over."""
        for start in range(0, len(words), 50_000):
            some = words[start:start + 50_000]
            text = b" ".join(some).decode()
            ids = self.plain.encode_batch_fast([text.lower() if self.folds else text], add_special_tokens=False)[0].ids
            ids = np.array(ids, np.uint32)
            stops = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(stops) != len(some):
                return words[start:]
            data = ids.tobytes()
            self.ids.update(zip(some, [data[a:b] for a, b in zip([0, *stops], stops)]))
        return []

    def _learn(self, words: set[bytes]) -> None:
        ids, plain, other, marked = self.ids, set(), set(), {}
        for word in words:
            stem = word.rstrip(self.marks)
            if stem.isalpha() or _PLAIN_LETTERS.fullmatch(stem):
                plain.add(stem)
                if len(stem) < len(word):
                    marked[word] = stem
            else:
                other.add(word)
        other.update([word[len(stem):] for word, stem in marked.items()])
        new = list(plain.difference(ids))
        rest = [*(self._encode_plain(new) if self.ends.any() else new), *other.difference(ids)]
        for part, encoding in zip(rest, self.tokenizer.encode_batch_fast([p.decode() for p in rest], add_special_tokens=False)):
            ids[part] = np.array(encoding.ids, np.uint32).tobytes()
        ids.update(zip(marked, [ids[stem] + ids[word[len(stem):]] for word, stem in marked.items()]))

    def _words(self, text: bytes) -> list[bytes]:
        # Special tokens are matched as written, and a capital before a combining mark (U+0300 on) may compose otherwise.
        as_written = b"<|" in text or b"\xcc" in text or b"\xcd" in text
        return (text.lower() if self.folds and not as_written else text).split()

    def encode_all(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and each text's number of ids; null texts are empty."""
        if len(self.ids) > CACHED_WORDS:  # the half met first stays; frequent words are met early
            self.ids = dict(islice(self.ids.items(), len(self.ids) // 2))
        split = [self._words((t or "").encode()) for t in texts]
        known, end = self.ids, np.array([end_id], np.uint32).tobytes()
        found = [list(map(known.get, words)) for words in split]
        unknown = [[at for at, ids in enumerate(part) if ids is None] for part in found]
        if new := {words[at] for words, places in zip(split, unknown) for at in places}:
            self._learn(new)
            for words, part, places in zip(split, found, unknown):
                for at in places:
                    part[at] = known[words[at]]
        found = [b"".join(ids) + end for ids in found]
        return np.frombuffer(b"".join(found), np.uint32), np.array([len(ids) // 4 for ids in found], np.int64)


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _write_shards(tokenizer_json: str, end_id: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_json), TaskContext.get().partitionId() << 32
        ids, tokens, lengths = [], [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(tokens))
            row = {"shard": number, "n_tokens": matrix.length, "doc_ids": ids, "lengths": np.concatenate(lengths),
                   "ones": [matrix.length - z for z in matrix.zeros], "planes": [p.tobytes() for p in matrix.planes]}
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found, sizes = encoder.encode_all(part.column("text").to_pylist(), end_id)
                ids += part.column("doc_id").to_pylist()
                tokens.append(found.astype(np.uint16) if found.max() < 1 << 16 else found)
                lengths.append(sizes)
                if sum(map(len, tokens)) >= SHARD_TOKENS:
                    yield shard()
                    ids, tokens, lengths, number = [], [], [], number + 1
        if ids:
            yield shard()
    return shards


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, order: list[Column]) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to shard files in ``order``.

    Each file is a zstd-compressed Parquet file of wavelet matrices, which any
    storage that Spark reaches can hold and whose commit survives lost
    executors.  Shard numbers rise in document order.  Null texts are empty;
    each document ends with ``end_id``.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*order).alias("_order"))
    ordered = ordered.repartitionByRange("_order").sortWithinPartitions("_order").select("doc_id", "text")
    ordered.mapInArrow(_write_shards(tokenizer_json, end_id), FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = WaveletMatrix(row["n_tokens"], row["ones"], row["planes"]).tokens().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.record_batch({
                "shard": pa.array([row["shard"]] * len(ends), pa.int64()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": starts, "n_tokens": pa.array(row["lengths"], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)], pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold for each document: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = exclusive_prefix_sums(files.select("shard", "n_tokens"), ["shard"], ["n_tokens"])
    before = before.select(F.col("shard").alias("_shard"), "n_tokens_before")
    rows = files.mapInArrow(_read_shards, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(before, F.col("shard") == F.col("_shard")).select(
        "doc_id", (F.col("start") + F.col("n_tokens_before")).alias("start"), "n_tokens", "ids_crc32")


def written_and_read(docs: DataFrame, tokenizer_path: str, order: list[Column], end_id: int = 1) -> DataFrame:
    """Write ``docs`` to token files in the shared work folder and return what the files hold."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = work_root(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_json, end_id, order)
    return read_token_files(docs.sparkSession, path)


def tokenized_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token files of all documents by doc_id; the tokenizer defaults to a file in $TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return written_and_read(read(spark, root, "documents"), path, [F.col("doc_id")])

"""BPE encoding over a trie of distinct words, and decoding.

What BPE makes of a prefix is its last token, after what BPE makes of the part
before that token.  So one state for each prefix, its last token, is enough to
encode it, and words that begin alike share the states of their common prefix.
A prefix's last token is the one ending there that stands beside the last token
of the part before it, that is, no merge ever joins the two over their border.

Distinct words are put into the trie in sorted order, which visits it depth
first: each prefix gets its state once, from the states above it.  Tokens that
end words are marked, so a prefix and a whole word of the same letters differ.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read
from clinicalflow.llm.wordcodes import small_slices

MAX_WORDS = 400_000
MAX_PREFIXES = 400_000
END = "\n"  # marks the last letter of a word; the byte alphabet of the vocabulary has no line break
NEVER = 1 << 60
LETTER = (-1, (-1, -1))  # no merge makes a single letter

# Letters whose form no normalisation changes but lower-casing; other words take the tokenizer's own way.
_STABLE = regex.compile(r"[!-~¡-ɏ]*")


def byte_alphabet() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1 as it is, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixTrie:
    """The last token of every prefix of the words met so far.

    Node 0 is the empty prefix.  ``last`` holds a node's last token, and
    ``before`` the node of the part before that token.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        joined = [vocabulary[a + b] for a, b in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {token: (rank, pair) for (pair, rank), token in zip(self.ranks.items(), joined)}
        if len(self.parts) < len(merges) or any(
                self.parts.get(p, (-1,))[0] > rank for rank, pair in self.parts.values() for p in pair):
            raise ValueError("each token must come from one merge of earlier tokens")
        self.tokens = {t.removesuffix(suffix) + END if t.endswith(suffix) and t != suffix else t: i for t, i in vocabulary.items()}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}
        self.beside: dict[int, bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all prefixes; what is known about pairs of tokens stays."""
        self.children: dict[int, int] = {}
        self.last, self.before, self.reach = array("i", [-1]), array("i", [0]), array("i", [0])

    def stand_beside(self, a: int, b: int) -> bool:
        """Whether BPE keeps the letters of two tokens as these two.

        Going back in time, the pieces that meet at the border are those of
        the later merge undone.  While two pieces meet, their own merge must
        not come before one of them is merged away; among equal ranks the
        merge further left comes first.
        """
        a_until = b_until = NEVER
        while True:
            if self.ranks.get((a, b), NEVER) < min(a_until, b_until + 1):
                return False
            a_rank, a_parts = self.parts.get(a, LETTER)
            b_rank, b_parts = self.parts.get(b, LETTER)
            if a_rank == b_rank == -1:
                return True
            if a_rank >= b_rank:
                a, a_until = a_parts[1], a_rank
            else:
                b, b_until = b_parts[0], b_rank

    def _last_token(self, word: str, start: int, end: int, path: list[int]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts, from ``start`` on at the earliest."""
        for at in range(start, end):
            token = self.tokens.get(word[at:end])
            if token is not None:
                left = self.last[path[at]]
                if left < 0:
                    return token, at
                pair = left << 20 | token
                fits = self.beside.get(pair)
                if fits is None:
                    fits = self.beside[pair] = self.stand_beside(left, token)
                if fits:
                    return token, at
        raise ValueError(f"the vocabulary can't spell {word!r}")

    def encode(self, word: str) -> list[int]:
        """The tokens of a word, written in the byte alphabet."""
        children, path, size, node = self.children, [0], len(word), 0
        word += END
        for i in range(size):
            final = i == size - 1
            key = (node << 10) + ord(word[i]) + (512 if final else 0)
            child = children.get(key)
            if child is None:
                end = i + 2 if final else i + 1
                # No token starts before the longest ending here that begins any token.
                start = i - self.reach[node]
                while word[start:end] not in self.beginnings:
                    start += 1
                token, at = self._last_token(word, start, end, path)
                child = children[key] = len(self.last)
                self.last.append(token)
                self.before.append(path[at])
                self.reach.append(i + 1 - start)
            path.append(child)
            node = child
        tokens = []
        while node:
            tokens.append(self.last[node])
            node = self.before[node]
        return tokens[::-1]


class TrieCodec:
    """Encode and decode texts as a tokenizer does whose tokens never reach over white space."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("needs a byte-level BPE vocabulary with word ends")
        self.trie = PrefixTrie(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = byte_alphabet()
        self.names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.words: dict[bytes, bytes] = {}

    def _spell(self, word: str) -> list[str | int]:
        """The pieces of a white-space separated word in the byte alphabet, and the ids of special tokens in it."""
        if _STABLE.fullmatch(word) and not self.at_special.search(word):
            pieces = self.pieces.findall(word.lower())
            return pieces if word.isascii() else [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        found, start = [], 0
        for special in [*self.at_special.finditer(word), None]:
            normal = self.tokenizer.normalizer.normalize_str(word[start:special.start()] if special else word[start:])
            found += [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
            if special:
                found.append(self.special[special.group()])
                start = special.end()
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words in sorted order, so that the trie is walked depth first."""
        if len(self.trie.last) > MAX_PREFIXES:
            self.trie.clear()
        spelled = {word: self._spell(word.decode()) for word in words}
        pieces = sorted({p for parts in spelled.values() for p in parts if isinstance(p, str)})
        ids = {piece: array("I", self.trie.encode(piece)).tobytes() for piece in pieces}
        ids |= {i: array("I", [i]).tobytes() for i in self.special.values()}
        for word, parts in spelled.items():
            self.words[word] = b"".join([ids[p] for p in parts])

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers; null is empty."""
        if len(self.words) > MAX_WORDS:  # frequent words come back soon
            self.words.clear()
        split = []
        for text in texts:
            data = (text or "").encode()
            # Special tokens are matched as written, and a capital before a combining mark (U+0300 on) may compose otherwise.
            as_written = b"\xcc" in data or b"\xcd" in data or self.at_special.search(text or "")
            split.append((data if as_written else data.lower()).split())
        if new := set().union(*split).difference(self.words):
            self._learn(new)
        known = self.words
        return [b"".join([known[word] for word in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer's ``decode`` gives, special tokens included."""
        tokens = array("I", ids)
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(tokens.tolist(), skip_special_tokens=False)
        return " ".join([self.names[i] for i in tokens])


_codecs: dict[str, TrieCodec] = {}


def _codec(tokenizer_json: str) -> TrieCodec:
    """One codec for each Python worker, kept between tasks."""
    if tokenizer_json not in _codecs:
        _codecs.clear()
        _codecs[tokenizer_json] = TrieCodec(tokenizer_json)
    return _codecs[tokenizer_json]


def encode_texts(docs: DataFrame, tokenizer_json: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``ids`` are little-endian unsigned 32-bit integers, without special tokens
    at the ends.  Null and empty texts have none.  Whole texts are encoded, in
    the task that reads them.  ``decode`` adds the column ``text`` of
    ``decode_ids`` in the same pass.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_json)
        for batch in batches:
            for part in small_slices(batch):
                ids = codec.encode_all(part.column("text").to_pylist())
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["text"] = pa.array(map(codec.decode, ids), pa.string())
                yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary" + (", text string" if decode else ""))


def decode_ids(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, text) for rows (doc_id, ids) of ``encode_texts``; null ids have the empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [codec.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": pa.array(texts, pa.string())})

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to; the tokenizer defaults to a file in $TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = encode_texts(read(spark, root, "documents"), tokenizer_json, decode=True)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

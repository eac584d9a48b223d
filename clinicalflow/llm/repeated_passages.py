"""Remove passages that an earlier document already holds, located with phrase automata.

1. *Phrases.*  Every window of ``window`` words holds at least one phrase that
   is chosen by its own words alone (the smallest code of its surroundings),
   so documents that share a window share a phrase.  Phrases found in a
   single document are dropped by one aggregation.
2. *Automata.*  Documents are dealt to shards of bounded size.  Each shard
   compiles the recurring phrases that its documents hold into an Aho-Corasick
   automaton and streams its documents through it; only windows around an
   occurrence can recur.
3. *Windows.*  Those windows are compared across shards by 96-bit codes, one
   row for each distinct window of a shard, to find the smallest doc_id that
   has each.
4. *Removal.*  Each shard drops the words under windows seen in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read
from clinicalflow.llm.wordcodes import gram_codes, sliding, small_slices, text_bytes, word_codes, word_spans

PHRASE_WORDS = 8
SHARD_BYTES = 4 << 20
_LETTER_BYTES = 3


def _letters(codes: np.ndarray) -> np.ndarray:
    """One character per word, from the 2**20 code points above the basic plane."""
    return (0x10000 + (codes & np.uint64(0xFFFFF))).astype("<u4")


def _documents(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents with their word codes, first-word indexes and each word's doc_id."""
    batches = table.to_batches() if isinstance(table, pa.Table) else [table]
    for batch in batches:
        for part in small_slices(batch):
            data, offsets = text_bytes(part.column("text"))
            starts, rows = word_spans(data, offsets)
            ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), np.diff(rows))
            yield part, word_codes(data, starts), rows, ids


def _whole_windows(rows: np.ndarray, window: int) -> np.ndarray:
    """For each word that starts a run of ``window`` words: does the run end in the same document?"""
    ends = np.repeat(rows[1:], np.diff(rows))
    return np.arange(max(0, len(ends) - window + 1)) + window <= ends[:max(0, len(ends) - window + 1)]


def _phrases(window: int):
    """Phrases chosen from each document of at least ``window`` words: (phrase, shard, doc_id)."""
    span = window - PHRASE_WORDS + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes, rows, ids in _documents(batch):
                grams = gram_codes(codes, PHRASE_WORDS)
                if len(grams) < span:
                    continue
                edge = np.zeros(span - 1, np.uint64)
                lowest = np.concatenate([edge, sliding(grams, span), edge])
                at = np.flatnonzero(sliding(lowest, span, np.maximum) == grams)
                at = at[(ids[at] == ids[at + PHRASE_WORDS - 1])]
                letters = _letters(codes)[at[:, None] + np.arange(PHRASE_WORDS)]
                flat = letters.view(np.uint8).reshape(-1, 4)[:, :_LETTER_BYTES].tobytes()
                phrases = pa.Array.from_buffers(pa.binary(PHRASE_WORDS * _LETTER_BYTES), len(at),
                                                [None, pa.py_buffer(flat)]).cast(pa.binary())
                shards = np.repeat(part.column("shard").to_numpy(), np.diff(rows))[at]
                yield pa.record_batch({"phrase": phrases, "shard": shards, "doc_id": ids[at]})
    return choose


def _automaton(phrases: pa.ChunkedArray) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    packed = np.frombuffer(b"".join(phrases.to_pylist()), np.uint8).reshape(-1, _LETTER_BYTES)
    letters = np.zeros((len(packed), 4), np.uint8)
    letters[:, :_LETTER_BYTES] = packed
    text = letters.tobytes().decode("utf-32-le")
    for i in range(0, len(text), PHRASE_WORDS):
        machine.add_word(text[i:i + PHRASE_WORDS])
    machine.make_automaton()
    return machine


def _locate(window: int):
    """Windows of a shard that hold a recurring phrase: one row per distinct window."""
    def locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        found = {"code": [np.zeros(0, np.uint64)], "check": [np.zeros(0, np.int32)], "ids": [np.zeros(0, np.int64)]}
        machine = _automaton(phrases.column("phrase")) if len(phrases) and len(docs) else None
        for _, codes, rows, ids in _documents(docs) if machine else ():
            if len(codes) < window:
                continue
            text = _letters(codes).tobytes().decode("utf-32-le")
            ends = np.fromiter((end for end, _ in machine.iter(text)), np.int64)
            edges = np.zeros(len(codes) + 2, np.int32)
            np.add.at(edges, np.maximum(ends - window + 1, 0), 1)
            np.add.at(edges, ends - PHRASE_WORDS + 2, -1)
            whole = _whole_windows(rows, window)
            at = np.flatnonzero(whole & (np.cumsum(edges)[:len(whole)] > 0))
            found["code"].append(gram_codes(codes, window)[at])
            found["check"].append(gram_codes(codes, window, salt=1)[at].astype(np.uint32).view(np.int32))
            found["ids"].append(ids[at])
        code, check, ids = (np.concatenate(x) for x in found.values())
        order = np.lexsort((ids, check, code))
        code, check, ids = code[order], check[order], ids[order]
        fresh = np.ones(len(code), bool)
        fresh[1:] = (code[1:] != code[:-1]) | (check[1:] != check[:-1])
        last = np.append(fresh[1:], True) if len(code) else fresh
        shard = docs.column("shard")[0].as_py() if len(docs) else 0
        return pa.table({"code": code[fresh].view(np.int64), "check": check[fresh],
                         "shard": np.full(int(fresh.sum()), shard, np.int32),
                         "first_id": ids[fresh], "last_id": ids[last]})
    return locate


def _remove(window: int):
    def remove(docs: pa.Table, seen: pa.Table) -> pa.Table:
        code = seen.column("code").to_numpy().view(np.uint64)
        order = np.argsort(code, kind="stable")
        code, check, first = (x[order] for x in (code, seen.column("check").to_numpy(), seen.column("first_id").to_numpy()))
        out = {"row_id": [], "n_words": [], "n_removed": [], "kept_text": []}
        for part, codes, rows, ids in _documents(docs):
            gone = np.zeros(len(codes), bool)
            if len(code) and len(codes) >= window:
                whole = np.flatnonzero(_whole_windows(rows, window))
                grams, checks = gram_codes(codes, window)[whole], gram_codes(codes, window, salt=1)[whole]
                checks = checks.astype(np.uint32).view(np.int32)
                at, edges = np.searchsorted(code, grams), np.zeros(len(codes) + 1, np.int32)
                open_ = np.arange(len(whole))
                while len(open_):  # codes that agree in 64 bits only are next to each other
                    open_ = open_[at[open_] < len(code)]
                    open_ = open_[code[at[open_]] == grams[open_]]
                    hit = check[at[open_]] == checks[open_]
                    earlier = whole[open_[hit & (first[at[open_]] < ids[whole[open_]])]]
                    np.add.at(edges, earlier, 1)
                    np.add.at(edges, earlier + window, -1)
                    open_ = open_[~hit]
                    at[open_] += 1
                gone = np.cumsum(edges)[:len(codes)] > 0
            for i, text in enumerate(part.column("text")):
                words, lost = (text.as_py() or "").encode().split(), gone[rows[i]:rows[i + 1]]
                kept = [w for w, x in zip(words, lost) if not x] if lost.any() else words
                out["kept_text"].append(b" ".join(kept).decode())
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
            out["row_id"] += part.column("row_id").to_pylist()
        return pa.table([pa.array(out["row_id"], pa.int64()), pa.array(out["n_words"], pa.int64()),
                         pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.string())],
                        names=list(out))
    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word under a run of ``window`` words that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row
    for each row: doc_id, n_words, n_removed and kept_text (the kept words
    joined by one space).  A null or empty text has no words.  Rows that share
    a doc_id are one document to the rule, and none is earlier than the other;
    a null doc_id is later than all others.
    """
    if window < 2 * PHRASE_WORDS:
        raise ValueError(f"window must be at least {2 * PHRASE_WORDS} words")
    last = (1 << 63) - 1
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select(F.col("doc_id").cast("long").alias("row_id"), "text").select(
        "row_id", F.coalesce("row_id", F.lit(last)).alias("doc_id"), "text",
        F.pmod(F.xxhash64("row_id"), F.lit(1 + size // SHARD_BYTES)).cast("int").alias("shard"))
    phrases = (docs.select("doc_id", "shard", "text").mapInArrow(_phrases(window), "phrase binary, shard int, doc_id long")
               .groupBy("phrase").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                      F.collect_set("shard").alias("shards"))
               .where("first_id < last_id").select("phrase", F.explode("shards").alias("shard")))
    by_shard = docs.groupBy("shard")
    windows = by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(
        _locate(window), "code long, check int, shard int, first_id long, last_id long")
    # A window has one row for each shard at most, however many documents hold it.
    seen = (windows.withColumn("first_id", F.min("first_id").over(Window.partitionBy("code", "check")))
            .where("first_id < last_id").select("shard", "code", "check", "first_id"))
    return (by_shard.cogroup(seen.groupBy("shard"))
            .applyInArrow(_remove(window), "row_id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("row_id", "doc_id"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it earlier documents hold, and the hash of what is kept."""
    kept = remove_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))

"""Byte pair encoding of whole texts with a saved tokenizer, and decoding.

Null counts as an empty text, which has no ids. Equal texts get equal ids, repeated rows
one result each, and only doc_id and text are read. An empty table gives an empty one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.pair_merging import PairMerger
from wakeline.llm.tokens import tokenizer_json
from wakeline.llm.word_hashing import slices

#: Distinct words whose ids a task keeps at hand; it starts afresh beyond.
KNOWN_WORDS = 300_000
#: New words that are encoded together.
WORDS_AT_ONCE = 50_000
#: From this character on, Unicode versions differ in what counts as a letter or its lower case.
UNSETTLED = "԰"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def vocabulary(content: dict) -> dict[str, int]:
    """Ids by token, added tokens included."""
    return content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}


class BytePairs:
    """Encodes words by the vocabulary, merges and split pattern of a tokenizer file.

    Made for tokenizers that drop white space, fold case and mark the ends of words, so
    each word between white space is encoded by itself and only once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.rules = Tokenizer.from_str(definition)
        content = json.loads(definition)
        model, suffix = content["model"], content["model"]["end_of_word_suffix"]
        ids = vocabulary(content)
        added = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.ids = ids
        self.pattern = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + suffix] for c in letters])
        self.letter_byte = {c: b for b, c in enumerate(letters)}
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.merger = PairMerger(np.array(pairs, np.int64).reshape(-1, 3))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _parts(self, word: str) -> list[bytes | int]:
        """What is merged by itself in a word: bytes, or the id of an added token."""
        if self.added and (pieces := self.added.split(word))[1:]:
            return [p for k, piece in enumerate(pieces) for p in ([self.ids[piece]] if k % 2 else self._parts(piece))]
        if word.isascii() or max(word) < UNSETTLED:
            folded = normalize("NFC", word).replace("Σ", "σ").lower()  # a capital sigma does not depend on its place
            return [p.encode() for p in self.pattern.findall(folded)]
        split = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(word))
        return [bytes(map(self.letter_byte.get, letters)) for letters, _ in split]

    def learn(self, words: list[str]) -> None:
        """Encodes words that are not known yet."""
        parts: dict[bytes | int, int] = {}
        found = [[parts.setdefault(p, len(parts)) for p in self._parts(word)] for word in words]
        text = [p if isinstance(p, bytes) else b"?" for p in parts]
        ends = np.cumsum([0] + [len(p) for p in text])
        data = np.frombuffer(b"".join(text), np.uint8)
        symbols = self.inner[data]
        symbols[ends[1:] - 1] = self.last[data[ends[1:] - 1]]
        for k, part in enumerate(parts):
            if isinstance(part, int):
                symbols[ends[k]] = part
        ids, ends = self.merger.merge(symbols, ends)
        which = np.array([p for one in found for p in one], np.int64)
        flat, part_ends = gathered(ids, ends, which)
        ends = part_ends[np.cumsum([0] + [len(one) for one in found])]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and their boundaries."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_pylist()
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        new = [name for name in names if name not in self.place]
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i : i + WORDS_AT_ONCE])
        place = np.array([self.place[name] for name in names], np.int64)[words.indices.to_numpy()]
        flat, ends = gathered(self.flat, self.ends, place)
        return flat, ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]


def gathered(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``which`` of the lists in ``flat``, one after the other, and their boundaries."""
    start, length = ends[which], ends[which + 1] - ends[which]
    after = np.concatenate([[0], np.cumsum(length)])
    return flat[np.arange(after[-1]) + np.repeat(start - after[:-1], length)], after


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """The encoder of this process; tasks that run in it one after the other share its known words."""
    return BytePairs(definition)


@lru_cache(maxsize=1)
def tokens_by_id(definition: str) -> pa.Array:
    ids = vocabulary(json.loads(definition))
    return pa.array(sorted(ids, key=ids.get), pa.large_string())


def joined_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids as one text, joined by spaces."""
    lists = pc.fill_null(lists, pa.scalar([], lists.type))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    named = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(lists.flatten()))
    return pc.binary_join(named, pa.scalar(" ", tokens.type)).cast(pa.string())


def tokenized(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, the ids of its text as an array, and the text that they decode to.

    Special tokens in a text count and none are added. Decoding gives the tokens joined
    by spaces, as a tokenizer without a decoder of its own does.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_id(definition)
        for batch in batches:
            texts = batch.column(1)
            for row, _, bounds in slices(texts):
                some = pc.fill_null(texts.slice(row, len(bounds) - 1).cast(pa.large_string()), "")
                flat, ends = byte_pairs(definition).encode(some)
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(some)), ids, joined_tokens(ids, tokens)], ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def decoded(ids: Column, definition: str) -> Column:
    """Texts from arrays of ids, such as stored ones; null counts as no ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield joined_tokens(lists, tokens_by_id(definition))

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

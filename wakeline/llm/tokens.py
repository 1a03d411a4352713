"""Token ids of whole texts, from a saved tokenizer, in Arrow batches."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.word_hashing import NO_LETTER, SPACE, hash_words, slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Distinct words whose ids a task keeps at hand; it starts afresh beyond.
KNOWN_WORDS = 1_000_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


ASCII_LETTER = ~NO_LETTER & (np.arange(256) < 128)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space and separate words from punctuation after
    them, so that no token reaches over either place. Added tokens, such as the one
    for the end of a text, are the exception: they may mix letters and signs, and
    capitals count in them. What holds one is encoded whole, from white space to
    white space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.fold = '"Lowercase"' in definition
        added = [re.escape(token["content"].encode()) for token in json.loads(definition).get("added_tokens") or []]
        self.added = re.compile(b"|".join(added), re.IGNORECASE) if added else None
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _whole(self, data: np.ndarray) -> np.ndarray:
        """Marks the bytes between white space that hold an added token, in any case."""
        found = [match.start() for match in self.added.finditer(data)] if self.added else []
        if not found:
            return np.zeros(len(data), bool)
        run = np.cumsum(SPACE[data])
        return np.isin(run, run[found])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, each followed by the end-of-text id, and their boundaries."""
        after = np.zeros(len(data), bool)
        after[1:] = ASCII_LETTER[data[:-1]] & NO_LETTER[data[1:]]
        whole = self._whole(data)
        after &= ~whole
        words = hash_words(data, bounds, fold=self.fold, parts=after)
        if whole.any():
            words.hashes = np.where(whole[words.starts], hash_words(data, bounds, fold=False, parts=after).hashes, words.hashes)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        new = [k for k, h in enumerate(distinct.tolist()) if h not in self.place]
        if new:
            text, ends = data.tobytes(), np.append(words.starts[1:], len(data))
            spans = [text[words.starts[i] : ends[i]].rstrip(WHITE_SPACE).decode("utf-8", "replace") for i in first[new]]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(spans, add_special_tokens=False)]
            for k, h in enumerate(distinct[new].tolist(), len(self.place)):
                self.place[h] = k
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])])
        place = np.array([self.place[h] for h in distinct.tolist()], np.int64)[which]
        start, length = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(length)])
        flat = self.ids[np.arange(before[-1]) + np.repeat(start - before[:-1], length)]
        ends = before[words.ends]
        return np.insert(flat, ends[1:], END_OF_TEXT), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process; tasks that run in it one after the other share its known words."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, longest: int, definition: str) -> DataFrame:
    """Each text's ids, with an end-of-text id, in pieces of ``longest`` ids and a shorter rest.

    Returns doc_id, start (ids before the piece), length, doc_tokens and ids
    (little-endian unsigned 32-bit). Null counts as empty: one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                ids, ends = encoder.encode(data, bounds)
                total = np.diff(ends)
                pieces = -(-total // longest)
                which = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
                length = np.minimum(longest, total[which] - start)
                offsets = np.append(ends[which] + start, ends[-1]).astype(np.int64) * 4
                data_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row).take(pa.array(which)), pa.array(start), pa.array(length), pa.array(total[which]), data_ids.cast(pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )

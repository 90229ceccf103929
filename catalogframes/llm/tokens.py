"""Exact token counts of whole texts, also of texts too long to encode at once.

A long text is encoded in overlapping chunks with offsets.  Two neighbours are spliced
inside their overlap, at a blank after which both give the same tokens: tokenizers look at
a text piece by piece and pieces end at blanks, so once two encodings begin a piece at the
same place they agree from there on.  Where no such place is found the overlap is widened,
up to the whole rest of the text if need be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.session import ship_package

#: Tokens that two chunks must have in common from a splice on.
AGREEING = 4
REMEMBERED_WORDS = 400_000


class JsonTokenizer:
    """A tokenizer of the ``tokenizers`` library."""

    def __init__(self, data: bytes) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(data.decode())
        self.model.no_truncation()
        self.model.no_padding()
        ids = lambda text: self.model.encode(text, add_special_tokens=False).ids
        special = self.model.get_added_tokens_decoder().values()
        #: Whether blanks only part words, so that a text has the tokens of its words.
        self.by_word = (not ids(" \n ") and ids("ab cd") == ids("ab \n cd") == ids("ab") + ids("cd")
                        and not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in special))
        self.known: dict[str, int] = {"": 0}

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(x) for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {"": 0}
            new = set().union(*words) - self.known.keys()
        listed = list(new)
        self.known.update(zip(listed, map(len, self.model.encode_batch_fast(listed, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, w)) for w in words]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(text, add_special_tokens=False)
        return np.array([a for a, _ in found.offsets], dtype=np.int64), np.array(found.ids, dtype=np.int64)


class PieceTokenizer:
    """A model of the ``sentencepiece`` library."""

    def __init__(self, data: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=data)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.model.encode(text, return_type="proto").pieces
        letters = np.cumsum((np.frombuffer(text.encode() + b" ", dtype=np.uint8) & 0xC0) != 0x80) - 1  # of each byte
        return letters[[p.begin for p in pieces]], np.array([p.id for p in pieces], dtype=np.int64)


@lru_cache(maxsize=2)
def load(kind: str, data: bytes) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer of a file's content; ``kind`` is the file's ending, json or model."""
    return {"json": JsonTokenizer, "model": PieceTokenizer}[kind](data)


def splice(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[int, int] | None:
    """Indexes of the first token at which ``right`` can take over from ``left``, if any.

    Both give the tokens' starts in ``text`` and their ids.
    """
    (a, a_ids), (b, b_ids) = left, right
    for j in range(1, len(b) - AGREEING + 1):
        at = b[j]
        if b[j - 1] == at or not (text[at:at + 1].isspace() or text[at - 1].isspace()):
            continue
        i = int(np.searchsorted(a, at))
        if i + AGREEING > len(a):
            return None
        if all(np.array_equal(x[i:i + AGREEING], y[j:j + AGREEING]) for x, y in ((a, b), (a_ids, b_ids))):
            return i, j
    return None


def count_long(text: str, tokenizer: JsonTokenizer | PieceTokenizer, chunk: int, overlap: int) -> tuple[int, int]:
    """Tokens of ``text``, and the number of chunks that it took."""

    def encode(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        starts, ids = tokenizer.spans(text[start:end])
        return starts + start, ids

    begin, end = 0, min(len(text), chunk)
    left, skip, total, chunks = encode(begin, end), 0, 0, 1
    while end < len(text):
        shared, found = overlap, None
        while found is None and end - shared > begin:
            start = end - shared
            right_end = min(len(text), start + chunk + shared)
            right, chunks = encode(start, right_end), chunks + 1
            found = splice(text, left, right)
            shared *= 2
        if found is None or found[0] < skip:  # no boundary in the whole chunk: encode it anew with more text
            end = min(len(text), end + max(chunk, end - begin))
            left, chunks = encode(begin, end), chunks + 1
            continue
        total += found[0] - skip
        begin, end, left, skip = start, right_end, right, found[1]
    return total + len(left[0]) - skip, chunks


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = 32768, overlap: int = 512) -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole text and the ``n_chunks`` that it was encoded in.

    ``tokenizer_path`` is a .json file of the ``tokenizers`` library or a .model file of
    ``sentencepiece``, read here and sent to the executors.  No special tokens are added;
    their strings inside a text count as the library takes them.  Texts of more than
    ``chunk`` characters are encoded in chunks.  A text that is NULL or empty has no tokens
    and one chunk.  Columns of these two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        sent = spark.sparkContext.broadcast((tokenizer_path.rpartition(".")[2], file.read()))
    docs = docs.withColumns({"n_tokens": F.lit(0).cast("long"), "n_chunks": F.lit(1)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(*sent.value)
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), 1024):
                some = batch.slice(first, 1024)
                texts = [t or "" for t in some.column("text").to_pylist()]
                found = [(n, 1) for n in tokenizer.counts([t if len(t) <= chunk else "" for t in texts])]
                for i, text in enumerate(texts):
                    if len(text) > chunk:
                        found[i] = count_long(text, tokenizer, chunk, overlap)
                new = {"n_tokens": [n for n, _ in found], "n_chunks": [n for _, n in found]}
                yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else some.column(f.name)
                                                  for f in some.schema], schema=some.schema)

    return docs.mapInArrow(run, docs.schema)

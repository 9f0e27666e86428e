"""SentencePiece encoding and decoding of whole texts.

With a vocabulary whose pieces hold a space only at their start, no merge ever
crosses from a character to a following space. Texts are therefore cut before
such spaces, each distinct segment of a block of texts is encoded once, and the
pieces are put together again; the result is that of encoding the whole text.
Very long texts cost no more memory than their segments.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from switchyard.llm.words import Texts, distinct, hash_spans, text_blocks

SPACE = "▁"  # stands for a space in pieces
BLOCK = 1_000_000  # bytes of text whose distinct segments are encoded together
MODEL_FILE = "piece_bpe_32k.model"


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given spans, one span after the other."""
    stop = np.cumsum(length)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - length), length)


class Codec:
    """Encodes and decodes blocks of texts with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces with a space after another character")
        plain = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.length = np.array([len(p) for p in plain])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(plain), np.uint8)

    def _literal(self, text: str) -> list[int]:
        """Pieces of a segment that holds the character standing for spaces: that one is given by its bytes."""
        head, _, tail = text.partition(SPACE)
        ids = self.model.encode(head) if head else [self.model.piece_to_id(SPACE)]
        for c in SPACE + tail:
            known = self.model.piece_to_id(SPACE if c == " " else c)
            single = c != SPACE and known != self.model.unk_id()
            ids += [known] if single else [self.model.piece_to_id(f"<0x{b:02X}>") for b in c.encode()]
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of the texts in a row, and how many each text has."""
        space = texts.data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        filled = np.diff(texts.bounds) > 0
        cut[texts.bounds[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(texts.data))[: len(start)]
        text = np.searchsorted(texts.bounds, start, "right") - 1
        # The model puts a space before what it encodes, so a segment goes without its own.
        start = start + (start != texts.bounds[text])
        _, first, which = distinct(hash_spans(texts.data, start, end))
        raw = texts.data.tobytes()
        segments = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
        found = self.model.encode(segments, num_threads=1)
        for i, segment in enumerate(segments):
            if not segment:
                found[i] = [self.model.piece_to_id(SPACE)]
            elif SPACE in segment:
                found[i] = self._literal(segment)
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(length.sum()))
        ids = flat[_gather((np.cumsum(length) - length)[which], length[which])]
        return ids, np.bincount(text, length[which], len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, count: np.ndarray) -> Texts:
        """The texts of pieces given in a row, ``count`` for each text."""
        data = self.bytes[_gather(self.start[ids], self.length[ids])]
        total = np.concatenate([[0], np.cumsum(self.length[ids])])
        bounds = total[np.concatenate([[0], np.cumsum(count)])]
        # Each text begins with the space that the model put before it.
        filled = np.diff(bounds) > 0
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][filled]] = False
        return Texts(data[keep], bounds - np.concatenate([[0], np.cumsum(filled)]))


def read_model(path: str | None = None) -> bytes:
    """The model file, by default the 32,000-piece one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, round_trip) for each document.

    ``piece_ids`` are those of the SentencePiece model for the whole text.
    ``round_trip`` says that decoding them gave the text again, byte for byte.
    A null or empty text has no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for i, j, texts in text_blocks(batch.column("text"), BLOCK):
                ids, count = codec.encode(texts)
                back = codec.decode(ids, count)
                size = np.diff(texts.bounds)
                same = np.diff(back.bounds) == size
                if same.all():
                    wrong = texts.sums(back.data != texts.data) > 0
                else:
                    wrong = np.array([not np.array_equal(texts.data[a:b], back.data[c:d]) for a, b, c, d in zip(texts.bounds, texts.bounds[1:], back.bounds, back.bounds[1:])])
                offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(count), pa.array(~wrong)],
                    ["doc_id", "piece_ids", "n_pieces", "round_trip"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from rows with ``doc_id`` and ``piece_ids``; null or no pieces give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            lists = batch.column("piece_ids")
            count = np.array(lists.value_lengths().fill_null(0), np.int64)
            back = codec.decode(np.array(lists.flatten(), np.int64), count)
            raw = back.data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(back.bounds, back.bounds[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "piece_ids").mapInArrow(run, "doc_id long, text string")

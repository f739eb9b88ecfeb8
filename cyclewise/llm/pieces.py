"""SentencePiece encoding and decoding with a table of distinct marked words.

The library writes a space as the marker ``▁``.  When no piece of the model
has a marker or a line end behind another character, a text falls apart at
them, and each part is segmented on its own.  So every distinct part is
segmented once, and its ids are joined back by position.

Defined results: a null text counts as empty and has no ids; texts of any
length are encoded whole; repeated rows give repeated results.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKER = "▁"
PARTS = re.compile(f"{MARKER}+[^{MARKER}\n]*|[^{MARKER}\n]+|\n+")
#: Distinct parts that a task keeps; the table starts anew beyond that.
TABLE = 400_000


class Encoder:
    """Ids of texts, as packed 32-bit integers, from the table of distinct parts."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocabulary = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.separable = not any(MARKER in p.lstrip(MARKER) or "\n" in p for p in vocabulary)
        # A line end shields a part from the marker that the library puts in front of a text.
        self.shield = len(self.model.encode("\n"))
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.separable:
            return [np.array(ids, "<i4").tobytes() for ids in self.model.encode(texts, num_threads=1)]
        out = []
        for text in texts:
            parts = PARTS.findall(MARKER + text.replace(" ", MARKER)) if text else []
            new = [p for p in dict.fromkeys(parts) if p not in self.table]
            if len(self.table) + len(new) > TABLE:
                self.table, new = {}, list(dict.fromkeys(parts))
            for part, ids in zip(new, self.model.encode(["\n" + p for p in new], num_threads=1) if new else []):
                self.table[part] = np.array(ids[self.shield :], "<i4").tobytes()
            out.append(b"".join(map(self.table.__getitem__, parts)))
        return out

    def decode(self, packed: list[bytes]) -> list[str]:
        return self.model.decode([np.frombuffer(x, "<i4").tolist() for x in packed], num_threads=1) if packed else []


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the piece ``ids`` of each whole text, and the text ``decoded`` from them.

    ``model_file`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model_file)
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                packed = encoder.encode(batch.column(1).fill_null("").to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), ids, pa.array(encoder.decode(packed), pa.string())], ["doc_id", "ids", "decoded"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")

"""Byte-level BPE encoding and decoding as a stream with bounded lookahead.

How a text begins to split into tokens depends on its first bytes only.  The
merge list says how many: a token can be lost to a merge with its right
neighbour, which can be lost to an earlier merge with the next one, and so
on, but the ranks along such a chain only fall.  One pass over the merges finds
the longest chain in bytes (``lookahead``).  So a token is final once that many
bytes from its start on are known.  Long pieces go through a window of twice the
lookahead, and each distinct window or word is merged once per table.

Decoding is a byte-to-text state machine that takes ids in any portions and
keeps no more than an unfinished character.

Defined results: a null text counts as empty and has no ids; texts of any
length are encoded whole; repeated rows give repeated results; bytes that are
no UTF-8 decode to the replacement character.  Special tokens written out in a
text become their own id, unless ``specials`` is false.  Characters that are newer than the
library's Unicode tables may be split from their neighbours differently.
"""

from __future__ import annotations

import codecs
import json
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cyclewise.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How byte-level BPE splits a text before merging; ``{s}`` is any Unicode white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{s}\p{{L}}\p{{N}}]+|[{s}]+(?![^{s}])|[{s}]+"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters that are split at a time.
STRETCH = 1 << 15
#: Pieces whose ids a task keeps; the table starts anew beyond that.
TABLE = 400_000
NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the file; unprintable bytes are written from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes from a token's start on decide that token, whatever follows.

    ``seen[t]`` is that number for token ``t`` after the merges so far.  A
    merge needs its left part to be there and its right part to be there behind
    it; afterwards the left part is only still there if the merge did not happen.
    """
    seen: dict[str, int] = {}
    for left, right in merges:
        both = max(seen.get(left, 1), len(left) + seen.get(right, 1))
        seen[left] = both
        seen[left + right] = max(both, seen.get(left + right, 0))
    return max(seen.values(), default=1)


class Table(dict):
    """Results of ``make`` by argument; emptied when it holds ``TABLE`` of them."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= TABLE:
            self.clear()
        self[key] = made = self.make(key)
        return made


class Codec:
    """Encoder and decoder for one file in the format of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str, specials: bool = True):
        import regex

        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        byte = byte_characters()
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes_of = {n: bytes(byte[c] for c in token) for token, n in ids.items() if token not in added}
        self.bytes_of |= {n: token.encode() for token, n in added.items()}
        self.first = [ids[c] for c, _ in sorted(byte.items(), key=lambda pair: pair[1])]
        self.rank = {(ids[a], ids[b]): k for k, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.table = Table(lambda piece: b"".join(self.stream(piece.encode())))
        # A long run of one character fills window after window with the same bytes.
        self.window = lru_cache(1024)(self._window)
        self.added = added if specials else {}
        self.pieces = regex.compile(SPLIT.format(s=SPACE)).findall
        self.cut = regex.compile(f"(?<=[^{SPACE}])[{SPACE}]").search
        # Without special tokens the empty choice would match anywhere; this one never does.
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)").finditer

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data`` on its own: the merge of lowest rank goes first, the leftmost among equals."""
        ids = [self.first[b] for b in data]
        ranks = [self.rank.get(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            k = ranks.index(least)
            ids[k : k + 2] = [self.merged[least]]
            del ranks[k]
            if k:
                ranks[k - 1] = self.rank.get((ids[k - 1], ids[k]), NEVER)
            if k < len(ranks):
                ranks[k] = self.rank.get((ids[k], ids[k + 1]), NEVER)
        return ids

    def _window(self, data: bytes) -> tuple[bytes, int]:
        """Ids that stay whatever follows ``data``, and how many bytes they cover."""
        done, stable = 0, []
        for token in self.merge(data):
            if done + self.lookahead > len(data):
                break
            stable.append(token)
            done += len(self.bytes_of[token])
        return np.array(stable, "<u4").tobytes(), done

    def stream(self, data: bytes) -> Iterator[bytes]:
        """Packed ids of one piece, each portion emitted once no later byte can change it."""
        at, size = 0, 2 * self.lookahead
        while at + size < len(data):
            ids, done = self.window(data[at : at + size])
            yield ids
            at += done
        yield np.array(self.merge(data[at:]), "<u4").tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            # A new piece always begins at white space behind another character.
            end = self.cut(text, at + STRETCH)
            end = end.start() if end else len(text)
            yield b"".join(map(self.table.__getitem__, self.pieces(text[at:end])))
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of a text, in portions, in order."""
        at = 0
        for found in self.special(text):
            yield from self._plain(text[at : found.start()])
            yield np.array([self.added[found[0]]], "<u4").tobytes()
            at = found.end()
        yield from self._plain(text[at:])

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, a stretch at a time."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.bytes_of.__getitem__
        text = [machine.decode(b"".join(map(token, np.frombuffer(ids[k : k + 4 * STRETCH], "<u4").tolist()))) for k in range(0, len(ids), 4 * STRETCH)]
        return "".join([*text, machine.decode(b"", final=True)])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, specials: bool = True) -> DataFrame:
    """``doc_id``, the ids of each whole text as packed ``tokens``, and the text ``decoded`` from them.

    ``tokens`` are little-endian unsigned 32-bit ids.  ``tokenizer_file`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_file, specials)
        for batch in slices(batches, 1):
            tokens = [b"".join(codec.encode(text or "")) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array(map(codec.decode, tokens), pa.string())],
                ["doc_id", "tokens", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens binary, decoded string")

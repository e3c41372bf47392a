"""SentencePiece BPE encoding by prefixes, and decoding.

Byte-pair encoding gives each prefix of a text exactly one last token. A token that
ends at some position is that last token if it may follow the last token of the
prefix before it: the two together must encode to just these two. So one pass over
the vocabulary matches that end at each position (found by an Aho-Corasick automaton)
fills a table of last tokens, and the ids are read from the table backwards. The work
grows with the length of the text, whatever the order of the merges.

The vocabulary never joins what precedes a space with the space, so a text is encoded
in chunks that start at spaces, and each worker keeps the ids of the chunks it has seen.

Missing texts count as empty: no ids, and an empty decoded text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from adstar.llm.words import WordTable, in_slices

SPACE = "▁"
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCodec:
    """Encodes as the model's own library does, without begin and end ids, and decodes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i) for i in usable}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces.values()):
            raise ValueError("the vocabulary has pieces that go on after a space or line end")
        self.turn = {piece: -model.get_score(i) for i, piece in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.names = [str(i) for i in range(model.get_piece_size())]
        self.changed: dict[str, str] = {}  # chunks that don't decode to themselves
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            if self._split(piece):
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.follows: dict[tuple[int, int], bool] = {}
        self.chunks = WordTable(self._chunk)

    def _split(self, piece: str) -> bool:
        """Note which two pieces merge last into ``piece``; false if merging never makes it."""
        parts, merge = list(piece), None
        while len(parts) > 1:
            turns = [(self.turn[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.turn]
            if not turns:
                return False
            k = min(turns)[1]
            merge = (parts[k], parts[k + 1])
            parts[k:k + 2] = ["".join(merge)]
        self.halves[piece] = merge
        return True

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        Their merges are undone from the last to the first. At each moment the two
        parts that meet must not have a merge of their own whose turn comes before
        the merge that took one of them away. On equal turns the leftmost merge wins.
        """
        known = self._stay_apart(self.pieces[left], self.pieces[right])
        if len(self.follows) >= 500_000:
            self.follows.clear()
        self.follows[left, right] = known
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        turn, halves = self.turn, self.halves
        taken, right_taken = float("inf"), False
        while True:
            joined = turn.get(left + right)
            if joined is not None and (joined < taken or joined == taken and right_taken):
                return False
            left_made = turn[left] if len(left) > 1 else -1
            right_made = turn[right] if len(right) > 1 else -1
            if left_made < 0 and right_made < 0:
                return True
            right_taken = right_made >= left_made
            if right_taken:
                taken, right = right_made, halves[right][0]
            else:
                taken, left = left_made, halves[left][1]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a text that has no space after its first other character."""
        last = [-1] * (len(chunk) + 1)  # last token of the prefix of each length; -1: none, or a character as bytes
        start = list(range(-1, len(chunk)))  # where that token begins
        follows, may_follow = self.follows, self.may_follow
        for at, (token, length) in self.automaton.iter(chunk):
            if last[at + 1] < 0:
                before = last[at + 1 - length]
                apart = before < 0 or follows.get((before, token))
                if apart is None:
                    apart = may_follow(before, token)
                if apart:
                    last[at + 1], start[at + 1] = token, at + 1 - length
        found: list[int] = []
        at = len(chunk)
        while at:
            if last[at] < 0:
                found.extend(self.bytes[b] for b in reversed(chunk[at - 1].encode("utf-8", "replace")))
            else:
                found.append(last[at])
            at = start[at]
        return found[::-1]

    def decode_ids(self, ids: list[int]) -> str:
        """Text of the ids with its spaces still marked; runs of byte ids are read as UTF-8."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids])
        return b"".join([self.pieces[i].encode() if i in self.pieces else bytes([self.byte_of[i]])
                         for i in ids]).decode("utf-8", "replace")

    def _chunk(self, chunk: str) -> str:
        """The chunk's ids joined by commas; a chunk that decodes to another text is noted."""
        ids = self.encode_chunk(chunk)
        if (decoded := self.decode_ids(ids)) != chunk:
            self.changed[chunk] = decoded
        return ",".join([self.names[i] for i in ids])

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the text that they decode to."""
        if not text:
            return 0, "", ""
        chunks = _CHUNKS.findall(SPACE + text.replace(" ", SPACE))
        ids = ",".join(map(self.chunks.__getitem__, chunks))
        decoded = "".join([self.changed.get(c, c) for c in chunks] if self.changed else chunks)
        return ids.count(",") + 1, ids, decoded.replace(SPACE, " ").removeprefix(" ")

    def encode(self, text: str | None) -> list[int]:
        ids = self.digest(text)[1]
        return [int(i) for i in ids.split(",")] if ids else []

    def decode(self, ids: list[int]) -> str:
        return self.decode_ids(ids).replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec for each model and worker."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column, n_tokens, ids_text, decoded`` of every whole text; ids as decimals joined by commas."""
    def run(batches):
        pieces = codec(path)
        for batch in in_slices(batches):
            found = [pieces.digest(t) for t in batch["text"]]
            yield pd.DataFrame({id_column: batch[id_column], "n_tokens": [f[0] for f in found],
                                "ids_text": [f[1] for f in found], "decoded": [f[2] for f in found]})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInPandas(
        run, f"`{id_column}` {kind}, n_tokens long, ids_text string, decoded string")


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, restored``: ids of every whole text, and whether decoding them restores it."""
    def run(batches):
        pieces = codec(path)
        for batch in in_slices(batches):
            found = [pieces.digest(t) for t in batch["text"]]
            ids = [np.array(f[1].split(","), np.int32) if f[0] else np.zeros(0, np.int32) for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [f[0] for f in found], "ids": ids,
                                "restored": [f[2] == t for f, t in zip(found, batch["text"])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids array<int>, restored boolean")

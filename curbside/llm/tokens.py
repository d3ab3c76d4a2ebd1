"""SentencePiece BPE encoding by a prefix table, and decoding.

A BPE encoding has two properties that make it computable from left to right:
the encoding of a text's prefix ends in one certain token, and two tokens can
stand side by side exactly if merging would not join them across their border.
So for each prefix the table keeps that last token: of the pieces that end
there, the one that is compatible with the last token of the prefix before it.
Reading the table backwards gives the ids.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from curbside.llm.arrow import map_rows, text_bytes

SPACE = "▁"
NEVER = float("inf")


class PieceEncoder:
    """Encodes text with a SentencePiece BPE model that has byte fallback and plain normalisation.

    Words are encoded once and remembered (a bounded number of them); no piece reaches over the start of
    a word, so words are independent of one another.
    """

    def __init__(self, model_bytes: bytes, remembered: int = 1 << 17):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(model_bytes)
        if model.trainer_spec.model_type != model.trainer_spec.BPE or model.normalizer_spec.name != "identity":
            raise ValueError("only BPE models without text normalisation are supported")
        kinds = model.SentencePiece
        pieces = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        if any(SPACE in p.lstrip(SPACE) or (p.startswith(SPACE * 2) and p.strip(SPACE)) for _, p, _ in pieces):
            raise ValueError("a piece reaches over the start of a word")
        if {c for _, p, _ in pieces for c in p} - {p for _, p, _ in pieces}:
            raise ValueError("a character of a piece is no piece itself")
        self.ids = {p: i for i, p, _ in pieces}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        self.begin, self.end = ([i for i, p in enumerate(model.pieces) if p.piece == name] for name in ("<s>", "</s>"))
        self.rank = {p: -score for _, p, score in pieces}  # merges of lower rank come first
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted((p for _, p, _ in pieces if not p.startswith(SPACE * 2)), key=len):
            if len(piece) == 1 or self._learn_halves(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.word = lru_cache(remembered)(self._word)
        self.blanks = lru_cache(1 << 10)(self._blanks)

    def _learn_halves(self, piece: str) -> bool:
        """Remember the last merge that makes ``piece``; False if merging never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == NEVER:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.halves[piece] = (parts[0], parts[1])
        return True

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one edge of ``piece`` while it is merged, last first, with the rank of each one's merge."""
        out = [(piece, self.rank[piece] if len(piece) > 1 else -1.0)]
        while piece in self.halves:
            piece = self.halves[piece][side]
            out.append((piece, self.rank[piece] if len(piece) > 1 else -1.0))
        return out

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in these two pieces.

        Follow the parts that face each other at the border through time. If the two that face each other
        can merge, and that merge comes before the next merge that changes either, the border vanishes. Of
        equal merges the leftmost comes first.
        """
        ours, theirs = self._edge(left, 1)[::-1], self._edge(right, 0)[::-1]
        i = j = 0
        while True:
            joint = self.rank.get(ours[i][0] + theirs[j][0], NEVER)
            next_left = ours[i + 1][1] if i + 1 < len(ours) else NEVER
            next_right = theirs[j + 1][1] if j + 1 < len(theirs) else NEVER
            if joint != NEVER and joint < next_left and joint <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> list[int]:
        """The ids of a text in which a space can only be the first character."""
        last: list[str | None] = [None] * len(word)  # the last token of each prefix
        for at, piece in self.automaton.iter(word):
            if last[at] is None:
                before = last[at - len(piece)] if at >= len(piece) else None
                if before is None or self.compatible(before, piece):
                    last[at] = piece
        ids: list[int] = []
        at = len(word) - 1
        while at >= 0:
            if piece := last[at]:
                ids.append(self.ids[piece])
                at -= len(piece)
            else:  # no piece has this character
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
                at -= 1
        return ids[::-1]

    def _blanks(self, n: int) -> list[int]:
        """The ids of ``n`` spaces that belong to no word. Their merges are equal in rank, so the leftmost goes first."""
        runs: list[int] = []
        for _ in range(n):
            runs.append(1)
            while len(runs) > 1 and SPACE * (runs[-2] + runs[-1]) in self.ids:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.ids[SPACE * r] for r in runs]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, with those of begin and end."""
        ids = list(self.begin)
        blank, space = 0, self.ids[SPACE]
        for word in text.replace(" ", SPACE).split(SPACE) if text else ():
            blank += 1
            if word:
                tokens = self.word(SPACE + word)
                own = tokens[0] == space
                if blank + own > 1:
                    ids += self.blanks(blank - 1 + own)
                    ids += tokens[own:]
                else:
                    ids += tokens
                blank = 0
        return ids + self.blanks(blank) + self.end


@lru_cache(maxsize=2)
def _tools(model_bytes: bytes) -> tuple[PieceEncoder, SentencePieceProcessor]:
    return PieceEncoder(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def encode_and_decode(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``ids`` (unsigned 32-bit little-endian, begin and end included) and the ``decoded`` text.

    ``model_file`` is read here and sent to the tasks, which need no such file. NULL text counts as empty and
    gives the ids of begin and end alone. Repeated rows give repeated rows; an empty table gives an empty
    result; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model_bytes = file.read()

    def convert(content: bytes) -> tuple[bytes, str]:
        encoder, processor = _tools(model_bytes)
        ids = encoder.encode(content.decode("utf-8", "replace"))
        return np.array(ids, dtype="<u4").tobytes(), processor.decode(ids)

    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(docs, text).alias("content"))
    return map_rows(texts, convert, "ids binary, decoded string").withColumnRenamed("id", doc_id)

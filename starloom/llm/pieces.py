"""The piece table of a public SentencePiece model file, and fast lookup of text spans in it."""

from __future__ import annotations

import os

import numpy as np

MODEL_FILE = "piece_bpe_32k.model"
MIX = np.uint64(0x9E3779B97F4A7C15)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_pieces(path: str) -> list[tuple[str, int, float]]:
    """(piece, id, score) of the ordinary pieces: no control, unknown, unused or byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), i, model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    ]


def span_keys(letters: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Keys of spans that are one letter longer than ``before``'s, by 64-bit mixing."""
    with np.errstate(over="ignore"):
        key = (letters.astype(np.uint64) + np.uint64(1)) * MIX
        return key if before is None else (before ^ (before >> np.uint64(29))) * MIX + key


def by_length(texts: list[str]):
    """(positions, letters) of the texts of each length; letters are code points, a row for each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == length)
        joined = "".join([texts[i] for i in own.tolist()])
        yield own, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


class PieceTable:
    """Finds many spans at once: positions in a fixed list of pieces, or -1."""

    SLOTS = 20

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        keys = np.zeros(len(pieces), np.uint64)
        for own, letters in by_length(pieces):
            key = None
            for letter in letters.T:
                key = span_keys(letter, key)
            keys[own] = key
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]
        if (self.sorted[1:] == self.sorted[:-1]).any():
            raise ValueError("two pieces have the same key")
        # the first sorted piece of each leading-bits bucket; a bucket seldom holds more than one or two
        self.first = np.searchsorted(self.sorted, np.arange(1 << self.SLOTS, dtype=np.uint64) << np.uint64(64 - self.SLOTS))
        sizes = np.diff(np.append(self.first, len(pieces)))
        self.most = int(sizes.max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.first[keys >> np.uint64(64 - self.SLOTS)]
        found = np.full(len(keys), -1)
        for step in range(self.most):
            here = np.minimum(at + step, len(self.sorted) - 1)
            found = np.where(self.sorted[here] == keys, self.order[here], found)
        return found

"""Byte-pair encoding with a SentencePiece vocabulary in vectorised merge rounds, and decoding.

The characters of many words lie end to end in one numpy array of symbols.  Each
round finds every word's best pair, merges all of that pair's uses in the word at
once, from the left, and closes the gaps.  Words without a pair left drop out, and
the rounds end when none is left.

The library merges one pair at a time: the best, and of equal ones the leftmost.
A round gives the same result unless a merge makes a new pair that is as good or
better; a word in which that happens gets only its leftmost merge in that round.

Each worker keeps the ids of the words it has met, so it merges each word once.
Nothing is shuffled, and a lost task only repeats its own texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyroute.llm.text import whole
from keyroute.session import reach_workers

SPACE = "▁"  # stands for a space in pieces
NO_PAIR = np.iinfo(np.int32).max
# Texts are encoded in groups that end with the text that takes them to this many characters.
GROUP_CHARS = 500_000
# A worker forgets its words beyond this many, which bounds the memory they take.
MAX_WORDS = 300_000


class PieceVocabulary:
    """Pieces, merges and byte pieces of a byte-pair model with byte fallback and no user-defined symbols."""

    def __init__(self, model_file: str):
        self.library = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        normal = {model.id_to_piece(i): i for i in ids
                  if i not in special and not model.is_byte(i) and not model.is_unused(i)}
        self.spelled = [b"" if model.is_control(i) else " ⁇ ".encode() if i in special
                        else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.spelled[i] = bytes([byte])
        self.opens_with_space = {i for piece, i in normal.items() if piece[0] == SPACE}

        # Symbols are piece ids, then characters that only occur inside pieces, then one for all others.
        self.n_pieces = len(ids)
        symbols = dict(normal)
        for char in sorted({c for piece in normal for c in piece} - normal.keys()):
            symbols[char] = self.n_pieces + len(symbols) - len(normal)
        self.base = self.n_pieces + len(symbols) - len(normal) + 1
        self.of_char = np.full(0x110000, self.base - 1, np.int64)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = symbol

        # Equal scores have equal ranks; the best rank is 0.
        scores = {piece: model.get_score(i) for piece, i in normal.items()}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted((symbols[piece[:k]] * self.base + symbols[piece[k:]], rank_of[scores[piece]], i)
                        for piece, i in normal.items() for k in range(1, len(piece))
                        if piece[:k] in symbols and piece[k:] in symbols)
        self.pairs, self.ranks, self.merged = np.array([*merges, (np.iinfo(np.int64).max, NO_PAIR, 0)], np.int64).T.copy()
        self.neighbours = np.unique([symbols[a] * self.base + symbols[b]
                                     for piece in normal for a, b in zip(piece, piece[1:])] + [-1])
        self.word = re.compile(self._word_pattern(scores))

    def _word_pattern(self, scores: dict[str, float]) -> str:
        """Matches parts of a text that no merge crosses: spaces with the characters after them.

        Spaces merge from the left if their pieces all have the same, lowest score.  If
        the longest such piece then needs no space beyond its own, longer runs begin with it.
        """
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            return r"(?s:.+)"
        runs = [piece for piece in scores if len(piece) > 1 and not piece.strip(SPACE)]
        longest = max(runs, key=len, default=SPACE)
        from_left = runs and {scores[piece] for piece in runs} == {min(scores.values())}
        first = ""
        if from_left and len(merge_rounds([longest], self)[0]) == 4:
            first = f"{SPACE}{{{len(longest)}}}(?={SPACE})|"
        return f"{first}{SPACE}*[^{SPACE}]+|{SPACE}+"

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the pairs in ``ranks`` and ``merged``; the last place where there is no such pair."""
        wanted = left * self.base + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)


def merge_rounds(words: list[str], vocabulary: PieceVocabulary) -> list[bytes]:
    """Ids of every word, as little-endian unsigned 32-bit numbers."""
    v = vocabulary
    chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    word_ends = np.cumsum([len(w) for w in words])
    symbols, place = v.of_char[chars], np.arange(len(chars))
    # No merge crosses two characters that no piece has side by side, so long words fall into short parts.
    beside = symbols[:-1] * v.base + symbols[1:]
    split = v.neighbours[np.minimum(np.searchsorted(v.neighbours, beside), len(v.neighbours) - 1)] != beside
    split[word_ends[:-1] - 1] = True
    part = np.concatenate(([0], np.cumsum(split)))
    pair = np.append(np.where(split, len(v.pairs) - 1, v.look_up(symbols[:-1], symbols[1:])), len(v.pairs) - 1)

    final = np.full(len(chars), -1, np.int64)  # the symbol that starts at each character
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sizes = np.diff(np.append(starts, len(part)))
        rank = v.ranks[pair]
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        over = best == NO_PAIR
        final[place[over]] = symbols[over]
        if over.any():
            symbols, place, part, pair, rank, best = (x[~over] for x in (symbols, place, part, pair, rank, best))
            if not len(symbols):
                break

        # Of neighbouring uses of the best pair, every second one from the left.
        uses = np.flatnonzero(rank == best)
        order = np.arange(len(uses))
        first = np.maximum.accumulate(np.where(np.diff(uses, prepend=-2) != 1, order, 0))
        uses = uses[(order - first) % 2 == 0]
        new = v.merged[pair[uses]]

        # The pairs that each merge makes while those to its right are still to come.
        left, right = np.maximum(uses - 1, 0), np.minimum(uses + 2, len(symbols) - 1)
        left_symbol = np.where(np.diff(uses, prepend=-3) == 2, np.roll(new, 1), symbols[left])
        made = np.minimum(
            np.where((part[left] == part[uses]) & (left < uses), v.ranks[v.look_up(left_symbol, new)], NO_PAIR),
            np.where((part[right] == part[uses]) & (right > uses + 1), v.ranks[v.look_up(new, symbols[right])], NO_PAIR))
        own = part[uses]
        careful = np.isin(own, own[made <= best[uses]])
        keep = ~careful | (np.diff(own, prepend=-1) != 0)
        uses, new = uses[keep], new[keep]

        symbols[uses] = new
        stays = np.ones(len(symbols), bool)
        stays[uses + 1] = False
        symbols, place, part, pair = (x[stays] for x in (symbols, place, part, pair))
        moved = uses - np.arange(len(uses))
        touched = np.zeros(len(symbols), bool)
        touched[moved] = touched[np.maximum(moved - 1, 0)] = True
        changed = np.flatnonzero(touched)
        after = np.minimum(changed + 1, len(symbols) - 1)
        joined = (part[after] == part[changed]) & (after > changed)
        pair[changed] = np.where(joined, v.look_up(symbols[changed], symbols[after]), len(v.pairs) - 1)

    return _with_bytes(final, chars, word_ends, v)


def _with_bytes(final: np.ndarray, chars: np.ndarray, word_ends: np.ndarray, v: PieceVocabulary) -> list[bytes]:
    """Packed ids by word, with characters outside the vocabulary written as their bytes."""
    found = np.flatnonzero(final >= 0)
    ids, ends = final[found], np.searchsorted(found, word_ends)
    unknown = np.flatnonzero(ids >= v.n_pieces)
    if len(unknown):
        spelled = [np.frombuffer(chr(c).encode(), np.uint8) for c in chars[found[unknown]].tolist()]
        extra = np.zeros(len(ids) + 1, np.int64)
        extra[unknown + 1] = [len(s) - 1 for s in spelled]
        extra = np.cumsum(extra)
        ids = np.repeat(ids, np.diff(extra) + 1)
        at = np.repeat(unknown + extra[unknown], [len(s) for s in spelled])
        within = np.concatenate([np.arange(len(s)) for s in spelled])
        ids[at + within] = v.byte_ids[np.concatenate(spelled)]
        ends = ends + extra[ends]
    packed, stops = ids.astype("<u4").tobytes(), (ends * 4).tolist()
    return [packed[a:b] for a, b in zip([0, *stops], stops)]


class PieceEncoder(PieceVocabulary):
    """Encodes and decodes whole texts, keeping the ids of words it has met."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        self.known: dict[str, bytes] = {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(self.word.findall(self.library.normalize(text)))
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._join(group)
                group, size = [], 0
        yield from self._join(group)

    def _join(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        new = list({word for words in group for word in words if word not in self.known})
        if new:
            self.known.update(zip(new, merge_rounds(new, self), strict=True))
        for words in group:
            yield b"".join((self.begin, *map(self.known.__getitem__, words), self.end))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self.opens_with_space else text


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """This worker's encoder, which keeps its words from task to task."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``.

    The ids are those of the whole text between begin and end ids, as little-endian
    unsigned 32-bit numbers.  A null text is empty and has just those two.  Repeated
    rows are each returned, an empty table gives none, and other columns are ignored.
    """
    reach_workers(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = piece_encoder(model_file).encode(t.as_py() for t in batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(packed, pa.binary())})

    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(coded: DataFrame, model_file: str) -> DataFrame:
    """What ``encode_texts`` returned, with the column ``decoded``: the text that the library makes of the ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [piece_encoder(model_file).decode(ids.as_py()) for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    id_type = coded.schema["doc_id"].dataType.simpleString()
    return coded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, decoded string")

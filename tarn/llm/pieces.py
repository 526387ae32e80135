"""Texts as the piece ids of a merge-type SentencePiece vocabulary, and back."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import prepare
from tarn.llm.words import slices

SPACE = "▁"
#: Behind the last symbol; no piece holds it.
END = "\n▁\n"
#: A private character, which no piece holds.
ALONE = "\ue000"
#: Words whose ids are kept; a full cache is emptied.
CACHED_WORDS = 200_000
#: Text handled at once, and rows decoded at once: the words of a text take many times its size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 500
#: The longest word that is kept, and merged together with others.
SHORT = 64
#: Numbers of symbols: code points, then longer pieces; and the place of what is no pair.
LETTERS = 0x110000
NUMBERS = 1 << 30
NONE = 1 << 30


def _words(pieces: Iterable[str]) -> re.Pattern:
    """What texts can be cut into without cutting a piece.

    Characters that pieces join, directly or through others, form a group, such as the letters of a script.  A piece
    reaches from one group into another at most with the spaces that open it.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        inner = piece.lstrip(SPACE)
        if SPACE in inner:
            return re.compile(".+", re.DOTALL)
        joined = set(inner).union(*(group[c] for c in set(inner) if c in group))
        group.update(dict.fromkeys(joined, joined) if len(inner) > 1 else {})
    classes = [re.escape("".join(sorted(x))) for x in {id(x): x for x in group.values()}.values()]
    return re.compile(f"{SPACE}*(?:{''.join(f'[{x}]+|' for x in classes)}[^{SPACE}{''.join(classes)}]+)|{SPACE}+")


class Merger:
    """Joins characters to pieces: of all adjacent pairs that form a piece, the best score goes first, then the leftmost."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_proto=content)
        every = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        order = {score: i for i, score in enumerate(sorted(set(map(model.get_score, self.ids.values())), reverse=True))}
        #: Place of each piece in the order of scores; the lower 32 bits are left for the place in the text.
        self.order = {piece: order[model.get_score(i)] << 32 for piece, i in self.ids.items()}
        self.bytes = [i for i in every if model.is_byte(i)]
        self.lead = model.encode(ALONE)
        # symbols as numbers: a character is its code point, a longer piece comes after all of them
        number = {piece: ord(piece) if len(piece) == 1 else LETTERS + i for piece, i in self.ids.items()}
        self.id_of = np.full(LETTERS + len(every), -1, np.int32)
        self.id_of[list(number.values())] = list(self.ids.values())
        pairs = sorted((number.get(left, ord(left[0])) * NUMBERS + number.get(right, ord(right[0])), self.order[piece] >> 32, number[piece])
                       for piece in self.ids for k in range(1, len(piece)) if (left := piece[:k]) and (right := piece[k:])
                       if (k == 1 or left in number) and (k == len(piece) - 1 or right in number))
        #: Both symbols of a pair, its place in the order of scores, and the symbol that it makes; last what is no pair.
        self.pairs, self.places, self.made = np.array([*pairs, (NUMBERS * NUMBERS, NONE, 0)], np.int64).T.copy()
        self.words = _words(self.ids)
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of normalized ``text``, from an agenda of adjacent pairs."""
        order = self.order.get
        symbols = list(text)
        agenda = [place | i for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (place := order(pair)) is not None]
        heapify(agenda)
        before, after = list(range(-1, len(text))), list(range(1, len(text) + 2))
        symbols.append(END)
        while agenda:
            best = heappop(agenda)
            left = best & 0xFFFFFFFF
            right = after[left]
            piece = symbols[left] + symbols[right]
            # one of the two may have joined another symbol since
            if not symbols[left] or order(piece) != best - left:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = far = after[right]
            before[far] = left
            if (place := order(piece + symbols[far])) is not None:
                heappush(agenda, place | left)
            if left and (place := order(symbols[before[left]] + piece)) is not None:
                heappush(agenda, place | before[left])
        out: list[int] = []
        for symbol in filter(None, symbols[:-1]):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif self.bytes:
                out += (self.bytes[b] for b in symbol.encode())
            elif not out or out[-1] != self.model.unk_id():
                out.append(self.model.unk_id())
        return out

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair of symbols, the last one where they form no piece."""
        both = left * NUMBERS + right
        at = np.searchsorted(self.pairs, both)
        return np.where(self.pairs[at] == both, at, len(self.pairs) - 1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of many short words at once: one agenda holds the pairs of all, and each turn takes the best one of every word."""
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        inside = np.append(word[1:] == word[:-1], False)
        pair = np.where(inside, self._pair(symbols, np.append(symbols[1:], 0)), len(self.pairs) - 1)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(self.places[pair] * len(pair) + np.arange(len(pair)), starts)
            open_ = best < NONE * len(pair)
            on = np.repeat(open_, np.diff(starts, append=len(pair)))
            done.append((word[~on], symbols[~on]))
            left = best[open_] % len(pair)
            symbols[left] = self.made[pair[left]]
            on[left + 1] = False
            left = (np.cumsum(on) - 1)[left]
            symbols, word, pair = symbols[on], word[on], pair[on]
            # the new symbols form pairs with both neighbours
            for at in (left, left[left > 0] - 1):
                after = np.minimum(at + 1, len(symbols) - 1)
                pair[at] = np.where((word[after] == word[at]) & (after > at), self._pair(symbols[at], symbols[after]), len(self.pairs) - 1)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        ids = self.id_of[symbols[np.argsort(word, kind="stable")]]
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers.  Words that are new to this process are merged, then compared with the library's own ids."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [self.words.findall(x) for x in self.model.normalize(texts)]
        new = [word for word in set(chain.from_iterable(split)) if word not in known]
        # characters that are no piece become bytes
        short = [word for word in new if len(word) <= SHORT and self.letters.issuperset(word)]
        known.update(zip(short, self.merge_words(short) if short else ()))
        known.update((word, array("i", self.merge(word)).tobytes()) for word in new if word not in known)
        for word, expected in zip(new, self.model.encode([ALONE + word for word in new], num_threads=1)):
            if known[word] != array("i", expected[len(self.lead):]).tobytes():
                raise ValueError(f"{word[:50]!r} has other ids than {expected[len(self.lead):][:20]}: the vocabulary isn't of the merge type, or has pieces of its own kind")
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > SHORT:
                del known[word]
        return out


@lru_cache(1)
def merger(content: bytes) -> Merger:
    """One for each Python process, whose tasks share the words seen."""
    return Merger(content)


def _content(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _with(docs: DataFrame, source: str, name: str, kind: str, run) -> DataFrame:
    """``docs`` with the column ``name``, which ``run`` makes of ``source`` given last."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()]
    return docs.select(*kept, F.col(f"`{source}`").alias("__source")).mapInArrow(run, docs.select(*kept, F.lit(None).cast(kind).alias(name)).schema)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` as ``ids``, equal to those of the sentencepiece library.

    ``model`` is a file that the caller can read; its content goes to the executors.  No begin or end ids are
    added.  Null and empty texts have no ids; equal rows stay separate, and an empty table stays empty.  A column
    named like ``ids`` is replaced.  Vocabularies of another type than merges fail with an error.
    """
    docs = prepare(docs)
    content = _content(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = merger(content.value)
        for rows, texts in slices(batches, "__source", SLICE_BYTES):
            found = own.encode([x.decode("utf-8", "replace") for x in texts])
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=[*rows.schema.names[:-1], ids])

    return _with(docs, text, ids, "array<int>", run)


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` made of the piece ids in ``ids``; null and empty lists give an empty text.

    A column named like ``text`` is replaced.
    """
    docs = prepare(docs)
    content = _content(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = merger(content.value).model.decode
        for rows in (batch.slice(i, SLICE_ROWS) for batch in batches for i in range(0, batch.num_rows, SLICE_ROWS)):
            lists = rows["__source"].fill_null([])
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string())], names=[*rows.schema.names[:-1], text])

    return _with(docs, ids, text, "string", run)

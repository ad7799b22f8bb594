"""Token ids of texts by a table of their distinct chunks.

A tokenizer never merges across certain places of a text: white space for word-level BPE, the
start of a run of spaces for SentencePiece models whose pieces hold the space marker only in
front. Texts are cut there, each distinct chunk is encoded once by the tokenizer's own library,
and the ids are joined back by position. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from refinery.llm.words import Words

#: Distinct chunks that one Python worker remembers between batches, at about 40 bytes each; it
#: forgets all when full.
REMEMBERED = 2_000_000
#: Distinct plain words whose merges it remembers as Python objects.
REMEMBERED_WORDS = 300_000
_MARK = "▁"
#: Letters of ASCII and Latin-1, which every Unicode version lower-cases and composes alike, with
#: at most one full stop or comma after them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


#: How byte-level vocabularies write the bytes that have no visible Latin-1 character.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class MarkedWords(Words):
    """Chunks of a space run and what follows it up to the next one; together they are the text.

    The first space of a chunk is left out, since encoding a chunk alone puts a marker there. A
    text's first chunk has none to leave out. A space after a literal marker character begins no
    chunk: the two could share a piece.
    """

    def _split(self, body: np.ndarray, cut: np.ndarray) -> None:
        space = np.zeros(len(body) + 1, bool)
        space[1:] = body == 32
        begins = space[1:] & ~space[:-1]
        at = np.flatnonzero(begins)
        at = at[at >= 3]
        begins[at[(body[at - 3] == 0xE2) & (body[at - 2] == 0x96) & (body[at - 1] == 0x81)]] = False
        first = cut[:-1]
        starts = np.flatnonzero(begins | first)
        self.ends = np.append(starts[1:], len(body)) if len(starts) else starts
        self.bounds = np.searchsorted(starts, self.offsets)
        self.starts = starts + ~first[starts]


def packed(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class ChunkTable:
    """Encodes texts with one tokenizer; distinct chunks go to its library once."""

    split = Words

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known chunks, in order, and where in ``ids`` the ids of each are.
        self.known, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Each chunk's ids, packed."""
        raise NotImplementedError

    def look_up(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each distinct chunk's ids begin, and how many they are.

        ``hashes`` are those of the distinct chunks, in order, and ``first`` a place of each in ``words``.
        """
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            at, new = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        if len(new):
            parts = self.encode_chunks(words.take(first[new]))
            size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            begins = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(parts), np.uint32)])
            self.begins, self.sizes = np.insert(self.begins, at[new], begins), np.insert(self.sizes, at[new], size)
            self.known = np.insert(self.known, at[new], hashes[new])
            at = np.searchsorted(self.known, hashes)
        return self.begins[at], self.sizes[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin and end in it."""
        words = self.split(texts)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        begins, sizes = self.look_up(words, hashes, first)
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(begins[which] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[words.bounds]


class WordBpe(ChunkTable):
    """A ``tokenizers`` file whose pre-tokens end at white space, special tokens included."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.letters: dict[str, bytes] = {}
        probe = "A b\nÇa\tstehtß."
        if self._ids([probe]) != [sum(self._ids(probe.split()), [])]:
            raise ValueError(f"{path}: white space is part of its tokens, so words can't be encoded alone")
        # Whether a plain word is lower-cased and merged apart from the mark after it.
        self.merges_alone = self._ids(["Çaß.", "AB,"]) == [self._merge("çaß") + self._merge("."), self._merge("ab") + self._merge(",")]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int]:
        """The library's merges alone, without its normalizer and splitter, for a word that needs neither."""
        return [x.id for x in self.library.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]

    def _plain(self, word: str) -> bytes:
        found = self.letters.get(word)
        if found is None:
            if len(self.letters) >= REMEMBERED_WORDS:
                self.letters.clear()
            found = self.letters[word] = packed(self._merge(word))
        return found

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        texts = [c.decode() for c in chunks]
        plain = [_PLAIN.fullmatch(t) if self.merges_alone else None for t in texts]
        rest = iter(self._ids([t for t, m in zip(texts, plain, strict=True) if not m]))
        return [self._plain(m[1].lower()) + (self._plain(m[2]) if m[2] else b"") if m else packed(next(rest)) for m in plain]

    def vocabulary(self) -> list[str]:
        """The text of every vocabulary entry."""
        from tokenizers.decoders import ByteLevel

        end = self.library.model.end_of_word_suffix or ""
        return [ByteLevel().decode([x.removesuffix(end)]) for x in self.library.get_vocab()]


class Pieces(ChunkTable):
    """A ``sentencepiece`` model whose pieces hold the space marker only in front."""

    split = MarkedWords

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(_MARK in p.lstrip(_MARK) for p in pieces) or self.library.encode("a  b c", out_type=str) != ["▁a", _MARK, "▁b", "▁c"]:
            raise ValueError(f"{path}: its pieces cross space markers, so words can't be encoded alone")

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        found = self.library.encode([c.decode() for c in chunks], num_threads=1)
        # An empty chunk is one space that ends a text; the library encodes an empty text as nothing.
        return [packed(x if c else [self.library.piece_to_id(_MARK)]) for c, x in zip(chunks, found, strict=True)]

    def vocabulary(self) -> list[str]:
        return [self.library.id_to_piece(i).replace(_MARK, "", 1) for i in range(self.library.get_piece_size())]


@lru_cache(maxsize=2)
def chunk_table(path: str) -> ChunkTable:
    """The table for a tokenizer file, kept for the life of the Python worker."""
    return Pieces(path) if path.endswith(".model") else WordBpe(path)

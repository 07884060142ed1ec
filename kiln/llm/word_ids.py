"""Token ids of texts by way of their words, each encoded once.

Tokenizers cut a text before the spaces that follow a word, so the ids of a text are those
of its words put together.  A worker remembers the words it has met, also between tasks.
"""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Callable
from itertools import chain
from types import ModuleType

KNOWN_WORDS = 400_000  # after so many new words, a worker forgets those that it hasn't met again since the last time
LONG_WORD = 100  # letters; a longer word counts as several


def byte_letters() -> str:
    """The letter by which byte-level tokenizers spell each byte: its own, or the next from U+0100 on if it has none."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


LETTERS = byte_letters()


def kept_in_worker(name: str, make: Callable):
    """What ``make`` returns, made once in each Python worker and kept for its later tasks."""
    kept = sys.modules.setdefault("kiln_kept_in_worker", ModuleType("kiln_kept_in_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteTokens:
    """A byte-level BPE tokenizer that takes a space and the letters after it as one piece.

    With ``special`` false, the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special

    def encode(self, texts: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of the words, each with a space before it."""
        tokens, mixed = self.tokenizer.model.tokenize, [w for w in words if not w.isalpha()]
        others = iter(self.encode([" " + w for w in mixed]))
        return [
            packed([t.id for t in tokens((" " + w).encode().decode("latin-1").translate(LETTERS))]) if w.isalpha() else next(others)
            for w in words
        ]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        code = {c: b for b, c in enumerate(LETTERS)}
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return [bytes(code[c] for c in t) if t and all(c in code for c in t) else (t or "").encode() for t in tokens]


class PieceTokens:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts: list[str]) -> list[bytes]:
        return list(map(packed, self.model.encode(texts, num_threads=1)))

    encode_words = encode

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.piece_size())]
        return [bytes.fromhex(p[3:5]) if single else p.replace("\u2581", " ").encode() for p, single in pieces]


class WordIds(dict):
    """Ids of words with a space before them, as little-endian 32-bit numbers.

    None stands for a word whose ids depend on the text around it: the empty one (two
    spaces, or one at the end) and those that begin with white space.  ``encode_words`` may
    give None as well.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes | None]], most: int = KNOWN_WORDS):
        self.encode_words, self.most, self.size, self.older = encode_words, most, 0, {}

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that all words of ``texts`` are known."""
        if self.size > self.most:
            self.older, self.size = dict(self), 0
            self.clear()
        missing = [w for w in set(chain.from_iterable(texts)) if w not in self]
        self.size += sum(1 + len(w) // LONG_WORD for w in missing)
        new = [w for w in missing if w not in self.older]
        self.update((w, self.older.pop(w)) for w in missing if w in self.older)
        plain = [w for w in new if w and not w[0].isspace()]
        self.update(dict.fromkeys(new))
        self.update(zip(plain, self.encode_words(plain), strict=True))

    def of(self, words: list[str]) -> bytes | None:
        """Ids of the words in a row, None if they can't be put together."""
        found = list(map(self.__getitem__, words))
        return None if None in found else b"".join(found)

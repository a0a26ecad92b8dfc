"""Token ids of whole texts, each distinct word encoded once per worker.

For a tokenizer that drops white space and never joins characters across it,
the ids of a text are the ids of its words, one after another.  Splitting at
ASCII white space first and remembering the packed ids of words seen before
is about ten times faster than encoding each text anew, with the same ids.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words and word pieces a worker remembers, about 200 bytes each.
MAX_KNOWN = 800_000

# Words of these characters only can be lower-cased and cut without Unicode tables; "<" may begin a special token.
_LATIN = re.compile("[\x21-;=-~À-ÖØ-öø-ÿ]+")
_LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (chr(256 + i) for i in range(256))
    return [chr(b) if b in own else next(rest) for b in range(256)]


_BYTES = dict(enumerate(_byte_characters()))


class _Pieces(dict):
    """Packed ids of a piece that the tokenizer doesn't cut further."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
        packed = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        if len(self) < MAX_KNOWN:
            self[piece] = packed
        return packed


class WordIds(dict):
    """Packed unsigned 32-bit ids by UTF-8 word; ``encode`` joins those of a text.

    The short way is taken for words of ASCII and Latin-1 letters only; every
    other word goes through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = _Pieces(self.tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LATIN.fullmatch(text):
            packed = b"".join(map(self.pieces.__getitem__, _LATIN_PIECES.findall(text.lower())))
        else:
            packed = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < MAX_KNOWN:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


def cuts_at_white_space(definition: str) -> bool:
    """Whether the tokenizer gives the same ids word by word, on a text of mixed words."""
    tokenizer, words = Tokenizer.from_str(definition), WordIds(definition)
    text = " It's naïve,  they'll\tpay 12.50€ (ÉTÉ)\n\n日本 語 don't--stop now " + unicodedata.normalize("NFD", "déjà")
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() == words.encode(text)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The word table of a tokenizer definition, kept while the worker lives."""
    return WordIds(definition)

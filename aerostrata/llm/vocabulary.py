"""Byte-pair vocabularies: splitting texts into words and the merge rules.

A vocabulary file is the JSON of the ``tokenizers`` library. Its text is read
on the driver and travels with the task, so executors need no local copy.
Two families are known: byte-level vocabularies that keep white space, and
lower-casing ones that mark the end of a word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import regex

# White space, letters and numbers among the first 256 code points; texts
# within them take the faster standard-library patterns.
LATIN = {"s": r"\t-\r \x85\xa0", "L": r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
         "N": r"0-9\xb2\xb3\xb9\xbc-\xbe"}
UNICODE = {"s": r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000",
           "L": r"[\p{L}--[<newer>]]", "N": r"[\p{N}--[<newer>]]"}
# Vocabularies are defined with the letters and numbers of Unicode 16; these came later.
NEWER = """558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d
107bb-107bf 10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f
12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20
18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96
1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f
2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f"""
# Combining marks that came after Unicode 9, whose rules of composition apply: they neither
# change places with other marks nor join a letter.
NEWER_MARKS = """7fd 898-89f 8ca-8d3 9fe c3c d3b-d3c eba 1715 1abf-1ace 1df6-1dfa a82c 10d24-10d27
10eab-10eac 10efd-10eff 10f46-10f50 10f82-10f85 11070 1133b 1145e 11839-1183a 11930 1193d-1193e 11943
119e0 11a34 11a47 11a99 11d42 11d44-11d45 11d97 11f41-11f42 16ff0-16ff1 1e08f 1e130-1e136 1e2ae
1e2ec-1e2ef 1e4ec-1e4ef"""
# Capitals that Python's own tables don't know yet, and their small letters.
NEWER_CAPITALS = {0x1c89: 0x1c8a, 0xa7cb: 0x264, 0xa7cc: 0xa7cd, 0xa7ce: 0xa7cf, 0xa7d2: 0xa7d3,
                  0xa7d4: 0xa7d5, 0xa7da: 0xa7db, 0xa7dc: 0x19b,
                  **{c: c + 0x20 for c in range(0x10d50, 0x10d66)},
                  **{c: c + 0x1b for c in range(0x16ea0, 0x16eb9)}}
CONTRACTION = "'(?:[stmd]|re|ve|ll)"
# Stands for the end-of-word suffix; no byte is written with this character.
WORD_END = "\n"
# Stands before the first token of a word; above every token id.
START = (1 << 17) - 1


def _ranges(listed: str) -> str:
    """Hexadecimal code points and ranges as the inside of a character class."""
    return "".join(re.sub("[0-9a-f]+", lambda m: rf"\U{int(m[0], 16):08x}", listed).split())


def _patterns(template: str):
    fill = lambda names: re.sub(r"<(\w)>", lambda m: names[m[1]], template)
    return re.compile(fill(LATIN)), regex.compile(
        fill(UNICODE).replace("<newer>", _ranges(NEWER)), regex.V1)


_NEWER_MARKS = re.compile(f"([{_ranges(NEWER_MARKS)}])")
_NEWER_CAPITALS = re.compile("[%s]" % "".join(map(chr, NEWER_CAPITALS)))


def composed(text: str) -> str:
    """The text with letters and marks composed (NFC) as of Unicode 9."""
    if unicodedata.is_normalized("NFC", text) and not _NEWER_MARKS.search(text):
        return text
    return "".join(unicodedata.normalize("NFC", part) for part in _NEWER_MARKS.split(text))


def lowered(text: str) -> str:
    """Every letter in lower case by itself, wherever it stands in a word."""
    text = text.replace("Σ", "σ")
    if _NEWER_CAPITALS.search(text):
        text = text.translate(NEWER_CAPITALS)
    return text.lower()


SPACED = _patterns(CONTRACTION + "| ?[<L>]+| ?[<N>]+| ?[^<s><L><N>]+|[<s>]+(?![^<s>])|[<s>]+")
LOWERED = _patterns(CONTRACTION + "|[<L>]+|[<N>]|[^<s><L><N>]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: printable Latin-1
    bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Vocabulary:
    """Words, tokens and merge rules of one vocabulary file."""

    def __init__(self, source: str):
        data = json.loads(source)
        model = data["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.lowered = bool(suffix)
        own = (lambda t: t.replace(suffix, WORD_END)) if suffix else (lambda t: t)
        self.names = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.ids = {own(t): i for t, i in model["vocab"].items()}
        self.texts = {i: t for t, i in self.ids.items()}
        self.ranks = {(own(a), own(b)): k for k, (a, b) in enumerate(model["merges"])}
        self._special = re.compile("(%s)" % "|".join(map(re.escape, self.special)))
        self._letters = str.maketrans(byte_letters())
        self.compatible = Pairs(self)
        self.matches = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.matches.add_word(text, (i, len(text)))
        self.matches.make_automaton()

    def parts(self, text: str) -> list[str]:
        """Ordinary text at even places, special strings at odd ones."""
        return self._special.split(text) if "<|" in text else [text]

    def words(self, text: str) -> list[str]:
        """The words of ordinary text; merges never cross them."""
        if self.lowered:
            text = text.lower() if text.isascii() else lowered(composed(text))
        latin, full = LOWERED if self.lowered else SPACED
        try:
            text.isascii() or text.encode("latin-1")
        except UnicodeEncodeError:
            return full.findall(text)
        return latin.findall(text)

    def spelled(self, word: str) -> str:
        """A word in the letters that the tokens are written in."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
        return letters + WORD_END if self.lowered else letters

    def merged(self, letters: str) -> list[str]:
        """Apply the merge rules one by one, lowest rank first."""
        units = list(letters)
        if len(units) > 1 and units[-1] == WORD_END:
            units[-2:] = [units[-2] + WORD_END]
        while len(units) > 1:
            rank, k = min((self.ranks.get(pair, len(self.ranks)), k)
                          for k, pair in enumerate(zip(units, units[1:])))
            if rank == len(self.ranks):
                break
            units[k:k + 2] = [units[k] + units[k + 1]]
        return units


class Pairs(dict):
    """The pair-compatibility table, filled as pairs come up. The entry of
    ``left << 17 | right`` tells whether merging the two tokens' joint text
    gives back just these two; with START on the left, whether the right
    token's text merges to that token. A sequence of tokens is the encoding of
    its text if all its neighbours are compatible."""

    def __init__(self, vocab: Vocabulary, most: int = 1_000_000):
        super().__init__()
        self.vocab, self.most = vocab, most

    def __missing__(self, pair: int) -> bool:
        left, right = pair >> 17, pair & START
        parts = [self.vocab.texts[i] for i in (left, right) if i != START]
        if len(self) >= self.most:
            self.clear()
        self[pair] = same = self.vocab.merged("".join(parts)) == parts
        return same


@lru_cache(maxsize=4)
def vocabulary(source: str) -> Vocabulary:
    """The parsed vocabulary, kept by each Python worker."""
    return Vocabulary(source)


class Remembered(dict):
    """Results by word, computed when first asked for. Frequent words stay
    known; memory is bounded because a full table starts afresh, and very long
    words are never kept."""

    def __init__(self, compute, most: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value

"""Byte-pair encoding with word ends, read from a ``tokenizers`` JSON file.

White space never takes part in a token of such a vocabulary, so a text's ids
are those of its white-space separated chunks, one after another.  Chunks
repeat a lot: each worker keeps the ids of those it has met, up to a bounded
number, and only new ones go through normalization, splitting and merging."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
import tokenizers

#: Chunks a worker remembers, about 200 bytes each.
REMEMBERED = 400_000
_END = b"\n"  # never inside a chunk: marks the end of a word
_CUT = b"\xff" * 4  # never the bytes of an id: parts the ids of chunks
# The vocabulary's word pattern spelled out for characters below U+0250, which
# the standard library matches much faster than Unicode categories.
_LETTERS, _DIGITS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_LATIN_WORDS = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\\s{_LETTERS}{_DIGITS}]+")
_BEYOND_LATIN = re.compile("[^\\x00-\\x1b\\x20-\u024f]")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str | None) -> str:
    """The JSON text of a tokenizer file, to be sent along with the tasks."""
    with open(path or default_tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """Ids of texts as the ``tokenizers`` library gives them without special
    tokens around the text."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.vocab = model["model"]["vocab"]
        self.merges = model["model"]["merges"]
        self.suffix = model["model"]["end_of_word_suffix"]
        self.library = tokenizers.Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.bytes_of = _byte_alphabet()
        self.memo: dict[bytes, bytes] = {}
        self.prepare()

    def prepare(self) -> None:
        def as_bytes(token: str) -> bytes:
            body = token.removesuffix(self.suffix)
            return bytes(self.bytes_of[c] for c in body) + _END * (body != token)

        self.ends_word = np.zeros(len(self.vocab) + len(self.special), bool)
        self.ends_word[[i for t, i in self.vocab.items() if t.endswith(self.suffix)]] = True
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", special_tokens={},
                                        mergeable_ranks={as_bytes(t): i for t, i in self.vocab.items()})

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids (little-endian unsigned 32-bit) of each single word."""
        ids = np.array(self.merger.encode_ordinary("\n".join([*words, ""])), "<u4")
        bounds = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(bounds, bounds[1:])]

    def odd_words(self, text: str) -> list[str]:
        """The words of a text in any script, cut by the library itself."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(self.bytes_of[c] for c in piece).decode() for piece, _ in pieces]

    def learn(self, chunks: list[bytes]) -> None:
        """Work out the ids of new chunks."""
        texts = [c.decode() for c in chunks]
        odd = [i for i, t in enumerate(texts)
               if "<|" in t or not t.isascii() and _BEYOND_LATIN.search(t) or not t.isprintable()]
        words, specials = [], {}
        for i in odd:
            for piece in self.specials.split(texts[i]):
                if piece in self.special:
                    specials[piece + "\n"] = np.array([self.special[piece]], "<u4").tobytes()
                    words.append(piece + "\n")
                else:
                    words += self.odd_words(piece)
            words.append("\n")
        left = set(odd)
        plain = [i for i in range(len(chunks)) if i not in left]
        words += _LATIN_WORDS.findall("\n".join([texts[i] for i in plain]).lower())
        known = list(set(words) - specials.keys() - {"\n"})
        ids = dict(zip(known, self.encode_words(known))) | specials | {"\n": _CUT}
        own = b"".join(map(ids.__getitem__, words)).split(_CUT)
        self.memo.update(zip([chunks[i] for i in odd + plain], own))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, little-endian unsigned 32-bit."""
        chunks = [t.split() for t in texts]
        new = set().union(*chunks) - self.memo.keys()
        if len(new) + len(self.memo) > REMEMBERED:
            self.memo.clear()
            new = set().union(*chunks)
        if new:
            self.learn(list(new))
        ids = self.memo.__getitem__
        return [b"".join(map(ids, c)) for c in chunks]


_KEPT: dict[tuple, WordBpe] = {}


def worker_encoder(kind: type, spec: str) -> WordBpe:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = (kind.__name__, hash(spec))
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = kind(spec)
    return _KEPT[key]


def text_groups(texts: list[bytes], limit: int = 2 << 20):
    """Consecutive texts in lists of about ``limit`` bytes."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group

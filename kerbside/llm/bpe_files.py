"""Vocabulary, merge list and special strings of a byte-pair tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import regex

# Pre-token pattern of byte-level BPE vocabularies: contractions, words, numbers, signs, white space.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Code points from Unicode 17 on that ``regex`` takes for letters or numbers, in ranges. The tokenizers
# library has the tables of Unicode 16, where they are neither.
NEWER_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD-\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DF1\U0001246F-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DFFF"
    r"\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U0003FC3F")


def pretoken_finder(pattern: str) -> Callable[[str], list[str]]:
    """Finds all pre-tokens of a text, with the letters and numbers that the tokenizers library knows."""
    plain = regex.compile(pattern)
    newer = re.compile(f"[{NEWER_LETTERS}]")
    for known in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(known, f"[{known}--[{NEWER_LETTERS}]]")
    careful = regex.compile(pattern, regex.V1)

    def find(text: str) -> list[str]:
        if text.isascii() or not newer.search(text):
            return plain.findall(text)
        return careful.findall(text)

    return find


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_letters() -> tuple[str, ...]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Bytes that print as one visible Latin-1 character stand for themselves;
    the others take the code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    others = {b: chr(256 + k) for k, b in enumerate(hidden)}
    return tuple(chr(b) if b in visible else others[b] for b in range(256))


@dataclass(frozen=True)
class BpeFile:
    vocab: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]
    word_end: str
    has_decoder: bool

    def special_splitter(self) -> regex.Pattern:
        """Splits a text at special strings, keeping them as parts of their own."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")"
                             if longest_first else r"((?!))")


def read_bpe_file(path: str) -> BpeFile:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair)
              for pair in model["merges"]]
    specials = {token["content"]: token["id"] for token in content["added_tokens"]}
    return BpeFile(model["vocab"], merges, specials,
                   model.get("end_of_word_suffix") or "", content.get("decoder") is not None)

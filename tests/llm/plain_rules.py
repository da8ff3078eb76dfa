"""Plain statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def source_divergences(rows: list[tuple], least: int) -> list[tuple]:
    """Ranks of ``rows`` (text, lang, source), with exact whole numbers of any size."""
    holders: dict = defaultdict(Counter)
    uses: dict = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term)
                 for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        uses[lang][source].update(terms)
        holders[lang].update(set(terms))
    found = []
    for lang, sources in uses.items():
        kept = [term for term, documents in holders[lang].items() if documents >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 2) // total for term in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        own = {source: shares(counts) for source, counts in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(apart(p[term], q[term]) for term in kept), other)
                     for other, q in own.items() if other != source]
            terms = [(-apart(p[term], whole[term]), term) for term in kept
                     if sources[source][term] and p[term] > whole[term]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, source, part, item, -value, rank)
                          for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def _byte_letters() -> dict[str, int]:
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def _groups(text: str, first: Tokenizer, second: SentencePieceProcessor) -> list[tuple[list, list]]:
    """Ids of both tokenizers up to each byte at which both end a token."""
    letters = _byte_letters()
    a = [(k, bytes(letters[letter] for letter in first.id_to_token(k)))
         for k in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k)
          else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text)]
    if not b"".join(part for _, part in a) == (" " + text).encode() == b"".join(part for _, part in b):
        return []
    groups: list[tuple[list, list]] = [([], [])]
    ahead = 0  # bytes that the first tokenizer's tokens are ahead
    while a or b:
        side, tokens, sign = (0, a, 1) if ahead <= 0 and a else (1, b, -1)
        name, part = tokens.pop(0)
        groups[-1][side].append(name)
        ahead += sign * len(part)
        if ahead == 0:
            groups.append(([], []))
    return groups[:-1]


def alignments(texts: list[str | None], byte_level: str, pieces: str) -> list[tuple]:
    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    every = [_groups(text, first, second) if text else [] for text in texts]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in every]
    documents = Counter(pair for own in links for pair in own)
    highest: dict[int, int] = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    found = []
    for k, (groups, own) in enumerate(zip(every, links)):
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((
            k, sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups),
            len(groups), own.total(),
            sum(uses for pair, uses in own.items() if documents[pair] == highest[pair[0]]),
            sum(uses * documents[pair] for pair, uses in own.items()),
            hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    return found

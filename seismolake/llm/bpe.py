"""Byte-pair encoding in numpy: vectorised word splitting and batched merge rounds.

A vocabulary file of the ``tokenizers`` format gives vocabulary and merges. Texts of plain
characters (ASCII and the letters of Latin-1) are split by array operations; every other
text, and one that may hold a special token, is split by the library's own normalizer and
pre-tokenizer. All pieces then go through the same merge rounds, each distinct piece once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from .textarrays import SPACE, byte_spans, gather, utf8

#: Distinct pieces a process remembers before it starts anew.
KNOWN_PIECES = 1_500_000

_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte: itself where it
    is printable, else the next free code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False).ids`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        model, letters = spec["model"], _byte_letters()
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: Vocabularies with word ends drop white space and case; the others keep every byte.
        self.by_word = bool(self.suffix)
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + self.suffix] for c in letters], np.int64)
        self.letter_bytes = {c: b for b, c in enumerate(letters)}
        self.width = max(vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int64), made
        names = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    # --- merge rounds -------------------------------------------------------------------

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces, given their bytes in a row and their lengths (all above 0),
        and the number of ids of each piece.

        Every round finds each piece's lowest-ranked adjacent pair and merges all places
        where it stands, from the left; pieces with no pair left drop out.
        """
        n = len(lengths)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.final[data[ends - 1]]
        owner = np.repeat(np.arange(n), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), _NONE)
            same = np.flatnonzero(owner[1:] == owner[:-1])
            keys = symbols[same] * self.width + symbols[same + 1]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            hit = self.pairs[at] == keys
            rank[same[hit]] = self.ranks[at[hit]]
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[begins, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            ready = lowest == _NONE
            done.append((owner[ready], symbols[ready]))
            places = np.flatnonzero((rank == lowest) & ~ready)
            # In a run of overlapping places (one symbol repeated) every second one merges.
            fresh = np.r_[True, np.diff(places) != 1] if len(places) else np.empty(0, bool)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run_start) % 2 == 0]
            symbols[places] = self.made[rank[places]]
            keep = ~ready
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners = np.concatenate([o for o, _ in done]) if done else np.empty(0, np.int64)
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else owners
        return ids.astype(np.int32), np.bincount(owners, minlength=n)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        ids, counts = self.merge(gather(data, starts, lengths), lengths)
        begins = np.cumsum(counts) - counts + len(self.ids)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return at, self.known[at] == hashes

    def pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece data[start:end] lie in ``self.ids``, and how many."""
        codes, distinct = pd.factorize(byte_spans(data).hashes(starts, ends))
        at, found = self._find(distinct)
        if not found.all():
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            if len(self.known) > KNOWN_PIECES:  # what is known now would be forgotten
                found[:] = False
            new = first[~found]
            self._learn(distinct[~found], data, starts[new], (ends - starts)[new])
            at, _ = self._find(distinct)
        return self.starts[at][codes], self.counts[at][codes]

    # --- splitting ----------------------------------------------------------------------

    def _plain(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts have only characters that the array rules below know."""
        after = np.r_[data[1:], np.uint8(0)]
        odd = (data < 32) & ~SPACE[data] | (data == 127) | (data >= 0xC0) & (data != 0xC3)
        odd |= (data == 0xC3) & ((after == 0x97) | (after == 0xB7))
        odd |= (data == ord("<")) & (after == ord("|"))  # how special tokens begin
        seen = np.r_[0, np.cumsum(odd)]
        return seen[offsets[1:]] == seen[offsets[:-1]]

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces: runs of letters, of digits (single digits in a
        vocabulary with word ends) and of other marks, and short English endings such as 's.
        Where white space counts, one blank belongs to the run behind it."""
        n = len(data)
        space, letter = SPACE[data], (data >= 0x80) | (data >= 65) & (data <= 90) | (data >= 97) & (data <= 122)
        digit = (data >= 48) & (data <= 57)
        kind = np.where(space, 0, np.where(letter, 1, np.where(digit, 2, 3))).astype(np.int8)
        opens = np.zeros(n + 4, bool)
        opens[offsets] = True
        new = opens[:n].copy()
        new[1:] |= kind[1:] != kind[:-1]
        run = new.copy()
        before_blank = np.r_[False, (data[:-1] == 32)] & ~opens[:n]
        if self.by_word:
            new |= digit
            new &= ~space
        else:
            closes = np.r_[~space[1:], True] & ~opens[1 : n + 1]  # last space before something
            new = np.where(space, run | closes, run & ~before_blank)
        wide = np.r_[data, np.zeros(3, np.uint8)]
        marks = np.flatnonzero((data == 39) & run & (self.by_word | ~before_blank) & ~opens[1 : n + 1])
        one, two = wide[marks + 1], wide[marks + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ~opens[marks + 2] & ((one == 114) & (two == 101) | (one == 118) & (two == 101) | (one == 108) & (two == 108))
        size = np.where(short, 2, np.where(long, 3, 0))
        marks, size = marks[size > 0], size[size > 0]
        new[marks + 1] = False
        behind = marks + size
        inside = behind < n
        behind = behind[inside]
        new[behind[(kind[behind] == 1)]] = True
        cuts = np.flatnonzero(new | space) if self.by_word else np.flatnonzero(new)
        ends = np.r_[cuts[1:], n]
        own = new[cuts]
        starts, ends = cuts[own], ends[own]
        return starts, ends

    @staticmethod
    def _lower(data: np.ndarray) -> np.ndarray:
        """Lower case of ASCII and Latin-1 letters, byte by byte."""
        after_lead = np.r_[False, data[:-1] == 0xC3]
        upper = (data >= 65) & (data <= 90) | after_lead & (data >= 0x80) & (data <= 0x9E)
        return data + np.where(upper, np.uint8(32), np.uint8(0))

    def _any_text(self, text: str) -> np.ndarray:
        """Ids of one text with the library's own splitting."""
        out: list[np.ndarray] = []
        parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text) if self.specials else [text]
        for part in parts:
            if part in self.specials:
                out.append(np.array([self.specials[part]], np.int32))
                continue
            if self.library.normalizer is not None:
                part = self.library.normalizer.normalize_str(part)
            pieces = [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(part) if p] if part else []
            if pieces:
                data = np.fromiter((self.letter_bytes[c] for p in pieces for c in p), np.uint8)
                ends = np.cumsum([len(p) for p in pieces])
                at, many = self.pieces(data, np.r_[0, ends[:-1]], ends)
                out.append(gather(self.ids, at, many))
        return np.concatenate(out) if out else np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more entry
        than texts). A null text is empty."""
        data, offsets = utf8(texts)
        plain = self._plain(data, offsets)
        sizes = np.diff(offsets)
        simple = data if plain.all() else data[np.repeat(plain, sizes)]
        bounds = np.r_[0, np.cumsum(sizes[plain])]
        if self.by_word:
            simple = self._lower(simple)
        ids, counts = np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        if len(simple):
            starts, ends = self._cut(simple, bounds)
            at, many = self.pieces(simple, starts, ends)
            ids = gather(self.ids, at, many)
            total = np.r_[0, np.cumsum(many)]
            counts[plain] = np.diff(total[np.searchsorted(starts, bounds)])
        if plain.all():
            return ids, np.r_[0, np.cumsum(counts)]
        odd = {i: self._any_text(texts[int(i)].as_py()) for i in np.flatnonzero(~plain)}
        for i, own in odd.items():
            counts[i] = len(own)
        offsets = np.r_[0, np.cumsum(counts)]
        out = np.empty(offsets[-1], np.int32)
        out[np.repeat(plain, counts)] = ids
        for i, own in odd.items():
            out[offsets[i] : offsets[i + 1]] = own
        return out, offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids as UTF-8, as ``Tokenizer.decode(ids, skip_special_tokens=False)``
        gives it for a vocabulary file without a decoder: token names with blanks between."""
        return b" ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def pair_encoder(path: str) -> PairEncoder:
    """One encoder per file and process, with what it has learnt."""
    return PairEncoder(path)

"""Byte-level byte-pair encoding by whole arrays, equal to the ``tokenizers`` library's.

Texts are cut into pre-tokens at once from their characters' classes. Each
distinct pre-token is encoded once per worker: all new ones are held in one
ragged array, and every round merges the lowest-ranked pair of every sequence
at the same time, until no sequence has a pair left to merge.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from wakeline.llm import ragged

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
NO_RANK = np.int64(2**62)
KNOWN_LIMIT = 2_000_000


def _byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        table[code] = UNKNOWN if category == "Cn" else kinds.get(category[0], OTHER)
    spaces = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    table[spaces] = SPACE
    return table


class ByteLevelBPE:
    """Encoder for the JSON text of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str):
        self._library = Tokenizer.from_str(vocabulary)
        described = json.loads(vocabulary)
        ids = described["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        left, right, merged = (np.array([ids[p] for p in part], np.int64) for part in zip(*((a, b, a + b) for a, b in pairs)))
        keys = left << 32 | right
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks, self._merged = keys[order], order, merged
        self._byte_ids = np.array([ids[s] for s in _byte_symbols()], np.int64)
        self._special = {t["content"].encode(): t["id"] for t in described["added_tokens"] if t["special"]}
        self._classes = _character_classes()
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _class_of(self, codes: np.ndarray) -> np.ndarray:
        found = self._classes[codes]
        for code in np.unique(codes[found == UNKNOWN]):
            # Characters newer than Python's tables: see what the library joins them with.
            split = self._library.pre_tokenizer.pre_tokenize_str
            joined = [len(split(before + chr(code))) == 1 for before in "a1!"]
            self._classes[code] = (LETTER, NUMBER, OTHER)[joined.index(True)] if any(joined) else SPACE
        return self._classes[codes]

    def _split_special(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row bounds with those of special tokens added, and where special tokens start."""
        text, cuts, starts = data.tobytes(), [bounds], []
        for token in self._special:
            at = text.find(token)
            while at >= 0:
                row_end = bounds[np.searchsorted(bounds, at, "right")]
                if at + len(token) <= row_end:
                    starts.append(at)
                    cuts.append(np.array([at, at + len(token)]))
                    at += len(token) - 1
                at = text.find(token, at + 1)
        return np.unique(np.concatenate(cuts)), np.array(starts, np.int64)

    def pretokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Start of every pre-token; together they cover the texts without gaps."""
        if not len(data):
            return np.zeros(0, np.int64)
        bounds, special = self._split_special(data, bounds)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        first = data[at].astype(np.int64)
        codes = first.copy()
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        for low, size, kept in ((0xC0, 2, 0x1F), (0xE0, 3, 0x0F), (0xF0, 4, 0x07)):
            which = np.flatnonzero((first >= low) & (first < (0xE0, 0xF0, 0x100)[size - 2]))
            code = first[which] & kept
            for k in range(1, size):
                code = code << 6 | padded[at[which] + k] & 0x3F
            codes[which] = code
        kind = self._class_of(codes)
        opens = np.zeros(len(at) + 1, bool)
        opens[np.searchsorted(at, bounds)] = True
        opens[-1] = True
        start = opens[:-1].copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last white space before other characters stands alone, or leads them if it is a blank.
        led = np.flatnonzero(start[1:] & ~opens[1:-1] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
        start[led - 1] = True
        start[led] = codes[led - 1] != 0x20
        self._cut_contractions(codes, kind, opens, start)
        found = at[start]
        if len(special):
            lengths = bounds[np.searchsorted(bounds, special, "right")] - special
            inner = ragged.expand(special + 1, lengths - 1)
            found = found[~np.isin(found, inner)]
        return found

    @staticmethod
    def _cut_contractions(codes, kind, opens, start) -> None:
        """``'s 't 'm 'd 're 've 'll`` are pre-tokens of their own where a pre-token starts."""
        quote = np.flatnonzero((codes == 0x27) & start)
        quote = quote[quote + 1 < len(codes)]
        quote = quote[~opens[quote + 1]]
        padded = np.append(codes, 0)
        one, two = codes[quote + 1], np.where(opens[quote + 2], 0, padded[quote + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for which, size in ((quote[short], 1), (quote[long], 2)):
            start[which + 1] = False
            after = which + 1 + size
            after = after[after < len(codes)]
            after = after[~opens[after] & (kind[after] == LETTER)]
            start[after] = True

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the given strings; returns their ids end to end and how many each has."""
        lengths = ends - starts
        symbols = self._byte_ids[data[ragged.expand(starts, lengths)]]
        owner = np.repeat(np.arange(len(starts)), lengths)
        done_symbols, done_owner = [], []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
            mergeable = (self._pair_keys[place] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(mergeable, self._pair_ranks[place], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            finished = lowest == NO_RANK
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            hit = np.flatnonzero((ranks == lowest) & ~finished)
            # In a run such as "aaa" pairs overlap; the first, third and so on of them merge.
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1)) if len(hit) else hit
            within = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[within % 2 == 0]
            symbols[hit] = self._merged[ranks[hit]]
            stays = ~finished
            stays[hit + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owner, owner])
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def _learn(self, data, hashes, starts, ends) -> None:
        """Encode pre-tokens not met before and keep them by hash."""
        new, first = np.unique(hashes, return_index=True)
        starts, ends = starts[first], ends[first]
        ids, lengths = self.merge(data, starts, ends)
        if len(self._hashes) > KNOWN_LIMIT:
            self._forget()
        for token, number in self._special.items():
            same = np.flatnonzero(ends - starts == len(token))
            for k in same:
                if data[starts[k] : ends[k]].tobytes() == token:
                    begin = int(lengths[:k].sum())
                    ids = np.concatenate([ids[:begin], [number], ids[begin + lengths[k] :]])
                    lengths[k] = 1
        offsets = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        merged = np.concatenate([self._hashes, new])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._starts = np.concatenate([self._starts, offsets])[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return place, self._hashes[place] == hashes

    def _lookup(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pre-token's place among the known ones, and each row's first pre-token."""
        starts = self.pretokens(data, bounds)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = ragged.span_hashes(ragged.prefix_hashes(data), starts, ends)
        place, known = self._known(hashes)
        if not known.all():
            held = len(self._hashes)
            self._learn(data, hashes[~known], starts[~known], ends[~known])
            if len(self._hashes) < held:
                return self._lookup(data, bounds)
            place, _ = self._known(hashes)
        return place, np.searchsorted(starts, bounds)

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each row's text."""
        place, rows = self._lookup(data, bounds)
        return ragged.sums(self._lengths[place], rows)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows end to end, and where each row's begin."""
        place, rows = self._lookup(data, bounds)
        lengths = self._lengths[place]
        ids = self._ids[ragged.expand(self._starts[place], lengths)]
        return ids, np.concatenate([[0], np.cumsum(ragged.sums(lengths, rows))])


_encoders: dict[str, ByteLevelBPE] = {}


def encoder(vocabulary: str) -> ByteLevelBPE:
    """The worker's encoder for a vocabulary, built once."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = ByteLevelBPE(vocabulary)
    return _encoders[vocabulary]

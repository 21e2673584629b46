"""Byte-pair encoding by speculation and verification.

A token sequence is the encoding of a word exactly when every token encodes to
itself and every two neighbours, written together, encode to those two tokens.
So a greedy longest match proposes tokens, an array operation tests all
distinct neighbouring pairs at once, and only the words that fail are merged
step by step, many words in lockstep.

``BpeTables`` holds what the merges say, as arrays that can be broadcast.
``TextEncoder`` encodes texts inside a task: texts are cut where the
tokenizer's own pattern always cuts, and equal pieces are encoded once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np

#: Marks the end of a word. Texts that hold this non-character are left to the tokenizers library.
END = "\uffff"
#: Rank of a pair that no merge joins.
_NONE = np.int64(1 << 40)
#: Words with more symbols than this are merged by the tokenizers library.
_LOCKSTEP_SYMBOLS = 48


def byte_alphabet() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass
class BpeTables:
    """Vocabulary and merges of one tokenizers file, as arrays by token id.

    ``names`` hold a token's bytes as characters 0 to 255, with ``END`` after
    those that close a word. ``made`` is the rank of the merge that makes a
    token (-1 for base symbols), ``left`` and ``right`` are its parts.
    ``pairs`` are the merged pairs as sorted integers, with their ranks and
    results. ``stable`` marks tokens that encode to themselves.
    """

    spec: str
    names: list[str]
    word_ends: bool
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    pair_token: np.ndarray
    stable: np.ndarray
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> BpeTables:
        with open(path, encoding="utf-8") as file:
            spec = file.read()
        data = json.loads(spec)
        vocab: dict[str, int] = data["model"]["vocab"]
        suffix = data["model"].get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        to_byte = {ord(c): b for b, c in enumerate(byte_alphabet())}
        names = [""] * size
        for name, token in vocab.items():
            ends = bool(suffix) and name.endswith(suffix)
            names[token] = (name.removesuffix(suffix) if ends else name).translate(to_byte) + END * ends
        for name, token in special.items():
            names[token] = name.encode().decode("latin-1")
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        first = np.array([vocab[a] for a, _ in merges], np.int64)
        second = np.array([vocab[b] for _, b in merges], np.int64)
        token = np.array([vocab[a + b] for a, b in merges], np.int64)
        made = np.full(size, -1, np.int64)
        left, right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        made[token], left[token], right[token] = np.arange(len(merges)), first, second
        keys = first << 20 | second
        order = np.argsort(keys)
        tables = cls(spec, names, bool(suffix), made, left, right, keys[order], order.astype(np.int64), token[order],
                     np.zeros(size, bool), special)
        own = np.array([t for t in vocab.values() if t not in special.values()], np.int64)
        ids, counts = Merger(tables).merge([names[t] for t in own])
        tables.stable[own] = (counts == 1) & (ids[np.cumsum(counts) - counts] == own)
        return tables

    def joined(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; rank ``_NONE`` if none does."""
        keys = a << 20 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = (self.pairs[at] == keys) & (a >= 0) & (b >= 0)
        return np.where(hit, self.pair_rank[at], _NONE), self.pair_token[at]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b stay apart when their texts are encoded together.

        Undoes the merges of both tokens from the last to the first. At each
        point the symbols beside the boundary must not have a merge that comes
        before the one just undone; on equal ranks the one further left wins.
        """
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), _NONE)
        while len(live):
            rank, _ = self.joined(a, b)
            crossed = rank < limit
            apart[live[crossed]] = False
            undo_left = self.made[a] > self.made[b]
            last = np.where(undo_left, self.made[a], self.made[b] + 1)
            go = ~crossed & (np.maximum(self.made[a], self.made[b]) >= 0)
            a, b = np.where(undo_left, self.right[a], a)[go], np.where(undo_left, b, self.left[b])[go]
            live, limit = live[go], last[go]
        return apart


class Merger:
    """Exact merging of many words at a time."""

    def __init__(self, tables: BpeTables):
        self.tables = tables
        self.base = {n: t for t, n in enumerate(tables.names) if n and tables.made[t] < 0 and n not in tables.special}
        self.library = None

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words after each other, and the number for each word.

        Words are written like the tables' names, one character a byte.
        """
        ids: list = [None] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > _LOCKSTEP_SYMBOLS:
                ids[i] = self._merge_long(word)
            else:
                by_width.setdefault(-(-len(word) // 6) * 6, []).append(i)
        base = self.base
        for width, at in by_width.items():
            symbols = np.full((len(at), width + 1), -1, np.int64)
            for row, i in enumerate(at):
                word = words[i]
                own = [base[c] for c in word] if word[-1:] != END else [*(base[c] for c in word[:-2]), base[word[-2:]]]
                symbols[row, : len(own)] = own
            for i, found in zip(at, self._lockstep(symbols), strict=True):
                ids[i] = found
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return (np.concatenate(ids) if ids else np.zeros(0, np.int64)), counts

    def _merge_long(self, word: str) -> np.ndarray:
        if self.library is None:
            from tokenizers import Tokenizer

            spec = json.loads(self.tables.spec)
            spec |= {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
            self.library = Tokenizer.from_str(json.dumps(spec))
            self.letters = dict(enumerate(byte_alphabet()))
        word = word.removesuffix(END).translate(self.letters)
        return np.array(self.library.encode(word, add_special_tokens=False).ids, np.int64)

    def _lockstep(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Each pass merges the best pair of every word that still has one."""
        out: list = [None] * len(symbols)
        live = np.arange(len(symbols))
        joined = self.tables.joined
        ranks, results = joined(symbols[:, :-1], symbols[:, 1:])
        column, last = np.arange(symbols.shape[1]), symbols.shape[1] - 1
        while len(live):
            at = ranks.argmin(1)
            go = ranks[np.arange(len(live)), at] < _NONE
            for i, found in zip(live[~go], symbols[~go], strict=True):
                out[i] = found[found >= 0]
            live, symbols, ranks, results, at = live[go], symbols[go], ranks[go], results[go], at[go]
            row = np.arange(len(live))
            symbols[row, at] = results[row, at]
            after = np.minimum(column + (column > at[:, None]), last)
            symbols = np.take_along_axis(symbols, after, 1)
            symbols[:, last] = -1
            after = np.minimum(after[:, :last], last - 1)
            ranks, results = np.take_along_axis(ranks, after, 1), np.take_along_axis(results, after, 1)
            ranks[:, last - 1] = _NONE
            for place in (at, np.maximum(at - 1, 0)):
                ranks[row, place], results[row, place] = joined(symbols[row, place], symbols[row, place + 1])
        return out


class SpeculativeEncoder:
    """Encodes distinct words: greedy proposal, pair tests, exact merging of the rest."""

    def __init__(self, tables: BpeTables):
        import ahocorasick

        self.tables, self.merger = tables, Merger(tables)
        self.sizes = np.array([len(n) for n in tables.names], np.int64)
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in np.flatnonzero(tables.stable):
            self.matcher.add_word(tables.names[token], int(token))
        self.matcher.make_automaton()
        self.proposed = self.merged = 0

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words after each other, and the number for each word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(END.join(words) + END)), np.int64).reshape(-1, 2)
        word, token = np.searchsorted(np.cumsum(sizes), found[:, 0], side="right"), found[:, 1]
        # A proposal must cover the whole word, and its end mark where the vocabulary has one.
        good = np.bincount(word, self.sizes[token], len(words)) == sizes - (not self.tables.word_ends)
        beside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[beside] << 20 | token[beside + 1], return_inverse=True)
        apart = self.tables.compatible(pairs >> 20, pairs & 0xFFFFF)
        good[word[beside[~apart[which]]]] = False
        failed = np.flatnonzero(~good)
        self.proposed, self.merged = self.proposed + len(words), self.merged + len(failed)
        exact, lengths = self.merger.merge([words[i] + END * self.tables.word_ends for i in failed])
        kept = good[word]
        counts = np.bincount(word[kept], minlength=len(words))
        counts[failed] = lengths
        from_merge = np.repeat(~good, counts)
        ids = np.empty(len(from_merge), np.int64)
        ids[~from_merge], ids[from_merge] = token[kept], exact
        return ids, counts


#: Where byte-level patterns always cut: before a space that a word follows.
_CUT = re.compile(r" (?=\S)")
_SPACES = re.compile(r" \s")
_FIRST = "\ufffe"
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Pieces:
    """Cuts texts into pieces whose tokens do not depend on what stands around them.

    A text with one of the tokenizer's special strings, or with the marks used
    here, stays whole, as a one-element tuple.
    """

    def __init__(self, tables: BpeTables):
        import regex
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tables.spec)
        self.odd = re.compile("|".join(map(re.escape, [*tables.special, END, _FIRST])))
        self.drops_spaces = tables.word_ends
        steps = json.loads(tables.spec)["pre_tokenizer"].get("pretokenizers", [])
        own = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), _BYTE_LEVEL)
        self.pattern = regex.compile(own)

    def cut(self, text: str) -> list:
        if self.odd.search(text):
            return [(text,)]
        if self.drops_spaces:
            return text.encode().split()
        parts = _CUT.split(text) if _SPACES.search(text) else text.split(" ")
        parts[0] = _FIRST + parts[0]
        return parts

    def words(self, pieces: list) -> tuple[list[str], np.ndarray]:
        """The words of uncommon pieces, one character a byte, and how many each piece has."""
        if self.drops_spaces:
            texts = self.library.normalizer.normalize_str(END.join(p.decode() for p in pieces)).split(END)
        else:
            texts = [p[1:] if p[:1] == _FIRST else " " + p for p in pieces]
        found = list(map(self.pattern.findall, texts))
        words = [w if w.isascii() else w.encode().decode("latin-1") for w in chain.from_iterable(found)]
        return words, np.fromiter(map(len, found), np.int64, len(found))


class _Numbered(dict):
    """Numbers keys in the order they first come."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class TextEncoder:
    """Token ids of whole texts; equal pieces are encoded once while the memory for them lasts.

    ``encoder`` gives the values of distinct words, and ``of_whole`` those of a
    text whose ids the library has found; by default both are the ids.
    """

    def __init__(self, tables: BpeTables, encoder=None, of_whole=lambda ids: ids, most_pieces: int = 600_000):
        self.pieces, self.encoder, self.most = Pieces(tables), encoder or SpeculativeEncoder(tables), most_pieces
        self.of_whole = of_whole
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = _Numbered(), np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def _learn(self) -> None:
        fresh = list(islice(self.known, len(self.counts), None))
        if not fresh:
            return
        whole = [i for i, p in enumerate(fresh) if type(p) is tuple]
        plain = [p for p in fresh if type(p) is not tuple]
        words, per_piece = self.pieces.words(plain) if plain else ([], np.zeros(0, np.int64))
        numbers = _Numbered()
        which = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        ids, per_word = self.encoder.encode(list(numbers))
        ids = gather(ids, np.cumsum(per_word) - per_word, per_word, which)
        ends = np.concatenate([[0], np.cumsum(per_word[which])])
        bounds = ends[np.concatenate([[0], np.cumsum(per_piece)])]
        counts = np.zeros(len(fresh), np.int64)
        is_plain = np.ones(len(fresh), bool)
        is_plain[whole] = False
        counts[is_plain] = np.diff(bounds)
        starts = np.zeros(len(fresh), np.int64)
        starts[is_plain] = bounds[:-1]
        parts, size = [ids], len(ids)
        for i in whole:
            own = np.array(self.of_whole(self.pieces.library.encode(fresh[i][0], add_special_tokens=False).ids), np.int32)
            starts[i], counts[i], size = size, len(own), size + len(own)
            parts.append(own)
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, *parts]).astype(np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the number for each; null counts as empty."""
        if len(self.known) > self.most:
            self._forget()
        number = self.known.__getitem__
        rows = [np.fromiter(map(number, parts), np.int64, len(parts)) for parts in (self.pieces.cut(t) if t else [] for t in texts)]
        self._learn()
        if not rows:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        which = np.concatenate(rows)
        ends = np.concatenate([[0], np.cumsum(self.counts[which])])
        bounds = ends[np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)]
        return gather(self.ids, self.starts, self.counts, which), np.diff(bounds)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs of values that ``which`` names, after each other."""
    counts = counts[which]
    shift = starts[which] - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())]


def slices(texts: list[str | None], most_chars: int = 2_000_000):
    """Ranges of consecutive texts of about so many characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class RankEncoder:
    """Token ids of whole texts by the tiktoken library, about twice as fast as ``TextEncoder``.

    It needs ids in the order of the merges. Where the tokenizer marks the ends
    of words, each word gets a space after it, and a space stands for the mark.
    """

    def __init__(self, tables: BpeTables):
        import tiktoken

        own = np.flatnonzero(tables.stable)
        if len(own) + len(tables.special) < len(tables.names) or (np.diff(tables.made[own]) < 0).any():
            raise ValueError("this tokenizer's ids do not follow its merges")
        self.pieces = Pieces(tables)
        ranks = {tables.names[t].replace(END, " ").encode("latin-1"): int(t) for t in own}
        self.spaced = tables.word_ends
        self.library = tiktoken.Encoding("own", pat_str="[^ ]+ " if self.spaced else self.pieces.pattern.pattern, mergeable_ranks=ranks, special_tokens={})

    def _words(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return " ".join([*self.pieces.pattern.findall(text.lower()), ""])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the number for each; null counts as empty."""
        rows = []
        for text in texts:
            if text and self.pieces.odd.search(text):
                rows.append(np.array(self.pieces.library.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                rows.append(self.library.encode_to_numpy(self._words(text or "") if self.spaced else text or "", disallowed_special=()))
        return np.concatenate([np.zeros(0, np.uint32), *rows]), np.fromiter(map(len, rows), np.int64, len(rows))

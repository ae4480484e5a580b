"""Byte-pair vocabularies as arrays, and the steps that surround the merging of pairs."""

from __future__ import annotations

import base64
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.ragged import RaggedArray, code_points, raw_bytes

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The letters and digits assigned after Unicode 16. The ``regex`` package may know them, but the
# tokenizers that read rank files do not, and split them off as they do symbols.
POST_UNICODE_16_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    """
WORD_BOUNDARY_MARKER = "▁"
NO_RANK = np.iinfo(np.int32).max
# A symbol that is part of no pair.
PAD = np.iinfo(np.int32).max
# Merging takes time in the square of a sequence's length, so longer ones go window by window.
WINDOW = 128
WINDOW_OVERLAP_TOKENS = 4


class PairTable:
    """An open-addressing hash table from pairs of symbols to their rank and their merged symbol."""

    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, entries: list[tuple[int, int, int, int]]):
        left, right, ranks, merged = np.array(entries, np.int32).reshape(-1, 4).T
        self._absent = len(entries)
        self._keys = np.append(left.astype(np.int64) << 32 | right, -1)
        self._ranks = np.append(ranks, np.int32(NO_RANK))
        self._merged = np.append(merged, np.int32(PAD))
        self._bits = (4 * len(entries) + 1).bit_length()
        self._slots = np.full(1 << self._bits, self._absent, np.int32)
        waiting = np.arange(len(entries))
        slots = self._home(self._keys[:-1])
        while len(waiting):
            free = self._slots[slots] == self._absent
            self._slots[slots[free]] = waiting[free]
            lost = self._slots[slots] != waiting
            waiting = waiting[lost]
            slots = (slots[lost] + 1) % len(self._slots)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_RANK`` if it does not merge."""
        return self._ranks[self._find(left, right)]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._find(left, right)]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * self._MULTIPLIER
        return (mixed >> np.uint64(64 - self._bits)).view(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        entries = self._slots[slots]
        probing = np.flatnonzero(
            (entries != self._absent) & (self._keys[entries] != keys)
        )
        while len(probing):
            slots[probing] += 1
            found = entries[probing] = self._slots.take(slots[probing], mode="wrap")
            probing = probing[
                (found != self._absent) & (self._keys[found] != keys[probing])
            ]
        return entries


MergeFunction = Callable[[RaggedArray, PairTable], RaggedArray]


class Vocabulary(ABC):
    """Tokens, and the order in which two neighbours merge into the token that spells both.

    It travels with the tasks. Its size is that of a tokenizer file and owes nothing to the corpus.
    """

    def __init__(
        self, ids: Mapping[str | bytes, int], ranks: Mapping[int, int], size: int
    ):
        self.pairs = PairTable(
            [
                (ids[token[:cut]], ids[token[cut:]], ranks[merged], merged)
                for token, merged in ids.items()
                for cut in range(1, len(token))
                if token[:cut] in ids and token[cut:] in ids
            ]
        )
        units = {token[0]: number for token, number in ids.items() if len(token) == 1}
        neighbours = {pair for token in ids for pair in pairwise(token)}
        if any(unit not in units for pair in neighbours for unit in pair):
            raise ValueError(
                "every byte or character within a token must be a token itself"
            )
        self._neighbours = PairTable(
            [(units[a], units[b], 0, 0) for a, b in neighbours]
        )
        self._units_in = np.ones(size, np.int32)
        self._units_in[list(ids.values())] = [len(token) for token in ids]
        self.tokens_per_symbol = np.ones(size, np.int32)

    @abstractmethod
    def _split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """All pre-tokens in order, and how many each text has."""

    @abstractmethod
    def _symbols(self, pre_tokens: RaggedArray) -> RaggedArray:
        """The symbols that merging starts from."""

    def tokenize(
        self, texts: pa.Array, merge: MergeFunction
    ) -> tuple[RaggedArray, RaggedArray]:
        """The merged symbols of each distinct pre-token, and each text as pre-token numbers."""
        pre_tokens, counts = self._split(texts)
        distinct, numbers = pre_tokens.distinct()
        symbols = self._symbols(distinct)
        parts = self._cut_where_nothing_merges(symbols)
        is_long = parts.lengths > WINDOW
        short = np.flatnonzero(~is_long)
        long = np.flatnonzero(is_long)
        results = [(short, merge(parts.take(short), self.pairs))]
        results += [
            (row[None], self._merge_in_windows(parts[row], merge)) for row in long
        ]
        merged = RaggedArray.assemble(results)
        offsets = merged.offsets[np.searchsorted(parts.offsets, symbols.offsets)]
        return RaggedArray(merged.values, offsets), RaggedArray.from_lengths(
            numbers, counts
        )

    def _cut_where_nothing_merges(self, symbols: RaggedArray) -> RaggedArray:
        """No merge can join two units that are neighbours within no token."""
        cuts = np.zeros(len(symbols.values) + 1, bool)
        cuts[1:-1] = (
            self._neighbours.rank(symbols.values[:-1], symbols.values[1:]) == NO_RANK
        )
        cuts[symbols.offsets] = True
        return RaggedArray(symbols.values, np.flatnonzero(cuts))

    def _merge_in_windows(
        self, symbols: np.ndarray, merge: MergeFunction
    ) -> RaggedArray:
        """Merge one long sequence in linear time, with the result of merging it whole.

        A list of tokens is the encoding of its text exactly if every two neighbours are the
        encoding of theirs. So two encodings can be spliced at a token that they share. Each window
        starts a few tokens back, and further back until it begins with the token already there.
        """
        tokens: list[int] = []
        known: dict[bytes, list[int]] = {}
        for done in range(0, len(symbols), WINDOW):
            overlap = WINDOW_OVERLAP_TOKENS
            while True:
                settled = max(len(tokens) - overlap, 0)
                window = symbols[
                    done - self._units_in[tokens[settled:]].sum() : done + WINDOW
                ]
                if (key := window.tobytes()) not in known:
                    alone = RaggedArray.from_lengths(window, [len(window)])
                    known[key] = merge(alone, self.pairs).values.tolist()
                if not settled or known[key][0] == tokens[settled]:
                    break
                overlap *= 2
            tokens[settled:] = known[key]
        return RaggedArray.from_lengths(np.array(tokens, np.int32), [len(tokens)])


class ByteVocabulary(Vocabulary):
    """A byte-level rank file: one base64 token and its rank, which is also its id, per line.

    The split ``pattern`` sees the letters and digits of Unicode 16, and later ones as symbols.
    """

    def __init__(self, path: str | Path, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        spelling = {number: token for token, number in ids.items()}
        size = max(spelling) + 1
        super().__init__(ids, {number: number for number in spelling}, size)
        self.spellings = pa.array(
            [spelling.get(number) for number in range(size)], pa.binary()
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        later = regex.sub(
            r"\s*(\w+)\s*",
            lambda code: chr(int(code[1], 16)),
            POST_UNICODE_16_ALPHANUMERICS,
        )
        self._later = regex.compile(f"[{later}]")

    def _split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        has_later = pc.match_substring_regex(texts, self._later.pattern).to_pylist()
        matches = pa.array(
            map(self._matches, texts.to_pylist(), has_later), pa.list_(pa.string())
        )
        return raw_bytes(matches.flatten()), matches.value_lengths().to_numpy()

    def _matches(self, text: str, has_later: bool) -> list[str]:
        if not has_later:
            return self._pattern.findall(text)
        as_symbols = self._later.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(as_symbols)
        ]

    def _symbols(self, pre_tokens: RaggedArray) -> RaggedArray:
        """A pre-token that is a token stays whole, whether or not merging would lead to it."""
        whole = (
            pc.index_in(pre_tokens.to_binary(), self.spellings).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(whole >= 0)
        unknown = np.flatnonzero(whole < 0)
        single = RaggedArray(whole[known], np.arange(len(known) + 1))
        spelled = pre_tokens.holding(self._byte_ids[pre_tokens.values]).take(unknown)
        return RaggedArray.assemble([(known, single), (unknown, spelled)])


class PieceVocabulary(Vocabulary):
    """A SentencePiece byte-pair model with byte fallback and without user-defined pieces.

    The library reads the file and normalizes texts. A character that has no piece becomes one of
    four extra symbols, which stand for one to four byte tokens.
    """

    def __init__(self, path: str | Path):
        model = self._model = SentencePieceProcessor(model_file=str(path))
        size = model.get_piece_size()
        reserved = (model.is_byte, model.is_control, model.is_unknown)
        numbers = [
            n for n in range(size) if not any(is_kind(n) for is_kind in reserved)
        ]
        ids = {model.id_to_piece(number): number for number in numbers}
        scores = np.array([model.get_score(number) for number in numbers])
        if (scores % 1).any() or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} is not a byte-pair model with byte fallback")
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in ids
        ):
            raise ValueError(f"{path} has pieces that span several words")
        ranks = np.unique(-scores, return_inverse=True)[1]
        super().__init__(ids, dict(zip(numbers, ranks.tolist())), size + 4)
        self.tokens_per_symbol[size:] = [1, 2, 3, 4]
        characters_by_width = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        self._character_ids = np.arange(size, size + 4, dtype=np.int32).repeat(
            characters_by_width
        )
        for piece, number in ids.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = number

    def _split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """A pre-token is a word with the word marks before it."""
        points = code_points(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string())
        )
        is_mark = points.values == ord(WORD_BOUNDARY_MARKER)
        cuts = np.zeros(len(is_mark) + 1, bool)
        cuts[1:-1] = is_mark[1:] & ~is_mark[:-1]
        cuts[points.offsets] = True
        offsets = np.flatnonzero(cuts)
        return RaggedArray(points.values, offsets), np.diff(
            np.searchsorted(offsets, points.offsets)
        )

    def _symbols(self, pre_tokens: RaggedArray) -> RaggedArray:
        return pre_tokens.holding(self._character_ids[pre_tokens.values])

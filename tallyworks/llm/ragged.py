"""Variable-length sequences stored as flat values and offsets, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover ``values`` exactly."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        return cls(
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
        )

    @classmethod
    def assemble(cls, parts: Sequence[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Merge ``(row indices, rows)`` parts in index order. Each row must appear exactly once."""
        if not parts:
            return cls.from_lengths(np.empty(0, np.int32), [])
        values = np.concatenate([rows.values for _, rows in parts])
        lengths = np.concatenate([rows.lengths for _, rows in parts])
        order = np.argsort(np.concatenate([indices for indices, _ in parts]))
        return cls.from_lengths(values, lengths).take(order)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def row_at(self, indices: np.ndarray) -> np.ndarray:
        """Map flat value ``indices`` to row indices."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans."""
        totals = np.zeros(len(self), np.int64)
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=np.int64
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_lists(self.to_lists().take(indices))

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the unique rows and each original row's index into them."""
        itemsize = self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(self.offsets * itemsize),
            pa.py_buffer(self.values),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        rows = raw_bytes(encoded.dictionary)
        unique_rows = RaggedArray(
            rows.values.view(self.values.dtype), rows.offsets // itemsize
        )
        return unique_rows, encoded.indices.to_numpy()

    def runs(self, mask: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
        """Return the maximal runs where ``mask`` is true, and their flat start indices by row."""
        is_start = mask.copy()
        is_start[1:] &= ~mask[:-1]
        row_starts = self.offsets[:-1][self.lengths > 0]
        is_start[row_starts] = mask[row_starts]
        starts = np.flatnonzero(is_start)
        values = self.values[mask]
        runs = RaggedArray(
            values, np.append(np.flatnonzero(is_start[mask]), len(values))
        )
        return runs, RaggedArray(starts, np.searchsorted(starts, self.offsets))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw in-memory bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def raw_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array."""
    if not len(texts):
        return RaggedArray.from_lengths(np.empty(0, np.uint8), [])
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return RaggedArray(values, bounds - bounds[0])


def code_points(texts: pa.Array) -> RaggedArray:
    joined = raw_bytes(texts).values.tobytes().decode()
    values = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return RaggedArray.from_lengths(values, pc.utf8_length(texts).to_numpy())


def character_mask(
    predicate: Callable[[np.ndarray], np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Apply a predicate such as ``np.char.isalpha`` to code points using a lookup table."""
    characters = np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return predicate(characters).take(codes)


def bounded_slices(
    sizes: np.ndarray, budget: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield slices of up to ``max_items`` items whose total size is within ``budget``.

    An item larger than the budget gets its own slice.
    """
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
        )
        stop = max(
            start + 1, stop if max_items is None else min(stop, start + max_items)
        )
        yield slice(start, stop)
        start = stop

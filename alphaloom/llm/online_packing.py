"""Single-pass, shuffle-free online bin packing with the sum-of-squares rule (Csirik et al. 2006).

The bins are context windows. An array counts the partially filled windows at each fill level, and
each document goes into a window at the level that minimises the sum of squared counts. This keeps a
few gaps of every size available, so most windows are closed by a document that fits exactly.

Each task tokenises and packs its partition in input order, and emits each window as soon as it is
full. The number of open windows is bounded. A failed task can simply be retried.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.errors import SettingError
from alphaloom.llm.arrays import bounded_batches, cache_per_worker
from alphaloom.llm.packing import SEQUENCE_TOKENS
from alphaloom.llm.rows import text_bytes
from alphaloom.llm.token_pieces import ID_BYTES, PieceTokenizer

MAX_OPEN_WINDOWS = 2_048

_PACKED_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
_WINDOWS_PER_BATCH = 128
_SEQUENCE_BITS = 32
_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    """A chunk of a document's token `ids` beginning at `start`, encoded as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    split_to_fill: bool = True,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    Each `text` is tokenised in full and `end_id` is appended, so a null or empty text yields one
    token. Documents longer than `capacity` are first split every `capacity` tokens. Each token
    belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0.

    With `split_to_fill`, windows left open are filled with pieces split off the emptiest ones, and
    the remainder at the end of a task forms sequences with power-of-two lengths, so no sequence
    needs padding. Without it, documents are not split any further.

    Ties between fill levels go to the fullest. Null ids and duplicate rows are packed like any
    others, and other columns are ignored. Placement depends on the row order in each partition.
    """
    if capacity < 1 or max_open_windows < 1:
        raise SettingError("capacity and max_open_windows must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(
        docs.sparkSession, lambda: PieceTokenizer(tokenizer_json, end_id, capacity)
    )
    schema = to_arrow_schema(StructType.fromDDL(_PACKED_PIECE_SCHEMA))

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        for doc_id, chunks in zip(
            batch["doc_id"].to_pylist(), get_tokenizer()(batch["text"]).to_pylist()
        ):
            doc_tokens = sum(map(len, chunks)) // ID_BYTES
            yield from (
                Piece(doc_id, doc_tokens, i * capacity, ids)
                for i, ids in enumerate(chunks)
            )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_stream = chain.from_iterable(
            map(tokenize_batch, bounded_batches(batches, "text"))
        )
        windows = fill_windows(piece_stream, capacity, split_to_fill, max_open_windows)
        for window_batch in batched(enumerate(windows), _WINDOWS_PER_BATCH):
            rows = [
                row
                for sequence_id, window in window_batch
                for row in _placed(window, sequence_id)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    base_sequence_id = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
    packed = texts.mapInArrow(pack_partition, _PACKED_PIECE_SCHEMA)
    return packed.withColumn("sequence_id", base_sequence_id + col("sequence_id"))


def fill_windows(
    pieces: Iterable[Piece], capacity: int, split_to_fill: bool, max_open_windows: int
) -> Iterator[list[Piece]]:
    """Pack pieces into windows, yielding each window as soon as it is closed."""
    level_index = _FillLevelIndex(capacity)
    for piece in pieces:
        if full_window := level_index.place([piece], piece.length):
            yield full_window
        if level_index.n_open > max_open_windows:
            windows = level_index.fullest_first()
            level_index = _FillLevelIndex(capacity)
            if split_to_fill:
                windows, remaining = _top_up_windows(windows, capacity)
                if remaining:
                    level_index.place(remaining, _length(remaining))
            yield from windows

    windows = level_index.fullest_first()
    if split_to_fill:
        windows, remaining = _top_up_windows(windows, capacity)
        while remaining:
            windows.append(
                _take_pieces(remaining, 1 << (_length(remaining).bit_length() - 1))
            )
    yield from windows


class _FillLevelIndex:
    """Open windows indexed by fill level.

    Tracks how the sum of squares changes when a window enters or leaves each level. Empty and full
    windows are not counted, so leaving level 0 and reaching capacity have no cost.
    """

    def __init__(self, capacity: int):
        self.n_open = 0
        self._capacity = capacity
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._on_leaving = np.array([0] + [_NO_WINDOW] * capacity, np.int32)
        self._on_entering = np.array([1] * capacity + [0], np.int32)

    def place(self, pieces: list[Piece], length: int) -> list[Piece] | None:
        """Add pieces totalling `length` tokens to one window, and return the window if it is full."""
        cost_deltas = self._on_leaving[:-length] + self._on_entering[length:]
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        window = []
        if level:
            window = self._windows[level].pop()
            self._recount(level, -1)
        window += pieces
        if level + length == self._capacity:
            return window
        self._windows[level + length].append(window)
        self._recount(level + length, 1)
        return None

    def fullest_first(self) -> list[list[Piece]]:
        return list(chain.from_iterable(reversed(self._windows)))

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._windows[level])
        self._on_leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._on_entering[level] = 1 + 2 * count
        self.n_open += delta


def _top_up_windows(
    windows: list[list[Piece]], capacity: int
) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill as many leading windows as possible from the rest; return them and the leftover pieces."""
    n_full = sum(map(_length, windows)) // capacity
    pool = list(chain.from_iterable(windows[n_full:]))
    return [
        window + _take_pieces(pool, capacity - _length(window))
        for window in windows[:n_full]
    ], pool


def _take_pieces(pool: list[Piece], length: int) -> list[Piece]:
    """Pop pieces totalling exactly `length` tokens from `pool`, splitting at most one of them."""
    taken = []
    while length:
        piece = pool.pop()
        if piece.length > length:
            split_offset = length * ID_BYTES
            pool.append(
                piece._replace(start=piece.start + length, ids=piece.ids[split_offset:])
            )
            piece = piece._replace(ids=piece.ids[:split_offset])
        taken.append(piece)
        length -= piece.length
    return taken


def _length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _placed(window: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence_id, offset
        offset += piece.length

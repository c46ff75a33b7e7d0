"""Cache token IDs per unit of text, such as a word, so that workers do not re-encode repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import to_list_array, pack_binary, parts

TOKEN_IDS = pa.list_(pa.int32())

_NEW_BYTES_PER_BATCH = 128 << 10


class EncodingCache:
    """Caches the result of ``encode_fn`` for each unit of text. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], max_bytes: int = 32 << 20
    ):
        self._encode = encode_fn
        self._capacity = max_bytes
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_unit_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token IDs of UTF-8 texts. Splitting before a byte marked in ``is_unit_start`` must not change them."""
        is_boundary = np.append(is_unit_start, True)
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        units = pack_binary(data, unit_offsets).dictionary_encode()
        ids = self._look_up(units.dictionary).take(units.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(unit_offsets, offsets)]
        )

    def _look_up(self, units: pa.Array) -> pa.ListArray:
        if self._units.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        query_indices = (
            pc.index_in(self._units, value_set=units).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(units), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = units.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(len(misses))
        encoded = [
            self._encode(misses[part].cast(pa.string()).to_pylist())
            for part in parts(misses, _NEW_BYTES_PER_BATCH)
        ]
        self._units, self._ids = pa.concat_arrays(
            [self._units, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._units, self._ids = pa.array([], pa.binary()), pa.array([], TOKEN_IDS)

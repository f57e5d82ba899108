"""Token cache that encodes each distinct piece once. Most words in a corpus repeat, and a lookup is far cheaper."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.llm.arrays import build_binary_array, flatten_bytes, build_list_array

CACHE_BYTES = 64 * 1024 * 1024

_ID_BYTES = 4


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Per-worker cache of token ids by piece. Above `capacity` bytes, all but the current batch is evicted."""

    def __init__(self, capacity: int = CACHE_BYTES):
        self._capacity = capacity
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(
        self,
        pieces: pa.Array,
        offsets: np.ndarray,
        encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> pa.ListArray:
        """Encode texts given as `offsets` into `pieces`. `encode_fn` returns ids and offsets for cache misses."""
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        data, piece_offsets = flatten_bytes(
            self._ids_of(dict_array.dictionary, encode_fn).take(dict_array.indices)
        )
        return build_list_array(
            data.view(np.int32), piece_offsets[offsets] // _ID_BYTES
        )

    def _ids_of(self, unique_pieces: pa.Array, encode_fn: Callable) -> pa.Array:
        # Probing the batch with the cached pieces, rather than the reverse, builds the smaller hash table.
        batch_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = unique_pieces.take(misses)
            ids, offsets = encode_fn(new_pieces)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    build_binary_array(ids.astype(np.int32), offsets * _ID_BYTES),
                ]
            )
        token_ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            self._pieces, self._ids = unique_pieces, token_ids
        return token_ids

"""Word-level token cache, so that a worker tokenizes each distinct word roughly once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())
_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": ID_LIST_TYPE})

# Each call appends its new words as one record batch to avoid copying. The oldest batches are evicted first.
_MAX_PARTS = 256


def to_id_list_array(id_lists: Iterable[Iterable[int]]) -> pa.ListArray:
    """Build an Arrow list array of token ids without holding them all in memory as Python objects."""
    ids, offsets = array("i"), array("i", [0])
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class WordCache:
    """FIFO cache of token ids by word, limited to ``max_bytes``.

    ``encode_words`` takes a sorted array of words and returns one id list per word. Caching never affects results.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 32 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = _ENTRY_SCHEMA.empty_table()

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each text, given as a list of words."""
        words = texts.flatten().dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        word_offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"]))).sort()
        new_entries = pa.table(
            [misses, self._encode_words(misses)], schema=_ENTRY_SCHEMA
        )

        batches = [*self._known.to_batches(), *new_entries.to_batches()]
        excess_bytes = sum(batch.nbytes for batch in batches) - self._max_bytes
        while excess_bytes > 0 or len(batches) > _MAX_PARTS:
            excess_bytes -= batches.pop(0).nbytes
        self._known = pa.Table.from_batches(batches, _ENTRY_SCHEMA)

        entries = pa.concat_tables([hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

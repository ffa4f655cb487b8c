"""A minimal acyclic transducer mapping words to id lists (Mihov and Maurel, CIAA 2000), stored as a table of arcs.

Each id is emitted on the earliest arc that determines it. The remaining output after a prefix is then often identical
across words, so common suffixes can share states, just as common prefixes do in a trie.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from askframe.functions.batches import to_lists
from askframe.llm.texts import text_bytes

# Each arc is labeled with a byte or the end-of-word marker, and is keyed by `state * _LABELS + label`.
_END, _LABELS = 256, 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)


class Transducer:
    """A finite-state transducer with arcs sorted by key. State 0 is the accepting state; the last is the start state."""

    def __init__(self, arcs: pa.RecordBatch):
        self._arcs = arcs
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self.states = int(self._keys[-1]) // _LABELS + 1 if len(arcs) else 1

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        state_ids: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(
                entries,
                lambda entry: entry[0][depth] if depth < len(entry[0]) else _END,
            ):
                subtree = list(group)
                output_prefix = (
                    subtree[0][1]
                    if len(subtree) == 1
                    else commonprefix([ids for _, ids in subtree])
                )
                target = (
                    0
                    if label == _END
                    else build_state(subtree, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[num_emitted:]))
            return state_ids.setdefault(tuple(sorted(arcs)), len(state_ids))

        build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
        rows = [
            (state * _LABELS + label, *rest)
            for arcs, state in state_ids.items()
            for label, *rest in arcs
        ]
        return cls(
            pa.record_batch(
                [[row[column] for row in rows] for column in range(len(_ARC_SCHEMA))],
                schema=_ARC_SCHEMA,
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize the arcs as an uncompressed Arrow IPC file."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
            writer.write_batch(self._arcs)
        return sink.getvalue().to_pybytes()

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a file serialized with `to_bytes`, so all workers on a machine share one copy."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a lexicon membership mask and each word's ids (empty if unknown). Vectorized across words."""
        data, offsets = text_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)
        arcs_taken = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)

        positions = (
            offsets[:-1] + np.arange(len(words)) if len(self._keys) else offsets[:0]
        )
        states = np.full(len(positions), self.states - 1)
        while len(positions):
            keys = states.astype(np.int64) * _LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            is_last = labels[positions] == _END
            arcs_taken[positions] = arcs
            is_known[word_indices[positions[has_arc & is_last]]] = True
            is_active = has_arc & ~is_last
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        in_known_word = is_known[word_indices]
        outputs = self._arcs["output"].take(arcs_taken[in_known_word])
        lengths = np.bincount(
            word_indices[in_known_word], outputs.value_lengths().to_numpy(), len(words)
        )
        return is_known, to_lists(outputs.flatten(), lengths)

"""An n-gram trie with Elias-Fano encoded levels, stored in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level lists every context's successors in ascending order, with monotonic pointers
marking each context's start offset. A successor is stored as its word id plus the previous
context's last value, so the whole level is monotonic and lookups are relative to that base.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import lengths_to_offsets, is_run_start
from starsift.llm.elias_fano import EliasFano
from starsift.sources.task_files import resolve_filesystem

# Probabilities are quantized to one byte as sqrt(-log10(p)), with this many steps per unit.
# The codebook is fixed, so scores do not depend on which other n-grams are in the same file.
QUANTIZATION_STEPS = 64
PROBABILITY_CODEBOOK = np.append(10 ** -((np.arange(255) / QUANTIZATION_STEPS) ** 2), 0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the index of the nearest non-zero ``PROBABILITY_CODEBOOK`` entry."""
    codes = np.rint(
        QUANTIZATION_STEPS * np.sqrt(-np.log10(np.minimum(probabilities, 1)))
    )
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def level_starts(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return a mask per level marking the sorted n-grams that start a new prefix of that length."""
    return list(np.logical_or.accumulate([is_run_start(words) for words in columns]))


class Trie(NamedTuple):
    """An n-gram trie. Each array in ``values`` has an entry per node of a level, in sort order."""

    successors: list[EliasFano]
    pointers: list[EliasFano]
    values: dict[str, np.ndarray]

    @classmethod
    def build(
        cls, columns: Sequence[np.ndarray], values: dict[str, np.ndarray]
    ) -> "Trie":
        """Build from sorted, distinct n-grams, given as a column of positive word ids per level."""
        successors, pointers = [], []
        contexts = np.zeros(min(len(columns[0]), 1), np.int64)
        for words, is_node in zip(columns, level_starts(columns)):
            nodes = np.flatnonzero(is_node)
            starts = np.append(lengths_to_offsets(is_node)[contexts], len(nodes))
            bases = lengths_to_offsets(words[nodes[starts[1:] - 1]])[:-1]
            successors.append(
                EliasFano.encode(words[nodes] + np.repeat(bases, np.diff(starts)))
            )
            pointers.append(EliasFano.encode(starts))
            contexts = nodes
        return cls(successors, pointers, values)

    def walk(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the node index of each n-gram's prefix at every level, or -1 if not found.

        Adjacent n-grams with a common prefix share one lookup, so sorted input is fastest.
        """
        nodes = np.full(len(columns[0]), 0 if self.successors[0].size else -1)
        level_nodes = []
        for level, (words, is_new_prefix) in enumerate(
            zip(columns, level_starts(columns))
        ):
            contexts = nodes[is_new_prefix]
            words = words[is_new_prefix]
            valid_idx = np.flatnonzero(contexts >= 0)
            children = np.full(len(contexts), -1)
            children[valid_idx] = self._children(
                level, contexts[valid_idx], words[valid_idx]
            )
            nodes = children[np.cumsum(is_new_prefix) - 1]
            level_nodes.append(nodes)
        return level_nodes

    def read(self, name: str, nodes: np.ndarray, absent: int) -> np.ndarray:
        result = np.full(len(nodes), absent, np.uint8)
        result[nodes >= 0] = self.values[name][nodes[nodes >= 0]]
        return result

    def save(self, uri: str) -> None:
        """Write the trie to a single Arrow file atomically, so task retries are safe."""
        arrays = {f"values/{name}": array for name, array in self.values.items()}
        for kind in ("successors", "pointers"):
            for level, sequence in enumerate(getattr(self, kind)):
                for field, array in sequence._asdict().items():
                    arrays[f"{kind}/{level}/{field}"] = array
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        batch = pa.record_batch(columns)
        fs, path = resolve_filesystem(uri)
        tmp_path = f"{path}.{uuid.uuid4().hex}.pending"
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Load a trie without decoding it. Local files are memory-mapped; others are fetched."""
        fs, path = resolve_filesystem(uri)
        opener = pa.memory_map if fs.type_name == "local" else fs.open_input_file
        with opener(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}

        def select_by_prefix(prefix: str) -> dict[str, np.ndarray]:
            matching_names = [name for name in arrays if name.startswith(prefix)]
            return {name.removeprefix(prefix): arrays[name] for name in matching_names}

        levels = range(len(select_by_prefix("successors/")) // len(EliasFano._fields))
        successors, pointers = (
            [EliasFano(**select_by_prefix(f"{kind}/{level}/")) for level in levels]
            for kind in ("successors", "pointers")
        )
        return cls(successors, pointers, select_by_prefix("values/"))

    def _children(
        self, level: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        successors = self.successors[level]
        is_new_context = is_run_start(contexts)
        start, end = (
            self.pointers[level].at(contexts[is_new_context] + step) for step in (0, 1)
        )
        base = np.where(start > 0, successors.at(np.maximum(start - 1, 0)), 0)
        context_idx = np.cumsum(is_new_context) - 1
        nodes = successors.find(base[context_idx] + words)
        return np.where(
            (nodes >= start[context_idx]) & (nodes < end[context_idx]), nodes, -1
        )

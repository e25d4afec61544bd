"""A lexicon of words with values, as a minimal acyclic automaton in one array.

Words share both their beginnings and their endings.  Each edge knows how many
words come before it, so the sum along a path is the word's place in sorted
order, and values are kept in that order outside the shared part.  The array is
read through a memory map: tasks on one machine share its pages.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from pointmine.session import work_dir


def compile_lexicon(values: Mapping[bytes, Iterable[int]]) -> np.ndarray:
    """The automaton of the given words as one int32 array, with a list of numbers for each word."""
    known: dict[tuple, int] = {}  # finished states by what they look like
    edges: list[tuple[tuple[int, int], ...]] = []
    final: list[int] = []
    path: list[list] = [[[], 0]]  # [edges, final] of the states along the last word

    def close(depth: int, word: bytes) -> None:
        """Finish the states below `depth`, reusing equal ones."""
        while len(path) - 1 > depth:
            own, ends = path.pop()
            look = (tuple(own), ends)
            if look not in known:
                known[look] = len(edges)
                edges.append(look[0])
                final.append(ends)
            path[-1][0].append((word[len(path) - 1], known[look]))

    last = b""
    words = sorted(values)
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common, last)
        path += [[[], 0] for _ in range(len(word) - common)]
        path[-1][1] = 1
        last = word
    close(0, last)
    edges.append(tuple(path[0][0]))
    final.append(path[0][1])

    below = np.zeros(len(edges), np.int64)  # states come after those they lead to
    keys, targets, before = [], [], []
    for state, own in enumerate(edges):
        seen = final[state]
        for label, target in own:
            keys.append(state << 8 | label)
            targets.append(target)
            before.append(seen)
            seen += below[target]
        below[state] = seen
    lists = [list(values[w]) for w in words]
    firsts = np.cumsum([0, *map(len, lists)])
    parts = [keys, targets, before, final, firsts, [x for own in lists for x in own]]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int32)


class Lexicon:
    """Looks words up in an array made by `compile_lexicon`."""

    def __init__(self, array: np.ndarray):
        bounds = np.cumsum([6, *array[:6].tolist()])
        self.keys, self.targets, self.before, self.final, self.firsts, self.values = (array[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word among the sorted words, or -1; all words advance by a byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), len(self.final) - 1, np.int64)
        place = np.zeros(len(words), np.int64)
        going = np.arange(len(words))
        for depth in range(int(sizes.max(initial=0))):
            going = going[sizes[going] > depth]
            wanted = state[going] << 8 | data[starts[going] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), max(0, len(self.keys) - 1))
            known = self.keys[edge] == wanted if len(self.keys) else np.zeros(len(going), bool)
            state[going[~known]] = -1
            going, edge = going[known], edge[known]
            state[going] = self.targets[edge]
            place[going] += self.before[edge]
        found = (state >= 0) & (self.final[state] == 1)
        return np.where(found, place, -1)

    def of(self, place: int) -> tuple[int, ...]:
        return tuple(self.values[self.firsts[place] : self.firsts[place + 1]].tolist())


def share(spark: SparkSession, array: np.ndarray) -> str:
    """Hand an array to every executor as a file; returns the name for `mapped`."""
    folder = work_dir(spark, "lexicon")
    name = folder.rpartition("/")[2] + ".npy"
    content = io.BytesIO()
    np.save(content, array)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(content.getvalue())
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def mapped(name: str) -> np.ndarray:
    return np.load(SparkFiles.get(name), mmap_mode="r")

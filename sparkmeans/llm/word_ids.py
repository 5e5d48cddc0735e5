"""Token ids of many texts by way of their distinct words.

Both tokenizers here treat words on their own, so a word is encoded once and remembered.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_AT_ONCE = 4 << 20
WORDS_REMEMBERED = 500_000


def _worker_state() -> dict[str, Any]:
    return vars(sys.modules.setdefault("_worker_state", ModuleType("_worker_state"))).setdefault("tables", {})


def remembered(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this Python worker first asked for ``name``, or since it last called :func:`forget`.

    Spark reuses its Python workers, so tables built for one task serve the next ones too.
    """
    state = _worker_state()
    if name not in state:
        state[name] = make()
    return state[name]


def forget() -> None:
    """Give back the memory of all remembered tables, for work that has no use for them.

    Reused workers would otherwise hold them as long as the application runs.
    """
    state = _worker_state()
    if state:
        state.clear()
        pa.default_memory_pool().release_unused()


def in_portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, missing ones as empty, in lists of about ``TEXT_AT_ONCE`` bytes."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        size += len(portion[-1])
        if size >= TEXT_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


class WordIds:
    """Ids of texts as little-endian 32-bit integers.

    ``split`` cuts each text of a list into words, ``encode`` gives the ids of each word of a list, and ``divide``
    cuts a word further, into parts that are more often known already.
    """

    def __init__(self, split: Callable[[list[str]], pa.ListArray], encode: Callable[[list[str]], list[bytes]],
                 divide: Callable[[str], tuple[str, ...]] = lambda word: (word,)):
        self.split, self.encode, self.divide = split, encode, divide
        self.known: dict[str, bytes] = {}

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        for portion in in_portions(texts):
            words = self.split(portion)
            coded = words.values.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            self.learn(set(distinct))
            ids = pa.array(map(self.known.__getitem__, distinct), pa.binary())
            yield from joined(words.offsets, ids.take(coded.indices))

    def learn(self, needed: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.known) > WORDS_REMEMBERED:  # words of the present texts are likely to come again
            self.known = {word: self.known[word] for word in needed if word in self.known}
        parts = {word: self.divide(word) for word in needed.difference(self.known)}
        new = list(set().union(*parts.values()).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        ids = self.known.__getitem__
        self.known.update({word: b"".join(map(ids, its)) for word, its in parts.items() if its != (word,)})


def joined(offsets: pa.Array, parts: pa.Array) -> list[bytes]:
    """The parts between each offset and the next one as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"").to_pylist()


def id_lists(encoded: list[bytes]) -> pa.Array:
    """One list of 32-bit ids for each text."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

"""A recurrent network that tells which blocks of a page belong to its main text.

Each block is a vector of hashed tag-path tokens, hashed words and a few measures.  Two LSTM layers read a
page's blocks, one from the top and one from the bottom, so that each decision knows the whole page.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

from sparkmeans.llm.page_blocks import PATH_BUCKETS, Block, blocks_of
from sparkmeans.llm.page_layouts import MARK, Layouts

WORD_BUCKETS = 128
N_INPUTS = PATH_BUCKETS + WORD_BUCKETS + 4
CELLS = 20
TRAINING_PAGES = 1_500
PAGES_PER_STEP = 50
PASSES = 4
BLOCKS_AT_ONCE = 4_096


def inputs_of(blocks: list[Block]) -> np.ndarray:
    rows = np.zeros((len(blocks), N_INPUTS), np.float32)
    paths = np.frombuffer(b"".join(b.path.to_bytes(PATH_BUCKETS // 8, "little") for b in blocks), np.uint8)
    rows[:, :PATH_BUCKETS] = np.unpackbits(paths.reshape(len(blocks), -1), axis=1, bitorder="little")
    for row, block in zip(rows, blocks):
        words = block.text.lower().encode("utf-8", "replace").split()
        counts = np.bincount([crc32(w) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        row[PATH_BUCKETS:-4] = counts / len(words)
        row[-4:] = np.log1p(len(words)) / 3, block.linked, block.text[-1] in ".!?", 1
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Lstm:
    """One direction; pages lie side by side, padded at their ends, and their states stay zero there."""

    def __init__(self, random: np.random.Generator):
        self.w = random.normal(0, 0.1, (N_INPUTS, 4 * CELLS)).astype(np.float32)
        self.u = random.normal(0, 0.2, (CELLS, 4 * CELLS)).astype(np.float32)

    def run(self, projected: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        h = c = np.zeros((projected.shape[1], CELLS), np.float32)
        out, kept = np.empty((*projected.shape[:2], CELLS), np.float32), []
        for t, x in enumerate(projected):
            z = x + h @ self.u
            gates, new = sigmoid(z[:, : 3 * CELLS]), np.tanh(z[:, 3 * CELLS :])
            i, f, o = gates[:, :CELLS], gates[:, CELLS : 2 * CELLS], gates[:, 2 * CELLS :]
            before, c = (h, c), (f * c + i * new) * real[t]
            squashed = np.tanh(c)
            h = out[t] = o * squashed * real[t]
            if keep:
                kept.append((*before, i, f, o, new, squashed))
        return out, kept

    def gradients(self, inputs: np.ndarray, real: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_z, d_u = np.empty((*d_out.shape[:2], 4 * CELLS), np.float32), np.zeros_like(self.u)
        d_h = d_c = np.zeros(d_out.shape[1:], np.float32)
        for t in range(len(d_out) - 1, -1, -1):
            h, c, i, f, o, new, squashed = kept[t]
            d_h = (d_h + d_out[t]) * real[t]
            d_c = (d_c + d_h * o * (1 - squashed**2)) * real[t]
            d_z[t] = np.concatenate((d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)), axis=1)
            d_u += h.T @ d_z[t]
            d_h, d_c = d_z[t] @ self.u.T, d_c * f
        return inputs.reshape(-1, N_INPUTS).T @ d_z.reshape(-1, 4 * CELLS), d_u


class BlockLabeller:
    """Trained on pages made by :class:`Layouts`; the seed settles all of it, so every run labels alike."""

    def __init__(self, seed: int = 1, n_pages: int = TRAINING_PAGES):
        random = np.random.default_rng(seed)
        self.down, self.up = Lstm(random), Lstm(random)
        self.v = random.normal(0, 0.2, 2 * CELLS + 1).astype(np.float32)
        layouts = Layouts(seed)
        pages = []
        for _ in range(n_pages):
            blocks = blocks_of(layouts.page())
            labels = np.array([MARK in b.text for b in blocks], np.float32)
            for b in blocks:
                b.text = b.text.replace(MARK, "")
            pages.append((inputs_of(blocks), labels))
        weights = [self.down.w, self.down.u, self.up.w, self.up.u, self.v]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(PASSES):
            order = random.permutation(len(pages))
            for start in range(0, len(pages), PAGES_PER_STEP):
                step += 1
                for w, m, s, g in zip(weights, mean, square, self._gradients([pages[i] for i in order[start : start + PAGES_PER_STEP]])):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        size = max(len(labels) for _, labels in pages)
        x, y, real = (np.zeros((size, len(pages), n), np.float32) for n in (N_INPUTS, 1, 1))
        for i, (inputs, labels) in enumerate(pages):
            x[: len(labels), i], y[: len(labels), i, 0], real[: len(labels), i] = inputs, labels, 1
        down, kept_down = self.down.run(x @ self.down.w, real, keep=True)
        up, kept_up = self.up.run(x[::-1] @ self.up.w, real[::-1], keep=True)
        both = np.concatenate((down, up[::-1], real), axis=2)
        error = ((sigmoid(both @ self.v)[..., None] - y) * real / real.sum()).astype(np.float32)
        d_both = error * self.v
        return [*self.down.gradients(x, real, kept_down, d_both[..., :CELLS]),
                *self.up.gradients(x[::-1], real[::-1], kept_up, d_both[::-1, :, CELLS:-1]),
                np.einsum("tbk,tbi->k", both, error)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        blocks = [b for page in pages for b in page]
        if not blocks:
            return [np.zeros(0, bool) for _ in pages]
        w = np.concatenate((self.down.w, self.up.w), axis=1)
        projected = np.concatenate([inputs_of(blocks[i : i + BLOCKS_AT_ONCE]) @ w for i in range(0, len(blocks), BLOCKS_AT_ONCE)])
        sizes = np.array([len(page) for page in pages])
        starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        while len(order):  # pages of like length together, so that little is padded
            n = max(1, int(np.searchsorted(np.arange(1, len(order) + 1) * sizes[order], 8 * BLOCKS_AT_ONCE)))
            group, order = order[:n], order[n:]
            nth = np.arange(sizes[group].max())[:, None]
            real = nth < sizes[group]
            x = projected[np.where(real, starts[group] + nth, 0)]
            real = real[..., None].astype(np.float32)
            down = self.down.run(x[..., : 4 * CELLS], real)[0]
            up = self.up.run(x[::-1, :, 4 * CELLS :], real[::-1])[0][::-1]
            scores = np.concatenate((down, up, real), axis=2) @ self.v
            for i, page in enumerate(group):
                result[page] = scores[: sizes[page], i] > 0
        return result

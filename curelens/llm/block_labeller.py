"""Main text of web pages: a recurrent network labels every block in view of the whole page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from curelens.llm.html_blocks import Block, blocks
from curelens.llm.page_layouts import Layouts
from curelens.llm.rows import map_rows

BUCKETS = 2048
PATH_SIZE, WORD_SIZE, NUMBERS, HIDDEN = 24, 16, 6, 24
PAGES_AT_ONCE = 64
CHARS_AT_ONCE = 1 << 22
#: Pages are labelled together as long as their number times the blocks of the longest stays below this.
CELLS_AT_ONCE = 1 << 14
STEPS_AT_ONCE = 1 << 10
NAME_PART = re.compile(r"[A-Za-z][a-z]*|[0-9]+")


@lru_cache(100_000)
def _element(name: str, words: str) -> tuple[int, ...]:
    """Buckets of an element's name and of the parts of its class, id and role."""
    parts = {part.lower() for part in NAME_PART.findall(words) if not part.isdigit()}
    return (crc32(f"<{name}>".encode()) % BUCKETS, *(crc32(part.encode()) % BUCKETS for part in sorted(parts)))


class Features:
    """The blocks of several pages as arrays: hashed path parts, hashed words and a few figures."""

    def __init__(self, pages: list[list[Block]]):
        paths, words, figures, self.lengths = [], [], [], np.array([len(page) for page in pages])
        for page in pages:
            for place, block in enumerate(page):
                paths.append(sorted({bucket for element in block.path for bucket in _element(*element)}) or [0])
                all_words = block.text.lower().encode("utf-8", "replace").split()
                words.append(sorted({crc32(word) % BUCKETS for word in set(all_words)}) or [0])
                size = len(block.text)
                figures.append((np.log1p(size) / 5, np.log1p(len(all_words)) / 4, block.linked / size,
                                block.text[-1] in ".!?…\"”", place / len(page), 1 / (1 + place)))
        self.figures = np.array(figures, np.float32).reshape(-1, NUMBERS)
        self.paths, self.path_starts = self._flat(paths)
        self.words, self.word_starts = self._flat(words)

    @staticmethod
    def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in lists], np.int64)
        return np.array([y for x in lists for y in x], np.int64), np.cumsum(sizes) - sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over the blocks of a page."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + NUMBERS

        def start(*shape: int, scale: float = 0.2) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {"path": start(BUCKETS, PATH_SIZE, scale=0.02), "word": start(BUCKETS, WORD_SIZE, scale=0.02), "out": start(2 * HIDDEN), "bias": start(1)}
        for way in ("ahead", "back"):
            self.weights |= {way + "_in": start(size, 4 * HIDDEN), way + "_state": start(HIDDEN, 4 * HIDDEN), way + "_bias": start(4 * HIDDEN)}

    def _inputs(self, features: Features) -> np.ndarray:
        path = np.add.reduceat(self.weights["path"][features.paths], features.path_starts)
        counts = np.diff(np.append(features.word_starts, len(features.words)))
        word = np.add.reduceat(self.weights["word"][features.words], features.word_starts) / np.sqrt(counts)[:, None]
        return np.concatenate([path, word, features.figures], axis=1).astype(np.float32)

    def _run(self, way: str, inputs: np.ndarray, mask: np.ndarray, learning: bool) -> tuple[np.ndarray, list[tuple]]:
        """States for [step, page]; the way back runs over reversed steps.  What gradients need
        is kept only for learning."""
        w, state = self.weights[way + "_state"], np.zeros((inputs.shape[1], HIDDEN), np.float32)
        cell, first = state, None
        states, kept = np.zeros((*inputs.shape[:2], HIDDEN), np.float32), []
        for step in range(len(inputs)) if way == "ahead" else range(len(inputs) - 1, -1, -1):
            if first is None or not first <= step < first + STEPS_AT_ONCE:
                first = step - step % STEPS_AT_ONCE
                ready = inputs[first:first + STEPS_AT_ONCE] @ self.weights[way + "_in"] + self.weights[way + "_bias"]
            gates = ready[step - first] + state @ w
            take, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new, on = np.tanh(gates[:, 3 * HIDDEN:]), mask[step][:, None]
            before, previous = cell, state
            cell = (keep * cell + take * new) * on
            seen = np.tanh(cell)
            states[step] = state = show * seen * on
            if learning:
                kept.append((step, take, keep, show, new, before, previous, seen, on))
        return states, kept

    def _places(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        page = np.repeat(np.arange(len(features.lengths)), features.lengths)
        return np.arange(len(page)) - np.repeat(np.cumsum(features.lengths) - features.lengths, features.lengths), page

    def _forward(self, features: Features, learning: bool = False) -> tuple:
        step, page = self._places(features)
        flat = self._inputs(features)
        inputs = np.zeros((features.lengths.max(), len(features.lengths), flat.shape[1]), np.float32)
        inputs[step, page] = flat
        mask = (np.arange(len(inputs))[:, None] < features.lengths).astype(np.float32)
        runs = {way: self._run(way, inputs, mask, learning) for way in ("ahead", "back")}
        joined = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)[step, page]
        return _sigmoid(joined @ self.weights["out"] + self.weights["bias"]), joined, inputs, runs, step, page

    def probabilities(self, features: Features) -> np.ndarray:
        """How likely each block is main text, for the blocks of all pages in order."""
        return self._forward(features)[0]

    def gradients(self, features: Features, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean cross-entropy, by back-propagation through the pages."""
        found, joined, inputs, runs, step, page = self._forward(features, learning=True)
        error = ((found - labels) / len(labels)).astype(np.float32)
        grads = {"out": joined.T @ error, "bias": error.sum(keepdims=True)}
        from_out = np.zeros((*inputs.shape[:2], 2 * HIDDEN), np.float32)
        from_out[step, page] = error[:, None] * self.weights["out"]
        to_inputs = np.zeros_like(inputs)
        for way, part in (("ahead", from_out[..., :HIDDEN]), ("back", from_out[..., HIDDEN:])):
            w_in, w_state = self.weights[way + "_in"], self.weights[way + "_state"]
            gates, state_sum = np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(w_state)
            d_state = d_cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            for at, take, keep, show, new, before, previous, seen, on in reversed(runs[way][1]):
                d_state = (d_state + part[at]) * on
                d_cell = (d_cell + d_state * show * (1 - seen**2)) * on
                gates[at] = np.concatenate([d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep),
                                            d_state * seen * show * (1 - show), d_cell * take * (1 - new**2)], axis=1)
                state_sum += previous.T @ gates[at]
                d_state, d_cell = gates[at] @ w_state.T, d_cell * keep
            grads |= {way + "_in": np.einsum("tbi,tbg->ig", inputs, gates, optimize=True), way + "_state": state_sum, way + "_bias": gates.sum(axis=(0, 1))}
            to_inputs += gates @ w_in.T
        flat = to_inputs[step, page]
        counts = np.diff(np.append(features.word_starts, len(features.words)))
        for name, ids, starts, part in (("path", features.paths, features.path_starts, flat[:, :PATH_SIZE]),
                                        ("word", features.words, features.word_starts, flat[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] / np.sqrt(counts)[:, None])):
            owner = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(ids))))
            grads[name] = np.stack([np.bincount(ids, column[owner], BUCKETS) for column in part.T], axis=1).astype(np.float32)
        return grads


@cache
def trained(pages: int = 6000, rounds: int = 4, rate: float = 0.01, seed: int = 0) -> Labeller:
    """A labeller that has learned from ``pages`` made-up layouts; the same for the same arguments."""
    model, layouts, random = Labeller(seed), Layouts(seed), np.random.default_rng(seed)
    made = [layouts.page() for _ in range(pages)]
    first = {name: np.zeros_like(x) for name, x in model.weights.items()}
    second = {name: np.zeros_like(x) for name, x in model.weights.items()}
    batches = []
    order = np.argsort([len(page) for page in made], kind="stable")
    for at in range(0, pages, 32):
        part = [made[i] for i in order[at:at + 32]]
        batches.append((Features([[block for block, _ in page] for page in part]), np.array([label for page in part for _, label in page])))
    for turn in range(1, rounds * len(batches) + 1):
        if turn % len(batches) == 1:
            random.shuffle(batches)
        slower = rate * (1 - turn / (rounds * len(batches) + 1))
        for name, grad in model.gradients(*batches[turn % len(batches)]).items():
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.001 * (grad**2 - second[name])
            model.weights[name] -= slower * (first[name] / (1 - 0.9**turn)) / (np.sqrt(second[name] / (1 - 0.999**turn)) + 1e-8)
    return model


def main_texts(model: Labeller, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    parsed, texts = [blocks(page) for page in pages], [""] * len(pages)
    waiting = sorted((len(page), number) for number, page in enumerate(parsed) if page)
    while waiting:
        together = [waiting.pop()]
        while waiting and (len(together) + 1) * together[0][0] <= CELLS_AT_ONCE:
            together.append(waiting.pop())
        likely = iter(model.probabilities(Features([parsed[number] for _, number in together])))
        for _, number in together:
            texts[number] = "\n".join([block.text for block in parsed[number] if next(likely) > 0.5])
    return texts


def extract(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole ``html``.

    Pages that are null, empty or without main text have an empty ``text``.  Repeated rows give
    repeated rows.
    """
    model = model or trained()

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        held, chars = [], 0
        for value in values:
            held.append(value)
            chars += len(value[2] or "")
            if len(held) >= PAGES_AT_ONCE or chars > CHARS_AT_ONCE:
                yield from zip(*zip(*[row[:2] for row in held]), main_texts(model, [row[2] or "" for row in held]))
                held, chars = [], 0
        if held:
            yield from zip(*zip(*[row[:2] for row in held]), main_texts(model, [row[2] or "" for row in held]))

    return map_rows(pages.select("page_id", "url", "html"), rows, "page_id bigint, url string, text string")

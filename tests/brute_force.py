"""Brute-force reference implementations used to verify the library's optimized versions."""

from __future__ import annotations

import math
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np


def word_edits(reference: list[str], hypothesis: list[str]) -> int:
    prev_row = list(range(len(hypothesis) + 1))
    for i, ref_word in enumerate(reference, 1):
        row = [i]
        for j, hyp_word in enumerate(hypothesis):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (ref_word != hyp_word),
                )
            )
        prev_row = row
    return prev_row[-1]


def resample(samples: np.ndarray, rate: int) -> np.ndarray:
    bandwidth = min(rate, 16_000)
    times = np.arange(len(samples)) / rate
    output_length = math.ceil(len(samples) * 16_000 / rate)
    return np.array(
        [
            bandwidth / rate * samples @ np.sinc(bandwidth * (k / 16_000 - times))
            for k in range(output_length)
        ]
    )


def log_mel(samples: np.ndarray) -> np.ndarray:
    waveform = np.zeros(480_000)
    waveform[: len(samples)] = samples[:480_000]
    waveform = np.concatenate([waveform[200:0:-1], waveform, waveform[-2:-202:-1]])
    window = 0.5 - 0.5 * np.cos(math.tau * np.arange(400) / 400)
    power = (
        np.abs(
            np.fft.fft(
                [waveform[160 * t : 160 * t + 400] * window for t in range(3000)]
            )[:, :201]
        )
        ** 2
    )

    max_mel = 15 + 27 * math.log(8, 6.4)
    edges_hz = [
        200 / 3 * mel if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27)
        for mel in np.linspace(0, max_mel, 82)
    ]
    filters = [
        [
            max(0, min((40 * k - lo) / (mid - lo), (hi - 40 * k) / (hi - mid)))
            * 2
            / (hi - lo)
            for k in range(201)
        ]
        for lo, mid, hi in zip(edges_hz, edges_hz[1:], edges_hz[2:])
    ]
    log_spec = np.log10(np.maximum(np.array(filters) @ power.T, 1e-10))
    return (np.maximum(log_spec, log_spec.max() - 8) + 4) / 4


def find_nearest_neighbors(point, examples: np.ndarray, ids, k: int) -> list[int]:
    """Return the indices of the ``k`` nearest examples, breaking ties by lowest ID."""
    return np.lexsort((ids, ((examples - point) ** 2).sum(axis=1).round(8)))[
        :k
    ].tolist()


class ElementTextParser(HTMLParser):
    """Collect each element's text and href, keyed by ``tag.class``, using the standard library's HTML parser."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.found, self._open = defaultdict(list), []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {"text": "", "href": dict(attrs).get("href")}
        for class_name in set((dict(attrs).get("class") or "").split()):
            self.found[f"{tag}.{class_name}"].append(element)
        if tag not in ("br", "img", "meta"):
            self._open.append((tag, element))

    def handle_endtag(self, tag):
        if tag in dict(self._open):
            while self._open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not {"script", "style"} & dict(self._open).keys():
            for _, element in self._open:
                element["text"] += data

"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

FIRST_SEARCH_LENGTH = 32
_MODULUS = 2**61 - 1
_BASE = 1_000_003

# ``None`` represents a gap or a marked token (one already covered by a tile), and never matches.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: Tokens, text: Tokens, min_length: int) -> list[Tile]:
    """Tile both sequences with common substrings of at least ``min_length`` tokens, longest first.

    Tiles never overlap but may appear in any order, so reordered passages are also matched. Ties
    on length are broken by the earliest position in the item, then in the text.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(FIRST_SEARCH_LENGTH, min_length)
    while True:
        heap = [(-m.length, m) for m in _maximal_matches(item, text, search_length)]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            unmarked = [
                seg
                for seg in _unmarked_segments(item, text, match)
                if seg.length >= search_length
            ]
            if unmarked == [match]:
                tiles.append(match)
                item[match.item_start : match.item_start + match.length] = [
                    None
                ] * match.length
                text[match.text_start : match.text_start + match.length] = [
                    None
                ] * match.length
            else:
                for seg in unmarked:
                    heapq.heappush(heap, (-seg.length, seg))
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _maximal_matches(item: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended."""
    item_starts = defaultdict(list)
    for start, fingerprint in _rolling_hashes(item, min_length):
        item_starts[fingerprint].append(start)
    for t, fingerprint in _rolling_hashes(text, min_length):
        for i in item_starts.get(fingerprint, ()):
            if i and t and item[i - 1] is not None and item[i - 1] == text[t - 1]:
                continue
            size = 0
            max_size = min(len(item) - i, len(text) - t)
            while (
                size < max_size
                and item[i + size] is not None
                and item[i + size] == text[t + size]
            ):
                size += 1
            if size >= min_length:
                yield Tile(i, t, size)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of each window of ``window_size`` unmarked tokens."""
    base_power = pow(_BASE, window_size, _MODULUS)
    fingerprint = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[end - window_size] if run_length > window_size else 0
        fingerprint = (
            fingerprint * _BASE + token - outgoing_token * base_power
        ) % _MODULUS
        if run_length >= window_size:
            yield end - window_size + 1, fingerprint


def _unmarked_segments(item: Tokens, text: Tokens, match: Tile) -> Iterator[Tile]:
    """Yield the segments of a match that are not covered by tiles added since it was found."""

    def is_unmarked(offset: int) -> bool:
        return None not in (
            item[match.item_start + offset],
            text[match.text_start + offset],
        )

    for unmarked, offsets in groupby(range(match.length), is_unmarked):
        if unmarked:
            first, *rest = offsets
            yield Tile(
                match.item_start + first, match.text_start + first, len(rest) + 1
            )

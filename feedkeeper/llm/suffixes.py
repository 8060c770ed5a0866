"""Suffix sorting in two stages, for finding long strings that occur more than once in a set of texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def sorted_suffixes(texts: list[bytes], starts: int) -> tuple[bytes, np.ndarray]:
    """The texts in one buffer and, in order, the suffixes that begin at least ``starts`` bytes before a text's end.

    A suffix ends with its text. First, only suffixes that are smaller than their successor (the suffix one byte
    on) are sorted directly. All others begin with a byte that is at least the successor's first, so scanning the
    buckets of first bytes upwards meets their successors in order and puts each into its place.
    """
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1  # each text is followed by one byte for its end
    buffer = b"\0".join(texts) + b"\0"
    value = np.frombuffer(buffer, np.uint8).astype(np.int16) + 1
    value[ends] = 0
    end_of = np.repeat(ends, np.diff(np.append(-1, ends)))
    asked = end_of - np.arange(len(value)) >= starts
    # In a run of equal bytes, all suffixes compare with their successors as the run's last one does.
    last_of_run = np.flatnonzero(np.append(value[1:] != value[:-1], True))
    run = np.repeat(np.arange(len(last_of_run)), np.diff(np.append(-1, last_of_run)))
    smaller = np.append(value[1:] > value[:-1], False)[last_of_run[run]]
    # Placing a suffix takes its successor, up to the next one that is sorted directly.
    reach = np.where(smaller | (value == 0), np.arange(len(value)), len(value))
    anchor = np.minimum.accumulate(reach[::-1])[::-1]
    wanted = np.zeros(len(value) + 1, np.int32)
    places = np.flatnonzero(asked)
    np.add.at(wanted, places, 1)
    np.add.at(wanted, anchor[places] + 1, -1)
    wanted = np.cumsum(wanted)[:-1] > 0
    direct = sorted(np.flatnonzero(wanted & smaller).tolist(), key=lambda i: buffer[i : end_of[i]])
    direct = np.array(direct, np.int64)
    larger = wanted & ~smaller & (value > 0)

    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    cuts = np.searchsorted(value[direct], np.arange(258))
    order = []
    for first in range(257):
        if first:
            bucket = waiting.pop(first, [])
            wave = np.concatenate(bucket) if bucket else direct[:0]
            while len(wave):  # runs of the bucket's own byte, from the shortest on
                wave = wave[wave > 0] - 1
                wave = wave[larger[wave] & (value[wave] == first)]
                bucket.append(wave)
            found = np.concatenate([*bucket, direct[cuts[first] : cuts[first + 1]]])
            order.append(found)
        else:
            found = ends[wanted[ends]]
        before = found[found > 0] - 1
        before = before[larger[before] & (value[before] > first)]
        by_byte = before[np.argsort(value[before], kind="stable")]
        for part in np.split(by_byte, np.flatnonzero(np.diff(value[by_byte])) + 1) if len(by_byte) else ():
            waiting[int(value[part[0]])].append(part)
    ordered = np.concatenate(order)
    return buffer, ordered[asked[ordered]]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes begin that also begin anywhere else in the texts.

    Equal strings are neighbours in suffix order, so it takes the common prefixes of adjacent suffixes.
    """
    if not texts:
        return []
    buffer, order = sorted_suffixes(texts, length)
    places = order.tolist()
    same = np.array([buffer[i : i + length] == buffer[j : j + length] for i, j in zip(places, places[1:])], bool)
    found = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return [part - begin for part, begin in zip(np.split(found, np.searchsorted(found, begins[1:-1])), begins)]

"""Links among rows that share a key and are near each other, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def joined_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (the smallest member of everyone's group) after the groups of each a and b are joined."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        roots[high[apart]] = low[apart]
        while not np.array_equal(further := roots[roots], roots):
            roots = further
    return roots


def near_links(keys: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows to link so that all near rows with equal keys are joined, directly or by way of others.

    ``near`` tells for two arrays of rows which pairs are near.  Every two rows with the
    same key are compared unless they are joined already; ``keys`` must be sorted.  There are fewer links than rows,
    however many pairs are near.
    """
    roots = np.arange(len(keys))
    left = roots
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        apart = left[roots[left] != roots[left + step]]
        found = apart[near(apart, apart + step)]
        roots = joined_groups(roots, found, found + step)
    linked = np.flatnonzero(roots != np.arange(len(keys)))
    return linked, roots[linked]


def link_batches(
    batches: Iterator[pa.RecordBatch],
    decode: Callable[[pa.Array], np.ndarray],
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the values of rows (key, value) that arrive sorted by key.

    ``decode`` makes an array of values, ``near`` compares two of them row by row.  Only
    the rows of one key and one batch are held at a time.
    """
    keys, held = np.zeros(0, np.int64), None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        held = batch["value"] if held is None else pa.concat_arrays([held, batch["value"]])
        whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        yield _links(keys[:whole], held.slice(0, whole), decode, near)
        keys, held = keys[whole:], held.slice(whole)
    if held is not None:
        yield _links(keys, held, decode, near)


def _links(keys: np.ndarray, held: pa.Array, decode, near) -> pa.RecordBatch:
    shared = np.zeros(len(keys), bool)
    shared[1:] = keys[1:] == keys[:-1]
    shared[:-1] |= shared[1:]
    rows = np.flatnonzero(shared)
    held = held.take(pa.array(rows))
    values = decode(held)
    a, b = near_links(keys[rows], lambda i, j: near(values[i], values[j]))
    return pa.RecordBatch.from_arrays([held.take(pa.array(a)), held.take(pa.array(b))], ["a", "b"])

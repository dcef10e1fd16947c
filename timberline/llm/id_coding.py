"""Adaptive context-mixing range coder for token ids, for many positions of a block at a time.

A block's ids are laid out in lanes: each lane is one stretch of the block with a range
coder of its own, and all lanes move on together, one id a step, as numpy vectors.  They
share one model, which starts empty in every block, so each block can be read alone.

The model learns in stages.  Whenever the number of steps has grown by ``GROWTH``, coder and
decoder both learn from all ids so far:

*   order 0: how frequent each id is, as 65,536 slots dealt to the ids seen;
*   order 1 and 2: the id that most often follows one id, or two, and how surely it does.

These predictions are mixed: of the coder's range, the order-2 id and the order-1 id get
the shares that they earned in the stage before at the same sureness, and the order-0
slots the rest.  An id not seen before takes the slots of the escape and is written as it is.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
HEADER = struct.Struct("<4sIIIII")
LANES, STEPS, GROWTH = 4096, 256, 4
#: Range coder: 24-bit digits, a 48-bit window and shares in 2**24 parts.
DIGIT, LOW, WINDOW = 24, (1 << 24) - 1, (1 << 48) - 1
WHOLE, SLOTS = 1 << 24, 1 << 16
#: Sureness of a prediction in eighths, and the bits that it takes for both orders together.
SURE, SURE_BITS = 8, 6
PAIRS = 1 << SURE_BITS
#: Bits of an id, and of the slots for contexts of two ids.
ID_BITS, PAIR_BITS = 24, 18
ID_MASK = (1 << ID_BITS) - 1
#: Steps that the coder predicts at a time.
SLICE = 8


def _pair_slot(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Slot of the two ids before a position; pairs that share one are predicted as one."""
    return (last * 0x9E3779B1 + before * 0x3C6EF35F) >> 11 & ((1 << PAIR_BITS) - 1)


def _followers(context: np.ndarray, ids: np.ndarray, size: int, unit: int) -> np.ndarray:
    """For each context the id that followed most often, above its sureness in multiples of ``unit``."""
    keys = np.sort(context << ID_BITS | ids, axis=None)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    keys = keys[first]
    begin = np.flatnonzero(np.diff(keys >> ID_BITS, prepend=-1))
    best = np.maximum.reduceat(times << ID_BITS | keys & ID_MASK, begin)
    total = np.add.reduceat(times, begin)
    out = np.zeros(size, np.int64)
    out[keys[begin] >> ID_BITS] = (best & ID_MASK) << SURE_BITS | SURE * (best >> ID_BITS) // (total + 2) * unit
    return out


class Model:
    """What a block's ids so far say about the next one."""

    def __init__(self, size: int):
        self.size = size
        sure = np.arange(SURE) / (SURE + 1)
        second = np.tile(sure, SURE)
        self._share(second, np.repeat(sure, SURE) * (1 - second) / 2)

    def _share(self, second: np.ndarray, first: np.ndarray) -> None:
        """Deal out the range for each pair of sureness: order 2, order 1, then the slots of order 0."""
        rest = np.clip(1 - second - first, 1 / 64, 1)
        self.slot = np.minimum((rest * 256).astype(np.int64) + 1, 256)
        self.both = WHOLE - self.slot * SLOTS
        self.second = (self.both * (second / np.maximum(second + first, 1e-9))).astype(np.int64)
        # For the decoder, by kind of stretch (order 2, 1, 0) and pair: where it starts, the width of
        # a slot in it, and factors that turn a place into a slot number (0 for the predicted ids).
        inverse, none = -(-(1 << 34) // self.slot), np.zeros(PAIRS, np.int64)
        self.begin = np.concatenate([none, self.second, self.both])
        self.wide = np.concatenate([self.second, self.both - self.second, self.slot])
        self.factor = np.concatenate([none, none, inverse])
        self.moved = np.concatenate([none, none, (1 << 34) - self.both * inverse])
        self.right = np.zeros(4 * PAIRS, np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Learn from all steps so far (a row for each step, a column for each lane)."""
        if self.right.any():  # each prediction gets the share of ids that it named in the stage before
            none, one, two, same = self.right.reshape(4, PAIRS)
            total = none + one + two + same + 4
            self._share((two + same) / total, one / total)
        counts = np.bincount(ids.ravel(), minlength=self.size + 1)
        seen = np.flatnonzero(counts)
        if len(seen) > SLOTS // 2:  # the most frequent ids get slots; the others stay escapes
            seen = np.sort(seen[np.argsort(-counts[seen], kind="stable")[: SLOTS // 2]])
        escape = max(1, SLOTS * len(seen) // (16 * (ids.size + len(seen))))
        wide = 1 + counts[seen] * (SLOTS - escape - len(seen)) // counts[seen].sum()
        wide = np.append(wide, SLOTS - wide.sum())  # what rounding left over goes to the escape
        names, start = np.append(seen, self.size), np.cumsum(wide) - wide
        self.known = np.zeros(self.size, bool)
        self.known[seen] = True
        self.place = np.full(self.size, start[-1] << 17 | wide[-1])
        self.place[seen] = start[:-1] << 17 | wide[:-1]
        self.named = np.concatenate([[1], np.repeat(names << 34 | start << 17 | wide, wide)])
        last, before = _contexts(ids, 0, len(ids))
        self.after_one = _followers(last, ids, self.size, SURE)
        self.after_two = _followers(_pair_slot(before, last), ids, 1 << PAIR_BITS, 1)

    def predict(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order-1 id, order-2 id and the number of their pair of sureness."""
        one = self.after_one.take(last, mode="wrap")
        two = self.after_two.take(_pair_slot(before, last), mode="wrap")
        return one >> SURE_BITS, two >> SURE_BITS, (one + two) & (PAIRS - 1)

    def count(self, pair: np.ndarray, by_one: np.ndarray, by_two: np.ndarray) -> None:
        """Note which predictions named the right id."""
        kind = by_two.view(np.int8) * np.int8(2) + by_one.view(np.int8)
        self.right += np.bincount((kind * np.int64(PAIRS) + pair).ravel(), minlength=4 * PAIRS)


def _contexts(ids: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The id before each position of some steps, and the one before that (0 where there is none)."""
    padded = ids[max(begin - 2, 0) : end - 1]
    if begin < 2:
        padded = np.concatenate([np.zeros((2 - begin, ids.shape[1]), np.int64), padded])
    return padded[1:], padded[:-1]


def _stages(steps: int) -> list[int]:
    """Steps at which the model learns; the last is the end."""
    ends = [steps]
    while ends[-1] > 1:
        ends.append(-(-ends[-1] // GROWTH))
    return ends[::-1]


def encode_ids(ids: np.ndarray) -> bytes:
    """One block: a header with a checksum, the literal ids and the lanes' digits."""
    count = len(ids)
    lanes = max(1, min(LANES, count // STEPS))
    steps = -(-count // lanes)
    size = int(ids.max()) + 1 if count else 1
    if size > ID_MASK:
        raise ValueError(f"a token id has more than {ID_BITS} bits")
    grid = np.zeros(lanes * steps, np.int64)
    grid[:count] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    stages, model = _stages(steps), Model(size)
    literals = [grid[: stages[0]].ravel()]
    low, span = np.zeros(lanes, np.int64), np.full(lanes, WINDOW)
    digits, written = [], []
    for begin, end in zip(stages, stages[1:]):
        model.learn(grid[:begin])
        for a in range(begin, end, SLICE):
            b = min(a + SLICE, end)
            start, share, literal = _stretches(model, grid, a, b)
            literals.append(literal)
            for place, wide in zip(start, share):
                unit = span >> DIGIT
                low += unit * place
                span = unit * wide
                full = np.flatnonzero(span <= LOW)
                top = low[full]
                digits.append(top >> DIGIT)
                written.append(full)
                low[full] = (top & LOW) << DIGIT
                span[full] <<= DIGIT
    lane, code = np.concatenate([*written, *[np.arange(lanes)] * 2]), np.concatenate([*digits, low >> DIGIT, low & LOW])
    code = code[np.argsort(lane.astype(np.uint16), kind="stable")]
    while len(over := np.flatnonzero(code > LOW)):  # carries go to the digit before, in the same lane
        code[over] &= LOW
        code[over - 1] += 1
    sizes, literal = np.bincount(lane, minlength=lanes), np.concatenate(literals)
    header = HEADER.pack(MAGIC, count, lanes, size, len(literal), zlib.crc32(ids.astype("<u4").tobytes()))
    packed = code.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return b"".join([header, literal.astype("<u4").tobytes(), sizes.astype("<u4").tobytes(), packed.tobytes()])


def _stretches(model: Model, grid: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each id of some steps lies in the range, how wide it is there, and the ids to write as they are."""
    ids = grid[begin:end]
    one, two, pair = model.predict(*_contexts(grid, begin, end))
    slot, both, second = (t.take(pair, mode="wrap") for t in (model.slot, model.both, model.second))
    place = model.place.take(ids, mode="wrap")
    start, share = both + (place >> 17) * slot, (place & 0x1FFFF) * slot
    named_one, named_two = ids == one, ids == two
    model.count(pair, named_one, named_two)
    # Each prediction that names the id has a stretch for it: take the widest.
    first = both - second
    by_one = named_one & (first > share)
    start, share = np.where(by_one, second, start), np.where(by_one, first, share)
    by_two = named_two & (second > share)
    start, share = np.where(by_two, 0, start), np.where(by_two, second, share)
    return start, share, ids[~(model.known[ids] | by_one | by_two)]


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block; fails if they don't give the block's checksum."""
    magic, count, lanes, size, n_literals, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    literal = np.frombuffer(block, "<u4", n_literals, HEADER.size).astype(np.int64)
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size + 4 * n_literals).astype(np.int64)
    packed = np.frombuffer(block, np.uint8, offset=HEADER.size + 4 * (n_literals + lanes)).reshape(-1, 3)
    code = np.zeros((len(packed) + 1, 4), np.uint8)
    code[:-1, :3] = packed
    code = code.view("<u4").ravel().astype(np.int64)
    steps = -(-count // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    stages, model = _stages(steps), Model(size)
    used = stages[0] * lanes
    grid[: stages[0]] = literal[:used].reshape(-1, lanes)
    place = np.cumsum(sizes) - sizes
    window, span = code[place] << DIGIT | code[place + 1], np.full(lanes, WINDOW)
    place += 2
    for begin, end in zip(stages, stages[1:]):
        model.learn(grid[:begin])
        last, before = grid[begin - 1], grid[begin - 2] if begin > 1 else np.zeros(lanes, np.int64)
        for step in range(begin, end):
            one, two, pair = model.predict(last, before)
            unit = span >> DIGIT
            # Exact: a 48-bit number over a 24-bit one is never rounded up to the next whole number.
            value = np.minimum((window / unit).astype(np.int64), LOW)
            late, later = value >= model.second.take(pair, mode="wrap"), value >= model.both.take(pair, mode="wrap")
            kind = (late.view(np.int8) + later.view(np.int8)) * np.int64(PAIRS) + pair
            slot = value * model.factor.take(kind, mode="wrap") + model.moved.take(kind, mode="wrap") >> 34
            named, wide = model.named.take(slot, mode="wrap"), model.wide.take(kind, mode="wrap")
            window -= unit * (model.begin.take(kind, mode="wrap") + (named >> 17 & 0x1FFFF) * wide)
            span = unit * ((named & 0x1FFFF) * wide)
            ids = np.where(later, named >> 34, np.where(late, one, two))
            escaped = np.flatnonzero(ids == size)
            if len(escaped):
                ids[escaped] = literal[used : used + len(escaped)]
                used += len(escaped)
            full = np.flatnonzero(span <= LOW)
            window[full] = window[full] << DIGIT | code[place[full]]
            span[full] <<= DIGIT
            place[full] += 1
            grid[step] = ids
            model.count(pair, ids == one, ids == two)
            before, last = last, ids
    ids = grid.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("damaged block of token ids")
    return ids

"""Compress blocks of token ids with an adaptive context-mixing range coder.

Each block starts from a fresh model and carries a checksum, so it can be decoded and checked for
corruption independently. Arithmetic coding is sequential, so for speed a block is split into
*lanes* of 256 ids. Each lane has its own range coder; all lanes advance in lockstep using
vectorized NumPy operations and share one adaptive model. The model's symbols are the dense ranks
of the ids in the block.

Block layout (little-endian)::

    uint32  number of ids
    uint32  size of the metadata
    uint64  XXH3 of the ids as uint32, seeded with the XXH3 of the metadata
    zlib-compressed metadata: each lane's digit count as uint8, then a bitmap of the ids present
    concatenated range codes of the lanes: uint32 digits, most significant first
"""

import struct
import zlib

import numpy as np
from xxhash import xxh3_64_intdigest

from linkcorpus.llm.arrays import lengths_to_offsets, concat_ranges

MAX_BLOCK_IDS = 1 << 22
MAX_ID = (1 << 18) - 1

_HEADER = struct.Struct("<IIQ")
_IDS_PER_LANE = 256

# Order-0 frequencies sum to 2^18, and the mixture weights of the three orders sum to 2^8.
_FREQUENCY_BITS = 18
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# The coder's range is 62 bits wide. At 30 bits or fewer, renormalize by shifting out a 32-bit digit.
_FULL_RANGE = 1 << 62
_RENORMALIZE_THRESHOLD = 1 << 30

_ORDER2_SLOTS = 1 << 16
_NUM_STATES = 8 * 8 * 2
_FREQUENCY_UPDATE_STEPS = frozenset({1, 4, *range(16, _IDS_PER_LANE, 32)})
_WEIGHT_UPDATE_STEPS = frozenset(
    {*range(1, 8), *range(8, 32, 4), *range(32, _IDS_PER_LANE, 24)}
)


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


class _ContextPredictor:
    """Track the most frequent recent successor of each context, with a confidence from 0 to 7.

    Symbols are stored as their cumulative order-0 frequency (``below``), which the coder needs.
    """

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def place(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.below = self._entries >> 3
        self.confidences = self._entries - (self.below << 3)

    def settle(self, hits: np.ndarray, cum_freqs: np.ndarray) -> None:
        """Adjust confidence by +2 on a hit and -1 on a miss; at 0, switch to the observed symbol."""
        delta = np.minimum(8 - self.confidences, 3) * hits - 1
        updated = self._entries + delta
        replacement_delta = ((cum_freqs << 3) + 1 - updated) * (
            self.confidences + delta <= 0
        )
        self._table[self._contexts] = updated + replacement_delta

    def move(self, cum_freq_map: np.ndarray) -> None:
        self._table = cum_freq_map.take(self._table >> 3) << 3 | self._table & 7


class _MixtureModel:
    """A weighted mixture of three predictors of each lane's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict a single symbol
    from the previous one or two. Each state (both confidences, and whether the predictions agree)
    has its own weights, which track each order's contribution to the probability of the observed
    symbols. Every symbol trains all three orders: predictions adapt at every step, and frequencies
    and weights are refreshed at least every 32 steps throughout the block.
    Integer arithmetic keeps the model deterministic across platforms.
    """

    def __init__(self, alphabet_size: int, steps: np.ndarray) -> None:
        """``steps`` has one row of symbols per step; a row is not read until its ``update``."""
        self._steps, self._step = steps, 0
        self._below = np.zeros(alphabet_size, np.int32)
        self._counts = np.ones(alphabet_size, np.int64)
        self._counted = 0
        # Small alphabets need less precision, and coarse frequencies keep the decode table in cache.
        self._grain = max(_FREQUENCY_BITS - max(alphabet_size.bit_length() + 4, 12), 0)
        self._order1 = _ContextPredictor(alphabet_size)
        self._order2 = _ContextPredictor(_ORDER2_SLOTS)
        self._previous = self._last_two = np.zeros(steps.shape[1], np.int64)
        self._half_hash = np.zeros(steps.shape[1], np.uint16)
        self._credits = np.zeros((3, _NUM_STATES), np.int64)
        self._recount()
        self._reweigh()

    def _recount(self) -> None:
        new_symbols, self._counted = (
            self._steps[self._counted : self._step].ravel(),
            self._step,
        )
        counts = self._counts = self._counts + 4 * np.bincount(
            new_symbols, minlength=len(self._below)
        )
        freq_budget = (1 << _FREQUENCY_BITS - self._grain) - len(counts)
        cum_freqs = lengths_to_offsets(
            counts
        ) * freq_budget // counts.sum() + np.arange(len(counts) + 1)
        cum_freqs = cum_freqs.astype(np.int32) << self._grain
        if self._step:
            cum_freq_map = np.empty(1 << _FREQUENCY_BITS, np.int32)
            cum_freq_map[self._below] = cum_freqs[:-1]
            self._order1.move(cum_freq_map)
            self._order2.move(cum_freq_map)
        self._below, self._shares = cum_freqs[:-1], np.diff(cum_freqs)
        self._id_at_share: np.ndarray | None = None

    def _reweigh(self) -> None:
        smoothed_credits = self._credits + np.array([[512], [128], [128]])
        weights = 1 + smoothed_credits * (
            (1 << _WEIGHT_BITS) - 3
        ) // smoothed_credits.sum(axis=0)
        self._bet_weights = (weights[1] << _FREQUENCY_BITS | weights[2]).astype(
            np.int32
        )

    def predict(self) -> None:
        """Look up the predictions and mixture weights for the next step."""
        order1, order2 = self._order1, self._order2
        order1.place(self._previous)
        order2.place(self._last_two)
        self._states = (order1.confidences << 4) + (order2.confidences << 1)
        self._states += order1.below == order2.below
        packed_weights = self._bet_weights.take(self._states)
        weight1 = packed_weights >> _FREQUENCY_BITS
        self._weight1 = weight1 << _FREQUENCY_BITS
        weight2 = packed_weights - self._weight1
        self._weight2 = weight2 << _FREQUENCY_BITS
        self._weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose coding intervals contain ``targets``."""
        if self._id_at_share is None:
            symbols = np.arange(
                len(self._shares), dtype=np.min_scalar_type(len(self._shares))
            )
            self._id_at_share = np.repeat(symbols, self._shares >> self._grain)
        # Subtract the order-1 and order-2 probability mass below each target, leaving only order 0.
        pred1 = self._order1.below
        pred2 = self._order2.below
        start1 = self._weight0 * pred1 + self._weight2 * (pred2 < pred1)
        start2 = self._weight0 * pred2 + self._weight1 * (pred1 <= pred2)
        pred_mass = np.minimum(np.maximum(targets, start1) - start1, self._weight1)
        pred_mass += np.minimum(np.maximum(targets, start2) - start2, self._weight2)
        return self._id_at_share.take(
            ((targets - pred_mass >> self._grain) / self._weight0).astype(int)
        )

    def update(self) -> tuple[np.ndarray, np.ndarray]:
        """Train on this step's symbols and return their pre-update interval starts and widths."""
        symbols = self._steps[self._step]
        self._step += 1
        self._previous, symbols_u16 = symbols.astype(np.int64), symbols.astype(
            np.uint16
        )
        self._last_two, self._half_hash = (self._half_hash + symbols_u16).astype(
            np.int64
        ), symbols_u16 * 40_503
        cum_freqs = self._below.take(self._previous)
        pred1 = self._order1.below
        pred2 = self._order2.below
        hit1 = pred1 == cum_freqs
        hit2 = pred2 == cum_freqs
        start = self._weight0 * cum_freqs
        start += self._weight1 * (pred1 < cum_freqs) + self._weight2 * (
            pred2 < cum_freqs
        )
        order0_mass = self._weight0 * self._shares.take(self._previous)
        masses = (order0_mass, self._weight1 * hit1, self._weight2 * hit2)
        width = masses[0] + masses[1] + masses[2]

        self._order1.settle(hit1, cum_freqs)
        self._order2.settle(hit2, cum_freqs)
        if self._step in _WEIGHT_UPDATE_STEPS:
            contributions = [
                np.bincount(self._states, np.int64(256) * mass // width, _NUM_STATES)
                for mass in masses
            ]
            self._credits = self._credits * 2 // 3 + np.array(contributions, np.int64)
            self._reweigh()
        if self._step in _FREQUENCY_UPDATE_STEPS:
            self._recount()
        return start, width


def _encode_lanes(
    steps: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each column of ``steps``; return the concatenated digits and per-lane digit counts."""
    model = _MixtureModel(alphabet_size, steps)
    num_lanes = steps.shape[1]
    low = np.zeros(num_lanes, np.int64)
    span = np.full(num_lanes, _FULL_RANGE)
    # One column of digits per lane. Digits may have a 33rd carry bit, propagated at the end.
    digits = np.empty((len(steps) + 1) * num_lanes, np.int64)
    cursor = np.arange(num_lanes)
    for _ in steps:
        model.predict()
        start, width = model.update()
        scale = span >> _TOTAL_BITS
        low += scale * start
        span = scale * width
        renorm_lanes = (span <= _RENORMALIZE_THRESHOLD).nonzero()[0]
        positions = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        digits[positions] = renorm_low >> 30
        low[renorm_lanes] = (renorm_low & _RENORMALIZE_THRESHOLD - 1) << 32
        span[renorm_lanes] <<= 32
        cursor[renorm_lanes] = positions + num_lanes

    # Flush: the range exceeds a digit's resolution, so one more digit, rounded up, lies within it.
    digits[cursor] = low + _RENORMALIZE_THRESHOLD - 1 >> 30
    lengths = cursor // num_lanes + 1
    max_length = lengths.max()
    digits_by_lane = (
        digits[: max_length * num_lanes].reshape(max_length, num_lanes).T.ravel()
    )
    digits = digits_by_lane.take(
        concat_ranges(np.arange(num_lanes) * max_length, lengths)
    )
    while len(carry_indices := np.flatnonzero(digits >= 1 << 32)):
        digits[carry_indices] -= 1 << 32
        digits[carry_indices - 1] += 1
    return digits.astype("<u4"), lengths


def _decode_lanes(
    digits: np.ndarray, lengths: np.ndarray, alphabet_size: int, num_steps: int
) -> np.ndarray:
    """Decode the first ``num_steps`` symbols of each lane, returning one column per lane."""
    offsets = lengths_to_offsets(lengths + 1)
    digits = np.insert(digits, np.cumsum(lengths), 0)
    cursor = offsets[:-1]
    value = digits[cursor].astype(np.int64) << 30 | digits[cursor + 1] >> 2
    # The 62-bit window ends two bits short of a digit boundary, so realign the digits to match.
    aligned_digits = np.append(digits[1:-1] << 30 | digits[2:] >> 2, np.uint32(0))
    span = np.full(len(lengths), _FULL_RANGE)
    steps = np.empty((num_steps, len(lengths)), np.int32)
    model = _MixtureModel(alphabet_size, steps)
    for symbols in steps:
        model.predict()
        scale = span >> _TOTAL_BITS
        # Mask the target so the symbol lookup stays in bounds even for corrupt input.
        symbols[:] = model.ids_at(
            (value // scale).astype(np.int32) & (1 << _TOTAL_BITS) - 1
        )
        start, width = model.update()
        value -= scale * start
        span = scale * width
        renorm_lanes = (span <= _RENORMALIZE_THRESHOLD).nonzero()[0]
        positions = cursor[renorm_lanes]
        value[renorm_lanes] = value[renorm_lanes] << 32 | aligned_digits.take(
            positions, mode="clip"
        )
        span[renorm_lanes] <<= 32
        cursor[renorm_lanes] = positions + 1
    return steps


def _map_and_transpose(matrix: np.ndarray, mapping: np.ndarray) -> np.ndarray:
    """Return the contiguous transpose of ``mapping[matrix]``, computed in cache-sized tiles."""
    result = np.empty(matrix.shape[::-1], mapping.dtype)
    for row in range(0, matrix.shape[0], 100):
        for column in range(0, matrix.shape[1], 100):
            tile = mapping.take(matrix[row : row + 100, column : column + 100])
            result[column : column + 100, row : row + 100] = tile.T
    return result


def _compute_checksum(metadata: bytes, ids: np.ndarray) -> int:
    return xxh3_64_intdigest(
        ids.astype("<i4", copy=False), seed=xxh3_64_intdigest(metadata)
    )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to :data:`MAX_BLOCK_IDS` token ids, each between 0 and :data:`MAX_ID`."""
    if not (1 <= len(ids) <= MAX_BLOCK_IDS and 0 <= ids.min() <= ids.max() <= MAX_ID):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids from 0 to {MAX_ID}")
    lane_size = min(len(ids), _IDS_PER_LANE)
    lanes = np.pad(ids, (0, -len(ids) % lane_size), "edge").reshape(-1, lane_size)
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    ranks = np.cumsum(is_present, dtype=np.int32) - 1
    digits, lengths = _encode_lanes(
        _map_and_transpose(lanes, ranks), int(ranks[-1]) + 1
    )
    metadata = zlib.compress(
        lengths.astype(np.uint8).tobytes() + np.packbits(is_present).tobytes(), 1
    )
    header = _HEADER.pack(len(ids), len(metadata), _compute_checksum(metadata, ids))
    return b"".join([header, metadata, digits])


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises :class:`CorruptBlockError` if it is corrupt."""
    try:
        num_ids, metadata_size, checksum = _HEADER.unpack_from(block)
        metadata = block[_HEADER.size : _HEADER.size + metadata_size]
        lengths, bitmap = np.split(
            np.frombuffer(zlib.decompress(metadata), np.uint8),
            [-(-num_ids // _IDS_PER_LANE)],
        )
        digits = np.frombuffer(block[_HEADER.size + metadata_size :], "<u4")
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError("unreadable block header") from error
    if not (
        num_ids and bitmap.any() and lengths.all() and lengths.sum() == len(digits)
    ):
        raise CorruptBlockError("impossible sizes in a block header")
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
    steps = _decode_lanes(
        digits, lengths.astype(np.int64), len(alphabet), min(num_ids, _IDS_PER_LANE)
    )
    ids = _map_and_transpose(steps, alphabet).ravel()[:num_ids]
    if _compute_checksum(metadata, ids) != checksum:
        raise CorruptBlockError("a block fails its checksum")
    return ids

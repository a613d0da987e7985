"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 context models.

The ids of a block are split into lanes of equal length. Each lane has its own range coder, and all lanes advance in
lockstep, so every operation is one numpy call over thousands of lanes. The lanes share one model, which starts empty
and is updated with the ids coded so far. The decoder replays those updates, so no table is stored. All arithmetic is
on integers, which makes the encoded data portable across machines.
"""

import struct

import numpy as np

LANE_LENGTH = 768

_WEIGHT_BITS = 8
_FREQUENCY_BITS = 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_WORD_BITS = 32
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_NUM_STATES = 2 ** (2 * _CONFIDENCE_BITS + 1)
_WEIGHT_UPDATE_INTERVAL = 16
_FREQUENCY_UPDATE_INTERVAL = 256
# Header fields: number of ids, vocabulary size (maximum id + 1), number of lanes.
_HEADER = struct.Struct("<QII")

ID_LIMIT = 2 ** (_FREQUENCY_BITS - 1)


def encode(ids: np.ndarray) -> bytes:
    """Compress ids below `ID_LIMIT` into a header, each lane's word count, and the encoded 32-bit words."""
    vocab_size = int(ids.max(initial=0)) + 1
    lanes = max(1, -(-len(ids) // LANE_LENGTH))
    if vocab_size > ID_LIMIT:
        raise ValueError(f"token ids must be below {ID_LIMIT}")
    steps = -(-len(ids) // lanes)
    id_matrix = np.zeros((lanes, steps), np.int32)
    id_matrix.reshape(-1)[: len(ids)] = ids
    model = _MixingModel(vocab_size, lanes)
    encoder = _RangeEncoder(lanes, steps)
    for step_ids in np.ascontiguousarray(id_matrix.T):
        model.predict()
        encoder.narrow(*model.code(step_ids))
    sizes, words = encoder.finish()
    return (
        _HEADER.pack(len(ids), vocab_size, lanes)
        + sizes.astype("<u2").tobytes()
        + words.astype("<u4").tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of `encode` into the original token ids."""
    count, vocab_size, lanes = _HEADER.unpack_from(data)
    sizes = np.frombuffer(data, "<u2", lanes, _HEADER.size)
    words = np.frombuffer(data, "<u4", offset=_HEADER.size + sizes.nbytes)
    model = _MixingModel(vocab_size, lanes)
    decoder = _RangeDecoder(sizes, words)
    id_matrix = np.empty((-(-count // lanes), lanes), np.int32)
    for step_ids in id_matrix:
        model.predict()
        step_ids[:] = model.ids_at(decoder.points())
        decoder.narrow(*model.code(step_ids))
    return id_matrix.T.reshape(-1)[:count].view(np.uint32)


class _NextTokenPredictor:
    """Predicts the next id per context. A hit raises confidence; a miss lowers it or, at zero, replaces the id."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._held = self._entries.take(self._contexts)
        self.ids, self.confidence = (
            self._held >> _CONFIDENCE_BITS,
            self._held & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Update the entries with the observed ids. If lanes share a context, only the last lane's update is kept."""
        miss_delta = (self.confidence == 0) * (
            (ids << _CONFIDENCE_BITS) - self._held + 1
        ) - 1
        self._entries[self._contexts] = (
            self._held
            + ~hits * miss_delta
            + (hits & (self.confidence < _MAX_CONFIDENCE))
        )


class _MixingModel:
    """A weighted mixture of the order-0 id frequencies and the order-1 and order-2 predictions.

    The weights depend on the confidence of the two predictions and on whether they agree. They are learned by
    expectation maximization: each order accumulates its responsibility for the observed ids.
    """

    def __init__(self, vocab_size: int, lanes: int):
        self._order_1 = _NextTokenPredictor(vocab_size)
        self._order_2 = _NextTokenPredictor(2**_ORDER_2_BITS)
        self._last = self._before_last = np.zeros(lanes, np.uint32)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._credits = np.full((3, _NUM_STATES), 2**_WEIGHT_BITS, np.int64)
        self._step = 0
        self._scale_frequencies()
        self._scale_weights()

    def predict(self) -> None:
        """Compute the mixture distribution of each lane's next id."""
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(
            (self._before_last * 0x85EBCA6B + self._last) * 0x9E3779B1
            >> (32 - _ORDER_2_BITS)
        )
        states = ((order_1.confidence << _CONFIDENCE_BITS) + order_2.confidence) * 2 + (
            order_1.ids == order_2.ids
        )
        self._states = states.astype(np.intp)
        self._mass_1, self._mass_2 = self._masses[0].take(self._states), self._masses[
            1
        ].take(self._states)
        self._weight_0 = (
            2**_TOTAL_BITS - self._mass_1 - self._mass_2
        ) >> _FREQUENCY_BITS

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point.

        Subtracting the order-1 and order-2 mass below a point maps it onto the order-0 scale.
        """
        ids_1 = self._order_1.ids
        ids_2 = self._order_2.ids
        start_1 = self._weight_0 * self._starts.take(ids_1) + self._mass_2 * (
            ids_2 < ids_1
        )
        start_2 = self._weight_0 * self._starts.take(ids_2) + self._mass_1 * (
            ids_1 <= ids_2
        )
        mass_below_1 = np.minimum(np.maximum(points, start_1) - start_1, self._mass_1)
        mass_below_2 = np.minimum(np.maximum(points, start_2) - start_2, self._mass_2)
        if self._ids_by_point is None:
            self._ids_by_point = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        return self._ids_by_point.take(
            (points - mass_below_1 - mass_below_2).view(np.uint32)
            // self._weight_0.view(np.uint32)
        )

    def code(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in the mixture, and update the model with the ids."""
        order_1 = self._order_1
        order_2 = self._order_2
        indices = ids.astype(np.intp)
        hits_1 = order_1.ids == ids
        hits_2 = order_2.ids == ids
        component_masses = (
            self._weight_0 * self._frequencies.take(indices),
            self._mass_1 * hits_1,
            self._mass_2 * hits_2,
        )
        sizes = component_masses[0] + component_masses[1] + component_masses[2]
        starts = self._weight_0 * self._starts.take(indices)
        starts += self._mass_1 * (order_1.ids < ids) + self._mass_2 * (
            order_2.ids < ids
        )

        order_1.learn(ids, hits_1)
        order_2.learn(ids, hits_2)
        self._before_last, self._last = self._last, ids.view(np.uint32)
        self._uncounted.append(indices)
        self._step += 1
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two or self._step % _WEIGHT_UPDATE_INTERVAL == 0:
            self._credit(component_masses, sizes)
        if is_power_of_two or self._step % _FREQUENCY_UPDATE_INTERVAL == 0:
            self._recount()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _credit(
        self, component_masses: tuple[np.ndarray, ...], sizes: np.ndarray
    ) -> None:
        self._credits -= self._credits >> 2
        for responsibilities, mass in zip(self._credits, component_masses, strict=True):
            np.add.at(
                responsibilities,
                self._states,
                (mass.astype(np.int64) << _WEIGHT_BITS) // sizes,
            )
        self._scale_weights()

    def _recount(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted = []
        self._scale_frequencies()

    def _scale_weights(self) -> None:
        weights = 1 + self._credits[1:] * (2**_WEIGHT_BITS - 3) // self._credits.sum(
            axis=0
        )
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)

    def _scale_frequencies(self) -> None:
        """Scale the counts to frequencies of at least 1. Additive smoothing gives unseen ids a small pseudocount."""
        smoothed = 64 * self._counts + 1
        frequencies = (
            1 + smoothed * (2**_FREQUENCY_BITS - len(smoothed)) // smoothed.sum()
        )
        self._frequencies = frequencies.astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._ids_by_point = None


class _RangeEncoder:
    """Keeps a 64-bit interval per lane, and renormalizes by emitting the high word when the range gets too small."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, 2**64 - 1, np.uint64)
        self._carry = np.zeros(lanes, bool)
        self._words = np.zeros((steps + 2, lanes), np.uint32)
        self._carries = np.zeros((steps + 2, lanes), bool)
        self._next_cells = np.arange(lanes)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        offset = unit * starts
        self._low += offset
        self._carry |= self._low < offset
        self._range = unit * sizes
        self._shift_out(np.flatnonzero(self._range < 2**_WORD_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder, propagate carries, and return each lane's word count and the words in lane order."""
        lanes = len(self._low)
        self._shift_out(np.arange(lanes))
        self._shift_out(np.arange(lanes))
        sizes = self._next_cells // lanes
        words = self._words[: sizes.max()]
        for position in range(len(words) - 1, 0, -1):
            words[position - 1] += self._carries[position]
            self._carries[position - 1] |= self._carries[position] & (
                words[position - 1] == 0
            )
        return sizes, words.T[np.arange(len(words)) < sizes[:, None]]

    def _shift_out(self, lanes: np.ndarray) -> None:
        positions = self._next_cells[lanes]
        low = self._low[lanes]
        self._words.reshape(-1)[positions] = low >> _WORD_BITS
        self._carries.reshape(-1)[positions] = self._carry[lanes]
        self._next_cells[lanes] = positions + len(self._low)
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS
        self._carry[lanes] = False


class _RangeDecoder:
    """Mirrors the encoder's intervals, tracking the code value's offset from each lane's lower bound."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        lane_starts = np.cumsum(sizes, dtype=np.intp) - sizes
        self._words = words.copy()
        self._next_words = lane_starts + 2
        self._distance = (
            words[lane_starts].astype(np.uint64) << _WORD_BITS | words[lane_starts + 1]
        )
        self._range = np.full(len(sizes), 2**64 - 1, np.uint64)

    def points(self) -> np.ndarray:
        self._unit = self._range >> _TOTAL_BITS
        return (self._distance // self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._distance -= self._unit * starts
        self._range = self._unit * sizes
        lanes = np.flatnonzero(self._range < 2**_WORD_BITS)
        positions = self._next_words[lanes]
        self._distance[lanes] = (
            self._distance[lanes] << _WORD_BITS | self._words[positions]
        )
        self._range[lanes] <<= _WORD_BITS
        self._next_words[lanes] = positions + 1

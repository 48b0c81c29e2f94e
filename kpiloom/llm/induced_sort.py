"""External-memory induced suffix sorting, with the text, queues and all recursion levels on disk.

A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise. It is *LMS*
(leftmost S-type, a "valley" in method and attribute names) if it is S-type and the previous suffix
is not. The order of the LMS suffixes induces the order of all suffixes in two scans, and is itself
computed by recursing on a text of at most half the length. This follows Bingmann, Fischer and
Osipov, "Inducing Suffix and LCP Arrays in External Memory" (ALENEX 2013), but dequeues tuples in
batches.

Each tuple holds everything a scan needs to know about its suffix:

- ``at``: its position in the text;
- ``symbols``: a buffer of its first symbol and the ``left`` preceding symbols, nearest first;
- ``run``: the run length of its first symbol;
- ``common``: the length of its longest common prefix (LCP) with the previous tuple;
- ``batch``: the batch in which it was induced;
- ``tail``: the minimum LCP propagated after it in that batch.

The text is otherwise read sequentially; a tuple only reads it again when its buffer runs out.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from kpiloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from kpiloom.llm.spill import (
    SpillFile,
    RunQueue,
    Tape,
    block_boundaries,
    gather_records,
    external_sort_by_key,
)

MAX_LCP = 2**16 - 1
# Number of symbols buffered per tuple and stored as lookahead per LMS suffix, by bytes per symbol.
CARRIED_SYMBOLS = {1: 15, 4: 7, 8: 7}
FOLLOWING_SYMBOLS = {1: 12, 4: 7, 8: 7}
SUFFIX_LCP_DTYPE = np.dtype([("at", np.int64), ("common", np.uint16)])
UP, DOWN = 1, -1
# Sentinel batch ids for tuples that are input to the scan, or induced within their own bucket.
SEED, CHAINED = -1, -2

Batches = Iterator[np.ndarray]
SuffixChunks = Iterator[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(text: Tape, max_prefix: int, memory_items: int) -> SuffixChunks:
    """Yield the suffix array and LCP array of a byte string in chunks.

    Each LCP is relative to the previous suffix and capped at ``max_prefix``. Memory usage is a few
    batches of ``memory_items`` tuples, plus a queue index that is quadratic in the batch count.
    """
    if not 0 < max_prefix <= MAX_LCP:
        raise ValueError(f"max_prefix must be between 1 and {MAX_LCP}")
    if not len(text):
        return
    blocks = list(pairwise(block_boundaries(len(text), memory_items)))
    counts = sum(np.bincount(text.read(*block), minlength=256) for block in blocks)
    pivot_ranks = np.arange(0, len(text), _pivot_step(memory_items))
    bounds = _bounds(np.cumsum(counts).searchsorted(pivot_ranks, "right"), len(counts))
    descending = _write_suffixes_to_tape(
        text.disk, _RecursionLevel(text, bounds, memory_items).sort(max_prefix)
    )
    for start, stop in reversed(blocks):
        records = descending.read(start, stop + 1)[::-1]
        yield records["at"][1:], records["common"][:-1]


class _RecursionLevel:
    """Sorts the suffixes of the text at one recursion level.

    Consecutive ``bounds`` delimit a bucket, which covers a single symbol or fits in one batch.
    """

    def __init__(self, text: Tape, bounds: np.ndarray, limit: int):
        self.text = text
        self.disk = text.disk
        self.bounds = bounds
        self.limit = limit
        self.index = np.dtype(np.int32 if len(text) < 2**31 else np.int64)
        self.width = CARRIED_SYMBOLS[text.dtype.itemsize]
        self.tuple_type = _tuple_dtype(self.index, text.dtype, self.width)
        lookahead_fields = [
            ("at", self.index),
            ("symbols", text.dtype, FOLLOWING_SYMBOLS[text.dtype.itemsize]),
        ]
        # Both tapes list the LMS suffixes in reverse text order.
        self._valleys, self._sequels = Tape(self.disk, self.tuple_type), Tape(
            self.disk, lookahead_fields
        )
        self._find_valleys()

    def sort(self, max_lcp: int) -> SuffixChunks:
        """Yield all suffixes in descending order, each with its LCP with the previous one.

        An ascending scan induces the L-type suffixes from the LMS suffixes, then a descending scan
        induces the S-type suffixes.
        """
        l_suffixes = map(
            _filter_induced,
            self._scan(UP, self._sorted_valleys(max_lcp), max_lcp, gain=1),
        )
        for tuples in self._scan(DOWN, l_suffixes, max_lcp, gain=1):
            yield tuples["at"], tuples["common"]

    def tuples(
        self, positions: np.ndarray, reversed_text: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Create tuples for ``positions``, buffering ``reversed_text`` from offsets ``starts``."""
        tuples = np.zeros(len(positions), self.tuple_type)
        tuples["at"], tuples["left"] = positions, np.minimum(positions, self.width - 1)
        tuples["packed"] = _packed_windows(reversed_text, self.width)[starts]
        return tuples

    def read_back(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` symbols backwards from each position, returning one row per position."""
        return self.text.windows(positions - width + 1, width)[:, ::-1]

    def refill(self, tuples: np.ndarray) -> None:
        """Refill exhausted symbol buffers from the text, in place."""
        if len(exhausted := np.flatnonzero(tuples["left"] == 0)):
            positions = tuples["at"][exhausted]
            tuples["symbols"][exhausted] = self.read_back(positions, self.width)
            tuples["left"][exhausted] = np.minimum(positions, self.width - 1)

    def _find_valleys(self) -> None:
        """Find the LMS suffixes and write their tuples and lookahead symbols to disk.

        An LMS suffix starts a run of equal symbols that is preceded and followed by a greater
        symbol. The run may span several blocks.
        """
        width = self.width
        lookahead = FOLLOWING_SYMBOLS[self.text.dtype.itemsize]
        carry_run, carry_is_s_type = 0, False
        for stop, start in pairwise(block_boundaries(len(self.text), self.limit)[::-1]):
            padded, size = self.text.read(start - width, stop + lookahead), stop - start
            previous, current, following = (
                padded[width + shift :][:size] for shift in (-1, 0, 1)
            )
            run_ends = np.flatnonzero(current != following)
            is_s_type = np.append(
                following[run_ends] > current[run_ends], carry_is_s_type
            )
            run_ends = np.append(run_ends, size - 1 + carry_run)
            carry_run = run_ends[0] + 1
            carry_is_s_type = is_s_type[0]

            run_starts = np.append(0, run_ends[:-1] + 1)
            lms_runs = np.flatnonzero(
                np.append(previous > current, False)[run_starts] & is_s_type
            )[::-1]
            offsets = run_starts[lms_runs]
            lms_tuples = self.tuples(
                start + offsets, padded[::-1], len(padded) - 1 - width - offsets
            )
            lms_tuples["run"], lms_tuples["common"] = (
                run_ends[lms_runs] - offsets + 1,
                1,
            )
            self._valleys.append(lms_tuples)
            windows = _packed_windows(padded, lookahead)
            lookaheads = np.empty(
                len(offsets), [("at", self.index), ("packed", windows.dtype)]
            )
            lookaheads["at"], lookaheads["packed"] = (
                start + offsets,
                windows[width + offsets],
            )
            self._sequels.append(lookaheads.view(self._sequels.dtype))

    def _sorted_valleys(self, max_lcp: int) -> Batches:
        """Yield the LMS suffixes in descending order, with their LCPs.

        Each LCP in the reduced text is converted from names to symbols, then extended by comparing
        the text at the first pair of names that differ.
        """
        order = _write_suffixes_to_tape(self.disk, self._sort_names(-(-max_lcp // 2)))
        blocks = list(pairwise(block_boundaries(len(order), self.limit)))
        last_index = len(order) - 1

        def iter_lms_indexes(lag: int, skip_lcp: bool) -> Batches:
            for start, stop in blocks:
                records = order.read(start - lag, stop)
                yield last_index - records["at"][: stop - start] - skip_lcp * records[
                    "common"
                ][lag:]

        for lms_tuples, current, previous in zip(
            gather_records(self._valleys, iter_lms_indexes(0, False), self.limit),
            gather_records(self._sequels, iter_lms_indexes(0, True), self.limit),
            gather_records(self._sequels, iter_lms_indexes(1, True), self.limit),
        ):
            base_lcp = current["at"] - lms_tuples["at"]
            width = current["symbols"].shape[1]
            extra_lcp = _count_leading_true(current["symbols"] == previous["symbols"])
            for row in np.flatnonzero(
                (extra_lcp == width) & (base_lcp + width < max_lcp)
            ).tolist():
                starts = np.array([current["at"][row], previous["at"][row]])
                extra_lcp[row] = _count_leading_true(
                    np.equal(*self.text.windows(starts, max_lcp - base_lcp[row]))
                )
            extra_lcp = np.minimum(
                extra_lcp, len(self.text) - np.maximum(current["at"], previous["at"])
            )
            lms_tuples["common"] = np.minimum(base_lcp + extra_lcp, max_lcp)
            yield lms_tuples

    def _sort_names(self, max_lcp: int) -> SuffixChunks:
        """Name the LMS substrings by rank and sort the suffixes of the resulting reduced text.

        These scans use ``gain=0``, so ``common`` is a flag that stays 1 only while adjacent
        substrings are equal.
        """
        num_lms, step, pivots = len(self._valleys), _pivot_step(self.limit), []
        blocks, num_distinct = list(pairwise(block_boundaries(num_lms, self.limit))), 0

        def iter_descending_ranks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal num_distinct
            num_seen, lms_batches = 0, (self._valleys.read(*block) for block in blocks)
            leftmost_l_batches = _filter_type_boundaries(
                self._scan(UP, lms_batches, 1, gain=0), np.less
            )
            for tuples in _filter_type_boundaries(
                self._scan(DOWN, leftmost_l_batches, 1, gain=0), np.greater
            ):
                ranks = num_distinct + np.cumsum(tuples["common"] == 0)
                pivots.extend(ranks[-num_seen % step :: step].tolist())
                num_distinct, num_seen = int(ranks[-1]), num_seen + len(ranks)
                yield tuples["at"].copy(), ranks

        ranks = external_sort_by_key(
            self.disk, iter_descending_ranks(), self.index, len(self.text), self.limit
        )
        reduced_text = Tape(
            self.disk, self.index, (num_distinct - chunk for chunk in ranks)
        )
        if num_distinct < num_lms:
            bounds = _bounds(num_distinct - np.array(pivots), num_distinct)
            return _RecursionLevel(reduced_text, bounds, self.limit).sort(max_lcp)
        keyed = (
            (num_lms - 1 - reduced_text.read(*block), np.arange(*block))
            for block in blocks
        )
        return (
            (positions, 0)
            for positions in external_sort_by_key(
                self.disk, keyed, np.int64, num_lms, self.limit
            )
        )

    def _scan(self, direction: int, seeds: Batches, max_lcp: int, gain: int) -> Batches:
        """Enqueue all seeds by symbol, preserving input order, and start an induction scan."""
        queue = RunQueue(self.disk, self.tuple_type, self.bounds)
        for tuples in seeds:
            symbols = tuples["symbol"].copy()
            if (symbols[1:] < symbols[:-1]).any():
                queue.deal(self.bounds.searchsorted(symbols, "right") - 1, tuples)
            else:
                queue.push(symbols, tuples)
        return _InductionScan(self, direction, max_lcp, gain).merge(queue)


class _InductionScan:
    """One pass over the buckets, where each suffix enqueues its predecessor if that is still ahead.

    Two suffixes with the same first symbol have an LCP ``gain`` greater than that of the two
    suffixes that induced them.
    """

    def __init__(self, level: _RecursionLevel, direction: int, max_lcp: int, gain: int):
        self._level = level
        self._direction = direction
        self._cap = max_lcp
        self._gain = gain
        self._queue = RunQueue(level.disk, level.tuple_type, level.bounds)
        self._none = np.zeros(0, level.tuple_type)
        self._last = np.zeros(1, level.tuple_type)
        self._last["batch"] = CHAINED
        # Minimum LCP propagated by each batch. The first batch is induced by the end of the text.
        self._batch_minima = [gain]
        if direction == UP:
            last_suffix = np.zeros(1, level.tuple_type)
            last_suffix["at"], last_suffix["run"], last_suffix["tail"] = (
                len(level.text) - 1,
                1,
                gain,
            )
            level.refill(last_suffix)
            self._queue.push(last_suffix["symbol"], last_suffix)

    def merge(self, seeds: RunQueue) -> Batches:
        """Merge the seeds, which were enqueued in reverse order, with all suffixes they induce."""
        queue, limit = self._queue, self._level.limit
        bucket_ranges = list(enumerate(pairwise(self._level.bounds.tolist())))
        for bucket, symbol_range in bucket_ranges[:: self._direction]:
            seed_batches = _to_reversed_seeds(
                seeds.drain(bucket, limit, backwards=True)
            )
            if symbol_range[1] - symbol_range[0] > 1:
                if len(
                    heads := _concat_records(
                        [self._none, *queue.drain(bucket, limit), *seed_batches]
                    )
                ):
                    yield self._settle(heads, symbol_range, limit)
                continue
            # A single-symbol bucket is ordered by run length; expand as many lengths as fit at once.
            while num_pending := queue.size(bucket):
                for heads in queue.drain(bucket, limit):
                    yield self._settle(heads, symbol_range, limit // num_pending - 1)
            for heads in seed_batches:
                yield self._settle(heads, symbol_range, 0)

    def _settle(
        self, heads: np.ndarray, symbol_range: tuple[int, int], max_depth: int
    ) -> np.ndarray:
        """Sort ``heads`` with the chains they induce in this bucket; enqueue other predecessors.

        Within each symbol, dequeued tuples come first, then chain members, then seeds.
        """
        tuples, parents = (
            self._with_chains(heads, symbol_range, max_depth)
            if max_depth > 0
            else (heads, [])
        )
        should_enqueue = self._induces(tuples)
        lcp_links = None
        should_enqueue[parents] = False
        if len(parents) or symbol_range[1] - symbol_range[0] > 1:
            keys = np.multiply(tuples["symbol"], 3 * self._direction, dtype=np.int64)
            keys += (tuples["batch"] == SEED) * np.int8(2)
            keys[len(heads) :] += 1
            order = stable_argsort(keys)
            lcp_links = (
                _order_chains(order, keys, tuples, parents) if len(parents) else None
            )
            tuples = tuples.take(order)
            should_enqueue = should_enqueue[order]
        lcp = self._common_prefixes(tuples)
        if lcp_links:
            self._inherit_prefixes(lcp, *lcp_links)
        tuples["common"], self._last = lcp, tuples[-1:].copy()
        self._queue_predecessors(tuples, lcp, np.flatnonzero(should_enqueue))
        return tuples

    def _induces(self, tuples: np.ndarray) -> np.ndarray:
        previous = tuples["before"].copy()
        current = tuples["symbol"].copy()
        is_ahead = previous > current if self._direction == UP else previous < current
        return (is_ahead | (previous == current) & (tuples["batch"] != SEED)) & (
            tuples["left"] > 0
        )

    def _with_chains(
        self, heads: np.ndarray, symbol_range: tuple[int, int], max_depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each head with a chain of up to ``max_depth`` predecessors in the same bucket.

        Returns the heads followed by the chain members, and the parent index of each member.
        """

        def is_in_bucket(symbols: np.ndarray) -> np.ndarray:
            return (symbols >= symbol_range[0]) & (symbols <= symbol_range[1] - 1)

        def find_extendable(
            tips: np.ndarray, depth_left: np.ndarray | int
        ) -> np.ndarray:
            candidates = np.flatnonzero(
                is_in_bucket(tips["before"].copy()) & (depth_left > 0)
            )
            return candidates[self._induces(tips.take(candidates))]

        level = self._level
        tip_indexes = find_extendable(heads, max_depth)
        parts, parents, tips = [heads], [tip_indexes[:0]], heads.take(tip_indexes)
        symbols, num_buffered, depth_left = (
            tips["symbols"],
            tips["left"],
            np.full(len(tip_indexes), max_depth),
        )
        while len(tips):
            deltas = self._direction * np.diff(symbols.astype(level.index))
            lengths = _count_leading_true((deltas >= 0) & is_in_bucket(symbols[:, 1:]))
            lengths = np.minimum(lengths, np.minimum(num_buffered, depth_left))
            rows = np.repeat(np.arange(len(tips)), lengths)
            steps = concat_ranges(1, lengths)
            flat_symbols = np.append(symbols, np.zeros(level.width, symbols.dtype))
            members = level.tuples(
                tips["at"][rows] - steps, flat_symbols, rows * symbols.shape[1] + steps
            )
            members["left"] = np.minimum(members["left"], num_buffered[rows] - steps)
            members["batch"], members["run"] = CHAINED, _chain_member_runs(
                members, tips.take(rows), steps
            )
            level.refill(members)

            indexes = sum(map(len, parts)) + np.arange(len(rows))
            chain_ends = np.cumsum(lengths) - 1
            parts.append(members)
            parents.append(np.where(steps == 1, tip_indexes[rows], indexes - 1))
            active = find_extendable(members.take(chain_ends), depth_left - lengths)
            tips, tip_indexes = (
                members.take(chain_ends[active]),
                indexes[chain_ends[active]],
            )
            depth_left, width = (depth_left - lengths)[active], 2 * symbols.shape[1]
            symbols, num_buffered = level.read_back(tips["at"], width), np.minimum(
                tips["at"], width - 1
            )
        return _concat_records(parts), np.concatenate(parents)

    def _common_prefixes(self, tuples: np.ndarray) -> np.ndarray:
        """Compute each tuple's LCP with the previous tuple.

        Stored LCPs are only valid between neighbours from the same batch; the rest are recomputed.
        """
        symbol, batch = (
            np.append(self._last[field], tuples[field]) for field in ("symbol", "batch")
        )
        same_symbol = symbol[1:] == symbol[:-1]
        lcp = tuples["common"] * same_symbol
        boundaries = np.flatnonzero(
            same_symbol & ((batch[1:] != batch[:-1]) | (batch[1:] == CHAINED))
        )

        def get_previous(field: str) -> np.ndarray:
            return np.where(
                boundaries > 0, tuples[field][boundaries - 1], self._last[field]
            )

        # Suffixes from different sources (queue, chain or seed) diverge where the shorter run ends.
        boundary_lcp = self._gain * np.minimum(
            get_previous("run"), tuples["run"][boundaries]
        ).clip(max=self._cap)
        first_batch = batch[boundaries]
        last_batch = batch[boundaries + 1]
        both_queued = (first_batch >= 0) & (last_batch >= 0)
        boundary_lcp = np.where(
            both_queued, np.minimum(get_previous("tail"), lcp[boundaries]), boundary_lcp
        )
        if len(gaps := np.flatnonzero(both_queued & (last_batch > first_batch + 1))):
            first_batch, last_batch, offset = (
                first_batch[gaps] + 1,
                last_batch[gaps] - 1,
                first_batch[gaps].min(),
            )
            minima = np.array(
                self._batch_minima[offset : last_batch.max() + 1], np.uint16
            )
            gap_minima = _range_minima(
                minima, first_batch - offset, last_batch - offset
            )
            boundary_lcp[gaps] = np.minimum(boundary_lcp[gaps], gap_minima)
        lcp[boundaries] = boundary_lcp
        return lcp

    def _inherit_prefixes(
        self, lcp: np.ndarray, slots: np.ndarray, origins: np.ndarray, steps: np.ndarray
    ) -> None:
        """Lower the LCPs of chain members to a fixed point, since they depend on one another."""
        lcp[slots] = self._cap
        while len(slots):
            inherited = (
                _range_minima(lcp, origins[0] + 1, origins[1]) + self._gain * steps
            )
            if (inherited >= lcp[slots]).all():
                return
            lcp[slots] = np.minimum(inherited, self._cap)

    def _queue_predecessors(
        self, tuples: np.ndarray, lcp: np.ndarray, sources: np.ndarray
    ) -> None:
        propagated_lcp = np.minimum(
            np.append(lcp, np.uint16(self._cap)), self._cap - self._gain
        )
        propagated_lcp += self._gain
        tail_minima = np.minimum.accumulate(propagated_lcp[::-1])[::-1]
        symbols = tuples["before"][sources]
        order = stable_argsort(symbols)
        sources, symbols = sources[order], symbols[order]

        induced = tuples.take(sources)
        induced["run"] = (symbols == induced["symbol"]) * induced["run"] + 1
        induced["front"] = induced["rest"].copy()
        induced["at"] -= 1
        induced["left"] -= 1
        self._level.refill(induced)
        range_starts = (np.roll(sources, 1) + 1) * ~run_start_mask(symbols)
        induced["common"] = _range_minima(propagated_lcp, range_starts, sources)
        induced["tail"], induced["batch"] = tail_minima[sources + 1], len(
            self._batch_minima
        )
        self._batch_minima.append(tail_minima[0])
        self._queue.push(symbols, induced)


def _tuple_dtype(index_dtype: np.dtype, symbol_dtype: np.dtype, width: int) -> np.dtype:
    """Build the tuple dtype, with overlapping views of ``symbols`` for bulk reads and shifts."""
    index_fields = [("at", index_dtype), ("run", index_dtype), ("batch", np.int32)]
    length_fields = [("common", np.uint16), ("tail", np.uint16), ("left", np.uint8)]
    base_dtype = np.dtype(
        [*index_fields, *length_fields, ("symbols", symbol_dtype, width)], align=True
    )
    offset = base_dtype.fields["symbols"][1]
    itemsize = symbol_dtype.itemsize
    views = {
        "symbol": (symbol_dtype, offset),
        "before": (symbol_dtype, offset + itemsize),
        "packed": (f"V{width * itemsize}", offset),
        "front": (f"V{(width - 1) * itemsize}", offset),
        "rest": (f"V{(width - 1) * itemsize}", offset + itemsize),
    }
    return np.dtype({**base_dtype.fields, **views})


def _order_chains(
    order: np.ndarray, keys: np.ndarray, tuples: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort chain members in ``order`` by parent rank, using prefix doubling to speed up long runs.

    Updates ``order`` in place. Returns the slots of members that inherit their LCP, the pair of
    slots each one inherits it from, and the number of symbols to add to the inherited LCP.
    """
    num_heads = len(order) - len(parents)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    slots = member_slots = np.flatnonzero(order >= num_heads)
    group_keys = keys[order[slots]]
    ancestors = parents.copy()
    while len(slots):
        is_first = run_start_mask(group_keys)
        rank[order[slots]] = np.maximum.accumulate(slots * is_first)
        slots = slots[~(is_first & np.append(is_first[1:], True))]
        indexes = order[slots]
        group_keys = rank[indexes] * len(order) + rank[ancestors[indexes - num_heads]]
        refined_order = np.argsort(group_keys)
        order[slots], group_keys = indexes[refined_order], group_keys[refined_order]
        is_member = ancestors >= num_heads
        ancestors[is_member] = ancestors[ancestors[is_member] - num_heads]

    symbol = tuples["symbol"]
    run = tuples["run"]
    origins = parents.copy()
    while (
        in_run := (origins >= num_heads) & (symbol[origins] == symbol[num_heads:])
    ).any():
        origins[in_run] = origins[origins[in_run] - num_heads]
    indexes = order[member_slots]
    origins = origins[indexes - num_heads]
    steps = run[indexes] - run[origins] * (symbol[origins] == symbol[indexes])
    is_boundary = (
        run_start_mask(symbol[indexes])
        | run_start_mask(run[indexes])
        | run_start_mask(steps)
    )
    inheriting = np.flatnonzero(~is_boundary)
    return (
        member_slots[inheriting],
        rank[origins[[inheriting - 1, inheriting]]],
        steps[inheriting],
    )


def _chain_member_runs(
    members: np.ndarray, tips: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return the run length of each chain member, located ``steps`` positions before its tip."""
    indexes = np.arange(len(members))
    symbol = members["symbol"]
    run_starts = np.maximum.accumulate(
        indexes * (run_start_mask(symbol) | (steps == 1))
    )
    return indexes - run_starts + 1 + tips["run"] * (symbol == tips["symbol"])


def _filter_induced(tuples: np.ndarray) -> np.ndarray:
    is_seed = tuples["batch"] == SEED
    return tuples.take(np.flatnonzero(~is_seed)) if is_seed.any() else tuples


def _filter_type_boundaries(batches: Batches, compare: np.ufunc) -> Batches:
    """Yield the induced tuples whose suffix type (L or S) differs from their predecessor's.

    ``common`` stays 1 only if it was also 1 for every tuple skipped since the previous result.
    """
    pending_change = True
    for tuples in batches:
        is_boundary = compare(tuples["before"], tuples["symbol"]) & (tuples["left"] > 0)
        indexes = np.flatnonzero(is_boundary & (tuples["batch"] != SEED))
        change_counts = pending_change + np.cumsum(
            tuples["common"] == 0, dtype=np.int32
        )
        is_new = (
            np.diff(np.concatenate([[0], change_counts[indexes], change_counts[-1:]]))
            > 0
        )
        boundary_tuples = tuples.take(indexes)
        pending_change = is_new[-1]
        boundary_tuples["common"] = ~is_new[:-1]
        if len(boundary_tuples):
            yield boundary_tuples


def _to_reversed_seeds(batches: Batches) -> Batches:
    """Mark tuples read in reverse as seeds, shifting their LCPs by one to match the new order."""
    carry_lcp = 0
    for tuples in batches:
        lcp = np.append(np.uint16(carry_lcp), tuples["common"])
        tuples["common"], tuples["batch"], carry_lcp = lcp[:-1], SEED, lcp[-1]
        yield tuples


def _write_suffixes_to_tape(spill_file: SpillFile, chunks: SuffixChunks) -> Tape:
    tape = Tape(spill_file, SUFFIX_LCP_DTYPE)
    for positions, lcp in chunks:
        records = np.empty(len(positions), SUFFIX_LCP_DTYPE)
        records["at"], records["common"] = positions, lcp
        tape.append(records)
    return tape


def _pivot_step(limit: int) -> int:
    return max(limit // 2, 1)


def _bounds(pivots: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Compute bucket boundaries from pivots sampled at regular intervals of the sorted symbols.

    A symbol that is sampled more than once gets its own bucket.
    """
    return np.unique(
        np.concatenate(
            [[0, alphabet_size], pivots, pivots[~run_start_mask(pivots)] + 1]
        )
    )


def _packed_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view in which each ``width`` symbols form one opaque value."""
    symbols, itemsize = np.ascontiguousarray(symbols), symbols.itemsize
    return np.ndarray(
        len(symbols) - width + 1, f"V{width * itemsize}", symbols, strides=(itemsize,)
    )


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    if len(parts) == 1:
        return parts[0]
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row."""
    first_false = mask.argmin(axis=-1)
    return np.where(mask[..., 0] & (first_false == 0), mask.shape[-1], first_false)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive ranges using a sparse table."""
    if values.max() <= 1:
        zero_counts = lengths_to_offsets(values == 0)
        return (zero_counts[starts] == zero_counts[ends + 1]).astype(values.dtype)
    # Read floor(log2) from the float64 exponent bits, which is far faster than NumPy's own function.
    levels = ((ends - starts + 1.0).view(np.int64) >> 52) - 1023
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        width = 1 << level
        np.minimum(
            table[level, :-width], table[level, width:], out=table[level + 1, :-width]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )

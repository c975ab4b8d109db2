"""Executor-side array operations for ``sorted_values``: building, merging and aggregating runs.

A *run* is a row with the ascending distinct ``values`` and their ``counts`` for one feature of one
sample. Each task receives all runs for a set of slices ``(lo, hi]``. A sample's values outside a
slice are represented by two sentinel values, at ``lo`` and at infinity, so all ranks are global.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa


def pack(
    batches: Iterable[pa.RecordBatch], buffer_rows: int, points: int | None
) -> Iterator[pa.RecordBatch]:
    """Convert buffered rows of keys and a ``cells`` array into one run per key and feature.

    If ``points`` is set, each run is downsampled to at most that many values, evenly spaced by rank.
    The counts of dropped values are added to the next retained value.
    """
    for table in _buffer_batches(batches, buffer_rows):
        keys = table.drop_columns("cells").combine_chunks()
        key_ids = _factorize_keys(keys)
        for feature_no, column in enumerate(
            _flatten_lists(table["cells"]).reshape(len(table), -1).T.copy()
        ):
            rows = np.flatnonzero(np.isfinite(column))
            rows = rows[np.argsort(column[rows])]
            rows = rows[np.argsort(key_ids[rows], kind="stable")]
            sample_ids, values = key_ids[rows], column[rows]
            value_ends = _group_end_indices(sample_ids, values)
            if points is not None:
                sizes = np.bincount(sample_ids)
                rank = (
                    value_ends + 1 - (np.cumsum(sizes) - sizes)[sample_ids[value_ends]]
                )
                prev_rank = rank - np.diff(value_ends, prepend=-1)
                size = sizes[sample_ids[value_ends]]
                value_ends = value_ends[
                    rank * points // size > prev_rank * points // size
                ]
            run_ends = _group_end_indices(sample_ids[value_ends])
            offsets = np.append(0, run_ends + 1)
            yield from _with_columns(
                keys.take(rows[value_ends[run_ends]]),
                feature_no=np.full(len(run_ends), feature_no, "int32"),
                values=pa.ListArray.from_arrays(offsets, values[value_ends]),
                counts=pa.ListArray.from_arrays(
                    offsets, np.diff(value_ends, prepend=-1)
                ),
            ).to_batches()


class Slices:
    """Merged runs as flat arrays, with one entry per (slice, sample) pair and distinct value, in that order."""

    def __init__(
        self, runs: pa.Table, series: Sequence[str], samples: Sequence[str]
    ) -> None:
        key_ids = _factorize_keys(runs.select([*series, "hi", *samples]))
        first_rows = runs.drop_columns(["values", "counts"]).take(
            np.unique(key_ids, return_index=True)[1]
        )
        self.keys = first_rows.select([*series, *samples])
        self.slice_no = _factorize_keys(first_rows.select([*series, "hi"]))

        distinct, ranks = np.unique(_flatten_lists(runs["values"]), return_inverse=True)
        lengths = runs["values"].combine_chunks().value_lengths()
        codes = np.repeat(key_ids.astype("int64") * len(distinct), lengths) + ranks
        order = np.argsort(codes, kind="stable")
        value_ends = _group_end_indices(codes[order])
        self.code = codes[order[value_ends]]
        self.code_step = len(distinct)
        self.sample, self.value = (
            self.code // len(distinct),
            distinct[self.code % len(distinct)],
        )

        self.ends = _group_end_indices(self.sample)
        self.starts = np.append(0, self.ends[:-1] + 1)
        self.running = np.cumsum(_flatten_lists(runs["counts"])[order])[value_ends]
        self.count = np.diff(self.running, prepend=0)
        self.sizes = np.diff(self.running[self.ends], prepend=0)
        self.earlier = self.running[self.ends] - self.sizes
        self.upto = self.running - self.earlier[self.sample]
        lo, self.hi = (
            first_rows[name].to_numpy()[self.sample] for name in ("lo", "hi")
        )
        self.inside = (self.value > lo) & (self.value <= self.hi)

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per sample, over the entries within the slice bounds."""
        return np.add.reduceat(np.where(self.inside, terms, 0), self.starts)

    def max(self, terms: np.ndarray, fill_value: float = 0) -> np.ndarray:
        return np.maximum.reduceat(
            np.where(self.inside, terms, fill_value), self.starts
        )

    def moments(self) -> dict[str, np.ndarray]:
        """Return each sample's count, mean and sum of squared deviations within the slice."""
        values = np.where(self.inside, self.value, 0)
        weight = self.sum(self.count)
        mean = self.sum(self.count / np.maximum(weight, 1)[self.sample] * values)
        sum_squares = self.sum(self.count * (values - mean[self.sample]) ** 2)
        return {"weight": weight, "mean": mean, "squares": sum_squares}


def describe(part: Slices, quantiles: Mapping[str, float]) -> pa.Table:
    """Compute the moments, min, max and quantile contributions for each sample and slice.

    A quantile is a weighted sum of the values at two ranks, which may fall in different slices.
    """
    values = np.where(part.inside, part.value, 0)
    contributions = {}
    for name, probability in quantiles.items():
        rank_diff = part.upto - (part.sizes[part.sample] - 1) * probability
        contributions[name] = part.sum(
            (rank_diff.clip(0, 1) - (rank_diff - part.count).clip(0, 1)) * values
        )
    extrema = {
        "min_value": -part.max(-values, -np.inf),
        "max_value": part.max(values, -np.inf),
    }
    return _with_columns(part.keys, **part.moments(), **extrema, **contributions)


def compare(part: Slices, *, with_baselines: bool = False) -> pa.Table:
    """Compute partial drift statistics per slice for each current sample against the ``is_base`` sample.

    If ``with_baselines`` is set, also compare each baseline with itself to report its own statistics.
    """
    is_base = part.keys["is_base"].to_numpy()
    sample_ids = np.arange(len(is_base))
    base_by_slice = np.full(len(sample_ids), -1)
    base_by_slice[part.slice_no[is_base]] = sample_ids[is_base]
    # Samples without a baseline are compared with themselves and filtered out at the end.
    base_ids = np.where(
        base_by_slice[part.slice_no] >= 0, base_by_slice[part.slice_no], sample_ids
    )

    base = base_ids[part.sample]
    step = (
        np.searchsorted(
            part.code, part.code + (base - part.sample) * part.code_step, "right"
        )
        - 1
    )
    has_step = step >= part.starts[base]
    base_rank = part.upto[step] * has_step
    base_count = part.count[step] * (has_step & (part.value[step] == part.value))

    n_base = part.sizes[base]
    n_cur = part.sizes[part.sample]
    p, q = base_count / n_base, part.count / n_cur
    cdf_diff = base_rank / n_base - part.upto / n_cur
    left_cdf_diff = (base_rank - base_count) / n_base - (part.upto - part.count) / n_cur
    nonzero_p = np.where(base_count > 0, p, 1)
    is_highest = (base_rank == n_base) & (part.upto == n_cur)
    return _with_columns(
        part.keys,
        **{name: moment[base_ids] for name, moment in part.moments().items()},
        n_base=part.sizes[base_ids],
        n_cur=part.sizes,
        base_levels=part.sum(1)[base_ids],
        new_levels=part.sum(base_count == 0),
        base_matched=part.sum(base_count),
        base_reached=part.max(base_rank / n_base),
        gap=part.max(np.maximum(abs(cdf_diff), abs(left_cdf_diff))),
        information=part.sum(
            p * np.log(2 * nonzero_p / (p + q)) + q * np.log(2 * q / (p + q))
        ),
        misfit=part.sum(n_cur * (q - p) ** 2 / nonzero_p),
        highest_base=part.max(p * is_highest),
        highest_cur=part.max(q * is_highest),
        area=_cdf_areas(part, base_ids, step, has_step),
    ).filter((base_ids != sample_ids) | (is_base & with_baselines))


def _cdf_areas(
    part: Slices, base_ids: np.ndarray, step: np.ndarray, has_step: np.ndarray
) -> np.ndarray:
    """Compute the area between each sample's CDF and its baseline's CDF within a slice.

    Between consecutive sample values, the sample CDF is constant while the baseline CDF increases,
    so they cross at most once. Evaluating the baseline CDF's integral at both endpoints and at the
    crossing gives the area, regardless of how many baseline values fall in the interval.
    """
    cdf = part.upto / part.sizes[part.sample]
    start = np.minimum(part.value, part.hi)
    end = np.roll(start, -1)
    end[part.ends] = np.maximum(start[part.ends], start[part.ends[base_ids]])
    step_areas = cdf * (end - start)
    integral = (
        pd.Series(step_areas).groupby(part.sample, sort=False).cumsum().to_numpy()
        - step_areas
    )

    at_start = has_step * (integral[step] + cdf[step] * (start - start[step]))
    at_end = np.roll(at_start, -1)
    base_ends = part.ends[base_ids]
    at_end[part.ends] = integral[base_ends] + (end[part.ends] - start[base_ends])
    base = base_ids[part.sample]
    rank = part.earlier[base] + np.ceil(cdf * part.sizes[base]).astype("int64")
    crossing_idx = np.searchsorted(part.running, rank)
    crossing = start[crossing_idx].clip(start, end)
    at_crossing = integral[crossing_idx].clip(at_start, at_end)

    interval_areas = (
        cdf * ((crossing - start) - (end - crossing))
        + at_start
        + at_end
        - 2 * at_crossing
    )
    leading_area = at_start[part.starts]
    return leading_area + np.add.reduceat(interval_areas, part.starts)


def _buffer_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in lists.chunks]
    )


def _factorize_keys(keys: pa.Table) -> np.ndarray:
    """Encode each row's composite key as a dense, zero-based integer ID."""
    key_ids = np.zeros(len(keys), "int64")
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        key_ids = pd.factorize(
            key_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    # Downcast because NumPy uses radix sort for narrow integer types, which is much faster.
    return key_ids.astype(np.min_scalar_type(key_ids.max(initial=0)))


def _group_end_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the last index of each group of consecutive equal rows."""
    is_last = np.ones(len(columns[0]), bool)
    is_last[:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_last)


def _with_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})

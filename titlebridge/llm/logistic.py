"""Elastic-net logistic regression on sparse binary features.

Each example is a row of ``label`` and ``places``, its feature indexes packed as 32-bit integers. MLlib caches all
examples on the executor heaps at twelve bytes per non-zero entry, so it is used only when the data fits in one small
task per core. Larger datasets are streamed from their files on every iteration, in constant memory. Both paths minimise
the same full-batch loss with the orthant-wise quasi-Newton method, OWL-QN (Andrew and Gao, 2007).
"""

from collections import deque
from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from titlebridge.llm.arrays import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from titlebridge.scratch import materialize_with_metrics, scratch_scope
from titlebridge.session import get_total_cores

EXAMPLES_SCHEMA = "label BIGINT, places BINARY"

# Fraction of the penalty that is L1, which keeps the weights sparse; the remainder is L2.
L1_RATIO = 0.5

_FEATURE_INDEX_DTYPE = np.dtype("<i4")
_ENTRIES_PER_TASK = 4_000_000
_MAX_STEPS = 50
_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4
# Losses and gradients are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def pack_examples(
    labels: pa.Array, rows: np.ndarray, places: np.ndarray
) -> pa.RecordBatch:
    """Build an ``EXAMPLES_SCHEMA`` batch from labels and sorted (row index, feature index) pairs."""
    offsets = (
        np.searchsorted(rows, np.arange(len(labels) + 1))
        * _FEATURE_INDEX_DTYPE.itemsize
    )
    packed = to_bytes_array(
        offsets, places.astype(_FEATURE_INDEX_DTYPE).view(np.uint8), pa.binary()
    )
    return pa.record_batch({"label": labels, "places": packed})


def _unpack_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the labels, per-example feature counts and flattened feature indexes of each batch slice."""
    for batch in slice_text_batches(
        batch.rename_columns(["label", "text"]) for batch in batches
    ):
        packed = batch["text"].to_pylist()
        sizes = np.array(list(map(len, packed))) // _FEATURE_INDEX_DTYPE.itemsize
        yield batch["label"].to_numpy(), sizes, np.frombuffer(
            b"".join(packed), _FEATURE_INDEX_DTYPE
        )


def _fit_cached(
    examples: DataFrame, values: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def to_sparse_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, sizes, indexes in _unpack_examples(batches):
            type_and_size = np.zeros(len(labels), np.int8), np.full(
                len(labels), len(values), np.int32
            )
            entries = (
                to_list_array(lengths_to_offsets(sizes), column)
                for column in (indexes, values[indexes])
            )
            arrays = [
                pa.array(array).cast(field.type)
                for array, field in zip((*type_and_size, *entries), fields)
            ]
            yield pa.record_batch(
                {
                    "label": labels,
                    "features": pa.StructArray.from_arrays(arrays, fields=fields),
                }
            )

    train_df = examples.mapInArrow(
        to_sparse_vectors,
        StructType().add("label", "long").add("features", VectorUDT()),
    )
    model = LogisticRegression(
        regParam=penalty,
        elasticNetParam=L1_RATIO,
        standardization=False,
        maxIter=_MAX_STEPS,
        tol=_TOLERANCE,
    ).fit(train_df)
    return model.coefficients.toArray() * values, model.intercept


def _compute_loss_and_gradient(
    examples: DataFrame, weights: np.ndarray, intercept: float
) -> np.ndarray:
    """Return the weight gradients, intercept gradient and loss, in that order, summed in one pass over the examples."""
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(bc_weights.value) + 2, np.int64)
        for labels, sizes, indexes in _unpack_examples(batches):
            logits = np.full(len(labels), intercept)
            logits[sizes > 0] += np.add.reduceat(
                bc_weights.value.take(indexes),
                lengths_to_offsets(sizes[sizes > 0])[:-1],
            )
            terms = sigmoid(logits) - labels, np.logaddexp(0, logits) - labels * logits
            residuals, losses = (
                np.rint(column * _FIXED_POINT_SCALE).astype(np.int64)
                for column in terms
            )
            np.add.at(sums, indexes, np.repeat(residuals, sizes))
            sums[-2:] += residuals.sum(), losses.sum()
        yield pa.record_batch(
            {"place": np.flatnonzero(sums), "figure": sums[sums != 0]}
        )

    totals = (
        examples.mapInArrow(sum_gradients, "place BIGINT, figure BIGINT")
        .groupBy("place")
        .sum("figure")
        .toArrow()
    )
    bc_weights.destroy()
    return (
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(weights) + 2)
        / _FIXED_POINT_SCALE
    )


def _lbfgs_direction(pseudo_gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction by L-BFGS two-loop recursion over past (step, gradient difference) pairs."""
    direction, alphas = -pseudo_gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if not history:
        return direction / (2 * np.linalg.norm(direction))
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction * (direction * pseudo_gradient < 0)


def _minimise_with_l1(
    loss_fn: Callable, x: np.ndarray, l1_reg: np.ndarray
) -> np.ndarray:
    """Minimise ``loss_fn(x) + l1_reg @ abs(x)`` with OWL-QN; ``loss_fn`` returns a smooth loss and its gradient."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        objective = loss + l1_reg @ np.abs(x)
        pseudo_gradient = gradient + np.where(
            x != 0, l1_reg * np.sign(x), np.clip(-gradient, -l1_reg, l1_reg)
        )
        if np.linalg.norm(pseudo_gradient) <= _TOLERANCE * objective:
            break
        direction = _lbfgs_direction(pseudo_gradient, history)
        orthant = np.sign(np.where(x != 0, x, -pseudo_gradient))
        for num_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            new_x = x + direction / 2**num_backtracks
            new_x[(np.sign(new_x) != orthant) & (l1_reg > 0)] = 0
            loss, new_gradient = loss_fn(new_x)
            if loss + l1_reg @ np.abs(
                new_x
            ) <= objective + _SUFFICIENT_DECREASE * pseudo_gradient @ (new_x - x):
                break
        else:
            break
        if (new_x - x) @ (new_gradient - gradient) > 0:
            history.append((new_x - x, new_gradient - gradient))
        x, gradient = new_x, new_gradient
    return x


def _fit_streaming(
    examples: DataFrame,
    values: np.ndarray,
    shares: np.ndarray,
    count: int,
    num_positives: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    # Standardised features converge much faster. A feature present in every example keeps a weight of 0.
    stddevs = np.sqrt(shares * (1 - shares))
    scales = np.divide(
        1, stddevs, out=np.zeros(len(shares)), where=stddevs * values != 0
    )
    reg_scales = np.append(
        np.divide(scales, np.abs(values), out=np.zeros(len(shares)), where=scales > 0),
        0,
    )

    def unstandardise(x: np.ndarray) -> tuple[np.ndarray, float]:
        weights = x[:-1] * scales
        return weights, float(x[-1] - weights @ shares)

    def compute_smooth_loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        means = _compute_loss_and_gradient(examples, *unstandardise(x)) / count
        l2_grad = penalty * (1 - L1_RATIO) * reg_scales**2 * x
        return (
            means[-1] + l2_grad @ x / 2,
            np.append((means[:-2] - means[-2] * shares) * scales, means[-2]) + l2_grad,
        )

    x0 = np.append(np.zeros(len(shares)), log(num_positives / (count - num_positives)))
    return unstandardise(
        _minimise_with_l1(compute_smooth_loss, x0, penalty * L1_RATIO * reg_scales)
    )


def fit(
    examples: DataFrame, values: np.ndarray, doc_freqs: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the model and return each feature's contribution to the log odds when present, and the intercept.

    The examples must include both labels. Feature ``i`` equals ``values[i]`` in ``doc_freqs[i]`` examples and 0 in the
    rest. ``penalty`` is the regularisation strength relative to the summed loss, not the mean.
    """
    spark = examples.sparkSession
    with scratch_scope(spark):
        metrics = F.count("*"), F.sum("label"), F.sum(F.length("places"))
        examples, count, num_positives, num_bytes = materialize_with_metrics(
            examples, *metrics
        )
        num_tasks = max(
            ceil(num_bytes / _FEATURE_INDEX_DTYPE.itemsize / _ENTRIES_PER_TASK), 1
        )
        if num_tasks <= get_total_cores(spark):
            return _fit_cached(examples.coalesce(num_tasks), values, penalty / count)
        coalesced_df = examples.coalesce(get_total_cores(spark))
        return _fit_streaming(
            coalesced_df,
            values,
            doc_freqs / count,
            count,
            num_positives,
            penalty / count,
        )

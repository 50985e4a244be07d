"""A small LSTM shared by all series, trained data-parallel with periodic weight averaging.

In each epoch, every task runs mini-batch Adam on its own windows and Spark averages the weights
(local SGD; Stich 2019). Only the weights, a few kilobytes, leave the executors. The inputs are
first differences of the log-scaled series, so large and small series contribute equally. The model
makes direct multi-step forecasts, which avoids the compounding errors of recursive forecasting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, collect_list, lag, lit, size, xxhash64

from tallyloom.functions.vectors import arrow_to_matrix
from tallyloom.operators.splits import repartition_for_training
from tallyloom.operators.stationarity import make_series_udf
from tallyloom.operators.timeseries import Series

BATCH_SIZE = 64
LEARNING_RATE = 0.01
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
# Daily differences of a smoothed log series are a few percent; rescale them to order one.
DIFF_SCALE = 10.0


class _CellState(NamedTuple):
    """Activations of one time step, cached for backpropagation.

    ``keep``, ``admit`` and ``emit`` are the forget, input and output gates, each in [0, 1].
    ``memory_before`` is the previous cell state and ``shown`` is the tanh of the new one.
    """

    inputs: np.ndarray
    keep: np.ndarray
    admit: np.ndarray
    emit: np.ndarray
    candidate: np.ndarray
    memory_before: np.ndarray
    shown: np.ndarray


def _gate_derivative(activation: np.ndarray) -> np.ndarray:
    return 2 * activation * (1 - activation)


@dataclass(frozen=True)
class Lstm:
    """A single-layer LSTM that predicts ``reach`` levels from the last ``lookback`` differences.

    Each output is the cumulative change up to that day, divided by the square root of the number of
    days ahead.
    """

    weights: np.ndarray
    hidden: int
    lookback: int
    reach: int

    def _parts(self, flat_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the gate weights (rows: [hidden state, input, bias]) and output weights."""
        gate_weights, output_weights = np.split(
            flat_weights, [-self.hidden * self.reach]
        )
        return gate_weights.reshape(self.hidden + 2, -1), output_weights.reshape(
            self.hidden, -1
        )

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, list[_CellState]]:
        """Return the predictions for a batch of windows and the activations of each time step."""
        gate_weights, output_weights = self._parts(self.weights)
        hidden_state = cell_state = np.zeros((len(windows), self.hidden))
        steps = []
        for diff in windows.T:
            inputs = np.column_stack([hidden_state, diff, np.ones_like(diff)])
            *gates, candidate = np.hsplit(np.tanh(inputs @ gate_weights), 4)
            forget_gate, input_gate, output_gate = ((gate + 1) / 2 for gate in gates)
            prev_cell_state = cell_state
            cell_state = forget_gate * cell_state + input_gate * candidate
            steps.append(
                _CellState(
                    inputs,
                    forget_gate,
                    input_gate,
                    output_gate,
                    candidate,
                    prev_cell_state,
                    np.tanh(cell_state),
                )
            )
            hidden_state = output_gate * steps[-1].shown
        return hidden_state @ output_weights, steps

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's mean Huber loss by backpropagation through time."""
        gate_weights, output_weights = self._parts(self.weights)
        predictions, steps = self.forward(windows)
        grad_predictions = np.clip(predictions - targets, -1, 1) / targets.size
        grad_weights = np.zeros_like(self.weights)
        grad_gate_weights, grad_output_weights = self._parts(grad_weights)
        grad_output_weights += (steps[-1].emit * steps[-1].shown).T @ grad_predictions
        grad_hidden = grad_predictions @ output_weights.T
        grad_cell = 0.0
        for step in reversed(steps):
            grad_cell = grad_cell + grad_hidden * step.emit * (1 - step.shown**2)
            grad_preactivations = np.hstack(
                [
                    grad_cell * step.memory_before * _gate_derivative(step.keep),
                    grad_cell * step.candidate * _gate_derivative(step.admit),
                    grad_hidden * step.shown * _gate_derivative(step.emit),
                    grad_cell * step.admit * (1 - step.candidate**2),
                ]
            )
            grad_gate_weights += step.inputs.T @ grad_preactivations
            grad_hidden = grad_preactivations @ gate_weights[: self.hidden].T
            grad_cell = grad_cell * step.keep
        return grad_weights

    def forecast(self, history: np.ndarray, horizon: int) -> dict:
        """Forecast one series, repeating the last prediction for any steps beyond ``reach``."""
        levels = np.arcsinh(history)
        diffs = np.r_[np.zeros(self.lookback), np.diff(levels) * DIFF_SCALE]
        (outputs,), _ = self.forward(diffs[None, -self.lookback :])
        predicted_levels = levels[-1] + outputs * self.spreads / DIFF_SCALE
        return {
            "forecast": np.sinh(
                predicted_levels[np.minimum(np.arange(horizon), self.reach - 1)]
            )
        }

    @property
    def spreads(self) -> np.ndarray:
        """Standard deviation of a random walk with unit daily steps, for each day ahead."""
        return np.sqrt(np.arange(1, self.reach + 1))


def fit_lstm(
    df: DataFrame,
    series: Series,
    lookback: int = 14,
    output_steps: int = 21,
    hidden_size: int = 16,
    epochs: int = 8,
    seed: int = 42,
) -> Lstm:
    """Train on all sliding windows of ``lookback`` input and ``output_steps`` target differences."""
    level = asinh(series.value) * DIFF_SCALE
    window_spec = series.in_time.rowsBetween(
        1 - lookback - output_steps, Window.currentRow
    )
    windows_df = (
        df.withColumn("_change", level - lag(level).over(series.in_time))
        .select(
            xxhash64(lit(seed), *series.keys, series.ts).alias("draw"),
            collect_list("_change").over(window_spec).alias("window"),
        )
        .filter(size("window") == lookback + output_steps)
    )
    shuffled_df = repartition_for_training(windows_df, ["draw"]).select("window")
    num_weights = (hidden_size + 2) * 4 * hidden_size + hidden_size * output_steps
    model = Lstm(
        np.random.default_rng(seed).normal(0, 0.15, num_weights),
        hidden_size,
        lookback,
        output_steps,
    )
    for _ in range(epochs):
        local_weights_df = shuffled_df.mapInArrow(
            partial(_train_partition, model), "slot long, weight double, rows long"
        )
        # Round away floating-point differences caused by the order in which tasks are summed.
        weighted_mean = F.round(F.sum(col("weight") * col("rows")) / F.sum("rows"), 9)
        averaged_weights = sorted(
            local_weights_df.groupBy("slot").agg(weighted_mean).collect()
        )
        if averaged_weights:
            model = replace(
                model, weights=np.array([weight for _, weight in averaged_weights])
            )
    return model


def _train_partition(
    start: Lstm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = replace(start, weights=start.weights.copy())
    weights = model.weights
    first_moment = second_moment = 0.0
    num_updates = num_rows = 0
    for batch in batches:
        windows = arrow_to_matrix(batch["window"])
        num_rows += len(windows)
        for minibatch in np.array_split(windows, math.ceil(len(windows) / BATCH_SIZE)):
            input_diffs, target_diffs = np.hsplit(minibatch, [model.lookback])
            gradient = model.gradient(
                input_diffs, target_diffs.cumsum(axis=1) / model.spreads
            )
            num_updates += 1
            first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETA2) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - ADAM_BETA2**num_updates)) + 1e-8
            weights -= (
                LEARNING_RATE * first_moment / (1 - ADAM_BETA1**num_updates) / scale
            )
    if num_rows:
        indices = np.arange(len(weights))
        yield pa.record_batch(
            {
                "slot": indices,
                "weight": weights,
                "rows": np.full_like(indices, num_rows),
            }
        )


def lstm_forecast(history_df: DataFrame, model: Lstm, horizon: str) -> DataFrame:
    """Add a ``forecast`` array with the next ``horizon`` values after each row's ``history``."""
    forecast_udf = make_series_udf(model.forecast, "forecast array<double>")
    return history_df.withColumn(
        "forecast", forecast_udf("history", horizon)["forecast"]
    )

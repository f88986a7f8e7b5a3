"""Per-epoch checkpoints of a network's training state, so that an interrupted fit can resume."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterwise.ml.network_kernels import OptimizerState
from meterwise.runtime import create_small_table
from meterwise.sources.files import join_path, list_names, read_text, write_text


class Epoch(NamedTuple):
    """A training snapshot: the layer widths, the loss of each completed epoch and the optimizer state."""

    widths: list[int]
    losses: list[float]
    state: OptimizerState

    @property
    def number(self) -> int:
        return len(self.losses)

    def places(self) -> Iterator[tuple[int, int, int]]:
        """Yield the 1-based layer, unit and input index of each weight. Input 0 is the bias."""
        for layer, (num_inputs, num_units) in enumerate(pairwise(self.widths), start=1):
            for input_idx, unit in product(
                [*range(1, num_inputs + 1), 0], range(1, num_units + 1)
            ):
                yield layer, unit, input_idx


@dataclass(frozen=True)
class EpochStore:
    """The checkpoints of one fit. Each completed epoch is written to its own file, atomically and at full precision."""

    spark: SparkSession
    folder: str

    def write(self, epoch: Epoch) -> None:
        record = {
            "widths": epoch.widths,
            "losses": epoch.losses,
            **epoch.state._asdict(),
        }
        write_text(
            self.spark,
            self.folder,
            f"{epoch.number}.json",
            json.dumps(record, default=np.ndarray.tolist),
        )

    def read(self, epoch_number: int) -> Epoch:
        record = json.loads(
            read_text(self.spark, join_path(self.folder, f"{epoch_number}.json"))
        )
        vectors = (np.array(record[name]) for name in OptimizerState._fields[:-1])
        return Epoch(
            record["widths"],
            record["losses"],
            OptimizerState(*vectors, record["updates"]),
        )

    def latest(self, max_epoch: int) -> Epoch | None:
        names = (
            name.removesuffix(".json") for name in list_names(self.spark, self.folder)
        )
        epoch_numbers = [
            int(name) for name in names if name.isdigit() and int(name) <= max_epoch
        ]
        return self.read(max(epoch_numbers)) if epoch_numbers else None


def state_table(spark: SparkSession, epochs: Iterable[Epoch]) -> DataFrame:
    """Return one row per ``epoch``, ``layer``, ``unit`` and ``input``, with its weight and optimizer state."""
    rows = [
        (epoch.number, *position, *values, epoch.state.updates)
        for epoch in epochs
        for position, *values in zip(epoch.places(), *epoch.state[:-1], strict=True)
    ]
    state_schema = (
        "weight double, first_moment double, second_moment double, updates bigint"
    )
    return create_small_table(
        spark, rows, f"epoch int, layer int, unit int, input int, {state_schema}"
    )

"""Parameter and persistence helpers for Spark ML stages written in Python."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from meterwise.sources.files import join_path


def param(name: str, doc: str) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc)


class ParamsPersistable(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose only state is its parameters, which are passed as keyword arguments and saved as JSON."""

    defaults: dict[str, object] = {}

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_state(self.sparkSession, join_path(path, "state"))
        super().saveImpl(path)


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> StatePersistable:
        stage = super().load(path)
        stage.load_state(self.sparkSession, join_path(path, "state"))
        return stage


class StatePersistable(ParamsPersistable):
    """A stage whose fitted state is too large to store in parameters and is saved in a folder alongside them.

    By default the state is the DataFrames in ``tables``; subclasses can override what is saved and loaded. The
    parameters are written last, so a partially saved stage cannot be loaded.
    """

    table_names: tuple[str, ...] = ()

    def __init__(self, tables: Mapping[str, DataFrame] | None = None, **settings):
        super().__init__(**settings)
        self.tables = dict(tables or {})

    def save_state(self, spark: SparkSession, folder: str) -> None:
        for name in self.table_names:
            self.tables[name].write.parquet(join_path(folder, f"{name}.parquet"))

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.tables = {
            name: spark.read.parquet(join_path(folder, f"{name}.parquet"))
            for name in self.table_names
        }

    def write(self) -> DefaultParamsWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StateReader(cls)

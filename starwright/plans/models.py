"""Table models and a catalog that resolves their dependencies."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwright.errors import MissingOutputError
from starwright.plans.concurrency import map_concurrently
from starwright.sources.store import Draft


@dataclass(frozen=True)
class Model:
    """A derived table. ``build`` takes the DataFrames named by ``inputs`` and returns one row per ``grain``.

    A ``stored`` model is materialized once; the others are views, which suits simple projections.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    grain: tuple[str, ...]
    stored: bool = False


class Catalog(Mapping[str, DataFrame]):
    """A mapping of names to existing tables and the models derived from them.

    Models must be listed in dependency order. Models with missing inputs are skipped.
    """

    def __init__(self, tables: Mapping[str, DataFrame], models: Iterable[Model]):
        self._tables = dict(tables)
        self._views: dict[str, DataFrame] = {}
        self.models: dict[str, Model] = {}
        for model in models:
            if all(name in self for name in model.inputs):
                self.models[model.name] = model
        self._names = list({**self._tables, **self.models})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name not in self.models:
            raise MissingOutputError(f"there is no table or model {name}")
        if name not in self._views:
            model = self.models[name]
            self._views[name] = model.build(*(self[source] for source in model.inputs))
        return self._views[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables or name in self.models

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def store(self, draft: Draft) -> None:
        """Materialize stored models to the draft in dependency order, writing independent models concurrently."""

        def materialize(name: str) -> DataFrame:
            draft.replace(name, self[name])
            return draft[name]

        while pending := [
            model
            for model in self.models.values()
            if model.stored and model.name not in self._tables
        ]:
            ready = [
                model.name
                for model in pending
                if all(map(self._is_ready, model.inputs))
            ]
            self._tables.update(map_concurrently(draft.store.spark, ready, materialize))
            self._views.clear()

    def register_views(self) -> None:
        """Register every table and model as a temporary view for ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def _is_ready(self, name: str) -> bool:
        if name in self._tables:
            return True
        model = self.models[name]
        return not model.stored and all(map(self._is_ready, model.inputs))

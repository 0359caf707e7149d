"""Model DAG builds: test the sources, then materialize each model as a table in its target's schema."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from string import Formatter
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doorstep.quality.data_tests import DataTest, count_failures
from doorstep.storage.warehouse import Warehouse

DEFAULT_TARGET = "local"


@dataclass(frozen=True)
class Model:
    """A query whose result is materialized as a table.

    Attributes:
        name: The name by which selectors and other models reference it.
        table: The name of its table, without the schema.
        inputs: The sources and models that ``query`` takes, in order.
        query: Computes the model's rows from its inputs.
        schema: A custom schema, for the targets that use one.
        period_column: A date column used to recompute recent rows incrementally.
        description: Stored as the table's comment.
    """

    name: str
    table: str
    inputs: Sequence[str]
    query: Callable[..., DataFrame]
    schema: str | None = None
    period_column: str | None = None
    description: str = ""

    @classmethod
    def from_sql(
        cls, name: str, table: str, statement: str, **kwargs: str | None
    ) -> Self:
        """Create a model from Spark SQL, where ``{name}`` placeholders reference sources or other models."""
        inputs = sorted(
            {field for _, field, _, _ in Formatter().parse(statement) if field}
        )

        def run_query(*input_dfs: DataFrame) -> DataFrame:
            return input_dfs[0].sparkSession.sql(
                statement, **dict(zip(inputs, input_dfs, strict=True))
            )

        return cls(name, table, inputs, run_query, **kwargs)


def resolve_schema(target: str, custom_schema: str | None, default_schema: str) -> str:
    """Return the custom schema, if set, for production and local targets. Sandboxes and all others use the default."""
    use_custom_schema = custom_schema is not None and (
        target == "production" or target.startswith("local")
    )
    return custom_schema.strip() if use_custom_schema else default_schema


@dataclass(frozen=True)
class Project:
    """Source tables keyed by declared name, their data tests, and models listed in dependency order."""

    sources: Mapping[str, str]
    tests: Sequence[DataTest]
    models: Sequence[Model]
    default_schema: str

    def __post_init__(self) -> None:
        declared = set(self.sources)
        for model in self.models:
            if missing := set(model.inputs) - declared:
                raise ValueError(
                    f"model {model.name} needs {sorted(missing)} to be declared before it"
                )
            declared.add(model.name)

    def model(self, name: str) -> Model:
        """Look up a model by name."""
        for model in self.models:
            if model.name == name:
                return model
        raise ValueError(f"unknown model {name!r}")

    def table(self, name: str, target: str = DEFAULT_TARGET) -> str:
        """Return the table name of a source, or of a model built for ``target``."""
        if name in self.sources:
            return self.sources[name]
        model = self.model(name)
        return (
            f"{resolve_schema(target, model.schema, self.default_schema)}.{model.table}"
        )

    def with_upstream(self, names: Collection[str]) -> set[str]:
        """Return ``names`` plus all their upstream models and sources."""
        upstream = set(names)
        for model in reversed(self.models):
            if model.name in upstream:
                upstream.update(model.inputs)
        return upstream

    def with_downstream(self, names: Collection[str]) -> set[str]:
        """Return ``names`` plus all their downstream models."""
        downstream = set(names)
        for model in self.models:
            if downstream.intersection(model.inputs):
                downstream.add(model.name)
        return downstream

    def select(self, selectors: Sequence[str]) -> list[Model]:
        """Return the selected models in build order, or all models if ``selectors`` is empty.

        ``+name`` includes upstream models and ``name+`` includes downstream models.
        """
        selected = set()
        for selector in selectors:
            names = {self.model(selector.strip("+")).name}
            selected |= self.with_upstream(names) if selector.startswith("+") else names
            selected |= self.with_downstream(names) if selector.endswith("+") else names
        return [
            model for model in self.models if model.name in selected or not selectors
        ]


@dataclass(frozen=True)
class BuildReport:
    """The failure count of each test and the status of each selected model, either 'built' or 'skipped'."""

    failures: Mapping[str, int]
    models: Mapping[str, str]

    @property
    def succeeded(self) -> bool:
        """Whether all tests passed, meaning no model was skipped."""
        return not any(self.failures.values())


def _test_sources(
    warehouse: Warehouse, project: Project, models: Sequence[Model]
) -> dict[str, int]:
    tests = [
        test
        for test in project.tests
        if any(test.table in model.inputs for model in models)
    ]
    return count_failures(lambda source: warehouse.read(project.sources[source]), tests)


def _materialize_model(
    warehouse: Warehouse,
    project: Project,
    model: Model,
    target: str,
    recount_from: date | None,
) -> None:
    table = project.table(model.name, target)
    df = model.query(
        *[warehouse.read(project.table(name, target)) for name in model.inputs]
    )
    if recount_from and model.period_column and warehouse.exists(table):
        is_recent = col(model.period_column) >= lit(recount_from)
        df = (
            warehouse.read(table)
            .filter(~is_recent.eqNullSafe(True))
            .unionByName(df.filter(is_recent))
        )
    warehouse.overwrite(df, table, properties={"comment": model.description})


def build(
    warehouse: Warehouse,
    project: Project,
    target: str = DEFAULT_TARGET,
    select: Sequence[str] = (),
    full_refresh: bool = False,
    recount_from: date | None = None,
    test_sources: bool = True,
) -> BuildReport:
    """Test the sources that the selected models read, then build those models in dependency order.

    All tests run before any table is written. Models downstream of a failed test are skipped. Skipped and
    unselected models keep their existing tables.

    Args:
        warehouse: Holds the source and model tables; missing schemas are created under its root.
        project: The sources, tests and models that define the build.
        target: Determines the output schemas, see :func:`resolve_schema`.
        select: The models to build, see :meth:`Project.select`.
        full_refresh: Fully rebuild every selected model, ignoring ``recount_from``.
        recount_from: For existing models with a period column, recompute only the rows from this date onward.
        test_sources: Set to ``False`` to skip the source tests.
    """
    models = project.select(select)
    failures = _test_sources(warehouse, project, models) if test_sources else {}
    blocked = project.with_downstream(
        [test.table for test in project.tests if failures.get(test.name)]
    )
    for model in models:
        if model.name not in blocked:
            _materialize_model(
                warehouse,
                project,
                model,
                target,
                None if full_refresh else recount_from,
            )
    return BuildReport(
        failures, {m.name: "skipped" if m.name in blocked else "built" for m in models}
    )

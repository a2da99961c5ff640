"""Base classes for the nine dashboard reports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame

from coachline.execution import materialize_with_total
from coachline.functions.aggregates import row_count
from coachline.models.decision_tree import TreeSettings
from coachline.sources.schemas import Table
from coachline.sources.tables import validate_and_conform


class HeadlineMetric(NamedTuple):
    """A report's headline metric (None if not applicable), with notes on how it was computed."""

    value: float | None
    notes: str


class Report(ABC):
    """A dashboard report over one source table. Its models, table and headline metric are computed lazily.

    Five reports fit a model when there is enough data and otherwise fall back to fixed rules.
    ``use_models=False`` forces the rules. Records that lack a required column raise `InvalidInput`.

    ``within`` names additional non-null grouping columns. When set, `table` contains an independent rule-based
    report for each group, based only on that group's records. All groups are computed together.
    """

    code: ClassVar[str]
    title: ClassVar[str]
    source: ClassVar[Table]
    method: ClassVar[str]
    metric_name: ClassVar[str]
    # The report's unique key, and the additional input columns a delivery needs to count as ready for this report.
    key: ClassVar[tuple[str, ...]]
    optional_inputs: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self, records: DataFrame, use_models: bool = True, *, within: Sequence[str] = ()
    ):
        if within and use_models:
            raise ValueError(
                "Reports per group are built by rules; pass use_models=False."
            )
        self.records = validate_and_conform(records, self.source, *within)
        self.use_models = use_models
        self.within = tuple(within)

    @property
    def export_name(self) -> str:
        """The export name that the dashboard expects, such as I1_1_forecast_demand."""
        return f"{self.code.replace('.', '_')}_{self.title}"

    @cached_property
    def uses_model(self) -> bool:
        """Whether the results come from a fitted model."""
        return self.use_models and self.data_allows_model()

    @cached_property
    def table(self) -> DataFrame:
        """The report's rows, sorted in dashboard display order."""
        return self.build()

    @cached_property
    def table_rows(self) -> int:
        """The number of rows in `table`."""
        return self.table.count()

    def keep_table(self) -> DataFrame:
        """Materialize and count `table` to avoid recomputing it for the export and the headline metric."""
        self.table, self.table_rows = materialize_with_total(self.table)
        return self.table

    def data_allows_model(self) -> bool:
        """Return whether the records have enough volume and variation to fit this report's model."""
        return False

    def flagged(self) -> DataFrame | None:
        """Return the rows counted by the headline metric, or None if the metric evaluates a model."""
        return None

    def flagged_count(self) -> Column:
        """Return the aggregate expression that computes the headline metric from the `flagged` rows."""
        return row_count()

    @abstractmethod
    def build(self) -> DataFrame:
        """Compute `table`."""

    @abstractmethod
    def headline(self) -> HeadlineMetric:
        """Compute the headline metric."""


class TreeReport(Report):
    """A report whose model is a decision tree."""

    def __init__(
        self,
        records: DataFrame,
        use_models: bool = True,
        settings: TreeSettings = TreeSettings(),
        *,
        within: Sequence[str] = (),
    ):
        super().__init__(records, use_models, within=within)
        self.settings = settings

"""Train/test splits that do not depend on row order or file layout, for any number of classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.aggregates import row_count
from coachline.functions.numeric import deterministic_rand
from coachline.operators.joins import LookupTable

SEED = 42
TRAIN, TEST = "train", "test"

# Allowed error in the test row count, as a fraction of the class size. This usually avoids a second scan.
_TOLERANCE = 0.0002
# Random values go into log-scale bins, narrowest at the expected cutoff: this many per factor of e in distance.
_BINS_PER_MAGNITUDE = 128


class StratifiedSplit:
    """Randomly hold out ``test_share`` of each ``label`` class for testing, treating null as its own class.

    Each row gets a random value derived from its id, and rows at or below their class's cutoff form the test set.
    Cutoffs come from a histogram of those values and remain in a DataFrame, so no class is sorted or collected.
    With ``pool_if_lone``, the whole split is unstratified if any class has only one row and so cannot be split.

    ``rows`` is ``df`` with a ``split`` column, and ``class_count`` is the number of non-null classes.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        label: str,
        pool_if_lone: bool = False,
        test_share: float = 0.25,
        seed: int = SEED,
    ):
        self._id_column = id_column
        self._test_share = test_share
        self._draw = F.floor(
            (deterministic_rand(seed, id_column) - test_share) * float(2**53)
        )
        labelled = df.withColumn("_class", F.struct(F.col(label).alias("label")))
        cuts = self._cuts(labelled)
        class_stats = cuts.table.agg(
            F.count("_class.label"), F.min("_size"), F.max("_rough")
        )
        self.class_count, min_class_size, needs_refinement = class_stats.first()
        if pool_if_lone and min_class_size == 1:
            labelled = df.withColumn("_class", F.lit(0))
            cuts = self._cuts(labelled)
            needs_refinement = cuts.table.first()["_rough"]
        if needs_refinement:
            cuts = self._refined(labelled, cuts)
        split = F.when(self._draw <= F.col("_cut"), TEST).otherwise(TRAIN)
        self.rows = cuts.join(labelled, row_id=[id_column]).select(
            *df.drop("split").columns, split.alias("split")
        )

    def _cuts(self, labelled: DataFrame) -> LookupTable:
        """Find the bin and in-bin ``_rank`` of each class's last test row, and interpolate the cutoff ``_cut``."""
        bin_index = F.floor(
            F.signum(self._draw) * F.log1p(F.abs(self._draw)) * _BINS_PER_MAGNITUDE
        )
        bins = labelled.groupBy("_class", bin_index.alias("bin")).agg(
            row_count().alias("rows"),
            F.min(self._draw).alias("_low"),
            F.max(self._draw).alias("_high"),
        )
        cumulative_window = Window.partitionBy("_class").orderBy("bin")
        class_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cutoff_bins = (
            bins.withColumns(
                {
                    "before": F.sum("rows").over(cumulative_window) - F.col("rows"),
                    "_size": F.sum("rows").over(class_window),
                }
            )
            .withColumn(
                "_rank",
                F.ceil((F.col("_size") - 1) * self._test_share) - F.col("before"),
            )
            .filter("_rank <= rows AND (_rank >= 1 OR before = 0)")
        )
        cutoff_expr = "IF(_rank = 0, NULL, _low + floor((_high - _low) * ((_rank - 1) / greatest(rows - 1, 1)))) AS _cut"
        needs_refinement_expr = (
            f"_rank > 1 AND _rank < rows AND rows > _size * {_TOLERANCE} AS _rough"
        )
        return LookupTable(
            cutoff_bins.selectExpr(
                "_class",
                "_size",
                "_low",
                "_high",
                "_rank",
                cutoff_expr,
                needs_refinement_expr,
            ),
            ["_class"],
        )

    def _refined(self, labelled: DataFrame, cuts: LookupTable) -> LookupTable:
        """Replace cutoffs that may exceed the tolerance with exact ones by ranking the few rows in their bins."""
        candidates = cuts.join(labelled, row_id=[self._id_column]).withColumn(
            "_cut", self._draw
        )
        rank_in_bin = F.row_number().over(Window.partitionBy("_class").orderBy("_cut"))
        bin_rows = candidates.filter("_rough AND _cut BETWEEN _low AND _high")
        exact_cutoffs = bin_rows.withColumn("_place", rank_in_bin).filter(
            "_place = _rank"
        )
        unchanged_cutoffs = cuts.table.filter("NOT _rough")
        return LookupTable(
            unchanged_cutoffs.select("_class", "_cut").union(
                exact_cutoffs.select("_class", "_cut")
            ),
            ["_class"],
        )

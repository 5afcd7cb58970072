"""An additive model of group effects, fitted sequentially, one grouping at a time.

Each grouping requires one aggregation over the residuals of the previous ones. Effects are kept as
DataFrames, so high-cardinality keys such as the vehicle are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class EffectGrouping:
    """Grouping keys and shrinkage for an effect. A group with ``prior_rows`` rows gets half its mean residual."""

    keys: Sequence[str]
    prior_rows: float


def apply_group_effects(
    training: DataFrame,
    targets: DataFrame,
    groupings: Sequence[EffectGrouping],
    max_residual: float,
) -> DataFrame:
    """Fit group effects to ``label`` in ``training`` and add them to the ``estimate`` in ``targets``.

    Both inputs need a baseline ``estimate``. Residuals are clipped to +/- ``max_residual`` to limit the
    influence of outliers. Groups that are unseen in training or have a null key get no effect.
    """
    clipped_residual = (
        f"greatest(least(label - estimate, {max_residual}D), -{max_residual}D)"
    )

    def add_effects(
        df: DataFrame, effects: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        joined = df.join(effects, list(keys), "left")
        return joined.withColumn(
            "estimate", F.expr("estimate + coalesce(effect, 0D)")
        ).drop("effect")

    for grouping in groupings:
        effect = F.expr(
            f"sum({clipped_residual}) / (count(*) + {grouping.prior_rows}D) AS effect"
        )
        effects = broadcast_if_small(training.groupBy(*grouping.keys).agg(effect))
        training = add_effects(training, effects, grouping.keys)
        targets = add_effects(targets, effects, grouping.keys)
    return targets

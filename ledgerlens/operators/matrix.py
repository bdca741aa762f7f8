"""Model-ready feature matrices in two presets.

``default``: the seventeen numeric features and the indicators of type, place and device; numeric
columns with almost no spread are dropped, then columns highly correlated with an earlier one; the
survivors are scaled by group and indicators are 0 or 1. ``notebook``: a fixed hand-picked set of
numeric features, scaled, plus indicators that also encode the user's usual place. Any null becomes 0
after scaling. A row holds its numbers and the categories themselves, which say which indicators are 1, so there may be
any number of levels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import prep as PR
from ledgerlens.operators.features import NUMERIC_FEATURES, most_common_location
from ledgerlens.operators.ranks import number_rows
from ledgerlens.session import cut_lineage

#: Most levels that ``wide`` turns into columns.
WIDEST = 10_000


@dataclass
class Wide:
    """``key`` and one double column for each feature, named by position as feature names may differ only in case."""

    df: DataFrame
    key: str
    features: list[str]

    @property
    def cols(self) -> list[str]:
        return [f"__c{k}" for k in range(len(self.features))]


@dataclass
class Matrix:
    """``df`` holds ``key``, the columns ``numbers`` (no nulls) and the category columns.

    Every level of ``categories`` is a feature unless ``dropped`` (``source``, ``level``) lists it. ``state`` is what another
    table needs to be prepared in the same way.
    """

    df: DataFrame
    key: str
    numbers: list[str]
    categories: list[str]
    dropped: DataFrame | None
    state: dict

    def stored(self) -> "Matrix":
        """The same matrix, computed once."""
        return Matrix(cut_lineage(self.df), self.key, self.numbers, self.categories, self.dropped, self.state)

    def levels(self) -> DataFrame:
        """The indicators in order: ``source``, ``level``, ``feature`` and ``at``, counted from 0."""
        found = self.df.select(F.inline(PR.active_levels(self.categories))).distinct()
        if self.dropped is not None:
            found = found.join(PR.few(self.dropped), ["source", "level"], "left_anti")
        return number_rows(found, ["place", "level"], "at").select("source", "level", PR.level_name().alias("feature"), "at")

    def _indicator(self, source: F.Column, level: F.Column) -> F.Column:
        own = F.coalesce(*[F.when(source == c, F.col(c)) for c in self.categories])
        return F.coalesce((own == level).cast("double"), F.lit(0.0))

    def long(self) -> DataFrame:
        """One row per row and feature: ``key, feature, value``, zeros included."""
        value = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
        numbers = self.df.select(self.key, F.inline(F.array(*map(value, self.numbers))))
        levels = PR.few(cut_lineage(self.levels()).select("source", "level", "feature"))
        ones = self.df.crossJoin(levels).select(self.key, "feature", self._indicator(F.col("source"), F.col("level")).alias("value"))
        return numbers.unionByName(ones)

    def wide(self) -> Wide:
        """The matrix as vectors, for methods that measure distances. It fails if there are more than ``WIDEST`` indicators."""
        levels = self.levels().orderBy("at").limit(WIDEST + 1).collect()
        if len(levels) > WIDEST:
            raise ValueError(f"more than {WIDEST} category levels are too many columns")
        made = Wide(self.df, self.key, self.numbers + [r["feature"] for r in levels])
        values = [F.col(c) for c in self.numbers] + [F.coalesce((F.col(r["source"]) == r["level"]).cast("double"), F.lit(0.0)) for r in levels]
        made.df = cut_lineage(self.df.select(self.key, *[v.alias(c) for v, c in zip(values, made.cols)]))
        return made


def _scaled(src: DataFrame, key: str, numbers: list[str], categories: list[str], scaling: PR.ScalingState) -> DataFrame:
    return src.select(key, *[F.coalesce(scaling.column(c), F.lit(0.0)).alias(c) for c in numbers], *categories)


def default_matrix(features: DataFrame, key: str, var_threshold: float = 0.01, corr_threshold: float = 0.9) -> Matrix:
    """The default preset over a feature table (``engineer_features`` output)."""
    var, low = PR.low_variance_columns(features, NUMERIC_FEATURES, var_threshold)
    kept = [c for c in NUMERIC_FEATURES if c not in low]
    correlated = PR.correlated_columns(PR.correlations(features, kept).toPandas(), kept, corr_threshold)
    dropped = PR.Levels(features, kept).correlated(corr_threshold)
    numbers = [c for c in PR.SCALED_ORDER if c in kept and c not in correlated]
    scaling = PR.fit_scaling(features, numbers)
    state = {
        "preset": "default", "numbers": numbers, "categories": PR.CATEGORICAL, "scaling": scaling.to_json(),
        "low_variance": low, "correlated": correlated, "sample_variance": var,
    }
    return Matrix(_scaled(features, key, numbers, PR.CATEGORICAL, scaling), key, numbers, PR.CATEGORICAL, dropped, state)


def notebook_matrix(features: DataFrame, key: str) -> Matrix:
    """The notebook preset: fixed numeric columns and indicators including the usual place."""
    with_mode = features.join(most_common_location(features), "user_id", "inner")
    numbers, categories = PR.NOTEBOOK_NUMERIC, PR.NOTEBOOK_CATEGORICAL
    scaling = PR.fit_scaling(with_mode, numbers)
    state = {"preset": "notebook", "numbers": numbers, "categories": categories, "scaling": scaling.to_json()}
    return Matrix(_scaled(with_mode, key, numbers, categories, scaling), key, numbers, categories, None, state)


def apply_state(features: DataFrame, key: str, state: dict) -> Matrix:
    """Prepare rows with a stored state. Levels are named by the model that reads them, so none is dropped here."""
    src = features
    if "most_common_location" in state["categories"] and "most_common_location" not in features.columns:
        src = features.join(most_common_location(features), "user_id", "inner")
    scaled = _scaled(src, key, state["numbers"], state["categories"], PR.ScalingState.from_json(state["scaling"]))
    return Matrix(scaled, key, state["numbers"], state["categories"], None, state)

"""Training-set preparation: label filter, imputation, one-hot encoding, assembly.

:class:`Preprocessor` learns fill values (and optionally the one-hot
vocabulary) from a DataFrame and returns a :class:`PreprocessModel` that applies
them to any DataFrame with the same columns.  Learning runs a handful of
aggregate jobs whose results are tiny (one value per column, one row per
category level); the rows themselves never reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.expressions import nan_to_null
from staylens.operators.aggregates import exact_quantiles, approx_quantiles
from staylens.plans import preset

UNKNOWN = "Unknown"
FILL_METHODS = ("median", "mean")


def require_column(df: DataFrame, name: str) -> None:
    if name not in df.columns:
        raise ValueError(f"DataFrame must contain the {name!r} column")


def parse_cap(max_label: float | None) -> float | None:
    if max_label is None:
        return None
    try:
        cap = float(max_label)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"label cap must be a number or None, got {max_label!r}") from exc
    if math.isnan(cap):
        raise ValueError("label cap must not be NaN")
    return cap


def label_condition(label: str = preset.LABEL, max_label: float | None = preset.LABEL_CAP_HOURS) -> Column:
    """Rows to keep: label present, not NaN, above 0 and (if capped) at most the cap."""
    y = F.col(label)
    keep = y.isNotNull() & ~F.isnan(y) & (y > F.lit(0.0))
    cap = parse_cap(max_label)
    if cap is not None:
        keep = keep & (y <= F.lit(cap))
    return keep


def label_filter(df: DataFrame, label: str = preset.LABEL, max_label: float | None = preset.LABEL_CAP_HOURS) -> DataFrame:
    """Drop rows with a missing, NaN, non-positive or above-cap label (never clip)."""
    require_column(df, label)
    return df.where(label_condition(label, max_label))


def label_outcome(label: str = preset.LABEL, max_label: float | None = preset.LABEL_CAP_HOURS) -> Column:
    """Why a row is kept or dropped by :func:`label_filter`, tested in order."""
    y = F.col(label)
    cap = parse_cap(max_label)
    out = F.when(y.isNull() | F.isnan(y), F.lit("missing")).when(y <= F.lit(0.0), F.lit("not_positive"))
    if cap is not None:
        out = out.when(y > F.lit(cap), F.lit("above_cap"))
    return out.otherwise(F.lit("kept"))


def numeric_feature_columns(df: DataFrame, excluded: Collection[str] = preset.EXCLUDED_FROM_FEATURES) -> list[str]:
    """Numeric (non-boolean) columns other than ids, times and the label, in order."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in excluded
    ]


def category_feature_columns(df: DataFrame, excluded: Collection[str] = preset.EXCLUDED_FROM_FEATURES) -> list[str]:
    """String columns other than the excluded ones, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in excluded]


def fill_statistics(
    df: DataFrame, columns: Sequence[str], method: str = "median", *, approximate: bool = False,
    relative_error: float = 0.001,
) -> DataFrame:
    """Per column: its fill value and the number of missing and present rows.

    ``median`` is exact (mean of the two middle values for an even count)
    unless ``approximate`` is set; ``mean`` is the arithmetic mean.  NaN counts
    as missing.  A column without any value has a NULL fill.  Output rows keep
    the order of ``columns``: ``(column_name, fill_value, missing_rows, present_rows)``.
    One aggregation yields the counts (and means); medians need one more.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"numeric fill must be one of {FILL_METHODS}, got {method!r}")
    spark = df.sparkSession
    schema = "column_name string, fill_value double, missing_rows bigint, present_rows bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    values = [nan_to_null(F.col(c).cast("double")) for c in columns]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(v).alias(f"p{i}") for i, v in enumerate(values)]
    if method == "mean":
        aggs += [F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]
    row = df.agg(*aggs).first()
    if method == "mean":
        fills = {c: row[f"m{i}"] for i, c in enumerate(columns)}
    else:
        present = {c: row[f"p{i}"] for i, c in enumerate(columns)}
        q = (approx_quantiles(df, columns, [0.5], relative_error) if approximate
             else exact_quantiles(df, columns, [0.5], value_counts=present))
        fills = {r["column_name"]: r["quantile"] for r in q.collect()}
    rows = [(c, fills.get(c), row["_n"] - row[f"p{i}"], row[f"p{i}"]) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, schema)


def indicator_names(levels: Sequence[tuple[str, str]]) -> list[str]:
    """``column_level`` names; a later name equal to an earlier one ignoring case
    gets ``__2``, ``__3``, ... so every name is unique without regard to case."""
    used: set[str] = set()
    names = []
    for column, level in levels:
        name, copy = f"{column}_{level}", 2
        while name.lower() in used:
            name, copy = f"{column}_{level}__{copy}", copy + 1
        used.add(name.lower())
        names.append(name)
    return names


@dataclass
class VocabularyEntry:
    column_name: str
    level: str
    feature_index: int
    indicator_name: str
    row_count: int


def learn_vocabulary(
    df: DataFrame, columns: Sequence[str], first_index: int
) -> list[VocabularyEntry]:
    """Observed levels of ``columns`` (NULL already filled), in column order and
    then code-point order, with indicator names and input positions."""
    if not columns:
        return []
    pairs = F.array(*[F.struct(F.lit(i).alias("ci"), F.col(c).alias("level")) for i, c in enumerate(columns)])
    levels = (
        df.select(F.explode(pairs).alias("p")).select("p.ci", "p.level")
        .where(F.col("level").isNotNull())
        .groupBy("ci", "level").agg(F.count(F.lit(1)).alias("row_count"))
    )
    rows = levels.collect()
    rows.sort(key=lambda r: (r["ci"], r["level"]))
    names = indicator_names([(columns[r["ci"]], r["level"]) for r in rows])
    return [
        VocabularyEntry(columns[r["ci"]], r["level"], first_index + i, names[i], int(r["row_count"]))
        for i, r in enumerate(rows)
    ]


@dataclass
class PreprocessModel:
    """Learned preprocessing: label rule, numeric fills and category vocabulary."""

    label: str
    max_label: float | None
    numeric_columns: list[str]
    category_columns: list[str]
    fills: dict[str, float | None]
    fill_method: str
    vocabulary: list[VocabularyEntry] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric_columns) + [v.indicator_name for v in self.vocabulary]

    def filled(self, df: DataFrame) -> DataFrame:
        """Label filter, numeric fills (columns widened to DOUBLE), category fill."""
        out = label_filter(df, self.label, self.max_label)
        exprs = []
        for c in out.columns:
            if c in self.fills:
                value = self.fills[c]
                col = nan_to_null(F.col(c).cast("double"))
                if value is not None:
                    col = F.coalesce(col, F.lit(float(value)))
                exprs.append(col.alias(c))
            elif c in self.category_columns:
                exprs.append(F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c))
            else:
                exprs.append(F.col(c))
        return out.select(*exprs)

    def indicator_columns(self) -> list[Column]:
        return [(F.col(v.column_name) == F.lit(v.level)).alias(v.indicator_name) for v in self.vocabulary]

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Filled rows with each category column replaced by boolean indicators.

        Other columns keep their order and come first, then the indicators in
        vocabulary order.  A level absent from the vocabulary sets all of its
        column's indicators to false.
        """
        filled = self.filled(df)
        keep = [F.col(c) for c in filled.columns if c not in self.category_columns]
        return filled.select(*keep, *self.indicator_columns())

    def features_column(self) -> Column:
        """The FLOAT array of numeric features then 1.0 / 0.0 indicators."""
        parts = [F.col(c).cast("float") for c in self.numeric_columns]
        parts += [
            F.when(F.col(v.column_name) == F.lit(v.level), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")
            for v in self.vocabulary
        ]
        return F.array(*parts)

    def assemble(self, df: DataFrame, keep: Sequence[str] = ("icustay_id",)) -> DataFrame:
        """``keep`` columns, ``features ARRAY<FLOAT>`` and ``label FLOAT``."""
        filled = self.filled(df)
        return filled.select(
            *keep, self.features_column().alias("features"), F.col(self.label).cast("float").alias("label")
        )

    def to_json(self) -> str:
        return json.dumps({
            "label": self.label, "max_label": self.max_label,
            "numeric_columns": self.numeric_columns, "category_columns": self.category_columns,
            "fills": self.fills, "fill_method": self.fill_method,
            "vocabulary": [v.__dict__ for v in self.vocabulary],
        })

    @classmethod
    def from_json(cls, text: str) -> "PreprocessModel":
        d = json.loads(text)
        d["vocabulary"] = [VocabularyEntry(**v) for v in d["vocabulary"]]
        return cls(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the learned state as a one-row Parquet table at ``path``."""
        spark.createDataFrame([(self.to_json(),)], "preprocess_model string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessModel":
        return cls.from_json(spark.read.parquet(path).first()[0])


@dataclass
class Preprocessor:
    """Learns a :class:`PreprocessModel` (fills over label-filtered rows)."""

    label: str = preset.LABEL
    max_label: float | None = preset.LABEL_CAP_HOURS
    numeric_fill: str = "median"
    one_hot: bool = False
    approximate_median: bool = False
    # Columns that tell rows apart; like the label, they are never model inputs.
    ids: Sequence[str] = ()

    def fit(self, df: DataFrame) -> PreprocessModel:
        if self.numeric_fill not in FILL_METHODS:
            raise ValueError(f"numeric fill must be one of {FILL_METHODS}, got {self.numeric_fill!r}")
        require_column(df, self.label)
        parse_cap(self.max_label)
        kept = label_filter(df, self.label, self.max_label)
        excluded = {*preset.EXCLUDED_FROM_FEATURES, self.label, *self.ids}
        numeric = numeric_feature_columns(kept, excluded)
        categories = category_feature_columns(kept, excluded)
        stats = fill_statistics(kept, numeric, self.numeric_fill, approximate=self.approximate_median).collect()
        fills = {r["column_name"]: r["fill_value"] for r in stats}
        model = PreprocessModel(self.label, self.max_label, numeric, categories, fills, self.numeric_fill)
        if self.one_hot:
            model.vocabulary = learn_vocabulary(model.filled(df), categories, len(numeric))
        return model

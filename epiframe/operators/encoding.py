"""Feature encoding for the risk models, as Spark ML stages.

Categorical predictors are indexed by descending frequency (ties by level in
code-point order), one-hot encoded into k-1 slots (the rarest level is the
dropped reference), assembled with the numeric predictors, optionally
filtered by a chi-square test against the label, and optionally scaled to
[0, 1].  The fitted stages form one ``PipelineModel``, so new rows are
encoded exactly as the training rows were.

A column with a single level carries no information and would make the
one-hot encoder fail; it is indexed (so unseen levels are still detected)
but contributes no slot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    UnivariateFeatureSelector,
    UnivariateFeatureSelectorModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.schema import AMBULATORY, CATEGORICAL_PREDICTORS, HOSPITALISED, LABEL_COLUMN, NUMERIC_PREDICTORS

RAW_FEATURES = "raw_features"
SELECTED_FEATURES = "selected_features"
FEATURES = "features"
LABEL = "label"
WEIGHT = "class_weight"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns enter the feature vector and how it is post-processed."""

    categorical: tuple[str, ...] = tuple(CATEGORICAL_PREDICTORS)
    numeric: tuple[str, ...] = tuple(NUMERIC_PREDICTORS)
    label: str = LABEL_COLUMN
    positive: str = HOSPITALISED
    negative: str = AMBULATORY
    scaled: bool = True
    selection: str = "none"  # "none", "fpr" or "top_k"
    fpr: float = 0.05
    top_k: int = 50

    @property
    def predictors(self) -> list[str]:
        return [*self.categorical, *self.numeric]


@dataclass
class SlotLayout:
    """Names of the assembled slots: (column, level) per one-hot slot, (column, None) per numeric."""

    slots: list[tuple[str, str | None]] = field(default_factory=list)

    def term_names(self) -> list[str]:
        return [c if level is None else f"{c}={level}" for c, level in self.slots]


def label_column(spec: FeatureSpec) -> Column:
    """1.0 for the positive class, 0.0 for the negative class, null for any other text."""
    lab = F.col(spec.label)
    return F.when(lab == F.lit(spec.positive), F.lit(1.0)).when(lab == F.lit(spec.negative), F.lit(0.0))


def with_label(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.withColumn(LABEL, label_column(spec))


def class_weight_ratio(df: DataFrame) -> float | None:
    """Share of label-0 rows among labelled rows: the weight of a label-1 row.

    A one-row aggregate; only that scalar reaches the driver.
    """
    row = df.agg(
        F.count_if(F.col(LABEL) == 1.0).alias("pos"), F.count_if(F.col(LABEL) == 0.0).alias("neg")
    ).first()
    total = row["pos"] + row["neg"]
    return None if total == 0 else row["neg"] / total


def with_class_weights(df: DataFrame, ratio: float | None = None) -> DataFrame:
    """Weight ``r`` for label 1 and ``1 - r`` for label 0, so both classes weigh the same in total."""
    r = class_weight_ratio(df) if ratio is None else ratio
    r = 0.5 if r is None else r
    return df.withColumn(WEIGHT, F.when(F.col(LABEL) == 1.0, F.lit(r)).otherwise(F.lit(1.0 - r)))


def fit_indexer(df: DataFrame, spec: FeatureSpec) -> StringIndexerModel:
    """One multi-column indexer: a single pass counts the levels of every categorical."""
    return StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=[f"{c}_idx" for c in spec.categorical],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    ).fit(df)


def layout_of(indexer: StringIndexerModel, spec: FeatureSpec, selected: list[int] | None = None) -> SlotLayout:
    slots: list[tuple[str, str | None]] = []
    for c, levels in zip(spec.categorical, indexer.labelsArray):
        if len(levels) >= 2:
            slots.extend((c, lv) for lv in levels[:-1])
    slots.extend((c, None) for c in spec.numeric)
    if selected is not None:
        slots = [slots[i] for i in sorted(selected)]
    return SlotLayout(slots)


def encoded_columns(indexer: StringIndexerModel, spec: FeatureSpec) -> list[str]:
    """Categoricals with at least two levels, in spec order."""
    return [c for c, levels in zip(spec.categorical, indexer.labelsArray) if len(levels) >= 2]


def fit_encoding(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit indexer, encoder, assembler, optional selector and optional scaler on ``df``.

    ``df`` must carry the ``label`` column when selection is requested.  The
    caller should persist ``df``: each fitted stage makes one pass over it.
    """
    indexer = fit_indexer(df, spec)
    multi = encoded_columns(indexer, spec)
    stages = [indexer]
    if multi:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_idx" for c in multi], outputCols=[f"{c}_ohe" for c in multi], dropLast=True
            ).fit(indexer.transform(df))
        )
    stages.append(
        VectorAssembler(inputCols=[f"{c}_ohe" for c in multi] + list(spec.numeric), outputCol=RAW_FEATURES)
    )
    current = RAW_FEATURES
    if spec.selection in ("fpr", "top_k"):
        assembled = PipelineModel(stages=list(stages)).transform(df)
        selector = UnivariateFeatureSelector(
            featuresCol=RAW_FEATURES, outputCol=SELECTED_FEATURES, labelCol=LABEL,
            selectionMode="fpr" if spec.selection == "fpr" else "numTopFeatures",
        )
        selector.setFeatureType("categorical").setLabelType("categorical")
        selector.setSelectionThreshold(float(spec.fpr) if spec.selection == "fpr" else float(spec.top_k))
        stages.append(selector.fit(assembled))
        current = SELECTED_FEATURES
    if spec.scaled:
        before = PipelineModel(stages=list(stages)).transform(df)
        stages.append(MinMaxScaler(inputCol=current, outputCol=FEATURES).fit(before))
    else:
        stages.append(VectorAssembler(inputCols=[current], outputCol=FEATURES))
    return PipelineModel(stages=stages)


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def selector_of(model: PipelineModel) -> UnivariateFeatureSelectorModel | None:
    return next((s for s in model.stages if isinstance(s, UnivariateFeatureSelectorModel)), None)


def slot_layout(model: PipelineModel, spec: FeatureSpec) -> SlotLayout:
    """Slot names of the final feature vector of a fitted encoding."""
    selector = selector_of(model)
    return layout_of(indexer_of(model), spec, list(selector.selectedFeatures) if selector else None)


def slot_count_before_selection(model: PipelineModel, spec: FeatureSpec) -> int:
    return len(layout_of(indexer_of(model), spec).slots)


def slot_layout_frame(spark: SparkSession, layout: SlotLayout) -> DataFrame:
    """(slot, column_name, level) rows; a tiny table built from the fitted layout."""
    rows = [(i, c, lv) for i, (c, lv) in enumerate(layout.slots)]
    schema = T.StructType(
        [
            T.StructField("slot", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("level", T.StringType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


def known_levels(model: PipelineModel, spec: FeatureSpec) -> Column:
    """True when every predictor is filled and every categorical level was seen in fitting."""
    indexer = indexer_of(model)
    cond = F.lit(True)
    for c, levels in zip(spec.categorical, indexer.labelsArray):
        cond = cond & F.col(c).isNotNull() & F.col(c).isin(list(levels))
    for c in spec.numeric:
        cond = cond & F.col(c).isNotNull()
    return cond


def category_index(cohort: DataFrame, columns: list[str] = CATEGORICAL_PREDICTORS) -> DataFrame:
    """(column_name, level, n, level_index): levels by descending count, ties by level.

    One shuffle of (column, level) partial counts; the ranking window runs
    over the small per-level table, partitioned by column.
    """
    long = cohort.select(*columns).unpivot([], columns, "column_name", "level")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    return counts.select("column_name", "level", "n", (F.row_number().over(w) - 1).cast("int").alias("level_index"))


def label_index(cohort: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """(outcome text, label, n): the positive class is 1.0 whatever its frequency."""
    return cohort.groupBy(spec.label).agg(F.count(F.lit(1)).alias("n")).select(
        spec.label, label_column(spec).alias("label"), "n"
    )


def features_array(col: str = FEATURES) -> Column:
    return vector_to_array(F.col(col), "float64")


def long_slots(encoded: DataFrame, key: str = "case_id", col: str = FEATURES) -> DataFrame:
    """(key, slot, value) rows: every slot of every row, zeros included."""
    return encoded.select(key, F.posexplode(features_array(col)).alias("slot", "value")).select(
        key, F.col("slot").cast("int").alias("slot"), "value"
    )


def chisq_slot_tests(encoded: DataFrame, fpr: float = 0.05, features: str = RAW_FEATURES) -> DataFrame:
    """Pearson chi-square of every slot against the label, each distinct value a category.

    Spark's test aggregates the (slot, value, label) contingency counts on the
    executors; only one statistic per slot returns.  A constant slot has 0
    degrees of freedom and p-value 1.
    """
    res = ChiSquareTest.test(encoded, features, LABEL, flatten=True)
    return res.select(
        F.col("featureIndex").cast("int").alias("slot"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.when(F.col("degreesOfFreedom") == 0, F.lit(1.0)).otherwise(F.col("pValue")).alias("p_value"),
    ).withColumn("selected", F.col("p_value") < F.lit(fpr))


def top_k_slots(tests: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` slots with the smallest p-values, ties by slot."""
    w = Window.orderBy(F.asc("p_value"), F.asc("slot"))
    return tests.orderBy(F.asc("p_value"), F.asc("slot")).limit(k).select(
        "slot", F.row_number().over(w).cast("int").alias("rank"), "p_value"
    )

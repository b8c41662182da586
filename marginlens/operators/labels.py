"""Learning the Attic / Basement / Others label from a line's own measures.

Lines sometimes arrive without a label. A decision tree trained with Spark ML on
labelled lines of earlier months pre-labels them. Features are only the line's
own normalised measures and margin gaps, the day of its last transaction,
and its visibility, channel and product category; training and scoring are
distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions.parsing import normalize_measures

LABELS = ("Attic", "Basement", "Others")

NUMERIC_FEATURES = [
    "gross_sales_ttm",
    "opp_to_floor",
    "opp_to_target",
    "comm_margin_ttm",
    "last_comm_margin",
    "floor_margin",
    "target_margin",
    "start_margin",
    "customer_margin",
    "gap_to_floor",
    "gap_to_target",
    "last_gap_to_floor",
    "last_gap_to_target",
    "has_floor_opp",
    "has_target_opp",
    "trans_day",
]
CATEGORICAL_FEATURES = ["item_visibility", "channel", "cat1"]


def label_features(current: DataFrame) -> DataFrame:
    """Normalised measures plus derived gaps and flags for every line."""
    df = normalize_measures(current)
    return df.withColumns(
        {
            "gap_to_floor": F.col("comm_margin_ttm") - F.col("floor_margin"),
            "gap_to_target": F.col("comm_margin_ttm") - F.col("target_margin"),
            "last_gap_to_floor": F.col("last_comm_margin") - F.col("floor_margin"),
            "last_gap_to_target": F.col("last_comm_margin") - F.col("target_margin"),
            "has_floor_opp": (F.col("opp_to_floor") > 0).cast("double"),
            "has_target_opp": (F.col("opp_to_target") > 0).cast("double"),
            # The day within the month: unlike the date, it means the same in every month.
            "trans_day": F.coalesce(F.dayofmonth("last_trans_date").cast("double"), F.lit(-1.0)),
            **{c: F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL_FEATURES},
        }
    )


def label_pipeline(max_depth: int = 8, max_bins: int = 64) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    label = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=max_bins, seed=7)
    return Pipeline(stages=[*indexers, label, assembler, tree])


def category_label_model(
    current: DataFrame,
    train_from: str = "2026-01-01",
    train_to: str = "2026-10-01",
    score_from: str = "2026-11-01",
) -> DataFrame:
    """Predicted label for every line without a usable label or in the scored months."""
    feats = label_features(current)
    labelled = F.col("category").isin(*LABELS)
    month = F.col("extract_month")
    train = feats.where(labelled & (month >= F.lit(train_from).cast("date")) & (month <= F.lit(train_to).cast("date")))
    train = train.select("category", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES).persist()
    most = max(train.agg(*[F.count_distinct(c) for c in CATEGORICAL_FEATURES]).first())
    model = label_pipeline(max_bins=max(64, most + 2)).fit(train)
    train.unpersist()
    names = model.stages[len(CATEGORICAL_FEATURES)].labels
    to_score = feats.where(~F.coalesce(labelled, F.lit(False)) | (month >= F.lit(score_from).cast("date")))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=names).transform(
        model.transform(to_score)
    )
    return scored.select("line_id", "extract_month", "predicted_category")

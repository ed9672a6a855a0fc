"""Subscriber churn: clean the raw export, band tenure, split, fit a forest and score.

Cleaning, shared by preparation and scoring so both see the same values:

* ``TotalCharges`` text becomes a 32-bit float; blanks, 'n/a' and other non-numbers NULL;
* in the six add-on service columns 'No internet service' becomes 'No'
  (``MultipleLines`` keeps 'No phone service').

Preparation then drops rows with a NULL or NaN anywhere, adds ``tenure_group`` after
``tenure``, keeps one copy of rows equal in every column, and labels each row
``train``/``test`` by a seeded hash of its values.

The model is one pipeline: a multi-column indexer and one-hot encoder for the sixteen
categorical columns (categories learned from training rows; unseen ones go to a spare
bucket instead of failing), the two charges plus the indicator blocks assembled in a
fixed order, the label indexed by frequency, a seeded 20-tree forest, and a decoder back
to 'Yes'/'No'. ``tenure`` and ``tenure_group`` are not features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import tenure_bucket, text_to_float
from aislewise.operators import cleaning, evaluation, models, sampling
from aislewise.sources.schemas import ADDON_SERVICE_COLUMNS, CHURN_CUSTOMERS

RAW_COLUMNS = [f.name for f in CHURN_CUSTOMERS.fields]
SCORING_COLUMNS = RAW_COLUMNS[:-1]
PREPARED_COLUMNS = (RAW_COLUMNS[:6] + ["tenure_group"] + RAW_COLUMNS[6:])

# Categorical features, in the order their indicator blocks enter the feature vector.
CATEGORICAL = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", *ADDON_SERVICE_COLUMNS, "Contract", "PaperlessBilling", "PaymentMethod",
]
NUMERIC = ["MonthlyCharges", "TotalCharges"]
LABEL_SOURCE = "Churn"
POSITIVE = "Yes"
SPLIT_SEED = 200
FOREST_SEED = 200


def clean(raw: DataFrame) -> DataFrame:
    """Typed charges and collapsed add-on categories; no row is dropped."""
    typed = raw.withColumn("TotalCharges", text_to_float("TotalCharges"))
    return cleaning.collapse_category(typed, ADDON_SERVICE_COLUMNS, "No internet service", "No")


def with_tenure_group(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == "tenure":
            cols.append(tenure_bucket("tenure").alias("tenure_group"))
    return df.select(*cols)


def prepare(raw: DataFrame, seed: int = SPLIT_SEED,
            weights: dict[str, float] | None = None) -> DataFrame:
    """Cleaned, banded, de-duplicated rows with their ``split``.

    NULL rows go before the de-duplication, so a NULL in any of the 21 columns removes the
    row. Rows equal in all 22 columns are kept once; rows sharing only ``customerID`` stay.
    The distinct is an aggregate with map-side combining, so many copies of one row
    collapse before the shuffle.
    """
    cleaned = cleaning.drop_null_rows(clean(raw.select(*RAW_COLUMNS)))
    prepared = with_tenure_group(cleaned).select(*PREPARED_COLUMNS).distinct()
    return sampling.split_by_key(prepared, PREPARED_COLUMNS, weights, seed)


def text_categoricals(df: DataFrame) -> DataFrame:
    # Indexers compare values as text; SeniorCitizen arrives as an integer flag.
    return df.withColumn("SeniorCitizen", F.col("SeniorCitizen").cast("string"))


def pipeline_stages(seed: int = FOREST_SEED, categorical: list[str] | None = None,
                    numeric: list[str] | None = None) -> list:
    """Encoders, assembler, label indexer and forest; the feature lists default to the
    sixteen categorical columns and the two charges."""
    categorical = categorical or CATEGORICAL
    numeric = numeric or NUMERIC
    index_cols = [f"{c}Index" for c in categorical]
    vec_cols = [f"{c}classVec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=vec_cols),
        VectorAssembler(inputCols=numeric + vec_cols, outputCol="features", handleInvalid="keep"),
        models.label_indexer(LABEL_SOURCE),
        models.random_forest(seed),
    ]


def fit(train_rows: DataFrame, seed: int = FOREST_SEED, categorical: list[str] | None = None,
        numeric: list[str] | None = None) -> PipelineModel:
    """Fit encoders, label index and forest on the training rows only.

    The rows are stored training-table rows, so each of the forest's passes re-reads
    Parquet columns rather than recomputing the preparation. ``categorical`` and
    ``numeric`` replace the default feature lists (for example to add ``tenure``).
    """
    stages = pipeline_stages(seed, categorical, numeric)
    return models.fit_with_decoder(stages, text_categoricals(train_rows), "predicted_label")


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(text_categoricals(rows))


def predictions(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """Per test row: customerID, Churn, label, churn_probability, prediction, predicted_label."""
    scored = _scored(model, test_rows)
    return scored.select(
        "customerID", "Churn", models.known_label(model).alias("label"),
        models.probability_of(model, POSITIVE).alias("churn_probability"),
        "prediction", "predicted_label",
    )


def raw_scores(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """Per test row: the trees' summed class probabilities, the class probabilities and
    the predicted label index."""
    scored = _scored(model, test_rows)
    return scored.select(
        "customerID",
        vector_to_array("rawPrediction").alias("raw_scores"),
        vector_to_array("probability").alias("probability"),
        "prediction",
    )


def scorable(df: DataFrame) -> Column:
    """True when every feature value is present and the charges are numbers."""
    ok = F.lit(True)
    for c in CATEGORICAL + NUMERIC:
        ok = ok & F.col(c).isNotNull()
    return ok & ~F.isnan("MonthlyCharges") & ~F.isnan("TotalCharges")


def score(model: PipelineModel, raw_new: DataFrame) -> DataFrame:
    """Score every new subscriber row, repeats included, after the shared cleaning.

    Rows with a missing feature value get NULL probability, prediction and label instead
    of failing the batch; everything is scored in one pass and masked afterwards.
    """
    cleaned = clean(raw_new.select(*SCORING_COLUMNS))
    scored = _scored(model, cleaned.withColumn("_ok", scorable(cleaned)))
    ok = F.col("_ok")
    return scored.select(
        *[(F.col(c).cast("int") if c == "SeniorCitizen" else F.col(c)).alias(c)
          for c in SCORING_COLUMNS],
        F.when(ok, models.probability_of(model, POSITIVE)).alias("churn_probability"),
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("predicted_label")).alias("predicted_label"),
    )


def accuracy_of(preds: DataFrame) -> DataFrame:
    """Hold-out accuracy of churn predictions (one row: n_rows, accuracy)."""
    return evaluation.accuracy(preds, "label", "prediction")


def compare_models(model: PipelineModel, other: PipelineModel, raw_new: DataFrame) -> DataFrame:
    """Score new subscribers with two models in one pass: per input row, customerID and
    each model's prediction and churn probability (NULL for rows that cannot be scored)."""
    cleaned = clean(raw_new.select(*SCORING_COLUMNS))
    ok = F.col("_ok")
    first = _scored(model, cleaned.withColumn("_ok", scorable(cleaned))).select(
        *SCORING_COLUMNS, "_ok",
        F.when(ok, F.col("prediction")).alias("prediction_before"),
        F.when(ok, models.probability_of(model, POSITIVE)).alias("probability_before"))
    second = _scored(other, first)
    return second.select(
        "customerID", "prediction_before",
        F.when(ok, F.col("prediction")).alias("prediction_after"),
        "probability_before",
        F.when(ok, models.probability_of(other, POSITIVE)).alias("probability_after"))


def feature_importances(spark, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The forest's importance of each assembled feature, named from the vector metadata."""
    meta = model.transform(text_categoricals(rows)).schema["features"].metadata
    names: dict[int, str] = {}
    for group in meta.get("ml_attr", {}).get("attrs", {}).values():
        for attr in group:
            names[int(attr["idx"])] = attr["name"]
    forest = next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(i, names.get(i, f"f{i}"), float(v)) for i, v in enumerate(values)],
        "position int, feature string, importance double")


def breakdown(prepared: DataFrame) -> DataFrame:
    """Per tenure band and per value of every category: subscribers, those who left, their
    share and the monthly charges that left with them."""
    attributes = ["tenure_group", *CATEGORICAL]
    churned = F.col(LABEL_SOURCE) == POSITIVE
    rows = prepared.select(churned.alias("_left"), "MonthlyCharges",
                           *[F.col(c).cast("string").alias(c) for c in attributes])
    return (rows.unpivot(["_left", "MonthlyCharges"], attributes, "attribute", "value")
            .groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("subscribers"), F.count_if("_left").alias("churned"),
                 F.sum(F.when(F.col("_left"), F.col("MonthlyCharges")).otherwise(0.0))
                 .alias("lost_monthly_charges"))
            .select("attribute", "value", "subscribers", "churned",
                    (F.col("churned") / F.col("subscribers")).alias("churn_rate"),
                    "lost_monthly_charges"))

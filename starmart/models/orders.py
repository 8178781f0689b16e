"""Supervised order models: late-shipment classification and freight cost regression."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.operators.orders import with_order_totals
from starmart.runtime.workspace import materialize

# Number of buckets for hashing categorical features. Hashing bounds the model size regardless of a
# free-text column's cardinality, and no value can evict another.
CATEGORY_HASH_BUCKETS = 1 << 16

# Cap predictions at the range of the Freight column.
MAX_FREIGHT = 1e10


def _category_tokens(*columns: str) -> Column:
    """Build one token per column, such as ``ShipVia=3``. Null is treated as its own category."""
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in columns)).alias(
        "Categories"
    )


def _log_size(size: Column | str, name: str) -> Column:
    return F.log1p(F.greatest(size, F.lit(0))).alias(name)


def _fit_and_save_pipeline(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    estimator: Estimator,
    model_path: str,
) -> None:
    stages = [
        HashingTF(
            inputCol="Categories",
            outputCol="Dummies",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=["Dummies", *numeric_cols], outputCol="features"),
        estimator,
    ]
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(model_path)


def lateness_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the features available at order time, plus the ``IsLate`` label."""
    order_date = parse_date("OrderDate")
    due_date = parse_date("RequiredDate")
    return (
        with_order_totals(orders, lines)
        .withColumns({"Day": order_date, "DueOn": due_date})
        .filter("Day IS NOT NULL AND DueOn IS NOT NULL")
        .withColumn("Month", F.month("Day"))
        .select(
            F.col("OrderId").alias("Id"),
            "Day",
            _category_tokens("ShipVia", "ShipRegion", "Month"),
            _log_size(F.datediff("DueOn", "Day"), "LeadTime"),
            _log_size("Lines", "Size"),
            (parse_date("ShippedDate") > F.col("DueOn")).alias("IsLate"),
        )
    )


def train_lateness(features: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression on orders whose outcome is known."""
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, tol=1e-4, maxIter=50
    )
    labelled = features.withColumn("label", F.col("IsLate").cast("double"))
    _fit_and_save_pipeline(labelled, ["LeadTime", "Size"], estimator, model_path)


def score_lateness(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each order's ``LateProbability`` with the saved model."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        "Id", "IsLate", vector_to_array("probability")[1].alias("LateProbability")
    )


def predict_lateness(
    orders: DataFrame, lines: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on orders before ``cutoff`` and score the rest; predict 0.5 without training data."""
    features = materialize(lateness_features(orders, lines), "lateness-features")
    train_df = features.filter(f"Day < DATE '{cutoff}' AND IsLate IS NOT NULL")
    scoring_df = features.filter(f"Day >= DATE '{cutoff}'")
    if train_df.isEmpty():
        return scoring_df.selectExpr("Id", "IsLate", "0.5D AS LateProbability")
    train_lateness(train_df, model_path)
    return score_lateness(scoring_df, model_path)


def freight_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build shipper, destination and order size features, plus the ``Freight`` target."""
    return with_order_totals(orders, lines).select(
        F.col("OrderId").alias("Id"),
        parse_date("OrderDate").alias("Day"),
        _category_tokens("ShipVia", "ShipRegion", "ShipCountry"),
        _log_size("Quantity", "Units"),
        _log_size("Lines", "Size"),
        F.expr("double(Quantity <= 0) AS HasNoUnits"),
        "Freight",
    )


def train_freight(features: DataFrame, model_path: str) -> None:
    """Fit and save a ridge regression on log freight, since shipping rates are multiplicative."""
    labelled = features.select("*", _log_size("Freight", "label"))
    estimator = LinearRegression(solver="l-bfgs", regParam=1e-3, tol=1e-5, maxIter=60)
    _fit_and_save_pipeline(
        labelled, ["Units", "Size", "HasNoUnits"], estimator, model_path
    )


def score_freight(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each order's ``EstimatedFreight`` with the saved model."""
    estimate = (
        f"least(greatest(expm1(prediction), 0D), {MAX_FREIGHT}D) AS EstimatedFreight"
    )
    return (
        PipelineModel.load(model_path)
        .transform(features)
        .selectExpr("Id", "Freight", estimate)
    )


def predict_freight(
    orders: DataFrame, lines: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on orders before ``cutoff`` with non-null freight, and predict it for the rest."""
    features = materialize(freight_features(orders, lines), "freight-features")
    is_train = F.expr(f"(Day < DATE '{cutoff}' AND Freight IS NOT NULL) IS TRUE")
    train_df = features.filter(is_train)
    scoring_df = features.filter(~is_train)
    if train_df.isEmpty():
        return scoring_df.selectExpr("Id", "Freight", "0D AS EstimatedFreight")
    train_freight(train_df, model_path)
    return score_freight(scoring_df, model_path)

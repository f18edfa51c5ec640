"""Models that impute a missing income or activity flag from the rest of a person's profile.

Both are standard MLlib pipelines that accept raw records. The training rows are aggregated in one pass into
distinct profiles weighted by row count, and the solvers run only on those profiles.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from zonalog.functions.money import income_bucket, mean_amount
from zonalog.operators.quality import in_range
from zonalog.operators.segmenting import FEATURES, filter_plausible
from zonalog.vocabulary import CATEGORIES
from zonalog.workspace import checkpoint

TRAIN, TEST, FILL = "train", "test", "fill"

_TEST_SPLIT_MODULUS = 7
_INCOME_NUMERIC_FEATURES = ("edad", "antiguedad_anos")
# The largest vocabulary size CountVectorizer accepts, so that every category value is one-hot encoded.
_UNLIMITED_CATEGORIES = 2**31 - 1
_MAX_SOLVER_ITERATIONS = 1_000
# Minimal regularization to handle collinearity: the one-hot indicators of each category sum to 1.
_L2_REG_PARAM = 1e-3
_MIN_PROBABILITY = 1e-15


def _assign_split(needs_imputation: Column) -> Column:
    """Split by id so that replays and revisions of a record cannot leak between the training and test sets."""
    return (
        when(needs_imputation, FILL)
        .when(col("id_persona") % _TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )


def _category_indicator_sql(name: str) -> str:
    """Return SQL for a ``field=value`` token. Null maps to the bare field name, which cannot collide with a value."""
    return f"coalesce(concat('{name}=', {name}), '{name}')"


def _linear_predictor(model: PipelineModel, numeric_features: Sequence[str]) -> Column:
    """Build a column expression from the intercept and numeric coefficients, to score without assembling vectors."""
    linear_model = model.stages[-1]
    terms = (
        col(name).cast("double") * float(weight)
        for name, weight in zip(numeric_features, linear_model.coefficients.toArray())
    )
    return sum(terms, lit(linear_model.intercept))


def prepare_income_rows(people: DataFrame) -> DataFrame:
    """Filter to plausible age and tenure and add ``row_use``, marking null or implausible incomes for imputation."""
    valid_df = people.filter(in_range("edad") & in_range("antiguedad_anos"))
    return valid_df.withColumn(
        "row_use", _assign_split(~coalesce(in_range("ingreso_mensual"), lit(False)))
    )


def fit_income_model(df: DataFrame) -> PipelineModel | None:
    """Fit a linear regression of income on age, tenure and the four categories. Return None without training rows."""
    profiles = checkpoint(
        df.filter(col("row_use") == TRAIN)
        .groupBy(*_INCOME_NUMERIC_FEATURES, *CATEGORIES)
        .agg(
            mean_amount(col("ingreso_mensual")).alias("income"),
            count("*").alias("rows"),
        )
    )
    if profiles.isEmpty():
        return None
    indicators_sql = ", ".join(map(_category_indicator_sql, CATEGORIES))
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, array({indicators_sql}) AS categories FROM __THIS__"
            ),
            CountVectorizer(
                inputCol="categories",
                outputCol="indicators",
                vocabSize=_UNLIMITED_CATEGORIES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[*_INCOME_NUMERIC_FEATURES, "indicators"],
                outputCol="features",
            ),
            LinearRegression(
                labelCol="income",
                weightCol="rows",
                solver="l-bfgs",
                maxIter=_MAX_SOLVER_ITERATIONS,
                regParam=_L2_REG_PARAM,
            ),
        ]
    ).fit(profiles)


def predict_income(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_income``, which is null if ``model`` is None. Rows must have an age and a tenure."""
    if model is None:
        return df.withColumn("predicted_income", lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, col("prediction").alias("predicted_income")
    )


def evaluate_income_rmse(predictions: DataFrame) -> DataFrame:
    """Return the row count and root mean squared error of the test set."""
    error = col("predicted_income") - col("ingreso_mensual")
    test_df = predictions.filter(col("row_use") == TEST)
    return test_df.agg(
        count("*").alias("test_rows"), sqrt(avg(error * error)).alias("rmse")
    )


def prepare_activity_rows(people: DataFrame) -> DataFrame:
    """Filter to plausible age, tenure and income and add ``row_use``, marking null activity flags for imputation."""
    return filter_plausible(people).withColumn(
        "row_use", _assign_split(col("activo").isNull())
    )


def fit_activity_model(df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression of the activity flag on age, tenure and income. Return None without training rows.

    Incomes are averaged within buckets of width 100 to bound the number of profiles.
    """
    income = col("ingreso_mensual")
    profiles = checkpoint(
        df.filter(col("row_use") == TRAIN)
        .groupBy(
            "edad",
            "antiguedad_anos",
            income_bucket(income),
            col("activo").cast("double").alias("active"),
        )
        .agg(mean_amount(income).alias("ingreso_mensual"), count("*").alias("rows"))
        .select(*FEATURES, "active", "rows")
    )
    if profiles.isEmpty():
        return None
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="active", weightCol="rows", family="binomial"),
        ]
    ).fit(profiles)


def predict_activity(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``active_probability``, which is null if ``model`` is None. Rows must have an age, tenure and income."""
    if model is None:
        return df.withColumn("active_probability", lit(None).cast("double"))
    return df.withColumn(
        "active_probability", 1 / (1 + exp(-_linear_predictor(model, FEATURES)))
    )


def evaluate_activity_log_loss(predictions: DataFrame) -> DataFrame:
    """Return the row count and mean log loss of the test set."""
    probability = col("active_probability")
    true_class_probability = when(col("activo"), probability).otherwise(1 - probability)
    loss = when(
        probability.isNotNull(),
        -log(greatest(true_class_probability, lit(_MIN_PROBABILITY))),
    )
    test_df = predictions.filter(col("row_use") == TEST)
    return test_df.agg(count("*").alias("test_rows"), avg(loss).alias("log_loss"))

"""Data quality, cleaning, reporting and machine learning jobs for the person table."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonalog.operators import (
    adjusting,
    demographics,
    identity,
    predicting,
    quality,
    segmenting,
)
from zonalog.schema import PERSON_KEY
from zonalog.sources.tables import read_table
from zonalog.workspace import new_shared_path, save_table

logger = logging.getLogger(__name__)


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "personas_demo")


def domain_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows with values that no producer could have emitted, and count violations per field."""
    people = _read_people(spark, data_dir)
    violations = save_table(
        quality.find_domain_violations(people),
        output or new_shared_path(spark, "offenders"),
    )
    return quality.domain_report(violations, people.count())


def id_reuse_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reused ids as harmless replays, revisions or true collisions."""
    return quality.id_reuse(_read_people(spark, data_dir))


def standardize_personas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an analysis table: deduplicate replays, normalize categories, null placeholders and parse timestamps."""
    table = save_table(
        quality.standardize(_read_people(spark, data_dir)),
        output or new_shared_path(spark, "standardized"),
    )
    return table.select(
        *PERSON_KEY,
        "zona",
        "genero",
        "estado",
        "ocupacion",
        "nivel_estudios",
        "edad",
        "antiguedad_anos",
        "ingreso_mensual",
        "registered_at",
    )


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run label's drift from the overall state, occupation, education and gender distributions."""
    return quality.run_drift(_read_people(spark, data_dir))


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose income is an outlier for their state and occupation."""
    return quality.income_outliers(_read_people(spark, data_dir))


def income_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and mean income by zone, state and occupation, with all subtotals."""
    return demographics.income_cube(_read_people(spark, data_dir))


def income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact income percentiles per state, which are robust to outliers and zero defaults."""
    return demographics.income_percentiles(_read_people(spark, data_dir))


def top_earners_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-earning active people in each state."""
    return demographics.top_earners(_read_people(spark, data_dir))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's records by age band and gender, including the share that is active."""
    return demographics.age_gender_profile(_read_people(spark, data_dir))


def income_gap_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's mean income within each occupation and education level."""
    return demographics.income_gap_by_gender(_read_people(spark, data_dir))


def income_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of income with age and tenure for each occupation."""
    return demographics.income_correlations(_read_people(spark, data_dir))


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per zone and day, with seven-day rolling and cumulative totals."""
    return demographics.daily_registrations(_read_people(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of up to 100 records per state."""
    return demographics.stratified_sample(_read_people(spark, data_dir))


def adjusted_state_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean income across states, controlling for occupation mix."""
    return adjusting.adjusted_state_income(_read_people(spark, data_dir))


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that belong to the same person by transitively linking matching records."""
    return identity.identity_clusters(_read_people(spark, data_dir))


def fuzzy_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score ids that likely refer to the same person despite name typos and location or income changes."""
    return identity.probable_matches(_read_people(spark, data_dir))


def person_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-segment model on age, tenure and income, and assign each plausible record to a segment."""
    people = segmenting.filter_plausible(_read_people(spark, data_dir)).select(
        *PERSON_KEY, *segmenting.FEATURES
    )
    model = segmenting.fit_segments(people)
    if model is None:
        return people.withColumn("segment", lit(None).cast("int"))
    model.save(spark, output or new_shared_path(spark, "segments"))
    return model.assign(people).drop("distance")


def _save_model(
    model: PipelineModel | None, test_metrics: DataFrame, output: str
) -> None:
    if model is not None:
        model.save(f"{output}/model")
    logger.info(
        "held-out result of %s: %s",
        output,
        save_table(test_metrics, f"{output}/test_result").first().asDict(),
    )


def income_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and save an income model, and score all records, even if income is missing or implausible."""
    dataset = predicting.prepare_income_rows(_read_people(spark, data_dir))
    model = predicting.fit_income_model(dataset)
    predictions = predicting.predict_income(model, dataset)
    _save_model(
        model,
        predicting.evaluate_income_rmse(predictions),
        output or new_shared_path(spark, "income-model"),
    )
    return predictions.select(
        *PERSON_KEY, "ingreso_mensual", "row_use", "predicted_income"
    )


def activity_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and save an active-status classifier, and score all records, even if the flag is missing."""
    dataset = predicting.prepare_activity_rows(_read_people(spark, data_dir))
    model = predicting.fit_activity_model(dataset)
    predictions = predicting.predict_activity(model, dataset)
    _save_model(
        model,
        predicting.evaluate_activity_log_loss(predictions),
        output or new_shared_path(spark, "activity-model"),
    )
    return predictions.select(*PERSON_KEY, "activo", "row_use", "active_probability")

"""State income levels adjusted for each state's occupation mix.

Income is fitted by least squares as a state level plus an occupation effect. The fit needs only the count
and sum for each (state, occupation) cell. Eliminating the occupation effects leaves a linear system in the
state levels, which is solved by conjugate gradients initialized with the raw means. This initialization,
with the state counts as preconditioner, keeps the mean occupation effect at 0 in every connected component.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from zonalog.functions.money import to_cents
from zonalog.operators.joining import join_lookup
from zonalog.workspace import checkpoint, settled, stage

# Convergence tolerance for the states' mean residuals, relative to the incomes.
_TOLERANCE = 1e-12
_RESULT_COLUMNS = ["estado", "records", "raw_mean", "adjusted_mean"]


def _iteration_range(num_states: int) -> range:
    # Exact arithmetic would need one iteration per state; rounding error can require several times that.
    return range(10 * num_states + 10)


def _fit_state_effects(cells: DataFrame) -> DataFrame:
    record_count = col("records")
    residual = col("residual")

    def with_demeaned_sum(
        states: DataFrame, value_col: str, cell_total: Column, output_col: str
    ) -> DataFrame:
        amounts = join_lookup(
            cells, states.select("estado", value_col), ["estado"]
        ).withColumn("amount", cell_total)
        job_means = amounts.groupBy("ocupacion").agg(
            (F.sum("amount") / F.sum(record_count)).alias("job_mean")
        )
        demeaned_sums = (
            join_lookup(amounts, job_means, ["ocupacion"])
            .groupBy("estado")
            .agg(
                F.sum(col("amount") - record_count * col("job_mean")).alias(output_col)
            )
        )
        return stage(states.join(demeaned_sums, "estado"))

    states = cells.groupBy("estado").agg(
        F.sum(record_count).alias("records"),
        (F.sum("total") / F.sum(record_count)).alias("raw_mean"),
    )
    states = states.withColumns({"level": col("raw_mean"), "direction": lit(0.0)})
    states = with_demeaned_sum(
        states, "level", col("total") - record_count * col("level"), "residual"
    )
    num_states, scale = states.agg(
        count("*"), F.sum(record_count * col("raw_mean") ** 2)
    ).first()
    previous_error = math.inf
    for _ in _iteration_range(num_states):
        error = states.agg(F.sum(residual**2 / record_count)).first()[0]
        if error <= _TOLERANCE**2 * scale:
            return states.select("estado", "records", "raw_mean", "level").toDF(
                *_RESULT_COLUMNS
            )
        states = states.withColumn(
            "direction",
            residual / record_count + error / previous_error * col("direction"),
        )
        states = with_demeaned_sum(
            states, "direction", record_count * col("direction"), "response"
        )
        step_size = (
            error / states.agg(F.sum(col("direction") * col("response"))).first()[0]
        )
        states = states.withColumns(
            {
                "level": col("level") + step_size * col("direction"),
                "residual": residual - step_size * col("response"),
            }
        ).drop("response")
        previous_error = error
    raise ArithmeticError("the state levels did not converge")


@settled
def adjusted_state_income(people: DataFrame) -> DataFrame:
    """Return each state's record count, raw mean and occupation-adjusted mean, using only positive incomes.

    A single pass aggregates the rows into (state, occupation) cells, and each solver iteration joins only those.
    """
    earners = people.filter(col("ingreso_mensual") > 0).dropna(
        subset=["estado", "ocupacion"]
    )
    cells = checkpoint(
        earners.groupBy("estado", "ocupacion").agg(
            count("*").alias("records"),
            (F.sum(to_cents(col("ingreso_mensual"))) / 100).alias("total"),
        )
    )
    if cells.isEmpty():
        return cells.select("estado", "records", "total", "total").toDF(
            *_RESULT_COLUMNS
        )
    return _fit_state_effects(cells)

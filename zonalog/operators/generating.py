"""Synthetic person records, reproducible at any size and any degree of parallelism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from zonalog.functions.basics import array_of, int_div
from zonalog.functions.times import format_timestamp, seconds
from zonalog.operators.encoding import assign_topics
from zonalog.schema import FIELD_NAMES
from zonalog.vocabulary import CATEGORIES, RANGES

# Word lists for generating person and city names.
_MALE_FIRST_NAMES = (
    "Adrián",
    "Alejandro",
    "Andrés",
    "Carlos",
    "Cuauhtémoc",
    "Daniel",
    "Diego",
    "Emiliano",
    "Ernesto",
    "Felipe",
    "Gerardo",
    "Héctor",
    "Ignacio",
    "Javier",
    "Joaquín",
    "José",
    "Luis",
    "Mateo",
    "Miguel",
    "Octavio",
    "Raúl",
    "Rodrigo",
    "Santiago",
    "Tomás",
)
_FEMALE_FIRST_NAMES = (
    "Adriana",
    "Alicia",
    "Araceli",
    "Beatriz",
    "Camila",
    "Carmen",
    "Citlali",
    "Daniela",
    "Elena",
    "Fernanda",
    "Gabriela",
    "Guadalupe",
    "Inés",
    "Itzel",
    "Leticia",
    "Lucía",
    "María",
    "Mónica",
    "Paola",
    "Regina",
    "Rocío",
    "Sofía",
    "Valeria",
    "Ximena",
)
_SURNAMES = (
    "Aguilar",
    "Álvarez",
    "Bautista",
    "Cárdenas",
    "Castillo",
    "Chávez",
    "Cruz",
    "de la Peña",
    "Domínguez",
    "Espinoza",
    "Flores",
    "García",
    "Gutiérrez",
    "Hernández",
    "Ibáñez",
    "Jiménez",
    "Juárez",
    "López",
    "Martínez",
    "Mendoza",
    "Morales",
    "Muñoz",
    "Núñez",
    "O'Farrill",
    "Ortiz",
    "Pérez",
    "Ramírez",
    "Reyes",
    "Salazar",
    "Torres",
    "Vázquez",
    "Zúñiga",
)
_CITY_PREFIXES = ("Villa", "Puerto", "Valle", "Ciudad", "Real", "Paso")
_CITY_SUFFIXES = (
    "del Río",
    "del Monte",
    "de las Flores",
    "del Norte",
    "del Sur",
    "de los Altos",
    "del Mar",
)

_IDS_PER_PIECE = 1_000
_PIECES_PER_SPAN = 10_000
_RECORDS_PER_TASK = 250_000
_RECORDS_PER_CLOCK_SECOND = 2_000


def _steps(first: Column, length: int | None, step: int) -> Column:
    """Explode the sequence first, first + step, ... over a range of ``length`` ids, capped at the run's last id."""
    total = col("total_registros")
    last = total if length is None else least(first + (length - 1), total)
    return explode(sequence(first, last, lit(step).cast("long")))


def expand_runs_to_ids(runs: DataFrame, records: int | None = None) -> DataFrame:
    """Expand each run to one row per id_persona, from just above ``reached_id`` (if present) to total_registros.

    Runs are split into chunks and repartitioned before the ids are generated, so a single large run uses all
    executors and only one row per thousand records is shuffled. Pass ``records`` to avoid computing the total count.
    """
    reached_id = (
        col("reached_id") if "reached_id" in runs.columns else lit(0).cast("long")
    )
    runs = runs.filter(col("total_registros") > reached_id)
    if records is None:
        records = runs.agg(F.sum(col("total_registros") - reached_id)).first()[0] or 0
    num_partitions = max(
        runs.sparkSession.sparkContext.defaultParallelism, records // _RECORDS_PER_TASK
    )
    ids_per_span = _IDS_PER_PIECE * _PIECES_PER_SPAN

    chunks_df = runs.withColumn("span", _steps(reached_id + 1, None, ids_per_span))
    if records > ids_per_span:
        chunks_df = chunks_df.repartition(num_partitions, "run_id", "span")
    chunks_df = chunks_df.withColumn(
        "piece", _steps(col("span"), ids_per_span, _IDS_PER_PIECE)
    )
    chunks_df = chunks_df.repartition(num_partitions, "run_id", "piece")
    return chunks_df.withColumn(
        "id_persona", _steps(col("piece"), _IDS_PER_PIECE, 1)
    ).drop("span", "piece")


def generate_people(
    runs: DataFrame, seed: int = 0, records: int | None = None
) -> DataFrame:
    """Generate routed records for each run (run_id, demo_id, total_registros, started_at), tagged with its run_id.

    Every value is sampled uniformly by hashing the seed, run, id and field, so the output is deterministic for
    a given seed regardless of partitioning or task retries.
    """

    def random_int(salt: str, low: int, high: int) -> Column:
        hash_value = xxhash64(lit(seed).cast("long"), lit(salt), "run_id", "id_persona")
        return (pmod(hash_value, lit(high - low + 1)) + low).cast("int")

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return get(array_of(choices), random_int(salt, 0, len(choices) - 1))

    columns = {name: random_choice(name, values) for name, values in CATEGORIES.items()}
    min_income, max_income = RANGES["ingreso_mensual"]
    city_parts = (
        random_choice("kind", _CITY_PREFIXES),
        random_choice("founder", _SURNAMES),
        random_choice("ending", _CITY_SUFFIXES),
    )
    elapsed = seconds(int_div(col("id_persona") - 1, _RECORDS_PER_CLOCK_SECOND))
    columns.update(
        nombre=when(
            columns["genero"] == "F", random_choice("nombre", _FEMALE_FIRST_NAMES)
        ).otherwise(random_choice("nombre", _MALE_FIRST_NAMES)),
        apellido=random_choice("apellido", _SURNAMES),
        ciudad=concat_ws(" ", *city_parts),
        edad=random_int("edad", *RANGES["edad"]),
        antiguedad_anos=random_int("antiguedad_anos", *RANGES["antiguedad_anos"]),
        ingreso_mensual=random_int(
            "ingreso_mensual", min_income * 100, max_income * 100
        )
        / 100,
        activo=random_int("activo", 0, 1) == 1,
        fecha_registro=format_timestamp(col("started_at") + elapsed),
    )
    return assign_topics(expand_runs_to_ids(runs, records).withColumns(columns)).select(
        "run_id", *FIELD_NAMES
    )

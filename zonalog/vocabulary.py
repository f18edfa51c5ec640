"""Constants that define the data contract between producers and subscribers."""

DEFAULT_LABEL = "presentacion_1"
DEFAULT_RECORD_COUNT = 100_000

# Topic-to-zone mapping, in routing order.
ZONE_BY_TOPIC = {
    "datos-usuarios-zona1": "zona1",
    "datos-usuarios-zona2": "zona2",
    "datos-usuarios-zona3": "zona3",
    "datos-usuarios-zona4": "zona4",
    "datos-usuarios-zona5": "zona5",
}
ZONE_TOPICS = tuple(ZONE_BY_TOPIC)
ZONES = tuple(ZONE_BY_TOPIC.values())
UNKNOWN_ZONE = "zona-desconocida"
PARTITIONS_PER_TOPIC = 3

# Categorical values that a producer can emit, spelt exactly as in the message payload.
GENDERS = ("M", "F")
STATES = (
    "Aguascalientes",
    "Jalisco",
    "Zacatecas",
    "Guanajuato",
    "Queretaro",
    "Nuevo Leon",
    "Puebla",
    "Yucatan",
    "CDMX",
    "Chihuahua",
)
OCCUPATIONS = (
    "Desarrollador",
    "Ingeniero",
    "Medico",
    "Administrador",
    "Contador",
    "Abogado",
    "Disenador",
    "Docente",
    "Analista de datos",
    "Tecnico de soporte",
)
EDUCATION_LEVELS = (
    "Bachillerato",
    "Licenciatura",
    "Maestria",
    "Doctorado",
    "Tecnico superior",
)
CATEGORIES = {
    "genero": GENDERS,
    "estado": STATES,
    "ocupacion": OCCUPATIONS,
    "nivel_estudios": EDUCATION_LEVELS,
}

# Inclusive (min, max) ranges of the numeric values that a producer can emit.
RANGES = {
    "edad": (18, 65),
    "antiguedad_anos": (1, 15),
    "ingreso_mensual": (8000, 65000),
}

"""Rain categories, unit conversions and physical range checks for weather measures."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from skyledger.functions.calendar import SECONDS_PER_HOUR
from skyledger.functions.numeric import finite_or_null
from skyledger.schemas import MEASURES, RAIN, SUNSHINE, TEMPERATURES, WIND

HEAVY_RAIN_MM = 30

# Published rain categories and their conditions on daily rainfall in mm. The first match applies.
_RAIN_CONDITIONS = {
    "Sin lluvia": "= 0",
    "Inapreciable": "< 1",
    "Lluvia débil": "< 10",
    "Lluvia moderada": f"< {HEAVY_RAIN_MM}",
}
_HEAVY_RAIN_LABEL = "Lluvia intensa"
RAIN_CATEGORIES = (*_RAIN_CONDITIONS, _HEAVY_RAIN_LABEL)

# The lowest and highest possible reading of each measure, in °C, mm, km/h and hours.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(TEMPERATURES, (-90, 60)),
    RAIN: (0, 2000),
    WIND: (0, 410),
    SUNSHINE: (0, 24),
}


def rain_category_sql(rain_mm: str) -> str:
    """Return SQL that categorises daily rainfall. Nulls fall through to the heaviest category."""
    branches = " ".join(
        f"WHEN {rain_mm} {condition} THEN '{label}'"
        for label, condition in _RAIN_CONDITIONS.items()
    )
    return f"CASE {branches} ELSE '{_HEAVY_RAIN_LABEL}' END"


def sunshine_in_hours(seconds: Column) -> Column:
    """Convert sunshine from seconds to hours, rounded half-even to two decimals."""
    return rint(seconds / SECONDS_PER_HOUR * 100) / 100


def finite_measures() -> dict[str, Column]:
    """Return the six measure columns by name, replacing NaN and infinities with null."""
    return {measure: finite_or_null(measure) for measure in MEASURES}


def is_plausible(measure: str) -> Column:
    """Check that a reading is within its physical range. Returns false for NaN, null for null."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the reading if it is within its physical range, otherwise null."""
    return when(is_plausible(measure), col(measure))

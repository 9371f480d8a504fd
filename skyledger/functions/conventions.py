"""Formatting and rounding conventions for published data.

Processed files and the summaries loaded from them use `FILE_CONVENTIONS`. Views and marts built in
the warehouse use `WAREHOUSE_CONVENTIONS`. Downstream consumers depend on both, so the differences
are preserved and defined in this module.
"""

from collections.abc import Callable
from dataclasses import dataclass

from skyledger.functions.calendar import season_sql
from skyledger.functions.numeric import (
    round_half_away_sql,
    round_half_even_sql,
    thousandths_sql,
)
from skyledger.functions.weather import rain_category_sql

# English month names, independent of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class Conventions:
    """Month names, weekday numbering and rounding mode for an output."""

    month_names: tuple[str, ...]
    monday_number: int
    round_sql: Callable[[str], str]

    def two_decimals_sql(self, thousandths: str, divisor: str = "1") -> str:
        """Return SQL that divides fixed-point `thousandths` by `divisor`.

        The result is in the original units, rounded to two decimals, or null if the divisor is 0.
        """
        hundredths = self.round_sql(f"try_divide({thousandths}, 10 * {divisor})")
        # Adding zero normalises -0.0 to 0.0.
        return f"({hundredths} / 100 + 0D)"

    def month_name_sql(self, month_expr: str) -> str:
        """Return SQL that maps a 1-based month number to its name."""
        return f"get(array{self.month_names}, {month_expr} - 1)"

    def day_attributes_sql(
        self, date_col: str, high_col: str, low_col: str, rain_col: str
    ) -> dict[str, str]:
        """Return SQL for the derived daily attributes, keyed by output column name."""
        temp_range = f"{thousandths_sql(high_col)} - {thousandths_sql(low_col)}"
        return {
            "year": f"year({date_col})",
            "month": f"month({date_col})",
            "day": f"day({date_col})",
            "month_name": self.month_name_sql(f"month({date_col})"),
            "weekday": f"(weekday({date_col}) + {self.monday_number}) % 7",
            "season": season_sql(date_col),
            "temp_range": self.two_decimals_sql(temp_range),
            "rain_category": rain_category_sql(rain_col),
        }


FILE_CONVENTIONS = Conventions(
    MONTH_NAMES, monday_number=0, round_sql=round_half_even_sql
)
WAREHOUSE_CONVENTIONS = Conventions(
    tuple(name[:3] for name in MONTH_NAMES),
    monday_number=1,
    round_sql=round_half_away_sql,
)

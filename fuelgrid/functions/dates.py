"""Date parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelgrid.functions.text import _col



def open_year(c: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Year of a date written exactly as ``fmt`` that exists in the calendar, else NULL.

    The shape check, one digit for each pattern letter, refuses unpadded parts, blanks and
    trailing times; the date parse refuses impossible days such as 02/30.
    """
    c = _col(c)
    shape = "".join("[0-9]" if letter.isalpha() else re.escape(letter) for letter in fmt)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(rf"^{shape}\z"), F.year(parsed)).cast("int")

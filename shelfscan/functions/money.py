"""Currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def convert_currency(amount: Column, rate: float) -> Column:
    """Convert an amount at a fixed exchange rate, rounding half to even at two decimal places.

    The order of operations matters. At a rate like 105.5, every odd-penny price is close to a rounding tie,
    where using ``round``, ``bround``, decimals or a single combined factor can change the last digit.
    """
    return F.rint(amount * float(rate) * 100.0) / 100.0

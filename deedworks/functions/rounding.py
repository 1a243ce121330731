"""Division with HALF_UP rounding (ties away from zero). Dividing by zero or null returns null."""


def divide_rounded(numerator: str, denominator: str, places: int) -> str:
    """Divide two counts or amounts and round exactly, to at most five decimal places.

    Spark's decimal division already rounds, and double rounding can turn 0.4999996 into 1. To avoid
    this, the quotient is first truncated to ``places + 1`` decimal places.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"(CAST({numerator} AS DECIMAL(38,2)) * {scale_factor})"
    divisor = f"CAST({denominator} AS DECIMAL(38,2))"
    return f"round(try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor}) / {scale_factor}, {places})"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, rounded to two decimal places."""
    return f"CAST({divide_rounded(numerator, denominator, 2)} AS DOUBLE)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(f"({part}) * 100", total)


def integer_ratio(numerator: str, denominator: str) -> str:
    """Return the quotient rounded to the nearest integer."""
    return f"CAST({divide_rounded(numerator, denominator, 0)} AS BIGINT)"


def integer_mean(value: str) -> str:
    """Aggregate function: return the mean of the non-null values, rounded to the nearest integer."""
    return integer_ratio(f"sum({value})", f"count({value})")


def money_sum(value: str) -> str:
    """Aggregate function: return the exact sum of monetary amounts, or 0 if there are none."""
    return f"CAST(coalesce(sum({value}), 0) AS DECIMAL(22,2))"


def divide_unrounded(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def round_double(value: str, places: int) -> str:
    """Round a double via a decimal cast, so floating-point error beyond nine places cannot affect ties."""
    return f"CAST(round(CAST({value} AS DECIMAL(38,9)), {places}) AS DOUBLE)"

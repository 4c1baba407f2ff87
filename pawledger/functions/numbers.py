"""Expressions for percentages and deterministic pseudo-random numbers."""


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage to one decimal, rounding half away from zero; null if the denominator is 0."""
    return f"round(try_divide(100D * ({numerator}), {denominator}), 1)"


def deterministic_uniform(*columns: str) -> str:
    """Hash the columns to a uniform pseudo-random value in [0, 1) that is stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D)"

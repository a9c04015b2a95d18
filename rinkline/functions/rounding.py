"""Half-to-even rounding in double arithmetic, which is many times cheaper than `bround`."""


def round_value(value: str, digits: int) -> str:
    """Round `value` to `digits` decimal places. Adding zero normalises -0.0 to 0.0."""
    return f"(rint(({value}) * {10**digits}) / {10**digits} + 0)"


def round_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Round a ratio whose numerator has at most `digits` decimal places; null on division by zero.

    The numerator is scaled to an integer before dividing, so decimal ties remain exact in floating point.
    """
    scale = f"{10**digits}D"
    return f"(rint(try_divide(rint(({numerator}) * {scale}), {denominator})) / {scale} + 0)"


def format_percent(count: str, total: str) -> str:
    """Format `count` / `total` as a percentage, e.g. '9.38%'."""
    return (
        f"concat(cast({round_ratio(f'100 * {count}', total, 2)} as decimal(5, 2)), '%')"
    )

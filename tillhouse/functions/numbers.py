"""Parse numbers from raw strings and format them for display."""

_SHORT_NUMBER_PATTERN = r"\A-?\d{1,9}+(?:\.\d*+)?\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_NEGATIVE_PATTERN = r"\A\s*+-"


def parse_int(text: str) -> str:
    """Parse a decimal string as a 32-bit integer, truncating toward zero. Invalid input or overflow yields null.

    Accepts a sign, fraction, exponent and surrounding whitespace. Nearly all POS values are short and
    take a fast path that drops the fractional part. Otherwise, the decimal point is shifted by the
    exponent and the digit string is truncated there, so no rounding occurs.
    """
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    exponent = (
        f"zeroifnull(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)') AS DOUBLE))"
    )
    digits = f"TRIM(LEADING '0' FROM replace({mantissa}, '.'))"
    integer_length = (
        f"length({digits}) - length(split_part({mantissa}, '.', 2)) + {exponent}"
    )
    # Cap the length at 11 digits, which already overflows a 32-bit integer.
    truncated = f"rpad({digits}, int(least(greatest({integer_length}, 0), 11)), '0')"
    return f"""CASE
        WHEN {text} RLIKE r'{_SHORT_NUMBER_PATTERN}' THEN CAST(substring_index({text}, '.', 1) AS INT)
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN
            try_cast(concat(IF({text} RLIKE r'{_NEGATIVE_PATTERN}', '-0', '0'), {truncated}) AS INT)
    END"""


def format_grouped_number(number: str, places: int = 0, symbol: str = "") -> str:
    """Format a number like ``-$1,234.50``, rounding half away from zero and omitting the sign on zero."""
    rounded = f"round(CAST({number} AS DECIMAL(38, 18)), {places})"
    return f"concat(IF({rounded} < 0, '-', ''), '{symbol}', format_number(abs({rounded}), {places}))"

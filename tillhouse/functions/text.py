"""String cleaning helpers. "Space" means U+0020 only: tabs and non-breaking spaces are ordinary characters."""


def normalize_name(name: str) -> str:
    """Normalize a name for comparison by trimming spaces and converting to Unicode uppercase."""
    return f"upper(trim({name}))"


def title_case(text: str) -> str:
    """Trim spaces and capitalize each space-separated word: ``hi-fi TV`` becomes ``Hi-fi Tv``."""
    return f"initcap(trim({text}))"


def is_not_blank(text: str) -> str:
    """Check whether a string contains a non-space character. Null input yields null."""
    return f"trim({text}) <> ''"


def extract_digits(text: str) -> str:
    """Extract a string's ASCII digits in order, or return null if there are none."""
    return f"nullif(regexp_replace({text}, '[^0-9]+', ''), '')"


def string_literal(value: str) -> str:
    """Quote a Python string as a SQL literal, escaping ``${name}`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def quoted_name(name: str) -> str:
    """Quote a column name for use in an expression, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"

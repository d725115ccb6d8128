"""Parse CSV lines with an unknown number of fields."""

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into an array of fields. Fields may be double-quoted, with inner quotes escaped by doubling.

    A field with malformed quoting is kept verbatim, up to the next comma.
    """
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    values = rf"transform({raw_fields}, field -> IF(field RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquoted}, field))"
    return f"""IF(contains({line}, '"'), {values}, split({line}, ','))"""

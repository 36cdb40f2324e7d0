"""Strict date parsing. Invalid dates, years outside 1000 to 9999 and unexpected formats all return null."""

from datetime import date


def date_to_int(day: date) -> int:
    """Convert a date to a yyyyMMdd integer."""
    return day.year * 10_000 + day.month * 100 + day.day


def parse_int_date(date_int: str) -> str:
    """Parse a yyyyMMdd integer arithmetically to avoid a string conversion on the largest table."""
    month = f"int({date_int} DIV 100 % 100)"
    day = f"int({date_int} % 100)"
    first_of_month = f"make_date(int({date_int} DIV 10000 % 10000), least(greatest({month}, 1), 12), 1)"
    candidate = f"date_add({first_of_month}, {day} - 1)"
    is_valid_day = f"({day} BETWEEN 1 AND 28 OR day({candidate}) = {day})"
    is_valid_month = (
        f"{date_int} BETWEEN 10000101 AND 99991231 AND {month} BETWEEN 1 AND 12"
    )
    return f"if({is_valid_month} AND {is_valid_day}, {candidate}, NULL)"


def parse_iso_date(text: str) -> str:
    """Parse yyyy-MM-dd. A plain cast would also accept whitespace, unpadded fields and a time component."""
    return rf"if({text} RLIKE r'\A[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}\z', try_cast({text} AS DATE), NULL)"


def parse_date_string(text: str) -> str:
    """Parse yyyyMMdd or yyyy-MM-dd."""
    iso_date = f"concat(substr({text}, 1, 4), '-', substr({text}, 5, 2), '-', substr({text}, 7, 2))"
    is_valid_format = rf"{text} RLIKE r'\A[1-9][0-9]{{3}}(-?)[0-9]{{2}}\1[0-9]{{2}}\z'"
    return f"if({is_valid_format}, try_cast(if(length({text}) = 8, {iso_date}, {text}) AS DATE), NULL)"

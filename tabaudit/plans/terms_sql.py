"""DuckDB SQL expression builders for cleaning, parsing and aggregating values in the ``*_sql`` modules.

Those modules are reference implementations of the queries, written for clarity rather than scale. They share
no logic with the Spark code, and the tests compare the results of the two.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def clean(text: str) -> str:
    """Trim the text, converting blanks to null."""
    return f"nullif({trim(text)}, '')"


def plain(text: str) -> str:
    """Trim the text, converting null to an empty string."""
    return f"coalesce({trim(text)}, '')"


def number(text: str, drop: str = ",") -> str:
    """Parse a finite decimal number after removing the characters in ``drop``; return null if invalid."""
    stripped = trim(f"regexp_replace({text}, '[{drop}]', '', 'g')" if drop else text)
    is_decimal = rf"regexp_full_match({stripped}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_decimal} AND isfinite(TRY_CAST({stripped} AS DOUBLE)) THEN TRY_CAST({stripped} AS DOUBLE) END)"


def exact(amount: str) -> str:
    """Cast an amount to decimal, treating null as 0."""
    return f"coalesce({amount}, 0)::DECIMAL(30, 8)"


def sum_amount(amount: str, where: str = "true") -> str:
    """Sum an amount and round to two decimal places, returning 0 if there are no values."""
    return f"round(coalesce(sum({exact(amount)}) FILTER ({where}), 0), 2)::DOUBLE"


def sum_amount_columns(*amounts: str) -> str:
    """Apply :func:`sum_amount` to each column, aliasing the result to the column name."""
    return ", ".join(f"{sum_amount(amount)} AS {amount}" for amount in amounts)


def sum_counts(count: str, where: str = "true") -> str:
    """Sum a count column, returning 0 if there are no values."""
    return f"coalesce(sum({count}) FILTER ({where}), 0)::BIGINT"


def join_first_n(values: str, n: int, separator: str = " | ") -> str:
    """Join the first ``n`` list elements with ``separator``, returning an empty string for a null list."""
    return f"coalesce(array_to_string(({values})[1:{n}], '{separator}'), '')"


def is_period(text: str) -> str:
    """Check whether the text is a valid YYYY-MM period."""
    return f"coalesce(regexp_full_match({text}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def month_start(period: str) -> str:
    """Return the first day of a period, or null if the period is invalid."""
    return (
        f"(CASE WHEN {is_period(period)} THEN TRY_CAST({period} || '-01' AS DATE) END)"
    )


def period_range(period: str) -> str:
    """Aggregate to a list of every month from the earliest valid period to the latest, inclusive."""
    month_starts = f"generate_series(min({month_start(period)}), max({month_start(period)}), INTERVAL 1 MONTH)"
    return f"list_transform({month_starts}, lambda first_day: strftime(first_day, '%Y-%m'))"


def junk(name: str) -> str:
    """Check whether a name is invalid: numeric, too short, a null placeholder or a test entry."""
    return (
        rf"(regexp_full_match({name}, '[0-9]+(\.[0-9]+)?') OR length({trim(name)}) < 2"
        f" OR {name} IN ('--', 'null', 'NULL', 'N/A', '#N/A') OR {name} LIKE '%测试%' OR {name} ILIKE '%test%')"
    )


def latest_value(value: str, where: str = "true", show: str = "") -> str:
    """Aggregate to the latest non-null value by period (greatest value on ties), or that row's ``show`` if given."""
    condition = f"{value} IS NOT NULL AND period IS NOT NULL AND {where}"
    return f"first({show or value} ORDER BY period DESC, {value} DESC) FILTER ({condition})"


def normalize_id(text: str) -> str:
    """Normalise an ID to a join key: trim it and, if numeric, drop leading zeros and the fractional part."""
    integer_part = (
        f"coalesce(nullif(ltrim(split_part({trim(text)}, '.', 1), '0'), ''), '0')"
    )
    return rf"(CASE WHEN regexp_full_match({trim(text)}, '[0-9]+(\.[0-9]+)?') THEN {integer_part} ELSE {clean(text)} END)"


def day(text: str) -> str:
    """Extract the date string from an Excel serial date or date text, returning an empty string if blank."""
    serial = number(text, drop="")
    return (
        f"(CASE WHEN {serial} > 20000 AND {serial} < 60000"
        f" THEN strftime(DATE '1899-12-30' + floor({serial})::INT, '%Y-%m-%d') ELSE left({plain(text)}, 10) END)"
    )

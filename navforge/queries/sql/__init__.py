"""Reference implementations of the queries in plain DuckDB SQL over the raw tables, used by the tests.

Each file is named after the result it computes. Its first line may declare dependencies on other files, as in
``-- uses: daily_returns``, which are included as CTEs. The upper-case macros in ``_MACROS`` implement
the rules for parsing raw text and summing amounts, and are expanded in the final statement.
"""

import re
from importlib.resources import files


def _trim_sql(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]"
    return (
        f"nullif(regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g'), '')"
    )


def _parse_number_sql(text: str) -> str:
    matches_format = rf"regexp_full_match({_trim_sql(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    number = f"try_cast({_trim_sql(text)} AS DOUBLE)"
    return f"(CASE WHEN {matches_format} AND isfinite({number}) THEN {number} END)"


def _parse_integer_sql(text: str) -> str:
    return f"(CASE WHEN {_parse_number_sql(text)} = floor({_parse_number_sql(text)}) THEN {_parse_number_sql(text)} END)"


def _parse_date_sql(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d')"
    return f"(CASE WHEN {matches_format} AND {text} >= '0001' THEN try_cast({text} AS DATE) END)"


def _parse_month_sql(text: str) -> str:
    date_text = f"(CASE WHEN length({text}) = 7 THEN {text} || '-01' ELSE {text} END)"
    return f"strftime({_parse_date_sql(date_text)}, '%Y-%m')"


def _to_decimal_sql(value: str) -> str:
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(28, 8))"


def _exact_mean_sql(value: str, digits: str) -> str:
    """Build SQL that computes the mean with integer arithmetic, rounding half away from zero."""
    scaled_sum = f"sum(CAST({_to_decimal_sql(value)} * 100000000 AS HUGEINT))"
    doubled_abs_mean = f"2 * abs({scaled_sum}) // (count({value}) * CAST(pow(10, 8 - {digits}) AS HUGEINT))"
    return f"CAST(sign({scaled_sum}) * (({doubled_abs_mean} + 1) // 2) AS DOUBLE) / pow(10, {digits})"


_MACROS = {
    "TRIMMED": _trim_sql,
    "NUMBER": _parse_number_sql,
    "WHOLE": _parse_integer_sql,
    "VALID_DATE": _parse_date_sql,
    "VALID_MONTH": _parse_month_sql,
    "EXACT": _to_decimal_sql,
    "EXACT_MEAN": _exact_mean_sql,
}


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with dependencies inlined and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    statement = f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"
    macro_pattern = rf"\b({'|'.join(_MACROS)})\(([\w., ]+)\)"
    return re.sub(
        macro_pattern, lambda match: _MACROS[match[1]](*match[2].split(", ")), statement
    )


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)$", _read_sql_file(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)]
            + [name]
        )
    )

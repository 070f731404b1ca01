"""DuckDB SQL helpers shared by the jobs' reference queries."""


def portable_hash_sql(expr: str) -> str:
    """Return SQL that converts the first 15 hex digits of a string expression's MD5 hash to an integer."""
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero to two decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))) / 100"

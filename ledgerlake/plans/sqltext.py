"""SQL text fragments for the result statements kept beside each model.

The statements give each model's result in plain SQL (DuckDB
dialect) over the raw tables registered under their own names. Tests run
them and compare with the Spark result. These helpers spell out the shared
expressions once: label normalisation and exact half-away-from-zero rounding
of ratios in integer arithmetic.
"""


def norm(c: str) -> str:
    """Trim white space (space, tab, LF, CR, VT, FF) and upper-case."""
    return f"upper(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))"


def ratio(num: str, den: str, multiplier: int = 1, digits: int = 2) -> str:
    """multiplier * num / den rounded half away from zero; num, den integers."""
    scale = 10 ** digits
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"(({2 * scale * multiplier} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
            f"::DOUBLE / {float(scale)} END)")


def pct(num: str, den: str) -> str:
    return ratio(num, den, multiplier=100)


def cents(c: str) -> str:
    """A decimal(18,2) amount as whole cents."""
    return f"CAST({c} * 100 AS HUGEINT)"


def money_pct(num: str, den: str) -> str:
    return pct(cents(num), cents(den))


def days(start: str, end: str) -> str:
    return f"(CAST({end} AS DATE) - CAST({start} AS DATE))::BIGINT"


def mean(s: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN {s}::DOUBLE / {n}::DOUBLE END)"


def md5key(c: str) -> str:
    return f"md5(coalesce(CAST({c} AS VARCHAR), '_null_'))"

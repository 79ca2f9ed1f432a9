"""DuckDB expressions shared by the expected-result SQL that states what the
operators return. Tests run that SQL and compare."""

# A run id is a UUID: 32 hex digits, plain or hyphenated 8-4-4-4-12, any case.
UUID_RE2 = (
    r"^(?i:[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$"
)


def is_uuid(c: str) -> str:
    return f"regexp_matches({c}, '{UUID_RE2}')"


def canonical_uuid(c: str) -> str:
    h = f"lower(replace({c}, '-', ''))"
    return (f"(CASE WHEN {is_uuid(c)} THEN substr({h}, 1, 8) || '-' || substr({h}, 9, 4)"
            f" || '-' || substr({h}, 13, 4) || '-' || substr({h}, 17, 4) || '-'"
            f" || substr({h}, 21, 12) END)")


def half_up(num: str, den: str, factor: int = 1, precision: int = 20) -> str:
    """factor * num / den rounded half away from zero to two decimals, for
    non-negative integers, NULL when den is 0."""
    d = f"NULLIF(({den}), 0)"
    scaled = f"((2 * {factor * 100} * ({num})::HUGEINT + {d}) // (2 * {d}))"
    return f"CAST(CAST({scaled} AS DECIMAL(38,0)) / 100 AS DECIMAL({precision},2))"

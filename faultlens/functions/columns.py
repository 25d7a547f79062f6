"""1-based column ranges as written in filter options (``1-4``, ``13-17,20,63-last``)."""

from __future__ import annotations


def parse_range(spec: str, n_columns: int) -> list[int]:
    """Positions (1-based, ascending, unique) named by a range list over n columns.

    Items are separated by commas; each is ``first``, ``last``, a number, or
    ``from-to`` where either end may be ``first`` or ``last``.
    """
    def bound(token: str) -> int:
        token = token.strip().lower()
        if token == "first":
            return 1
        if token == "last":
            return n_columns
        if not token.isdigit():
            raise ValueError(f"bad column position {token!r} in {spec!r}")
        return int(token)

    positions: set[int] = set()
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        if "-" in item:
            lo, hi = item.split("-", 1)
            a, b = bound(lo), bound(hi)
        else:
            a = b = bound(item)
        if not (1 <= a <= n_columns and 1 <= b <= n_columns) or a > b:
            raise ValueError(f"range {item!r} lies outside 1-{n_columns}")
        positions.update(range(a, b + 1))
    if not positions:
        raise ValueError(f"empty column range {spec!r}")
    return sorted(positions)


def select_positions(columns: list[str], spec: str, invert: bool = False) -> list[str]:
    """Names of the columns in the range, or of all others when inverted, in table order."""
    chosen = set(parse_range(spec, len(columns)))
    return [c for i, c in enumerate(columns, start=1) if (i in chosen) != invert]

"""The data contract that an incoming sheet must satisfy before it is published."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from storkline.errors import ContractViolation

OK = "ok"


@dataclass(frozen=True)
class Range:
    """Inclusive bounds for a numeric column. Nulls never violate a range."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")

    @property
    def name(self) -> str:
        return f"{self.column}_range"

    @property
    def violations(self) -> str:
        """The name of this rule's violation count in reports."""
        return f"{self.column}_violations"

    def broken(self) -> Column:
        return F.coalesce(
            ~F.col(self.column).between(self.low, self.high), F.lit(False)
        )


@dataclass(frozen=True)
class Contract:
    """Column names, types and ranges for one kind of sheet. Ranges are listed in order of precedence."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    categoricals: tuple[str, ...] = ()
    ranges: tuple[Range, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by the contract, with required columns first."""
        range_cols = (rule.column for rule in self.ranges)
        return tuple(
            dict.fromkeys(
                (
                    *self.required,
                    *self.optional,
                    *self.integers,
                    *self.categoricals,
                    *range_cols,
                )
            )
        )

    def require(self, columns: Iterable[str]) -> None:
        """Raise a ContractViolation listing any required columns missing from `columns`."""
        present = set(columns)
        missing = [name for name in self.required if name not in present]
        if missing:
            raise ContractViolation("missing_columns", ", ".join(missing))

    def ranges_on(self, columns: Iterable[str]) -> list[Range]:
        """Return the range rules that apply to `columns`, skipping rules on missing columns."""
        present = set(columns)
        return [rule for rule in self.ranges if rule.column in present]


def violates_any_rule(rules: Iterable[Range]) -> Column:
    """Return whether a cleaned row violates any of the rules."""
    return reduce(or_, (rule.broken() for rule in rules), F.lit(False))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or 'ok'."""
    return F.coalesce(
        *[F.when(failed, name) for name, failed in checks.items()], F.lit(OK)
    )

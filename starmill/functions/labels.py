"""Map codes to labels using an ordered list of rules."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class CodeRange:
    """An inclusive range of codes."""

    low: int
    high: int


Codes = int | CodeRange | Collection[int]


@dataclass(frozen=True)
class LabelMapping:
    """Ordered rules that each map a code, range or list of codes to a label. The first match wins.

    Unmatched codes and nulls get the default label.
    """

    rules: Sequence[tuple[Codes, str]]
    default: str

    @property
    def names(self) -> list[str]:
        """All distinct labels in rule order, including the default."""
        return list(dict.fromkeys([*(label for _, label in self.rules), self.default]))

    def of(self, code: Column) -> Column:
        """Return the label for ``code``."""
        label_expr = lit(self.default)
        for codes, label in reversed(self.rules):
            label_expr = when(_matches_codes(code, codes), label).otherwise(label_expr)
        return label_expr


def _matches_codes(code: Column, codes: Codes) -> Column:
    if isinstance(codes, CodeRange):
        return code.between(codes.low, codes.high)
    if isinstance(codes, int):
        return code == codes
    return code.isin(*codes)

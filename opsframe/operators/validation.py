"""Row validation against required fields, types and lengths.

Each rule that a row breaks adds a code to its ``errors`` array, in the
order the rules are given, so a quarantine can say exactly what is wrong.
Types are checked with ``try_cast``, so untrusted text never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_errors(required: list[str] = (), types: dict[str, str] | None = None,
                max_length: dict[str, int] | None = None,
                when: Column | None = None) -> Column:
    """``errors`` for the rules: ``missing_<c>``, ``bad_type_<c>``, ``too_long_<c>``.

    ``when`` limits the required fields and the lengths to the rows it selects.
    """
    gate = F.lit(True) if when is None else when
    checks = [F.when(gate & F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    for c, t in (types or {}).items():
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
                             F.lit(f"bad_type_{c}")))
    for c, n in (max_length or {}).items():
        checks.append(F.when(gate & (F.length(c) > n), F.lit(f"too_long_{c}")))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def validate(df: DataFrame, required: list[str] = (), types: dict[str, str] | None = None,
             max_length: dict[str, int] | None = None) -> DataFrame:
    """``df`` with ``errors`` and ``valid`` added."""
    errors = rule_errors(required, types, max_length)
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)

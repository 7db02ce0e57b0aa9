"""Stage contract and feed quarantine.

The narrow delta declares seven NOT NULL columns and a one-character
operation.  Parquet accepts NULLs in any column, so the rules are checked
explicitly before a load may write.  :func:`contract_violations` lists every
broken rule; :func:`enforce_contract` fails a load on the first one, reading at
most one row back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ContractViolation(RuntimeError):
    """A staged row breaks the stage contract; nothing may be written."""

    def __init__(self, column: str, problem: str, example: dict):
        self.column = column
        self.problem = problem
        self.example = example
        self.counts: list[tuple[str, int]] = []
        super().__init__(f"stage contract broken: column {column!r} is {problem} (e.g. {example})")


def contract_violations(
    df: DataFrame,
    not_null: Sequence[str],
    one_char: Sequence[str],
    id_columns: Sequence[str] = ("transactions_sk", "src_change_dtm", "row_hash"),
) -> DataFrame:
    """One row per row and broken rule: ``id_columns``, column_name, problem.

    ``problem`` is ``'null'`` for a NULL in a NOT NULL column and ``'length'``
    for a one-character column holding another length.  A row breaking two
    rules gives two rows.
    """
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("problem"))))
    for c in one_char:
        checks.append(
            F.when(
                F.col(c).isNotNull() & (F.length(F.col(c)) != 1),
                F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("problem")),
            )
        )
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(*id_columns, F.explode(problems).alias("_p"))
        .select(*id_columns, F.col("_p.column_name").alias("column_name"), F.col("_p.problem").alias("problem"))
    )


def enforce_contract(
    df: DataFrame,
    not_null: Sequence[str],
    one_char: Sequence[str],
    id_columns: Sequence[str] = ("transactions_sk", "src_change_dtm", "row_hash"),
) -> None:
    """Raise :class:`ContractViolation` if any row breaks the contract."""
    first = contract_violations(df, not_null, one_char, id_columns).limit(1).collect()
    if first:
        row = first[0].asDict()
        raise ContractViolation(row["column_name"], row["problem"], {c: row[c] for c in id_columns})


QUARANTINE_RULES = ("operation_null", "operation_length", "stamp_null", "date_null")


def quarantine_reason(operation: str = "operation", stamp: str = "stamp", date: str = "date"):
    """The first rule a feed row breaks, in rule order, or NULL."""
    op = F.col(operation)
    return (
        F.when(op.isNull(), F.lit("operation_null"))
        .when(F.length(op) != 1, F.lit("operation_length"))
        .when(F.col(stamp).isNull(), F.lit("stamp_null"))
        .when(F.col(date).isNull(), F.lit("date_null"))
    )


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: rows that can pass the contract, and the rest with their reason."""
    tagged = feed.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined

"""Ordered validation with quarantine.

``validate`` folds rules into projections over one nullable error struct. Each rule sets the
struct only if it is still NULL (``coalesce`` mentions the earlier error once, so the plan grows
linearly with the rules) and converts its column in the same projection, so the error keeps the
value as delivered. Clean rows and error records are two filters on the same frame: one scan,
no shuffle, and every input row lands in exactly one output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.operators.rules import Rule

ERROR_COLUMN = "_error"
ERROR_FIELDS = ("stage", "fieldName", "fieldValue", "error")
ERROR_STRUCT = T.StructType([T.StructField(name, T.StringType()) for name in ERROR_FIELDS])
ERROR_SCHEMA = T.StructType(
    [T.StructField("rowKey", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in ERROR_FIELDS]
)


@dataclass(frozen=True)
class Checked:
    """A validated frame: every row plus a nullable error struct.

    ``data`` and ``errors`` are filters on the same frame; persist ``frame`` before writing both
    so they share one scan and one set of row keys.
    """

    frame: DataFrame
    key: str
    extra_error_columns: tuple[str, ...] = ()
    earlier_errors: DataFrame | None = None

    @property
    def data(self) -> DataFrame:
        return self.frame.where(F.col(ERROR_COLUMN).isNull()).drop(ERROR_COLUMN)

    @property
    def errors(self) -> DataFrame:
        """Error records of an earlier validation, if it handed them on, and of this one."""
        new = self.frame.where(F.col(ERROR_COLUMN).isNotNull()).select(
            F.col(self.key).cast("string").alias("rowKey"),
            *[F.col(f"{ERROR_COLUMN}.{name}").alias(name) for name in ERROR_FIELDS],
            *self.extra_error_columns,
        )
        return new if self.earlier_errors is None else union_errors(self.earlier_errors, new)

    def persist(self) -> "Checked":
        from pyspark import StorageLevel

        return replace(self, frame=self.frame.persist(StorageLevel.MEMORY_AND_DISK))

    def unpersist(self) -> None:
        self.frame.unpersist()


_CONVERTED = "_converted"


def _error_record(rule: Rule, value: Column) -> Column:
    return F.struct(
        F.lit(rule.stage).alias("stage"),
        F.lit(rule.field).alias("fieldName"),
        rule.field_value(value).alias("fieldValue"),
        rule.message(value).alias("error"),
    )


def apply_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """One rule: first failure wins, value converted in place.

    A converting rule materialises its converted value (and its prepared input) in projections
    of their own; Catalyst keeps costly expressions that are read twice in separate projections
    instead of inlining them, so each conversion runs once per row.
    """
    value = F.col(rule.field)
    if rule.convert is None:
        return df.withColumn(
            ERROR_COLUMN,
            F.coalesce(F.col(ERROR_COLUMN), F.when(rule.failed(value, value), _error_record(rule, value))))
    if rule.convert_frame is not None:
        df = rule.convert_frame(df, rule.field, _CONVERTED)
    else:
        df = df.withColumn(_CONVERTED, rule.convert(value))
    new = F.col(_CONVERTED)
    return df.withColumns({
        ERROR_COLUMN: F.coalesce(F.col(ERROR_COLUMN), F.when(rule.failed(value, new), _error_record(rule, value))),
        rule.field: new,
    }).drop(_CONVERTED)


def apply_conversions(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Consecutive converting rules on different columns: all values converted in one projection, then judged in order.

    Conversions that Spark can't compile into one loop copy every row once for each projection, not for each column.
    """
    new = {rule.field: f"{_CONVERTED}_{rule.field}" for rule in rules}
    df = df.withColumns({new[rule.field]: rule.convert(F.col(rule.field)) for rule in rules})
    errors = [F.when(rule.failed(F.col(rule.field), F.col(new[rule.field])), _error_record(rule, F.col(rule.field))) for rule in rules]
    return df.withColumns({ERROR_COLUMN: F.coalesce(F.col(ERROR_COLUMN), *errors), **{field: F.col(out) for field, out in new.items()}}).drop(*new.values())


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rules in order, with conversions that follow one another taken together."""
    together: list[Rule] = []
    for rule in rules:
        converts = rule.convert is not None and rule.convert_frame is None
        if together and (not converts or rule.field in {r.field for r in together}):
            df, together = apply_conversions(df, together), []
        if converts:
            together.append(rule)
        else:
            df = apply_rule(df, rule)
    return apply_conversions(df, together) if together else df


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str = "rowKey",
    extra_error_columns: Iterable[str] = (),
    generate_key: bool = False,
    earlier_errors: DataFrame | None = None,
) -> Checked:
    """Apply ``rules`` in order. An empty list keeps every row.

    ``earlier_errors`` are the records of a validation that ``df`` has already passed; they stand among the errors.

    With ``generate_key`` the row key is added by the last projection: its non-deterministic
    generator stops Catalyst from pushing the ``data``/``errors`` filters below it, which would
    evaluate the whole rule chain twice. Otherwise ``df`` must already carry ``key``.
    """
    start = df.withColumn(ERROR_COLUMN, F.lit(None).cast(ERROR_STRUCT))
    checked = apply_rules(start, rules)
    fenced = {ERROR_COLUMN: fence(F.col(ERROR_COLUMN))}
    if generate_key:
        fenced[key] = F.monotonically_increasing_id()
    return Checked(checked.withColumns(fenced), key, tuple(extra_error_columns), earlier_errors)


def fence(c: Column) -> Column:
    """``c`` unchanged, defined next to a non-deterministic (and free) expression.

    Catalyst does not push a filter through a projection holding a non-deterministic
    expression. Without this, the ``data``/``errors`` filter on the error struct is pushed below
    the rule chain and every conversion is inlined into it and evaluated twice per row.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def union_errors(*tables: DataFrame) -> DataFrame:
    """Concatenate error tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), tables)

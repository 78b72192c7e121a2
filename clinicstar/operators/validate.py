"""Validation against the declared source schemas.

Rules per table, in the order the quarantine applies them:

* ``not_null:<column>`` for every required column, in declared column order;
* ``time_format:<column>`` for time-of-day text (``HH:mm:ss``, hour 00-23,
  minute and second 00-59);
* ``max_length:<column>`` for text with a declared maximum, in characters;
* ``exact_length:<column>`` for fixed-width codes.

A NULL breaks only ``not_null`` rules.  All rule counts of a table come from
one aggregate pass, so validation costs one scan however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


class SchemaViolation(ValueError):
    """A load broke the declared schema or a primary key."""


def rule_tests(table: str) -> list[tuple[str, str]]:
    """(rule name, violation test as a SQL expression) pairs of a source table, in checking order."""
    out: list[tuple[str, str]] = []
    for name in schemas.required_columns(table):
        out.append((f"not_null:{name}", f"`{name}` IS NULL"))
    for name in schemas.TIME_COLUMNS.get(table, ()):
        out.append((f"time_format:{name}", f"NOT `{name}` RLIKE '{TIME_PATTERN}'"))
    for name, limit in schemas.MAX_LENGTH.get(table, {}).items():
        out.append((f"max_length:{name}", f"char_length(`{name}`) > {limit}"))
    for name, width in schemas.EXACT_LENGTH.get(table, {}).items():
        out.append((f"exact_length:{name}", f"char_length(`{name}`) <> {width}"))
    return out


def rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, violation test) pairs of a source table, in checking order."""
    return [(name, F.expr(test)) for name, test in rule_tests(table)]


def violation_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per rule of ``table``: table_name, rule, violations (rows breaking it)."""
    table_rules = rules(table)
    counts = df.agg(*[F.count_if(test).alias(f"r{i}") for i, (_, test) in enumerate(table_rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (name, _) in enumerate(table_rules)]))
    return (counts.select(stacked.alias("v"))
            .select(F.lit(table).alias("table_name"), "v.rule", F.col("v.violations").cast("long").alias("violations")))


def schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule counts of all given source tables, including rules nobody broke."""
    parts = [violation_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def first_broken_rule(table: str) -> Column:
    """Name of the first rule a row breaks, or NULL when it breaks none.

    A NULL test result (a NULL value under a length or format rule) does not
    count as broken."""
    branches = " ".join(f"WHEN coalesce({test}, false) THEN '{name}'" for name, test in rule_tests(table))
    return F.expr(f"CASE {branches} END")


def quarantined(df: DataFrame, table: str = "appointments") -> DataFrame:
    """Rows that break a rule, with the first rule they break in ``rule``."""
    return df.withColumn("rule", first_broken_rule(table)).where(F.col("rule").isNotNull())


def accepted(df: DataFrame, table: str = "appointments") -> DataFrame:
    """Rows that break no rule, columns unchanged."""
    return df.where(first_broken_rule(table).isNull())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared schema and fail if any row breaks a load rule."""
    return checked_load(df, table)[0]


def checked_load(df: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Cast to the declared schema, fail if any row breaks a load rule, and
    return the typed rows with their count (taken in the same pass).

    A load is rejected for a NULL in a required column or a text longer than
    its declared width.  The check is one aggregate over the table; the
    time-format rule is left to the appointment quarantine, which sets such
    rows aside instead of rejecting the whole load."""
    declared = schemas.SOURCE_SCHEMAS[table]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    load_rules = [(n, t) for n, t in rules(table) if n.startswith(("not_null", "max_length"))]
    load_rules += [(f"max_length:{name}", F.char_length(name) > width)
                   for name, width in schemas.EXACT_LENGTH.get(table, {}).items()]
    row = typed.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(t).alias(f"r{i}") for i, (_, t) in enumerate(load_rules)]).first()
    broken = {name: row[f"r{i}"] for i, (name, _) in enumerate(load_rules) if row[f"r{i}"]}
    if broken:
        raise SchemaViolation(f"{table}: rows break the declared schema: {broken}")
    return typed, row["rows"]


def check_primary_key(df: DataFrame, key: list[str] | str, table: str) -> int:
    """Fail if any key value occurs on more than one row or is NULL; return the row count.

    One grouped pass: the largest group size and the total come out together."""
    cols = [key] if isinstance(key, str) else list(key)
    null_key = F.greatest(*[F.col(c).isNull().cast("int") for c in cols], F.lit(0))
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("has_null"))
    row = groups.agg(F.sum("n").alias("rows"), F.max("n").alias("most"), F.max("has_null").alias("nulls")).first()
    if (row["most"] or 0) > 1 or (row["nulls"] or 0) > 0:
        raise SchemaViolation(f"{table}: primary key {cols} is not unique or holds NULL")
    return int(row["rows"] or 0)

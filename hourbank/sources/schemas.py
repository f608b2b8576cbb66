"""Declared schemas of the platform extracts.

Ids and amounts are ``bigint`` (amounts are signed seconds, negative on the giving
leg); timestamps carry no zone (``timestamp_ntz``).  A reader checks the stored
schema against these before any job runs, so that a changed extract fails loudly
instead of turning ids into doubles or silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_L, _I, _S, _B, _D, _TS, _F = (T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(),
                               T.DateType(), T.TimestampNTZType(), T.DoubleType())

SCHEMAS: dict[str, T.StructType] = {
    "organizations": _struct(("id", _L), ("name", _S), ("created_at", _TS), ("updated_at", _TS)),
    "users": _struct(("id", _L), ("date_of_birth", _D), ("gender", _S), ("active", _B),
                     ("created_at", _TS), ("sign_in_count", _L), ("current_sign_in_at", _TS),
                     ("last_sign_in_at", _TS)),
    "members": _struct(("id", _L), ("user_id", _L), ("organization_id", _L), ("member_uid", _L),
                       ("manager", _B), ("entry_date", _D), ("active", _B), ("created_at", _TS)),
    "accounts": _struct(("id", _L), ("accountable_type", _S), ("accountable_id", _L),
                        ("organization_id", _L), ("balance", _L), ("created_at", _TS)),
    "posts": _struct(("id", _L), ("organization_id", _L), ("member_id", _L), ("type", _S),
                     ("category_id", _I), ("is_group", _B), ("title", _S), ("created_at", _TS)),
    "transfers": _struct(("id", _L), ("post_id", _L), ("reason", _S), ("created_at", _TS),
                         ("updated_at", _TS)),
    "movements": _struct(("id", _L), ("transfer_id", _L), ("account_id", _L), ("amount", _L),
                         ("created_at", _TS), ("updated_at", _TS)),
    "kpi_history": _struct(("kpi_name", _S), ("kpi_value", _F), ("bank_id", _L),
                           ("timestamp", _TS), ("kpi_value_type", _S)),
}

# Columns of the current-legs table (one row per leg id).
LEGS_SCHEMA = SCHEMAS["movements"]
# Columns of the KPI time series.
KPI_SCHEMA = SCHEMAS["kpi_history"]


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))

"""Fit a trip file's stored columns to the target's names and types.

Old files store the integer codes as ``bigint`` and spell the fee column
``Airport_fee``; new files use ``int`` and ``airport_fee``.  Names are matched
ignoring case, each column is cast to its target type, and rows whose values
do not fit the target (a text value over its character limit, an integer out
of ``int`` range) are marked with a reason so the caller can quarantine them.

The name matching runs on the driver over the schema only; the casts and checks
are plain column expressions, so the whole operator stays inside whole-stage
codegen and never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import MAX_LENGTHS, SOURCE_COLUMNS, SOURCE_FILE

REJECT_REASON = "reject_reason"


class SchemaMismatch(ValueError):
    """A trip file lacks a target column or carries one the target does not know."""


def match_columns(
    stored: Iterable[str],
    target: Iterable[str],
    passthrough: Iterable[str] = (SOURCE_FILE,),
) -> dict[str, str]:
    """Map each target name to the stored name that equals it ignoring case.

    Raises :class:`SchemaMismatch` naming the first missing target column, or
    the first stored column that matches no target and is not a passthrough.
    """
    stored = list(stored)
    lower = {}
    for name in stored:
        key = name.lower()
        if key in lower:
            raise SchemaMismatch(f"columns {lower[key]!r} and {name!r} differ only by case")
        lower[key] = name
    mapping = {}
    for name in target:
        if name.lower() not in lower:
            raise SchemaMismatch(f"missing column {name!r}")
        mapping[name] = lower[name.lower()]
    known = {n.lower() for n in target} | {n.lower() for n in passthrough}
    for name in stored:
        if name.lower() not in known:
            raise SchemaMismatch(f"unknown column {name!r}")
    return mapping


def _fitted(src: Column, src_type: T.DataType, target_type: T.DataType) -> Column:
    """The value in the target type; NULL where it is out of range or would lose a fraction."""
    fitted = src.try_cast(target_type)
    if isinstance(src_type, T.FractionalType) and isinstance(target_type, T.IntegralType):
        return F.when(fitted.cast(src_type) == src, fitted)
    return fitted


def _fit_check(src: Column, src_type: T.DataType, name: str, target_type: T.DataType) -> Column | None:
    """A column that is a reason string when the value does not fit, else NULL."""
    checks = []
    if src_type != target_type and not isinstance(target_type, (T.StringType, T.TimestampNTZType)):
        checks.append(
            F.when(src.isNotNull() & _fitted(src, src_type, target_type).isNull(), F.lit(f"out_of_range:{name}"))
        )
    limit = MAX_LENGTHS.get(name)
    if limit is not None:
        checks.append(
            F.when(F.char_length(src.cast("string")) > limit, F.lit(f"too_long:{name}"))
        )
    if not checks:
        return None
    return checks[0] if len(checks) == 1 else F.coalesce(*checks)


def conform_schema(
    df: DataFrame,
    target: list[tuple[str, T.DataType]] = SOURCE_COLUMNS,
    passthrough: Iterable[str] = (SOURCE_FILE,),
    with_reason: bool = False,
    on_violation: str = "mark",
) -> DataFrame:
    """Rename and cast ``df`` to the target columns, passthrough columns first.

    ``with_reason`` adds a ``reject_reason`` column: NULL when the row fits the
    target, else the first rule it breaks (``too_long:<col>`` or
    ``out_of_range:<col>``).  With ``on_violation="raise"`` a non-fitting value
    fails the job instead.  Values are never changed: a cast that could lose
    information is exactly what the check flags.
    """
    passthrough = [p for p in passthrough if p.lower() in {c.lower() for c in df.columns}]
    target_names = [n for n, _ in target]
    mapping = match_columns(df.columns, target_names, passthrough)
    stored_types = {f.name: f.dataType for f in df.schema.fields}
    stored_lower = {c.lower(): c for c in df.columns}

    out = [F.col(stored_lower[p.lower()]).alias(p) for p in passthrough]
    reasons = []
    for name, ttype in target:
        src_name = mapping[name]
        src = F.col(src_name)
        stype = stored_types[src_name]
        check = _fit_check(src, stype, name, ttype)
        if check is not None:
            reasons.append(check)
        if stype == ttype:
            out.append(src.alias(name))
        else:
            # The job stays alive; the check above reports the rows whose value becomes NULL.
            out.append(_fitted(src, stype, ttype).alias(name))

    reason = F.coalesce(*reasons) if len(reasons) > 1 else (reasons[0] if reasons else F.lit(None).cast("string"))
    if on_violation == "raise":
        # The check rides on the first output column so that pruning cannot drop it.
        first = out[0]
        name = df.select(first).columns[0]
        fail = F.raise_error(F.concat(F.lit("value does not fit target: "), reason))
        out[0] = F.when(reason.isNotNull(), fail).otherwise(first).alias(name)
        return df.select(*out)
    if with_reason:
        out.append(reason.alias(REJECT_REASON))
    return df.select(*out)


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a frame conformed ``with_reason=True`` into (fitting rows, rejected rows)."""
    good = conformed.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    bad = conformed.where(F.col(REJECT_REASON).isNotNull())
    return good, bad


def drift_actions(
    table_name: str,
    schema: T.StructType,
    target: list[tuple[str, T.DataType]] = SOURCE_COLUMNS,
) -> list[tuple[str, str, str | None, str | None, str]]:
    """What conforming each stored column needs: keep, rename, cast, rename_cast, extra or missing.

    Returns rows ``(table_name, column_name, stored_type, target_type, action)``.
    This inspects one schema, so it runs on the driver.
    """
    by_lower = {n.lower(): (n, t) for n, t in target}
    rows = []
    seen = set()
    for f in schema.fields:
        hit = by_lower.get(f.name.lower())
        stype = f.dataType.simpleString()
        if hit is None:
            rows.append((table_name, f.name, stype, None, "extra"))
            continue
        tname, ttype = hit
        seen.add(tname)
        renamed = tname != f.name
        cast = f.dataType != ttype
        action = {(False, False): "keep", (True, False): "rename", (False, True): "cast", (True, True): "rename_cast"}[
            (renamed, cast)
        ]
        rows.append((table_name, f.name, stype, ttype.simpleString(), action))
    for tname, ttype in target:
        if tname not in seen:
            rows.append((table_name, tname, None, ttype.simpleString(), "missing"))
    return rows

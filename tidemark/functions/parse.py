"""Strict parsing of sensor readings carried as message text.

Values are checked, not coerced: a value that does not fit the schema is
marked ``bad`` instead of being repaired, so it can be quarantined with its
topic position.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
BAD = "bad"

# Base-10 integer: optional sign, digits only, no spaces.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` if it is plain integer text that fits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def csv_reading(value: Column) -> Column:
    """Struct ``(id, ts, vc, status)`` of a ``id,ts,vc`` value; fields after the third are ignored.

    Valid when there are at least three fields, the first is non-empty and
    the second and third are integer text fitting bigint and int.  Nothing is
    trimmed.
    """
    parts = F.split(value, ",", -1)
    f1, f2, f3 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts = _integer(f2, "bigint")
    vc = _integer(f3, "int")
    ok = (F.size(parts) >= 3) & (f1 != "") & ts.isNotNull() & vc.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(F.when(ok, f1).alias("id"), F.when(ok, ts).alias("ts"),
                    F.when(ok, vc).alias("vc"),
                    F.when(ok, F.lit(OK)).otherwise(F.lit(BAD)).alias("status"))


def json_reading(value: Column) -> Column:
    """Struct ``(id, ts, vc, status)`` of a JSON object value.

    Valid when the value is one well-formed JSON object in which ``id`` is a
    string, ``ts`` an integer fitting bigint and ``vc`` an integer fitting int
    or null; all three fields must be present.  Extra fields and field order do
    not matter.  Types are read from the parsed value itself, so numbers given
    as strings, decimals and strings given as numbers are all rejected.
    """
    v = F.try_parse_json(value)
    # The parser stops after the first value; anything behind it breaks one of these two.
    alone = (F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull())
    kind = F.schema_of_variant(v)
    id_v, ts_v, vc_v = (F.try_variant_get(v, f"$.{k}", "variant") for k in ("id", "ts", "vc"))
    id_kind, ts_kind, vc_kind = (F.schema_of_variant(x) for x in (id_v, ts_v, vc_v))
    ts = F.try_variant_get(v, "$.ts", "bigint")
    vc = F.try_variant_get(v, "$.vc", "int")
    ok = (alone & kind.startswith("OBJECT") & (id_kind == "STRING") & (ts_kind == "BIGINT")
          & ts.isNotNull() & ((vc_kind == "VOID") | ((vc_kind == "BIGINT") & vc.isNotNull())))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(F.when(ok, F.try_variant_get(v, "$.id", "string")).alias("id"),
                    F.when(ok, ts).alias("ts"), F.when(ok, vc).alias("vc"),
                    F.when(ok, F.lit(OK)).otherwise(F.lit(BAD)).alias("status"))


def parse_fields(line: Column, sep: str, fields: list[tuple[str, str]]) -> Column:
    """Struct of typed fields cut from a delimited line, one cast per position.

    Casts follow ANSI rules, so a field that is not a valid value of its type
    fails the query instead of becoming null; fields beyond the declared ones
    are ignored.  Use :func:`csv_reading` to quarantine bad values instead.
    """
    parts = F.split(line, sep, -1)
    return F.struct(*[F.element_at(parts, i + 1).cast(t).alias(name)
                      for i, (name, t) in enumerate(fields)])

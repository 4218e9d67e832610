"""A table kept from row changes whose fields nobody lists: new fields become new columns.

A record's value is ``{"schema": ..., "payload": {"before": ..., "after": ...,
"op": ...}}``.  The row's state is ``after``, or ``before`` where it was
deleted.  The fields and their types are found in the records themselves, so a
field that appears halfway through a topic arrives in the table without a
change here; rows written before have null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.operators.cdc import DELETED, latest_events
from ledgerworks.operators.keyed_table import merge_keyed, read_keyed
from ledgerworks.operators.store import materialize

#: Place of a record in its topic: the greatest wins.
PLACE = "__place"


def row_states(raw: DataFrame) -> DataFrame:
    """``state`` (a variant), the deletion flag and the place of every record that holds a row change."""
    value = F.try_parse_json(F.col("value").cast("string"))
    part = lambda path: F.try_variant_get(value, path, "variant")
    before, after = part("$.payload.before"), part("$.payload.after")
    state = F.when(after.isNotNull() & ~F.is_variant_null(after), after).when(~F.is_variant_null(before), before)
    deleted = F.when(F.try_variant_get(value, "$.payload.op", "string") == "d", "true").otherwise("false")
    place = F.struct("timestamp", "partition", "offset")
    return raw.select(state.alias("state"), deleted.alias(DELETED), place.alias(PLACE)).filter("state is not null")


def found_fields(states: DataFrame) -> dict[str, str]:
    """Names of all fields that hold a value in some record, with the type for their column.

    Numbers are bigint where all are whole, else double.  Objects and lists stay JSON text.
    """
    found = states.agg(F.schema_of_variant_agg("state")).first()[0]
    schema = T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")) if found.startswith("OBJECT<") else T.StructType()
    types = {}
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, (T.DecimalType, T.FloatType)):
            types[field.name] = "double"
        elif not isinstance(kind, T.NullType):
            types[field.name] = "json" if isinstance(kind, (T.StructType, T.ArrayType, T.VariantType)) else kind.simpleString()
    return types


def _value(name: str, kind: str) -> Column:
    wanted = "variant" if kind == "json" else kind
    if "'" in name:  # a path can't name such a field
        value = F.try_variant_get("state", "$", f"map<string,{wanted}>")[name]
    else:
        value = F.try_variant_get("state", f"$['{name}']", wanted)
    return (F.when(~F.is_variant_null(value), F.to_json(value)) if kind == "json" else value).alias(name)


def load_row_changes(raw: DataFrame, path: str, key: str) -> DataFrame:
    """Apply the row changes of ``raw`` to the keyed table at ``path``, and return the table.

    Each key has the fields of its last record, null for those that it lacks,
    and ``__deleted`` 'true' if that record was a delete.  Records may come in
    any number of loads, late or twice.  Records without a key, tombstones and
    values that are no row change are left out.
    """
    spark, states = raw.sparkSession, materialize(row_states(raw), "row-states")
    fields = found_fields(states)
    if key in fields:
        rows = states.select(*[_value(n, k) for n, k in fields.items()], DELETED, PLACE).filter(F.col(key).isNotNull())
        merge_keyed(spark, path, latest_events(rows, [key], [PLACE]), [key], [PLACE])
    return read_keyed(spark, path).drop(PLACE)

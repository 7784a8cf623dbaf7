"""JSON serialization and deserialization of event payloads for the message bus."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clickstrata.schema import EVENT_COLUMNS, RAW_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAYLOAD_SCHEMA_WITH_SENTINEL = ArrayType(
    StructType([*RAW_SCHEMA, StructField("seal", StringType())])
)


def encode_payload() -> Column:
    """Serialize the nine string columns of a raw event as a JSON object, omitting nulls."""
    return to_json(struct(*EVENT_COLUMNS))


def decode_payload(payload: Column) -> Column:
    """Parse a JSON payload into a single-element array holding a struct of its string fields.

    The array is empty or null unless the payload is exactly one JSON object, so ``explode`` drops
    malformed messages and ``explode_outer`` keeps them.

    ``from_json`` stops after the first value and would accept ``{...} junk``. The payload is
    therefore parsed as the first element of an array, followed by a sentinel. The sentinel is
    the second element only if the payload is exactly one value.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    validated = F.filter(
        array(
            from_json(wrapped_json, _PAYLOAD_SCHEMA_WITH_SENTINEL, _STRICT_JSON_OPTIONS)
        ),
        lambda values: get(values, 0).isNotNull()
        & (get(values, 1)["seal"] == sentinel),
    )
    return transform(validated, lambda values: get(values, 0))

"""Strict, typed access to JSON text through Spark's VARIANT type, and ASCII-only JSON serialization."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loreloom.functions.core import ColumnOrName, as_column, let
from loreloom.functions.json_trees import to_canonical_json, load_object
from loreloom.functions.text import find_all

# Spark's parser rejects JSON nested 1,000 levels deep.
_SAFE_DEPTH = 900

# JSON's two-character escape sequences.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\f": r"\f",
    "\r": r"\r",
}


def parse_object(text: ColumnOrName) -> Column:
    """Parse the text as a VARIANT, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, parse ``[text, sentinel]`` and
    check that the sentinel is the second element. The sentinel is a hash of the text, so the text cannot contain it.
    """

    def parse(json_text: Column) -> Column:
        sentinel = F.xxhash64(json_text).cast("string")
        wrapped = F.try_parse_json(
            F.concat(F.lit("["), json_text, F.lit(',"'), sentinel, F.lit('"]'))
        )
        parsed = let(
            wrapped,
            lambda arr: F.when(
                F.try_variant_get(arr, "$[1]", "string") == sentinel, at(arr, "$[0]")
            ),
        )
        return F.when(json_text.rlike(r"\A[ \t\r\n]*\{"), parsed)

    return let(text, parse)


def limit_json_depth(text: ColumnOrName) -> Column:
    """Drop nested fields from valid objects that may be too deep for ``parse_object``. Other text is unchanged."""

    def drop_nested(document: str | None) -> str | None:
        if (parsed := load_object(document)) is None:
            return None
        flat = to_canonical_json(
            {
                name: value
                for name, value in parsed.items()
                if not isinstance(value, dict | list)
            }
        )
        return flat.encode(errors="replace").decode()

    @F.arrow_udf("string")
    def drop_nested_udf(documents: pa.Array) -> pa.Array:
        return pa.array(map(drop_nested, documents.to_pylist()), pa.string())

    may_exceed_depth = F.regexp_count(text, F.lit(r"[\[{]")) > _SAFE_DEPTH
    return F.coalesce(drop_nested_udf(F.when(may_exceed_depth, as_column(text))), text)


def at(document: ColumnOrName, path: str) -> Column:
    """Return the VARIANT at ``path``. A missing field yields SQL null; a JSON null remains a VARIANT null."""
    return F.try_variant_get(document, path, "variant")


def _get_typed_value(
    document: ColumnOrName, path: str, type_pattern: str, spark_type: str
) -> Column:
    type_matches = F.schema_of_variant(at(document, path)).rlike(
        rf"\A(?:{type_pattern})"
    )
    return F.when(type_matches, F.try_variant_get(document, path, spark_type))


def string_at(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path``, or null if it is not a string."""
    return _get_typed_value(document, path, "STRING", "string")


def integer_at(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path``, or null if it is not an integer literal."""
    return _get_typed_value(document, path, "BIGINT", "bigint")


def number_at(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as a double, or null if it is not a number."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def array_at(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as an array of VARIANTs, or null if it is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def members(document: ColumnOrName, schema: str, path: str = "$") -> dict[str, Column]:
    """Extract the fields of a DDL schema, such as "name string, size bigint", from the object at ``path``.

    Unlike ``from_json``, this does no type coercion: a field with a different JSON type is null.
    """
    getters = {"string": string_at, "bigint": integer_at, "double": number_at}
    fields = StructType.fromDDL(schema)
    return {
        field.name: getters[field.dataType.simpleString()](
            document, f"{path}.{field.name}"
        )
        for field in fields
    }


def _escape(character: Column) -> Column:
    escapes = F.create_map(
        *[F.lit(text) for pair in _SHORT_ESCAPES.items() for text in pair]
    )
    code_units = F.regexp_replace(
        F.lower(F.hex(F.encode(character, "UTF-16BE"))), "(....)", r"\\u$1"
    )
    return F.coalesce(
        F.try_element_at(escapes, character),
        F.when(character.between(" ", "~"), character),
        code_units,
    )


def ascii_literal(text: ColumnOrName) -> Column:
    """Encode the text as a JSON string, escaping everything outside printable ASCII. Null input yields SQL null."""
    text = as_column(text)
    escaped = F.array_join(F.transform(find_all(text, "(?s)."), _escape), "")
    return F.concat(
        F.lit('"'),
        F.when(text.rlike(r'[^ -~]|["\\]'), escaped).otherwise(text),
        F.lit('"'),
    )


def build_json_object(values: dict[str, Column], keep_nulls: bool = False) -> Column:
    """Build a JSON object from already serialized values, with one space after each comma and colon."""
    pairs = [
        F.concat(
            F.lit(f'"{name}": '),
            F.coalesce(value, F.lit("null")) if keep_nulls else value,
        )
        for name, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))

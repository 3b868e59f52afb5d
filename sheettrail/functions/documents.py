"""Serialize and parse rows as JSON documents, the format that lets the archive handle schema evolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    json_object_keys,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
)

from sheettrail.functions.columns import ColumnOrName
from sheettrail.schemas import text_schema

# The JSON parser would otherwise treat a document with a very long cell as corrupt.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def to_document() -> Column:
    """Serialize the row as a JSON object. Nulls are kept because omitted fields are never compared."""
    return to_json(struct("*"), {"ignoreNullFields": "false"})


def document_cells(document: ColumnOrName = "data") -> Column:
    """Parse a document into a map of field names to strings. Looking up a missing field returns null."""
    return from_json(document, "map<string, string>", UNLIMITED_STRING_OPTIONS)


def parse_document(columns: Iterable[str], document: ColumnOrName = "data") -> Column:
    """Parse a document into a struct of the given columns. Extra fields are ignored and missing ones are null."""
    return from_json(document, text_schema(columns), UNLIMITED_STRING_OPTIONS)


def document_fields(document: ColumnOrName = "data") -> Column:
    """Return a document's field names without decoding the values."""
    return json_object_keys(document)


def document_digest(document: ColumnOrName = "data") -> Column:
    """Return a SHA-256 digest that ignores key order, whitespace and escaping but distinguishes null from missing."""
    return sha2(to_json(sort_array(map_entries(document_cells(document)))), 256)

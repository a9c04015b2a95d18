"""Strict parsing of JSON objects."""

import secrets

from rinkline.functions.sql import literal

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'fault')"""
# Generated per process and never persisted, so input text cannot spoof it.
_SENTINEL = secrets.token_hex(16)


def parse_json_object(text: str, schema: str) -> str:
    """Build a generator expression yielding one row: `well_formed` and the `document` parsed with struct `schema`.

    `from_json` alone accepts trailing text and doesn't distinguish type mismatches from syntax errors.
    The text is therefore wrapped in an array between two sentinels, which stay intact only if it is exactly
    one JSON value. The few texts that fail are reparsed with an empty schema. Using a generator prevents
    the optimizer from duplicating the parse in every downstream filter.
    """
    valid_untyped = f"exists({_parse_envelope(text, 'struct<>')}, untyped -> {_is_envelope_valid('untyped')})"
    return f"""inline(transform({_parse_envelope(text, schema)}, typed -> named_struct(
        'well_formed', {_is_envelope_valid("typed")} or {valid_untyped},
        'document', get(typed.content, 1))))"""


def _parse_envelope(text: str, schema: str) -> str:
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    envelope = (
        f"""concat('{{"content":[{sentinel_json},', {text}, ',{sentinel_json}]}}')"""
    )
    fields = ", ".join(
        filter(
            None,
            [schema.strip().removeprefix("struct<").removesuffix(">"), "_seal: string"],
        )
    )
    envelope_schema = literal(f"content array<struct<{fields}>>, fault string")
    return f"array(from_json({envelope}, {envelope_schema}, {_STRICT_JSON_OPTIONS}))"


def _is_envelope_valid(envelope: str) -> str:
    return f"""(({envelope}.fault is null and get({envelope}.content, 1) is not null and size({envelope}.content) = 3
        and get({envelope}.content, 0)._seal = '{_SENTINEL}' and get({envelope}.content, 2)._seal = '{_SENTINEL}') is true)"""

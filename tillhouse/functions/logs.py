"""Expressions for parsing text and nested fields in the platform logs.

Expressions used by published views are returned as SQL strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ``app`` value that the build tool writes in its query tags.
TOOL_APP = "transformer"

# Output column -> field in the build tool's JSON query tag.
TAG_MEMBERS = {
    "node_name": "node_name",
    "node_resource_type": "node_resource_type",
    "node_materialized": "materialized",
    "project_name": "project_name",
    "run_id": "run_id",
}

# Regex patterns for tokenising SQL.
_COMMENT = r"/\*.*?(?:\*/|\z)|--[^\n]*"
_NAME = r'(?:"[^"]*+")++|(?:`[^`]*+`)++'
_STRING = r"'(?:[^'\\]++|\\.|'')*+'|\$\$.*?\$\$"
_NUMBER = (
    r"(?:0x\p{XDigit}++|(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?+)(?!\w)"
)
_VALUE = rf"{_STRING}|{_NUMBER}|(?i:true|false)(?![\w$.])"
_TOKEN = rf"(?sU){_COMMENT}|({_NAME}|{_VALUE}|[\w$.]++|\S)"
# A plus or minus after one of these tokens is a unary sign, not a binary operator.
_BEFORE_OPERAND = (
    r"(?:[-+*/%=<>(,]|\b(?:select|where|and|or|not|between|when|then|else))"
)


def tool_tag_sql(tag: str) -> str:
    """Return SQL for an array holding the parsed build tool tag, or an empty array for other tags.

    Use with ``inline`` so each tag is parsed once. Spark's JSON parser ignores anything after the
    first value, so the tag is wrapped in an array and followed by a sentinel containing its hash.
    The sentinel is the second element only if the entire tag is a single JSON object.
    Fields are parsed as variants to distinguish strings from numbers and nested values.
    """
    fields_ddl = ", ".join(f"{field}: variant" for field in TAG_MEMBERS.values())
    # Only parse tags that contain the tool name or a backslash, as the name could be JSON-escaped.
    is_candidate = f"contains({tag}, '{TOOL_APP}') OR contains({tag}, chr(92))"
    parsed_tag = f"""from_json(
        if({is_candidate}, concat('[', {tag}, ',{{"seal":', hash({tag}), '}}]'), NULL),
        'array<struct<app: string, seal: string, {fields_ddl}>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_tool_tag = f"""size(parsed) = 2 AND get(parsed, 1).seal = CAST(hash({tag}) AS string)
        AND get(parsed, 0).app = '{TOOL_APP}'"""
    string_fields = ", ".join(
        f"""'{column}', if(schema_of_variant(parsed[0].{field}) = 'STRING',
            CAST(parsed[0].{field} AS string), NULL)"""
        for column, field in TAG_MEMBERS.items()
    )
    return f"""transform(filter(array({parsed_tag}), parsed -> {is_tool_tag}),
        parsed -> named_struct({string_fields}))"""


def full_name_sql(entry: str) -> str:
    """Return SQL for an accessed object's fully qualified name, or null if any part is null."""
    return f"concat({entry}.database_name, '.', {entry}.schema_name, '.', {entry}.object_name)"


def table_names_sql(objects: str) -> str:
    """Return SQL for the distinct fully qualified table names in an array of accessed objects.

    Excludes views, stages, functions and entries with incomplete names. The result is never null.
    """
    full_name = full_name_sql("entry")
    table_names = f"transform({objects}, entry -> if(entry.object_domain = 'Table', {full_name}, NULL))"
    return f"coalesce(array_distinct(array_compact({table_names})), array())"


def normalise_statement(query_text: Column) -> Column:
    """Strip SQL comments and replace each literal or list of literals with ``?``.

    Tokens are separated by single spaces and lowercased, except for quoted identifiers. The text
    is tokenised in one pass because strings, quoted identifiers and comments can contain each
    other's opening delimiters.
    """

    def normalise_token(token: Column) -> Column:
        keep_quoted = F.when(token.rlike(r'\A["`]'), token)
        return keep_quoted.when(token.rlike(rf"(?s)\A(?:{_VALUE})\z"), "?").otherwise(
            F.lower(token)
        )

    tokens = F.array_remove(F.regexp_extract_all(query_text, F.lit(_TOKEN), 1), "")
    normalised = F.array_join(F.transform(tokens, normalise_token), " ")
    unsigned = F.regexp_replace(
        normalised, rf"({_NAME})|({_BEFORE_OPERAND} )[-+] (?=\?)", "$1$2"
    )
    return F.regexp_replace(unsigned, rf"({_NAME})|(\?)(?: , \?)++", "$1$2")

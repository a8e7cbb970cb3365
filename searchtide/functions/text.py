"""String expressions for search terms and identifiers."""

import re

from pyspark.sql import Column


def matches_like(text: Column, pattern: str) -> Column:
    """Return `text LIKE pattern`, prefiltered so most rows skip the regex that `_` compiles to."""
    if "_" not in pattern or "\\" in pattern:
        return text.like(pattern)
    return text.contains(max(re.split("[%_]", pattern), key=len)) & text.like(pattern)


def normalise_term(term: str) -> str:
    """Return SQL that lowercases a term and trims spaces, but not tabs or other whitespace."""
    return f"lower(trim({term}))"


def character_ngrams(text: str, size: int) -> str:
    """Return SQL for the distinct code point n-grams of a space-padded text, in linear time."""
    return f"array_distinct(regexp_extract_all(concat(' ', {text}, ' '), '(?s)(?=(.{{{size}}}))'))"


def words(text: str) -> str:
    """Return SQL that tokenizes a text on whitespace and punctuation, preserving word order."""
    return rf"regexp_extract_all({text}, r'[^\p{{Z}}\p{{P}}\s]+', 0)"


def composite_id(*parts: str) -> str:
    """Return SQL that concatenates `parts` without a separator; null if any part is null."""
    return "concat(" + ", ".join(f"CAST({part} AS string)" for part in parts) + ")"


def fingerprint(value: str) -> str:
    """Return SQL for a null-preserving 64-bit hash, so that sketches don't skip empty strings."""
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def json_field(document: str, key: str) -> str:
    """Return SQL for a top-level field as a string; null unless the whole input is a JSON object.

    Spark's JSON parser ignores anything after the closing brace. To detect trailing content, the
    input is wrapped in an array and followed by a sentinel object. The sentinel holds the input's
    own MD5 digest, which the input cannot contain, so it is parsed as the second element only if
    the input is exactly one JSON value.
    """
    digest = f"md5({document})"
    wrapped_json = f"""concat('[', {document}, ', {{"{key}": "', {digest}, '"}}]')"""
    parsed = (
        f"from_json({wrapped_json}, 'array<struct<{key}: string>>',"
        " map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )
    is_valid = f"get(read, 1).{key} = {digest}"
    return f"transform(array({parsed}), read -> if({is_valid}, read[0].{key}, NULL))[0]"

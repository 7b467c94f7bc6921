"""Fuzz tests comparing JSON parsing and UTF-8 decoding with the Python standard library."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, trade_json, values
from ticklake.functions.json_text import JsonObject, parse_json
from ticklake.functions.text import decode_utf8_lossy, decode_utf8_strict
from ticklake.operators import klines, rates
from ticklake.operators.rows import with_json_fields
from ticklake.schemas import BINARY, STRING, struct

NOISE_FRAGMENTS = [
    *"{}[]\",:\\ \n\t0-+.eE'/\x00é",
    "null",
    "true",
    "NaN",
    "\\u12",
    "/*",
    ',"z":{}',
]

# Injection-style suffixes that try to close any wrapper a parser may add around the input.
MALFORMED_SUFFIXES = [
    '],"x":[',
    '],"complete":true} junk',
    ',"x":null',
    ',"text":null',
    ',"x":null}} x',
    "}}",
]


def create_corrupted_df(spark, original_text, num_samples=20_000):
    rng = random.Random(0)
    texts = set()
    for _ in range(num_samples):
        text = original_text
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 0, 1, 1, 9, 999])
            text = (
                text[:start]
                + rng.choice(["", rng.choice(NOISE_FRAGMENTS)])
                + text[end:]
            )
        texts.add(text)
    return create_df(spark, struct(text=STRING), [{"text": text} for text in texts])


def parse_json_strictly(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_json_object_and_string_field_validation_matches_python(spark):
    json_object = JsonObject("text", ["s", "p"], typed_keys=["T"])
    corrupted_df = create_corrupted_df(
        spark, trade_json(x={"s": [1.5, None]}, note='say "hi"')
    )
    parsed_df = with_json_fields(corrupted_df, json_object).select(
        "text", json_object.is_malformed(), json_object.is_string_or_absent("s")
    )
    for text, is_malformed, is_string_or_absent in parsed_df.collect():
        expected = parse_json_strictly(text)
        assert is_malformed != isinstance(expected, dict), text
        assert is_malformed or is_string_or_absent == isinstance(
            expected.get("s", ""), str
        ), text


def test_nested_array_validation_matches_python(spark):
    corrupted_df = create_corrupted_df(spark, '[[1,"2.5",null],[],[3,"x",true]]')
    parsed_df = corrupted_df.select("text", parse_json("text", "array<array<string>>"))
    for text, arrays in parsed_df.collect():
        expected = parse_json_strictly(text)
        matches_schema = isinstance(expected, list) and all(
            isinstance(item, list | None) for item in expected
        )
        assert (arrays is not None) == matches_schema, text


def test_strict_and_lossy_utf8_decoding_match_python(spark):
    rng = random.Random(0)
    boundary_bytes = b"a\x00\x7f\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    rows = [
        {"raw": bytes(rng.choices(boundary_bytes, k=rng.randrange(7)))}
        for _ in range(20_000)
    ]
    decoded_df = create_df(spark, struct(raw=BINARY), rows).withColumns(
        {
            "whole": decode_utf8_strict(col("raw")),
            "salvaged": decode_utf8_lossy(col("raw")),
        }
    )
    for raw, strict_text, lossy_text in values(decoded_df):
        assert lossy_text == raw.decode(errors="ignore")
        assert strict_text == (lossy_text if lossy_text.encode() == raw else None)

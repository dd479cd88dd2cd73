"""Compare the format functions with brute-force references on edge cases and fuzzed input.

All values, including the corrupted ones, are synthetic.
"""

import random
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from feedgate.functions import csv, json, numbers, text, times
from feedgate.operators.members import extract_members
from feedgate.operators.parsing import parse_json
from tests import awkward
from tests.model import formats as model
from tests.model.verdicts import is_valid_email
from tests.support import assert_rows, rows_of


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def assert_matches_reference(spark, values, column_fn, reference_fn):
    result_df = make_text_df(spark, values).select(
        "text", column_fn(F.col("text")).alias("result")
    )
    assert_rows(result_df, [(value, reference_fn(value)) for value in values])


def generate_fuzz_inputs(seeds, alphabet, count=3000):
    rng, values = random.Random(7), set(seeds)
    while len(values) < count:
        value = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(["", *alphabet])
                + value[pos + rng.randint(0, 1) :]
            )
        values.add(value)
    return sorted(values)


def test_trim_removes_exactly_unicode_whitespace(spark):
    padded = [f"{chr(code)}a b{chr(code)}" for code in [*range(0x3001), 0xFEFF]]
    assert_matches_reference(spark, padded, text.trimmed, model.trim)


def test_email_validation_matches_reference(spark):
    values = [
        "".join(chars)
        for length in range(7)
        for chars in product("a@. ", repeat=length)
    ]
    assert_matches_reference(
        spark, values, text.is_full_email, lambda value: bool(is_valid_email(value))
    )


def test_timestamp_and_date_parsing_matches_reference(spark):
    values = (
        generate_fuzz_inputs(
            awkward.TIMES + awkward.EDGE_CASE_TIMES[2:], "23569:-+.TZ \n"
        )
        + awkward.EDGE_CASE_DATES
    )
    assert_matches_reference(spark, values, times.parse_timestamp, model.as_instant)
    assert_matches_reference(spark, values, times.parse_date, model.as_date)


def test_number_parsing_matches_reference(spark):
    values = [
        "".join(chars)
        for length in range(6)
        for chars in product("05.e-+", repeat=length)
    ]
    values += awkward.NUMBERS + awkward.EDGE_CASE_NUMBERS
    rounded = {
        value: model.round_to_cents(model.as_number(value), digits=18)
        for value in values
    }
    assert_matches_reference(spark, values, numbers.parse_decimal, rounded.get)
    assert_matches_reference(
        spark, values, numbers.is_negative, lambda v: (model.as_number(v) or 0) < 0
    )

    valid_df = make_text_df(
        spark, [value for value in values if model.as_number(value) is not None]
    )
    canonical_rows = rows_of(valid_df, "text", numbers.canonical_number(F.col("text")))
    pairs = {(model.as_number(value), canonical) for value, canonical in canonical_rows}
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_extreme_exponents_do_not_hang_or_raise(spark):
    expected = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "1e99999999999": None,
    }
    assert_matches_reference(spark, list(expected), numbers.parse_decimal, expected.get)


def test_aggregates_are_rounded_once(spark):
    def aggregate(values):
        number = numbers.parse_wide_decimal(F.col("text"))
        return rows_of(
            make_text_df(spark, values),
            numbers.exact_sum(number),
            numbers.exact_mean(number),
        )

    assert aggregate(["0.004"] * 3) == [(Decimal("0.01"), 0)]
    assert aggregate(["0.995", "0.995"]) == [(Decimal("1.99"), 1)]
    assert aggregate(["1e25", "0.00499999999999999999"])[0][0] == 10**25
    assert aggregate(["1e26", "0"]) == [(None, 5 * 10**25)]
    assert aggregate(["1e400", "1"]) == [(None, None)]


def test_json_validation_matches_reference(spark):
    seeds = [
        '{"a":1,"b":{"a":[1.5e2,null],"c":"x\\"y"}}',
        '{"a":true}',
        "[1,2]",
        '"a"',
        "-0",
        "{}",
    ]
    values = generate_fuzz_inputs(seeds, "{}[]\",:ab0.\\ \t\n\xa0/'")
    parsed_df = parse_json(make_text_df(spark, values), "text")
    documents = {value: model.as_json(value) for value in values}
    assert_rows(
        parsed_df.select("text", "is_json", F.col("members").isNotNull()),
        [
            (value, doc is not model.INVALID, isinstance(doc, dict))
            for value, doc in documents.items()
        ],
    )


def test_plain_line_fast_path_matches_full_parse(spark):
    member_types = {"a": "id", "n": "number", "c": "code", "m": "number"}
    prefix = '{"a":"b","n":0.5,"c":"b","m":null'
    seeds = [
        prefix + suffix
        for suffix in ("}", ',"b":"a","bb":1}', ',"aa":"b:","":0,"b":0}')
    ]
    seeds.append(seeds[1].replace(":", ": ").replace(",", ", "))
    values = generate_fuzz_inputs(seeds, '{}",:abB01.-\\ \t\xa0\u0661', count=8000)
    extracted_df = extract_members(make_text_df(spark, values), "text", member_types)

    def get_expected(value):
        parsed = model.parse_json_object(value)
        members = parsed or {}
        strings = (
            model.get_id_field(members, "a"),
            model.get_string_field(members, "c"),
        )
        return (
            parsed is not None,
            *strings,
            *(model.get_number_field(members, name) for name in "nm"),
        )

    for value, *non_numeric, n_value, m_value in rows_of(
        extracted_df, "text", "is_object", *"acnm"
    ):
        assert (
            *non_numeric,
            model.as_number(n_value),
            model.as_number(m_value),
        ) == get_expected(value)
    assert (
        100
        < extracted_df.where("is_plain").count()
        < extracted_df.where("is_object").count() - 100
    )


def test_json_ids_and_numbers_are_exact(spark):
    literals = [
        "2e23",
        "-1e-400",
        "1e400",
        "7" * 45,
        "1e2",
        "0." + "3" * 50,
        *awkward.EDGE_CASE_JSON,
    ]
    documents = {
        f'{{"n": {{"a": 1e5}}, "s": "\\"a\\":2e5", "a": {value}}}' for value in literals
    }
    parsed_df = parse_json(make_text_df(spark, documents), "text")
    member_columns = (
        json.get_id_member("a", "text"),
        json.get_number_member("a", "text"),
    )
    for document, identifier, number in rows_of(parsed_df, "text", *member_columns):
        members = model.parse_json_object(document)
        assert identifier == model.get_id_field(members, "a")
        assert model.as_number(number) == model.get_number_field(members, "a")


def test_csv_splitting_matches_reference(spark):
    def parse_record(record):
        fields = csv.split_csv_fields(record)
        return F.transform(fields, lambda _, index: csv.get_csv_value(fields, index))

    values = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    assert_matches_reference(
        spark,
        values,
        lambda content: F.transform(csv.split_csv_records(content), parse_record),
        model.csv_records,
    )


def test_long_values_are_not_truncated(spark):
    field = 'a "b",\r\n' * 100_000
    csv_df = make_text_df(spark, [field]).select(
        csv.format_csv_record(F.col("text"), F.lit("z")).alias("line")
    )
    fields = csv.split_csv_fields(csv.split_csv_records(F.col("line"))[0])
    assert rows_of(
        csv_df, csv.get_csv_value(fields, 0), csv.get_csv_value(fields, 1)
    ) == [(field, "z")]
    assert_matches_reference(
        spark, ["a@" + "b." * 200_000 + "@"], text.is_full_email, lambda _: False
    )

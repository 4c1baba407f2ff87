"""Edge-case tests for scalar parsing and normalization functions."""

import random
import sys
from datetime import datetime

import pytest

from pawledger.functions import numbers, text, times
from pawledger.functions.quoting import literal
from pawledger.operators.columns import with_parsed_timestamp
from pawledger.operators.relational import create_local_df
from pawledger.plans import vocabulary
from pawledger.session import changed_settings

VALID_TIMESTAMPS = {
    "2019-05-08T18:20:00.000": "2019-05-08 18:20",
    "\t2019-05-08t18:20z\xa0": "2019-05-08 18:20",
    "2019-05-08 18:20:07.123456789": "2019-05-08 18:20:07.123456",
    "2019-12-31T22:00:00-05:00": "2020-01-01 03:00",
    "2019-05-08T00:10-00:30": "2019-05-08 00:40",
    "2019-05-08T18:20:00.25+18:00": "2019-05-08 00:20:00.25",
    "2019-03-10T00:30:00": "2019-03-10 00:30",
    "2020-02-29": "2020-02-29",
    "1678-01-01T00:00+01:00": "1677-12-31 23:00",
    "2261-12-31": "2261-12-31",
    "05/08/2019 06:20:00 PM": "2019-05-08 18:20",
    "5/8/2019 12:05:00 am": "2019-05-08 00:05",
    "12/12/2019 12:12:12 PM": "2019-12-12 12:12:12",
    "5/8/2019 12:05": "2019-05-08 12:05",
    "5/8/2019 0:05:09": "2019-05-08 00:05:09",
    "5/8/2019": "2019-05-08",
}

# Synthetic invalid timestamps, delimited by pipes or newlines.
INVALID_TIMESTAMPS = """|NULL|junk|now|18:20:00|2019|2019-05|2019-5-8|2019-02-29|2019-05-08T|2019-05-08T18|2019-05-08Z|1677-12-31
2262-01-01|0219-05-08|2019-05-08T24:00|2019-05-08T23:59:60|2019-05-08T18:20.5|2019-05-08T18:20:00.1234567890
2019-05-08  18:20|2019-05-08T18:20+18:01|2019-05-08T18:20+05:60|2019-05-08T18:20+0500|2019-05-08T18:20:00 UTC
２０１９-05-08|13/8/2019|2/30/2019|5/8/19|5/8/9999|5/8/2019 6:20 PM|5/8/2019 13:20:00 PM|5/8/2019 0:20:00 AM"""


def make_string_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "value string")


def evaluate_expression(spark, expression, values):
    return dict(make_string_df(spark, values).selectExpr("value", expression).collect())


def collect_parsed_values(spark, parse_fn, values):
    return {
        row[0]: tuple(row[1:-1])
        for row in parse_fn(make_string_df(spark, values)).collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamps(spark, ansi):
    expected = {
        raw_value: datetime.fromisoformat(iso_value)
        for raw_value, iso_value in VALID_TIMESTAMPS.items()
    }
    expected |= dict.fromkeys([None, *INVALID_TIMESTAMPS.replace("\n", "|").split("|")])
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                with_parsed_timestamp(
                    make_string_df(spark, expected), "value", "time"
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2019-01-01 23:00:00", "2019-01-02 01:00:00", 0),
        ("2019-01-01 12:00:00", "2019-01-01 11:00:00", -1),
        ("2019-01-02 12:00:00", "2019-01-01 12:00:00", -1),
        ("2019-03-09 00:30:00", "2019-03-10 00:29:59.999999", 0),
        ("2019-03-09 12:00:00", "2019-03-10 12:00:00", 1),
        ("1678-01-01 00:00:00", "2261-12-30 23:59:59.999999", 213299),
    ],
)
def test_elapsed_days_floors_to_24_hour_periods(spark, start, end, days):
    elapsed_expr = times.elapsed_days(
        f"TIMESTAMP_NTZ '{start}'", f"TIMESTAMP_NTZ '{end}'"
    )
    assert spark.sql(f"SELECT {elapsed_expr}").first()[0] == days


def test_maps_months_to_seasons(spark):
    seasons = [
        row[0] for row in spark.range(1, 13).selectExpr(times.season("id")).collect()
    ]
    assert seasons == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + [
        "Fall"
    ] * 3 + ["Winter"]


def test_whitespace_constant_matches_regex_whitespace_class(spark):
    candidates = [chr(code) for code in range(0x3100)]
    match_results = evaluate_expression(
        spark, text.matches("value", r"(?U)\s"), candidates
    )
    assert {
        character for character, is_space in match_results.items() if is_space
    } == set(text.WHITE_SPACE)


def test_text_functions_match_python_on_random_input(spark):
    rng = random.Random(1)
    alphabet = "abXY   *-'9~\t\n\xa0\u3000ßǆǅﬁŉİıñÑПя猫\u0301ªσ🐾" + chr(sys.maxunicode)
    values = {
        "".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(4000)
    } | {"ΟΔΟΣ ΑΣ", "Ab\n"}
    assert evaluate_expression(spark, text.strip_column("value"), values) == {
        value: value.strip() for value in values
    }
    assert evaluate_expression(spark, text.normalize_whitespace("value"), values) == {
        value: " ".join(value.split()) for value in values
    }
    assert evaluate_expression(spark, text.title_case("value"), values) == {
        value: value.strip().title() for value in values
    }


def test_label_normalized_to_missing_marker_becomes_null(spark):
    expected = {
        "NONE": None,
        " ": None,
        "n/A": None,
        None: None,
        "NULL ": "Null",
        "RTO-adopt": "Rto-Adopt",
    }
    assert evaluate_expression(spark, text.label("value"), expected) == expected


def test_parses_age(spark):
    expected = {
        "2 years": (730, 2.0, "1-3 years"),
        " 3\xa0 Months ": (90, 0.2, "3-12 months"),
        "12 months": (360, 1.0, "3-12 months"),
        "89 days": (89, 0.2, "< 3 months"),
        "1.5 weeks old": (10.5, 0.0, "< 3 months"),
        ".25 year": (91.25, 0.2, "3-12 months"),
        "0.75 years": (273.75, 0.8, "3-12 months"),
        "+3. years": (1095, 3.0, "3-7 years"),
        "7 YEARS": (2555, 7.0, "7+ years"),
        "-1 years": (-365, -1.0, "< 3 months"),
    }
    invalid_ages = [
        None,
        " ",
        "2",
        "two years",
        "2 yrs",
        "1d days",
        "nan years",
        "1e1 days",
        "1.2.3 days",
        ". days",
    ]
    expected |= dict.fromkeys(invalid_ages, (None, None, "Unknown"))
    assert collect_parsed_values(spark, vocabulary.age_readings, expected) == expected


def test_parses_sex(spark):
    expected = {
        "Neutered Male": ("Neutered", "Male"),
        " intact\t\tfemale": ("intact", "female"),
    }
    expected |= {"Male": ("Unknown", "Male")} | dict.fromkeys(
        [None, " ", "Unknown", "a b c"], ("Unknown", "Unknown")
    )
    assert collect_parsed_values(spark, vocabulary.sex_readings, expected) == expected


def test_parses_breed(spark):
    expected = {
        "Fen Hound Mix": ("Fen Hound", True),
        " Rust /Ash Tracker": ("Rust", True),
        "Fen mix": ("Fen mix", False),
        "Fen Mixed": ("Fened", True),
        "/Fen": ("Unknown", True),
        "\t": ("Unknown", False),
        None: ("Unknown", False),
    }
    assert collect_parsed_values(spark, vocabulary.breed_readings, expected) == expected


def test_outcome_category_follows_rule_precedence(spark):
    expected = {
        "Rto-Adopt": ("Adoption", True),
        "Died In Transfer": ("Transfer", True),
        " RTO": ("Return to Owner", True),
        "rto, then died": ("Died", False),
        "EUTHANIZED": ("Euthanasia", False),
        "Released": ("Other", False),
        None: ("Other", False),
    }
    assert (
        collect_parsed_values(spark, vocabulary.outcome_readings, expected) == expected
    )


def test_percent_rounds_half_away_from_zero(spark):
    percent_exprs = [
        numbers.percent(part, total)
        for part, total in (("9", "400"), ("-9", "400"), ("23", "2000"), ("1", "0"))
    ]
    assert tuple(spark.range(1).selectExpr(*percent_exprs).first()) == (
        2.3,
        -2.3,
        1.2,
        None,
    )


def test_literal_preserves_special_characters(spark):
    value = "it's \\ ${spark.app.name} \\u0041 %_\n"
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value

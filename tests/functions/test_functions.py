import hashlib
import json
import math
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from millrace.functions import geo, hashing, nested, numeric, text, times
from tests.support import assert_rows_equal, rows, utc


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression over column `x` maps each key of `expected` to its value."""

    def assert_expression_results(dtype, expression, expected):
        input_df = frame(f"x {dtype}", *[(value,) for value in expected])
        assert_rows_equal(input_df.select("x", expression), list(expected.items()))

    return assert_expression_results


def test_portable_hash_matches_md5_prefix(check):
    keys = ["", "2023-03-01", "größe"]
    expected = {
        key: int(hashlib.md5(key.encode()).hexdigest()[:15], 16) for key in keys
    }
    check("string", hashing.portable_hash("x"), expected | {None: None})


def test_hash_split_preserves_proportions_after_sampling(spark):
    sample_df = spark.range(100_000).filter(hashing.hash_sample("id", 10))
    counts = dict(
        rows(
            sample_df.groupBy(
                hashing.hash_split("id", {"a": 70, "b": 15, "c": 15}, 10)
            ).count()
        )
    )
    assert counts == pytest.approx({"a": 7000, "b": 1500, "c": 1500}, rel=0.1)


def test_row_digest_distinguishes_null_from_empty_and_preserves_microseconds(frame):
    ts = utc(2024, 1, 1)
    variants = [
        (None, ts),
        ([], ts),
        ([None], ts),
        ([1], ts),
        ([1], ts.replace(microsecond=1)),
        ([1], ts),
    ]
    digests_df = frame("a array<int>, t timestamp", *variants).select(
        hashing.row_digest("a", "t")
    )
    assert digests_df.distinct().count() == 5


def test_ranges_include_lower_bound(check):
    labels = numeric.label_ranges("x", [-10, 10], ["low", "mid", "high"])
    check("double", labels, {-10.5: "low", -10.0: "mid", 10.0: "high", None: None})
    check("int", numeric.bucketize("x", [1, 1, 3]), {0: 0, 1: 2, 3: 3})


def test_label_ranges_rejects_wrong_label_count():
    with pytest.raises(ValueError, match="need 2 labels"):
        numeric.label_ranges("x", [1], ["only"])


def test_range_bucket_handles_constant_column(check):
    check(
        "double",
        numeric.range_bucket("x", F.lit(0.0), F.lit(9.0), 9),
        {0.0: 1, 8.9: 9, 9.0: 10},
    )
    check(
        "double",
        numeric.range_bucket("x", F.lit(2.0), F.lit(2.0), 9),
        {2.0: 1, None: None},
    )


def test_rounded_ratio_rounds_exact_halves_away_from_zero(frame):
    cases = [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (201, -200, -1.01),
        (1, 3, 0.33),
        (5, 0, None),
        (None, 2, None),
    ]
    cases.append((100_499_999_999, 10**11, 1.0))
    ratios_df = frame("a bigint, b bigint", *cases).select(
        "a", "b", numeric.rounded_ratio("a", "b")
    )
    assert_rows_equal(ratios_df, cases)


def test_format_decimal_avoids_scientific_notation(check):
    check(
        "double",
        numeric.format_decimal("x"),
        {7.0: "7.0", 7.25: "7.25", 0.0001: "0.0001", 1e7: "10000000.0"},
    )


def test_parses_only_valid_timestamps_and_dates(check):
    valid_timestamps = {
        "2024-05-14T21:00:00.000001Z": datetime(2024, 5, 14, 21, 0, 0, 1),
        "2024-05-14T21:00:00+02:00": datetime(2024, 5, 14, 19),
    }
    check(
        "string",
        times.parse_iso_timestamp("x"),
        valid_timestamps | dict.fromkeys(["2024-02-30T00:00:00Z", "2024-05-14", "now"]),
    )
    check(
        "string",
        times.parse_compact_date("x"),
        {"20170228": date(2017, 2, 28), "20170229": None, "2017": None},
    )


def test_floor_time_rounds_down_before_and_after_epoch(check):
    floored = F.unix_seconds(times.floor_time(F.timestamp_seconds("x"), 60))
    check("double", floored, {59.9: 0, 60.0: 60, -0.5: -60})


def test_utc_offset_is_evaluated_at_local_midnight(check):
    offset = times.utc_offset_at_midnight("x", F.lit("America/New_York"))
    check("date", offset, {date(2023, 3, 12): -5 * 3600, date(2023, 3, 13): -4 * 3600})


def test_hhmm_parsing_requires_exactly_four_digits(check):
    timestamp = times.hhmm_to_utc(F.lit(date(2023, 3, 1)), "x", F.lit(-3600))
    valid_times = {
        "0935": datetime(2023, 3, 1, 10, 35),
        "2400": datetime(2023, 3, 2, 1),
    }
    check(
        "string",
        timestamp,
        valid_times | dict.fromkeys(["935", "7:05", "", "0935\n", "٠٩٣٥", None]),
    )
    check("string", times.hhmm_to_hour("x"), {"2400": 0, "2359": 23, "935": None})


def test_week_ending_sunday_maps_sunday_to_itself(check):
    sunday = date(2024, 6, 9)
    check(
        "date",
        times.week_ending_sunday("x"),
        {date(2024, 6, 3): sunday, sunday: sunday},
    )


def test_regex_helpers(check):
    check("string", text.first_match("x", r"a(\d*)"), {"a12": "12", "a": "", "b": None})
    check("string", text.split_literal("x", "|"), {"a||b": ["a", "", "b"]})
    check("string", text.strip_whitespace("x"), {"\t a b \r": "a b", "  ": ""})
    check("string", text.count_lines("x", " "), {" a\r b\n c\n\td": 2, "": 0})


def test_dotted_prefixes(check):
    check(
        "string",
        text.dotted_prefixes("x"),
        {"a.b.*": ["a", "a.b", "a.b.*"], ".a.": [".a", ".a."], "": []},
    )


def test_strip_accents_matches_unicode_decomposition(check):
    letters = "".join(
        map(chr, [*range(0xC0, 0x250), *range(0x300, 0x400), *range(0x1E00, 0x1F00)])
    )
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", letters)
        if unicodedata.category(char) != "Mn"
    )
    check("string", text.strip_accents("x"), {letters: unaccented, "plain": "plain"})


def test_tokenizers(check):
    check(
        "string", text.words("x"), {"It's a_b—Größe 42": ["It's", "a_b", "Größe", "42"]}
    )
    check(
        "string",
        text.extract_ascii_words("x"),
        {"Pay $5 E-Mail é": ["pay", "$", "e-mail"]},
    )
    check(
        "string",
        text.tokenize_sentence("x"),
        {"¿Qué 2?": ["<start>", "¿", "que", "?", "<end>"]},
    )


def test_parse_json_strict_requires_exact_schema_match(check):
    long_text = 'x"}' * 50_000
    valid = {
        '{"name": "a", "size": 1, "share": 2}': ("a", 1, 2.0),
        ' { "share":1e-1, "size":null,\t"name":"}\\u00e9" }\r': ("}é", None, 0.1),
        json.dumps({"name": long_text, "size": 2**63 - 1, "share": None}): (
            long_text,
            2**63 - 1,
            None,
        ),
    }
    # Synthetic payloads that are intentionally malformed or violate the schema.
    invalid = [
        '{"name": "a", "size": 1}',
        '{"name": "a", "size": 1, "share": 2, "more": 0}',
        '{"Name": "a", "size": 1, "share": 2}',
        '{"name": 7, "size": 1, "share": 2}',
        '{"name": ["a"], "size": 1, "share": 2}',
        '{"name": "a", "size": 1.5, "share": 2}',
        '{"name": "a", "size": "1", "share": 2}',
        '{"name": "a", "size": 9223372036854775808, "share": 2}',
        '{"name": "a", "size": 1, "share": NaN}',
        '{"name": "a", "size": 1, "share": 2} trailing',
        '{"name": "a", "size": 1, "share": 2}{}',
        '{"name": "a", "size": 1, "share": 2',
        "{'name': 'a', 'size': 1, 'share': 2}",
        "[]",
        "",
        None,
    ]
    expected = {
        payload: dict(zip(("name", "size", "share"), values))
        for payload, values in valid.items()
    }
    parsed = nested.parse_json_strict("x", "name string, size bigint, share double")
    check("string", parsed, expected | dict.fromkeys(invalid))


def test_array_helpers_skip_nulls(frame):
    arrays_df = frame("a array<double>", ([1.0, None, 2.0],), ([],), (None,))
    result_df = arrays_df.select(
        nested.array_length("a"), nested.array_sum("a"), nested.dot("a", "a")
    )
    assert_rows_equal(result_df, [(3, 3.0, 5.0), (0, None, 0.0), (0, None, 0.0)])


def test_great_circle_distance_and_spherical_area(check):
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    zero = F.lit(0.0)
    check(
        "double",
        geo.great_circle_km(zero, zero, zero, "x"),
        {0.0: 0.0, 90.0: half_circumference / 2, 180.0: half_circumference},
    )
    global_bbox = geo.bounding_box(-F.col("x"), "x", F.lit(-180.0), F.lit(180.0))
    check(
        "double",
        geo.area_sqkm(global_bbox),
        {90.0: 4 * math.pi * geo.EARTH_RADIUS_KM**2},
    )


def test_adjacent_bounding_boxes_do_not_overlap(check):
    overlaps = geo.boxes_overlap(
        geo.bounding_box_around(F.lit(0.0), F.lit(0.0), 1),
        geo.bounding_box_around(F.lit(0.0), "x", 1),
    )
    check("double", overlaps, {1.9: True, 2.0: False})

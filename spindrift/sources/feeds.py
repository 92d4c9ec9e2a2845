"""Parse and merge the two whitespace-delimited text feeds of a buoy station.

Each body has a header line, a units line, and then one observation per line. Every response is
parsed using its own header, since fields can be added, removed or reordered.

The pipeline needs a single shuffle, which co-locates the responses of each pull. Every later window
and aggregation key starts with the pull key, so Spark reuses the partitioning, and no group is
larger than the lines of one pull. The shuffle range-partitions pulls by time and text size, so the
number of lines each task sorts stays roughly constant as the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    first,
    get,
    inline,
    isnotnull,
    lit,
    ltrim,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from spindrift.functions.time import pull_stamp, time_from_parts
from spindrift.functions.values import MISSING_TOKENS, null_tokens
from spindrift.operators.ranges import apply_range_partitioned, move_to_front
from spindrift.schemas import (
    DOUBLE,
    LONG,
    MEASURES,
    OTHER_FIELDS_TYPE,
    STATION_PULL_KEY,
    STRING,
    TEXT_MEASURES,
    UTC_TIME,
    struct_type,
)

WEATHER_FEED = "txt"
WAVE_FEED = "spec"
FEEDS = (WEATHER_FEED, WAVE_FEED)

# Field names as they appear in the feeds. Case matters: MM is the month and mm the minute.
TIME_FIELDS = "YY MM DD hh mm".split()
WEATHER_FIELDS = (
    "WDIR WSPD GST WVHT DPD APD MWD PRES ATMP WTMP DEWP VIS PTDY TIDE".split()
)
WAVE_FIELDS = "WVHT SwH SwP WWH WWP SwD WWD STEEPNESS APD MWD".split()

SHARED_FIELDS = [name for name in WEATHER_FIELDS if name in WAVE_FIELDS]
WEATHER_COLUMNS = [name.lower() for name in WEATHER_FIELDS if name not in SHARED_FIELDS]
WAVE_COLUMNS = [name.lower() for name in WAVE_FIELDS]
MEASURE_FIELDS = sorted(
    {name for name in WEATHER_FIELDS + WAVE_FIELDS if name.lower() in MEASURES}
)
RESPONSE_KEY = (*STATION_PULL_KEY, "feed")

SNAPSHOT_SCHEMA = struct_type(
    station_id=STRING,
    pulled_at=UTC_TIME,
    row_no=LONG,
    timestamp=UTC_TIME,
    **dict.fromkeys(WEATHER_COLUMNS, DOUBLE),
    **{name: STRING if name in TEXT_MEASURES else DOUBLE for name in WAVE_COLUMNS},
    wtmp_dup=DOUBLE,
    pull_stamp=STRING,
    other_fields=OTHER_FIELDS_TYPE,
)

# Reasons for rejecting a response, most severe first.
ERROR_REASONS = (
    "absent http_error empty_body bad_header long_line bad_time bad_number".split()
)

_FIELDS = list(dict.fromkeys(WEATHER_FIELDS + WAVE_FIELDS))
_LABEL_FIELDS = [name for name in _FIELDS if name.lower() in TEXT_MEASURES]
_NUMBER_FIELDS = [name for name in _FIELDS if name not in _LABEL_FIELDS]
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_MALFORMED = float("nan")


def parse_header(body: Column) -> Column:
    """Return the field names from the first non-blank line, with any leading `#` removed."""
    first_line = substring_index(_strip_leading_whitespace(body), "\n", 1)
    return _tokenize(_normalize_whitespace(regexp_replace(first_line, r"\A#+", "")))


def has_time_fields(header: Column) -> Column:
    """Check that a header contains all five time fields, which rules out error pages."""
    return size(array_except(lit(TIME_FIELDS), header)) == 0


def build_expected_responses(feeds: DataFrame) -> DataFrame:
    """Return exactly one row per pull and feed, with `received` false for missing feeds.

    The output is range-partitioned by `pulled_at`. Duplicates that would overload a task are
    dropped before the shuffle, so a heavily duplicated response does not cause skew.
    """

    def aggregate_response(feed: str) -> Column:
        is_feed = col("feed") == feed
        return struct(
            lit(feed).alias("feed"),
            bool_or(is_feed).alias("received"),
            *(
                first(when(is_feed, col(name)), ignorenulls=True).alias(name)
                for name in ("http_status", "body")
            ),
        )

    def aggregate_by_pull(df: DataFrame) -> DataFrame:
        return df.groupBy(*STATION_PULL_KEY).agg(
            *(aggregate_response(feed).alias(feed) for feed in FEEDS)
        )

    pulls = apply_range_partitioned(
        feeds,
        move_to_front("pulled_at", STATION_PULL_KEY),
        aggregate_by_pull,
        text="body",
    )
    return pulls.select(*STATION_PULL_KEY, inline(array(*FEEDS)))


def parse_lines(feeds: DataFrame) -> DataFrame:
    """Return one row per data line with `line_no`, `timestamp`, all known fields and any `fault`.

    Each row includes its source `line`, and the first also includes the `header`. A response with
    no readable data lines yields one row with a null `line_no` so it can be rejected or counted.
    """
    header = col("_header")
    tokens = col("_tokens")
    numbers = col("_numbers")
    responses = build_expected_responses(feeds).withColumn(
        "_header", parse_header(col("body"))
    )
    with_positions = responses.select(
        *RESPONSE_KEY,
        "body",
        _response_error(header).alias("fault"),
        header,
        _header_positions(header, TIME_FIELDS).alias("_time_at"),
        _header_positions(header, _NUMBER_FIELDS).alias("_numbers_at"),
        _header_positions(header, _LABEL_FIELDS).alias("_labels_at"),
    )
    data_lines = when(col("fault").isNull(), _split_data_lines(col("body")))
    lines = with_positions.select(
        "*", posexplode_outer(data_lines).alias("_index", "_line")
    )

    def get_token(positions_column: str, index: int) -> Column:
        return get(tokens, col(positions_column)[index])

    parsed = lines.withColumn("_tokens", _tokenize(col("_line"))).withColumns(
        {
            "timestamp": time_from_parts(
                *(get_token("_time_at", i) for i in range(len(TIME_FIELDS)))
            ),
            "_numbers": transform(
                "_numbers_at", lambda index: _parse_number(get(tokens, index))
            ),
        }
    )
    error_reason = (
        when(col("_index").isNull(), col("fault"))
        .when(size(tokens) > size(header), "long_line")
        .when(col("timestamp").isNull(), "bad_time")
        .when(array_contains(numbers, _MALFORMED), "bad_number")
    )
    return parsed.select(
        *RESPONSE_KEY,
        (col("_index") + 1).cast("long").alias("line_no"),
        "timestamp",
        *(get(numbers, i).alias(name.lower()) for i, name in enumerate(_NUMBER_FIELDS)),
        *(
            null_tokens(get_token("_labels_at", i)).alias(name.lower())
            for i, name in enumerate(_LABEL_FIELDS)
        ),
        error_reason.alias("fault"),
        col("_line").alias("line"),
        when(col("_index") == 0, header).alias("header"),
    )


def filter_valid_lines(
    lines: DataFrame, together: Sequence[str] = STATION_PULL_KEY
) -> DataFrame:
    """Return the data lines of pulls that have no errors.

    Pass `together=RESPONSE_KEY` to validate each response independently of the other feed.
    """
    is_valid = count("fault").over(Window.partitionBy(*together)) == 0
    flagged = lines.withColumn("_keep", is_valid & col("line_no").isNotNull())
    return flagged.filter("_keep").drop("_keep", "fault", "line", "header")


def match_pulls(
    lines: DataFrame, weather_columns: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Return one row per pull with its `matches`, line counts and `rejects`.

    A match is a timestamp present in both feeds, with the lines from each. Counts and matches are
    only valid if there are no rejects. The join of the two feeds is written as two aggregations to
    preserve the partitioning by pull and defer the fan-out on duplicate timestamps.
    """
    weather_count = col("_met")
    wave_count = col("_wave")
    is_weather, is_wave = (
        (col("feed") == feed) & isnotnull("line_no") for feed in FEEDS
    )
    weather_record = when(is_weather, struct("line_no", *weather_columns, "line"))
    wave_record = when(is_wave, struct("line_no", *WAVE_COLUMNS, "wtmp", "line"))
    header_filters = {"weather_names": is_weather, "wave_names": is_wave}
    by_timestamp = lines.groupBy(*STATION_PULL_KEY, "timestamp").agg(
        collect_list(weather_record).alias("weather"),
        collect_list(wave_record).alias("waves"),
        *(
            F.max(when(is_feed, col("header"))).alias(name)
            for name, is_feed in header_filters.items()
        ),
        count_if(is_weather).alias("_met"),
        count_if(is_wave).alias("_wave"),
        *(F.min(_encode_error(feed)).alias(feed) for feed in FEEDS),
    )
    match = when(
        weather_count * wave_count > 0, struct("timestamp", "weather", "waves")
    )
    return by_timestamp.groupBy(*STATION_PULL_KEY).agg(
        collect_list(match).alias("matches"),
        struct(*(F.max(name).alias(name) for name in header_filters)).alias("headers"),
        F.sum(weather_count).alias("met_rows"),
        F.sum(wave_count).alias("wave_rows"),
        F.sum(weather_count * wave_count).alias("merged_rows"),
        F.sum(when(wave_count == 0, weather_count).otherwise(0)).alias("met_unmatched"),
        F.sum(when(weather_count == 0, wave_count).otherwise(0)).alias(
            "wave_unmatched"
        ),
        array_compact(
            array(*(_decode_error(feed, F.min(feed)) for feed in FEEDS))
        ).alias("rejects"),
    )


def explode_matched_lines(pulls: DataFrame) -> DataFrame:
    """Explode valid pulls into one row per pair of `wave` and `weather` structs sharing a timestamp.

    `row_no` is ordered by wave line, then weather line. It equals the wave line number unless the
    weather feed has duplicate timestamps. `other_fields` holds fields without a dedicated column.
    """
    max_weather_matches = array_max(
        transform("matches", lambda match: size(match["weather"]))
    )
    row_no = (col("wave.line_no") - 1) * col("_stride") + col("_partner") + 1
    other_fields = transform("_others", _parse_other_field).alias("other_fields")
    pairs = (
        _filter_valid_pulls(pulls)
        .withColumns(
            {"_stride": max_weather_matches, "_others": _other_field_positions()}
        )
        .select(
            *STATION_PULL_KEY, "_stride", "_others", explode("matches").alias("_match")
        )
        .withColumn("wave", explode("_match.waves"))
        .select(
            "*", posexplode(sort_array("_match.weather")).alias("_partner", "weather")
        )
    )
    return pairs.select(
        *STATION_PULL_KEY,
        row_no.alias("row_no"),
        "_match.timestamp",
        "wave",
        "weather",
        other_fields,
    )


def build_snapshot_rows(pulls: DataFrame) -> DataFrame:
    """Return the merged observations of valid pulls.

    The wave feed takes precedence for shared fields, even when its value is null. Its water
    temperature, if present, is stored separately as `wtmp_dup`.
    """
    return explode_matched_lines(pulls).select(
        *STATION_PULL_KEY,
        "row_no",
        "timestamp",
        *(f"weather.{name}" for name in WEATHER_COLUMNS),
        *(f"wave.{name}" for name in WAVE_COLUMNS),
        col("wave.wtmp").alias("wtmp_dup"),
        pull_stamp(col("pulled_at")).alias("pull_stamp"),
        "other_fields",
    )


def get_line_counts(pulls: DataFrame) -> DataFrame:
    """Return the per-feed, merged and unmatched line counts for each valid pull."""
    return _filter_valid_pulls(pulls).drop("matches", "headers", "rejects")


def get_rejected_responses(pulls: DataFrame) -> DataFrame:
    """Return invalid or missing responses with the most severe `reason` and its first `line_no`."""
    return pulls.select(*STATION_PULL_KEY, inline("rejects"))


def _filter_valid_pulls(pulls: DataFrame) -> DataFrame:
    return pulls.filter(size("rejects") == 0)


def _other_field_positions() -> Column:
    """Return the header positions of other fields. Colliding wave field names get a `_dup` suffix."""
    weather_names = col("headers.weather_names")
    wave_names = col("headers.wave_names")
    retained_weather_names = array_except(
        weather_names, lit(TIME_FIELDS + SHARED_FIELDS)
    )
    resolved_wave_names = transform(
        wave_names,
        lambda name: when(
            array_contains(retained_weather_names, name), concat(name, lit("_dup"))
        ).otherwise(name),
    )

    def get_positions(
        names: Column, feed_fields: Sequence[str], is_wave: bool
    ) -> Column:
        def to_position(name: Column, index: Column) -> Column:
            return struct(
                name.alias("field_name"),
                index.alias("at"),
                lit(is_wave).alias("is_wave"),
            )

        known_fields = TIME_FIELDS + [
            name for name in feed_fields if name in MEASURE_FIELDS
        ]
        return F.filter(
            transform(names, to_position),
            lambda field: ~field["field_name"].isin(known_fields),
        )

    return concat(
        get_positions(weather_names, WEATHER_FIELDS, False),
        get_positions(resolved_wave_names, WAVE_FIELDS, True),
    )


def _parse_other_field(place: Column) -> Column:
    line = when(place["is_wave"], col("wave.line")).otherwise(col("weather.line"))

    def parse_token(token: Column) -> Column:
        is_number = token.rlike(_SCIENTIFIC_PATTERN)
        return struct(
            place["field_name"].alias("field_name"),
            when(is_number, token.cast("double")).alias("number_value"),
            when(~is_number, null_tokens(token)).alias("text_value"),
        )

    # Bind the token to a lambda argument so it is extracted from the line only once.
    return transform(array(get(_tokenize(line), place["at"])), parse_token)[0]


def _encode_error(feed: str) -> Column:
    """Encode the error and line number as one integer whose minimum is the error to report.

    Taking the minimum of a struct is equivalent, but forces a sort-based aggregation of all lines.
    """
    severity_rank = array_position(
        lit(ERROR_REASONS), when(col("feed") == feed, col("fault"))
    )
    return shiftleft(severity_rank, 32) + coalesce("line_no", lit(0))


def _decode_error(feed: str, code: Column) -> Column:
    reason = element_at(lit(ERROR_REASONS), shiftright(code, 32).cast("int")).alias(
        "reason"
    )
    line_no = nullif(code % 2**32, lit(0)).alias("line_no")
    return when(code.isNotNull(), struct(lit(feed).alias("feed"), reason, line_no))


def _strip_leading_whitespace(body: Column) -> Column:
    return regexp_replace(body, r"\A[ \t\r\n]+", "")


def _normalize_whitespace(text: Column) -> Column:
    return replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))


def _tokenize(line: Column) -> Column:
    return array_remove(split(line, " "), "")


def _split_data_lines(body: Column) -> Column:
    lines = split(_normalize_whitespace(_strip_leading_whitespace(body)), "\n")
    return F.filter(lines, lambda line, index: (index >= 2) & (ltrim(line) != ""))


def _header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in the header, or -1 if it is absent."""
    return transform(
        lit(list(names)), lambda n: (array_position(header, n) - 1).cast("int")
    )


def _response_error(header: Column) -> Column:
    has_text = col("body").rlike(r"[^ \t\r\n]")
    has_duplicate_names = size(array_distinct(header)) < size(header)
    return (
        when(~col("received"), "absent")
        .when(~col("http_status").eqNullSafe(200), "http_error")
        .when(~has_text.eqNullSafe(True), "empty_body")
        .when(~has_time_fields(header) | has_duplicate_names, "bad_header")
    )


def _parse_number(token: Column) -> Column:
    """Parse a decimal token. Return null if absent or a missing-value marker, and NaN if malformed."""
    # Signs, decimal points and digits sort before letters, so most tokens skip one of the checks.
    is_decimal = (token < "A") & token.rlike(_DECIMAL_PATTERN)
    return when(is_decimal, token.cast("double")).when(
        ~token.isin(*MISSING_TOKENS), _MALFORMED
    )

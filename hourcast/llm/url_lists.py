"""Classify web captures against the blocklists and allowlists in effect at fetch time.

A rule matches a host and its subdomains, optionally restricted to a path and its subpaths. Each rule's dated
entries are converted to validity intervals, and an as-of join finds the interval containing each fetch time.
This runs as an equi-join on the rule and a time bucket sized to roughly the interval length, so each capture
is compared with only a few intervals per rule, however long the rule's history is.

Rules and capture URLs are normalized before matching: percent-encoding is decoded, dot segments are resolved,
and the scheme, userinfo, port and query are stripped, along with the tabs and line breaks that browsers ignore.
The Unicode and Punycode forms of a host are treated as distinct, so lists should include both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    collate,
    concat,
    date_part,
    hour,
    instr,
    lit,
    lower,
    minute,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    translate,
    unix_date,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from hourcast.frames import aggregate, derive, select_columns, unused_name
from hourcast.llm.columns import named, with_struct_fields
from hourcast.operators.joins import lookup
from hourcast.sources.scratch import materialize

# Valid entry actions, in ascending order of precedence for entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and userinfo, followed by the host, an optional port and the path.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

# Dot characters that separate hostname labels (RFC 3490).
_DOT_PATTERN = "[.\u3002\uff0e\uff61]"

# In a timestamp string, any suffix after the minutes or seconds is a time zone.
_TIMEZONE_PATTERN = r":\d+(?:\.\d*)?\s*[A-Za-z+-]"

# Times are microseconds since about 72,000 BC to keep them non-negative. Time buckets span 16**level microseconds.
_EPOCH = 2**61
_FOREVER = 2**62
_HOUR = 3_600_000_000
_SHAPE_COLUMNS = ["n_labels", "n_segments", "level"]
_RULE_KEYS = ["list_name", "rule"]


def _to_epoch(df: DataFrame, col_name: str) -> Column:
    """Convert a date or timestamp to offset epoch microseconds. Naive values are UTC in any session time zone."""
    time_col = named(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(time_col) + _EPOCH
    naive_ts = time_col.try_cast("timestamp_ntz")
    minutes = (
        unix_date(naive_ts.cast("date")).cast("bigint") * 24 + hour(naive_ts)
    ) * 60 + minute(naive_ts)
    micros = minutes * 60_000_000 + (
        date_part(lit("second"), naive_ts) * 1_000_000
    ).cast("bigint")
    if isinstance(data_type, StringType):
        micros = when(
            time_col.rlike(_TIMEZONE_PATTERN),
            unix_micros(time_col.try_cast("timestamp_ltz")),
        ).otherwise(micros)
    return micros + _EPOCH


def _percent_decode(component: Column) -> Column:
    """Percent-decode a URL component, preserving encoded slashes (not separators) and invalid escapes."""
    for pattern, replacement in (
        ("%(?![0-9A-Fa-f]{2})", "%25"),
        ("%2[Ff]", "%252F"),
        (r"\+", "%2B"),
    ):
        component = regexp_replace(component, pattern, replacement)
    return url_decode(component)


def _resolve_path_segment(trail: Column, segment: Column) -> Column:
    """Apply one path segment to ``trail``, an accumulator of slash-terminated segments in reverse order."""
    parent = substr(trail, instr(trail, "/") + 1)
    child = concat(segment, lit("/"), trail)
    return (
        when(segment == "..", parent)
        .when(segment.isin("", "."), trail)
        .otherwise(child)
    )


def _parse_url(url: Column) -> dict[str, Column]:
    """Parse a URL into lowercase hostname labels and normalized path segments."""
    cleaned_url = translate(url, "\\\t\n\r", "/")
    host, path = (
        _percent_decode(regexp_extract(cleaned_url, _URL_PATTERN, group))
        for group in (1, 2)
    )
    labels = split(
        collate(lower(collate(host, "UNICODE")), "UTF8_BINARY"), _DOT_PATTERN
    )
    reversed_path = F.aggregate(split(path, "/"), lit(""), _resolve_path_segment)
    return {
        "labels": array_remove(labels, ""),
        "segments": reverse(array_remove(split(reversed_path, "/"), "")),
    }


def _rule_expression(n_labels: str, n_segments: str) -> str:
    host = f"array_join(slice(labels, -{n_labels}, {n_labels}), '.')"
    return f"concat_ws('/', {host}, slice(segments, 1, {n_segments}))"


def _build_intervals(entries_df: DataFrame) -> DataFrame:
    expiry = (
        _to_epoch(entries_df, "expires_at")
        if "expires_at" in entries_df.columns
        else lit(None)
    )
    time_cols = {
        "start": _to_epoch(entries_df, "dated_at"),
        "expiry": coalesce(expiry, lit(_FOREVER)),
    }
    rank = array_position(lit(list(ACTIONS)), col("action"))
    columns = {**_parse_url(col("rule")), **time_cols, "rank": rank}
    parsed_df = entries_df.select(
        "list_name", "action", *(column.alias(name) for name, column in columns.items())
    )
    valid_df = parsed_df.filter("size(labels) > 0 AND start IS NOT NULL AND rank > 0")
    valid_df = derive(valid_df, n_labels="size(labels)", n_segments="size(segments)")
    valid_df = derive(
        valid_df,
        rule=_rule_expression("n_labels", "n_segments"),
        hour=f"start div {_HOUR}",
    )
    dedup_keys = [*_RULE_KEYS, "n_labels", "n_segments", "hour", "start"]
    changes_df = materialize(
        aggregate(valid_df, dedup_keys, said="max(struct(rank, expiry, action))")
    )

    # Find the next change within each hour, then across hours, so no single task gets a rule's full history.
    partition_keys = ", ".join(_RULE_KEYS)
    intra_hour_df = derive(
        changes_df,
        next=f"lead(start) OVER (PARTITION BY {partition_keys}, hour ORDER BY start)",
    )
    hourly_df = aggregate(
        changes_df,
        dedup_keys[:-1],
        first="min(start)",
        start="max(start)",
        said="max_by(said, start)",
    )
    cross_hour_df = derive(
        hourly_df,
        next=f"lead(first) OVER (PARTITION BY {partition_keys} ORDER BY hour)",
    ).drop("first")
    intervals_df = derive(
        intra_hour_df.filter("next IS NOT NULL").unionByName(cross_hour_df),
        end="least(next, said.expiry)",
    )
    active_df = intervals_df.filter("said.action != 'remove' AND start < end")
    return select_columns(
        active_df,
        *_RULE_KEYS,
        "n_labels",
        "n_segments",
        "start",
        "end",
        action="said.action",
    )


def _epoch_to_timestamp(epoch_expr: str) -> str:
    micros = f"nullif({epoch_expr}, {_FOREVER}) - {_EPOCH}"
    return (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({micros}) * INTERVAL '0.000001' SECOND"
    )


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build ``(list_name, rule, action, valid_from, valid_to)`` from ``(list_name, rule, action, dated_at)``.

    A ``block`` or ``allow`` is valid from its date until the same list's next entry for the rule or its optional
    ``expires_at``, whichever is first. ``valid_to`` is exclusive, and null for open-ended intervals. Times are UTC.
    Entries are deduplicated, and those missing a host, a date or one of the ``ACTIONS`` are dropped.
    """
    return select_columns(
        _build_intervals(entries_df),
        *_RULE_KEYS,
        "action",
        valid_from=_epoch_to_timestamp("start"),
        valid_to=_epoch_to_timestamp("end"),
    )


def classify_captures(
    captures_df: DataFrame,
    entries_df: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``verdict``, ``kept``, and the ``list_name``, ``rule`` and ``listed_since`` of the best-matching entry.

    Entries active at fetch time are ranked by longest host, then longest path, then ``block`` over ``allow``,
    then most recent. The verdict is the top-ranked entry's action, or ``unlisted`` if nothing matches. Captures
    missing a host or fetch time cannot be checked and are ``invalid``. ``kept`` is false for invalid and blocked
    captures. See :func:`validity_intervals` for the entry schema.
    """
    with_level_df = derive(
        _build_intervals(entries_df), level="least(length(hex(end - start)), 15)"
    )
    bucket_expr = "explode(sequence(shiftright(start, 4 * level), shiftright(end - 1, 4 * level)))"
    intervals_df = materialize(derive(with_level_df, cell=bucket_expr))

    # Generate join keys only for the host depths, path depths and bucket sizes that occur in the lists.
    shapes = ", ".join(
        f"array{tuple(shape)}"
        for shape in intervals_df.select(*_SHAPE_COLUMNS).distinct().collect()
    )
    key_col = unused_name("visit")
    match_col = unused_name("decided")
    key_fields = {
        **_parse_url(named(url_col)),
        "at": _to_epoch(captures_df, fetched_at_col),
    }
    keyed_df = captures_df.withColumn(
        key_col, struct(*(column.alias(name) for name, column in key_fields.items()))
    )
    candidates_df = select_columns(
        keyed_df,
        key_col,
        f"{key_col}.*",
        shape=f"explode(CAST(array({shapes}) AS array<array<int>>))",
    )
    candidates_df = candidates_df.filter(
        "shape[0] <= size(labels) AND shape[1] <= size(segments) AND at IS NOT NULL"
    )
    probe_df = select_columns(
        candidates_df,
        key_col,
        "at",
        rule=_rule_expression("shape[0]", "shape[1]"),
        level="shape[2]",
        cell="shiftright(at, 4 * shape[2])",
    )
    matches_df = lookup(
        probe_df, intervals_df, ["rule", "level", "cell"], "inner"
    ).filter("start <= at AND at < end")
    best_match_expr = (
        "max(struct(n_labels, n_segments, action, start, list_name, rule))"
    )
    joined_df = lookup(
        keyed_df,
        materialize(aggregate(matches_df, [key_col], **{match_col: best_match_expr})),
        [key_col],
    )

    is_valid = f"size({key_col}.labels) > 0 AND {key_col}.at IS NOT NULL"
    verdict = f"if({is_valid}, coalesce({match_col}.action, 'unlisted'), 'invalid')"
    output_exprs = {
        "verdict": verdict,
        "kept": f"{verdict} IN ('allow', 'unlisted')",
        "list_name": f"{match_col}.list_name",
        "rule": f"{match_col}.rule",
        "listed_since": _epoch_to_timestamp(f"{match_col}.start"),
    }
    fields = struct(*(F.expr(expr).alias(name) for name, expr in output_exprs.items()))
    return with_struct_fields(joined_df, fields).drop(key_col, match_col)

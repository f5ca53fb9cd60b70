"""Point-in-time filtering of captures against URL lists, as of each page's fetch time.

A list is a changelog of timestamped entries with these columns:

- ``pattern``: a host, which also matches its subdomains, and an optional path, which also matches its subpaths.
- ``action``: ``block`` or ``allow``; any other value, such as ``remove``, removes the pattern from the list.
- ``effective_at``: when the entry takes effect. It applies until the pattern's next entry.
- ``expires_at``: when the entry expires, or null.

URLs and patterns are normalized before matching, so a block also applies to equivalent URLs:
percent escapes are decoded, backslashes become slashes, and ``.`` and ``..`` path segments are resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    call_function,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from tallyhouse.llm.text import bind
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.sources.scratch import materialize

_CAPTURE_COLUMNS = ("page_id", "url", "fetched_at")
_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build non-overlapping ``pattern, action, valid_from, valid_to`` intervals for each pattern.

    ``valid_to`` is exclusive, and null if open-ended. The scheme, port and trailing slash are stripped from
    patterns, and hosts are lowercased. Entries without a host or effective date are ignored. For entries with
    the same pattern and timestamp, precedence is block, allow, then removal, with ties going to the later expiry.
    """
    precedence = (
        "struct(action <=> 'block', action <=> 'allow', expires_at IS NULL, expires_at)"
    )
    host, path = _parse_host_and_path(col("pattern"))
    changes = (
        entries.where((host != "") & col("effective_at").isNotNull())
        .groupBy(
            concat_ws("/", host, path).alias("pattern"),
            col("effective_at").alias("valid_from"),
        )
        .agg(expr(f"max_by(struct(action, expires_at), {precedence}) AS entry"))
    )
    superseded_at = "lead(valid_from) OVER (PARTITION BY pattern ORDER BY valid_from)"
    intervals = changes.selectExpr(
        "pattern",
        "entry.action",
        "valid_from",
        f"least({superseded_at}, entry.expires_at) AS valid_to",
    )
    return intervals.where(
        "action IN ('block', 'allow') AND coalesce(valid_to > valid_from, true)"
    )


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, period_days: int = 30
) -> DataFrame:
    """Evaluate each capture (``page_id, url, fetched_at``) against the entries active at its fetch time.

    The most specific active pattern takes precedence: longest host first, then longest path.
    Captures with no matching pattern, a null or unparseable URL, or a null fetch time are kept.
    Captures are deduplicated, other columns are ignored, and either input may be empty.

    Args:
        period_days: Bin size for the range join. A capture joins only the intervals that overlap its bin,
            so a long change history does not cause join fan-out on a heavily crawled host.

    Returns:
        ``page_id, url, fetched_at``, the matched ``pattern, action, valid_from`` or nulls, and ``kept``.
    """

    def period_sql(timestamp_col: str) -> str:
        return f"floor(unix_date(date({timestamp_col})) / {period_days})"

    intervals = materialize(build_validity_intervals(entries))
    parts = split("pattern", "/")
    label_count = size(split(parts[0], r"\."))
    segment_count = size(parts) - 1
    max_host_labels, max_segments = intervals.agg(
        F.max(label_count), F.max(segment_count)
    ).first()
    candidate_patterns = posexplode_outer(
        _covering_patterns(col("url"), max_host_labels or 1, max_segments or 0)
    )
    probes = captures.select(
        *_CAPTURE_COLUMNS, candidate_patterns.alias("specificity", "probe")
    )
    probes = probes.withColumn("period", expr(period_sql("fetched_at")))

    overlap_condition = f"period BETWEEN {period_sql('valid_from')} AND coalesce({period_sql('valid_to')}, period)"
    active_intervals = (
        probes.select("probe", "period")
        .distinct()
        .join(intervals, expr(f"probe = pattern AND {overlap_condition}"))
    )
    active_intervals = materialize(
        active_intervals.selectExpr(*intervals.columns, "period AS active_period")
    )
    as_of_condition = (
        "fetched_at >= valid_from AND coalesce(fetched_at < valid_to, true)"
    )
    return (
        probes.join(
            active_intervals,
            expr(f"probe = pattern AND period = active_period AND {as_of_condition}"),
            "left",
        )
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(
            expr(
                "max_by(struct(pattern, action, valid_from), if(action IS NULL, -1, specificity)) AS entry"
            )
        )
        .selectExpr(
            *_CAPTURE_COLUMNS,
            "entry.*",
            "entry.action IS DISTINCT FROM 'block' AS kept",
        )
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures blocked by ``evaluate_captures``, preserving all columns and duplicate rows."""
    blocked = (
        evaluate_captures(captures, entries).where("NOT kept").select(*_CAPTURE_COLUMNS)
    )
    rows = captures.select(*_CAPTURE_COLUMNS, struct("*").alias("row"))
    return join_null_safe(
        rows, broadcast_if_small(blocked), _CAPTURE_COLUMNS, "anti"
    ).select("row.*")


def _parse_host_and_path(
    url: Column, max_segments: int | None = None
) -> tuple[Column, Column]:
    """Return the lowercase host and up to ``max_segments`` leading segments of the normalized path."""
    stripped_url = regexp_replace(
        replace(url, lit("\\"), lit("/")), _SCHEME_AND_USER, ""
    )
    host = btrim(
        lower(
            _percent_decode(
                regexp_extract(stripped_url, r"^(\[[^\]]*\]|[^/?#:\s]*)", 1)
            )
        ),
        lit("."),
    )
    segments = split(
        _percent_decode(regexp_extract(stripped_url, r"^[^/?#]*/([^?#\s]*)", 1)), "/"
    )
    return host, _resolve_dot_segments(
        F.filter(segments, lambda segment: ~segment.isin("", ".")), max_segments
    )


def _percent_decode(component: Column) -> Column:
    """Decode percent escapes in a URL component, leaving plus signs and malformed escapes unchanged."""
    return url_decode(
        replace(
            regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25"),
            lit("+"),
            lit("%2B"),
        )
    )


def _resolve_dot_segments(segments: Column, max_segments: int | None) -> Column:
    """Resolve ``..`` path segments. Segments beyond ``max_segments`` are only counted, to keep long paths cheap."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        depth = greatest(acc["depth"] + when(segment == "..", -1).otherwise(1), lit(0))
        prefix = F.slice(
            concat(acc["leading"], array(segment)), 1, least(depth, lit(max_segments))
        )
        return struct(depth.alias("depth"), prefix.alias("leading"))

    initial_state = struct(
        lit(0).alias("depth"), array().cast("array<string>").alias("leading")
    )
    return aggregate(segments, initial_state, apply_segment)["leading"]


def _covering_patterns(url: Column, max_host_labels: int, max_segments: int) -> Column:
    """Return all patterns matching ``url`` within the host and path depth limits, from least to most specific."""

    def build_patterns(host: Column, path: Column) -> Column:
        label_counts = sequence(
            lit(1), least(size(split(host, r"\.")), lit(max_host_labels))
        )
        depths = sequence(lit(0), size(path))

        def build_domain_patterns(label_count: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -label_count)
            return transform(
                depths, lambda depth: concat_ws("/", domain, F.slice(path, 1, depth))
            )

        return when(host != "", flatten(transform(label_counts, build_domain_patterns)))

    url_host, url_path = _parse_host_and_path(url, max_segments)
    return bind(
        url_host, lambda host: bind(url_path, lambda path: build_patterns(host, path))
    )

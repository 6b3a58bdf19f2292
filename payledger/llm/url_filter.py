"""Filter URLs using explicit rules and path templates learnt from labelled pages.

Each host's paths form a tree that is generalised top-down. Numbers and identifiers are replaced
with placeholders. Sibling branches merge into `*` if they are rare or their bad-page rate does not
differ significantly from their parent's. The rest merge with siblings that have a similar rate.
Merging branches also merges their subtrees, which pools the label counts at deeper levels.

A template's purity is its bad-page rate, smoothed towards the purity of its parent template.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from payledger.llm.frames import (
    ascii_lower,
    extend_from_lookup,
    fingerprint,
    materialise,
)
from payledger.operators.joins import lookup_join, union_by_name
from payledger.sources.scratch import materialize, write_scratch

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
)
NUMBER_PATTERN = "[0-9]+"
WILDCARD, ANY_DEPTH, END = "*", "**", ""

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NODE_KEY = ["host", "template"]


class UrlRule(NamedTuple):
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and blocking templates.

    A segment seen in fewer than `min_urls` URLs becomes a wildcard. A branch differs significantly
    from its parent if their bad-page rates are more than `z_score` standard errors apart. Such
    siblings are merged by rate into `bands` equal-width buckets. Smoothing adds `prior_weight`
    pseudo-observations at the parent's purity. Segments beyond `max_depth` are collapsed into one.
    """

    min_purity: float = 0.7
    min_urls: int = 5
    z_score: float = 3.0
    bands: int = 5
    prior_weight: float = 5.0
    max_depth: int = 6


def url_host() -> Column:
    """Extract the lowercased host of `url`, between the first `://` and the next `/`, `?` or `#`."""
    return ascii_lower(
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def url_path() -> Column:
    """Extract the path of `url`, excluding the query string and fragment."""
    return regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, 2)


def _path_segments(max_depth: int) -> Column:
    """Return up to `max_depth` normalized segments, then `ANY_DEPTH` if truncated or else `END`."""
    normalized = regexp_replace(
        regexp_replace(url_path(), IDENTIFIER_PATTERN, "{id}"), NUMBER_PATTERN, "{n}"
    )
    segments = array_remove(split(normalized, "/"), "")
    terminator = when(size(segments) > max_depth, ANY_DEPTH).otherwise(END)
    return array_append(F.slice(segments, 1, max_depth), terminator)


def _path_key(host: Column, segments: Column) -> Column:
    return fingerprint(concat_ws("/", host, segments))


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _smoothed_bad_rate(prefix: str, prior: Column, settings: TreeSettings) -> Column:
    weight = settings.prior_weight
    return (col(f"{prefix}bad") + weight * prior) / (col(f"{prefix}labelled") + weight)


def _merge_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each `segment` under a node to its merged `child` template and that child's purity."""
    by_branch = paths.groupBy(*_NODE_KEY, "segment")
    branches = materialize(
        by_branch.agg(F.max("purity").alias("purity"), *_sum_counts())
    )
    parents = branches.groupBy(*_NODE_KEY).agg(*_sum_counts("parent_"))

    labelled, bad = col("labelled"), col("bad")
    parent_rate = try_divide("parent_bad", "parent_labelled")
    standard_error = sqrt(labelled * parent_rate * (1 - parent_rate))
    is_significant = (
        F.abs(bad - labelled * parent_rate) > settings.z_score * standard_error
    )
    bucket = least(
        floor(try_divide(bad * settings.bands, labelled)), lit(settings.bands - 1)
    )
    merge_group = (
        when(col("segment").isin(END, ANY_DEPTH), col("segment"))
        .when(
            (col("urls") >= settings.min_urls) & is_significant, bucket.cast("string")
        )
        .otherwise(WILDCARD)
    )
    classified = materialize(
        lookup_join(branches, parents, _NODE_KEY).withColumn("kind", merge_group)
    )

    child_name = (
        when(col("kind").isin(END, ANY_DEPTH), col("kind"))
        .when(
            (count("*") == 1) & (F.sum("urls") >= settings.min_urls), F.min("segment")
        )
        .when(col("kind") == WILDCARD, WILDCARD)
        .otherwise(concat(lit("{"), F.min("segment"), lit(",...}")))
    )
    children = classified.groupBy(*_NODE_KEY, "kind").agg(
        child_name.alias("name"), *_sum_counts("child_")
    )
    # A child with all of its parent's labels inherits its purity, to avoid double-counting them.
    purity = when(
        col("child_labelled") == col("parent_labelled"), col("purity")
    ).otherwise(_smoothed_bad_rate("child_", col("purity"), settings))
    child_template = concat_ws("/", "template", nullif("name", lit(END)))
    return lookup_join(classified, children, [*_NODE_KEY, "kind"]).select(
        *_NODE_KEY,
        "segment",
        child_template.alias("child"),
        purity.alias("child_purity"),
    )


def _learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings
) -> DataFrame:
    """Learn the `template` and `purity` for each host and path `key`, one tree level per pass."""
    normalized = pages.select(
        url_host().alias("host"),
        _path_segments(settings.max_depth).alias("segments"),
        is_bad.alias("x"),
    )
    path_counts = write_scratch(
        normalized.groupBy("host", "segments").agg(
            count("*").alias("urls"),
            count("x").alias("labelled"),
            count_if("x").alias("bad"),
        ),
        levels=F.max(size("segments")),
        bad_share=try_divide(F.sum("bad"), F.sum("labelled")),
    )
    # Cap the prior so that a high global bad-page rate alone cannot block a host.
    prior = lit(min(path_counts.measures["bad_share"] or 0.0, settings.min_purity / 2))
    host_counts = path_counts.rows.groupBy("host").agg(*_sum_counts("host_"))
    roots = host_counts.select(
        "host",
        col("host").alias("template"),
        _smoothed_bad_rate("host_", prior, settings).alias("purity"),
    )
    paths = lookup_join(path_counts.rows, roots, "host")
    completed_paths = []
    for level in range(path_counts.measures["levels"] or 1):
        paths = paths.withColumn("segment", col("segments")[level])
        with_children = lookup_join(
            paths, _merge_branches(paths, settings), [*_NODE_KEY, "segment"]
        )
        paths = materialize(
            with_children.selectExpr(
                "host",
                "segments",
                *_COUNT_COLUMNS,
                "child AS template",
                "child_purity AS purity",
            )
        )
        completed_paths.append(paths.filter(size("segments") == level + 1))
        paths = paths.filter(size("segments") > level + 1)
    key = _path_key(col("host"), col("segments")).alias("key")
    return union_by_name(*completed_paths).select(key, "template", "purity")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching the `host` and `path` columns."""

    def precedence(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    dotted_host = concat(lit("."), "host")
    match_exprs = []
    for rule in sorted(rules, key=precedence, reverse=True):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {rule.verdict!r}"
            )
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        outcome = struct(lit(rule.host + rule.path), lit(rule.verdict))
        match_exprs.append(when(is_match, outcome))
    return coalesce(*match_exprs, lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings | None = None,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `template`, `purity`, `rule` and `verdict`.

    `is_bad` is the page label, null for unlabelled pages. The longest matching rule determines the
    verdict, with ties going to the longer host and then to block rules. If no rule matches, a URL
    is blocked when its template's purity is at least `min_purity`, regardless of its own label.

    - URLs that are null or lack `://` get an empty host and path and are classified as one group.
    - Rules match against the full, untruncated path. With no labels, only rules can block a URL.
    - All rows are counted, including duplicates. Empty input produces empty output.
    - Other columns are preserved unless their names collide with an output column.
    """
    settings = settings or TreeSettings()
    templates = materialise(
        pages.sparkSession, lambda: _learn_templates(pages, is_bad, settings)
    ).rows

    def build_output_columns(match: Column) -> dict[str, Column]:
        url_parts = {"host": url_host(), "path": url_path()}
        return url_parts | {name: match[name] for name in ("template", "purity")}

    key = _path_key(url_host(), _path_segments(settings.max_depth))
    rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return extend_from_lookup(pages, key, templates, build_output_columns).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], template_verdict)}
    )

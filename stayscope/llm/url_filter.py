"""URL filtering based on explicit rules and a learned per-host tree of path templates.

The tree is built one path segment at a time, for all hosts at once. Numbers and hexadecimal ids are
replaced with wildcards up front; segments that are rare under their parent become the wildcard ``*``.
Sibling branches whose labels do not differ significantly are merged along with their subtrees, as in
``{ads|promo}``. A template is blocked if its smoothed bad-label rate reaches a threshold.

Pages are first aggregated to counts per path shape, and siblings to one group per bad-label rate.
Only these groups are collected for each node: fewer than a million for a billion labels. This
tolerates skew, so one host may hold any fraction of the pages, in any number of sections.
"""

import heapq
import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.frames import salted_join, checkpoint_and_release, temp_column_name

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Patterns for the variable parts of a path, mapped to the wildcards that replace them.
_VARIABLE_PARTS = {r"(?i)\b[0-9a-f]{8}[0-9a-f-]{8,}\b": "{id}", r"[0-9]+": "{n}"}
_COUNT_COLUMNS = ("pages", "bad", "labelled")
_NODE_KEY = ("host", "template")
# The template is stored on every page row, so larger branches are abbreviated, e.g. ``{ads|+99 more}``.
_MAX_LISTED_SEGMENTS = 64


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A segment becomes a wildcard unless at least ``least_pages`` pages use it under its parent.
    ``depth`` caps the number of segments; the last one holds the remainder of the path.
    Branches are not merged above ``chi_square``, by default the 1% significance level. Purity is the bad-label rate
    smoothed with ``prior_labels`` pseudo-labels at rate ``prior_purity``; ``block_purity`` is the blocking threshold.
    """

    least_pages: int = 5
    depth: int = 6
    chi_square: float = 6.63
    prior_labels: float = 2.0
    prior_purity: float = 0.5
    block_purity: float = 0.8


class Branch(NamedTuple):
    """A group of merged sibling segments and their label counts."""

    segments: tuple[str, ...]
    bad: int
    labelled: int

    def distance(self, other: "Branch") -> float:
        """Return the chi-square statistic for the hypothesis that both branches have the same bad-label rate."""
        bad = self.bad + other.bad
        labelled = self.labelled + other.labelled
        denom = bad * (labelled - bad) * self.labelled * other.labelled
        return (
            labelled
            * (self.bad * other.labelled - other.bad * self.labelled) ** 2
            / denom
            if denom
            else 0.0
        )


def merge_similar_branches(branches: list[Branch], chi_square: float) -> list[Branch]:
    """Merge the two most similar branches until all differ. Unlabelled branches lack evidence and stay separate."""
    ordered = sorted(
        (b for b in branches if b.labelled),
        key=lambda b: (b.bad / b.labelled, b.segments),
    )
    # Adjacent branches merge into intervals. Each interval's label counts and end are keyed by its start index.
    counts = [branch._replace(segments=()) for branch in ordered]
    ends = {start: start + 1 for start in range(len(ordered))}
    start_by_end = {end: start for start, end in ends.items()}

    def make_heap_entry(left: int, right: int) -> tuple[float, int, int, int]:
        return counts[left].distance(counts[right]), left, right, ends[right]

    heap = sorted(make_heap_entry(left, right) for left, right in pairwise(ends))
    while heap and heap[0][0] <= chi_square:
        _, left, right, end = heapq.heappop(heap)
        if ends.get(left) != right or ends.get(right) != end:
            continue
        counts[left] = Branch(*(a + b for a, b in zip(counts[left], counts[right])))
        ends[left], start_by_end[end] = ends.pop(right), left
        if left:
            heapq.heappush(heap, make_heap_entry(start_by_end[left], left))
        if end in ends:
            heapq.heappush(heap, make_heap_entry(left, end))
    merged = [
        counts[start]._replace(
            segments=tuple(
                segment for branch in ordered[start:end] for segment in branch.segments
            )
        )
        for start, end in ends.items()
    ]
    return merged + [branch for branch in branches if not branch.labelled]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (after the first ``://``, ASCII lower-cased) and ``path`` (up to ``?`` or ``#``).

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule, e.g. ``example.org/en/``, matching ``host`` or a parent domain and a ``path`` prefix.

    ``rules`` maps each rule to its verdict. Block rules take precedence over allow rules of equal length.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    match_exprs = []
    for rule in sorted_rules:
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)
        match_exprs.append(F.when(is_match, rule))
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def _path_shape() -> Column:
    shape = F.coalesce("path", F.lit(""))
    for pattern, wildcard in _VARIABLE_PARTS.items():
        shape = F.regexp_replace(shape, pattern, wildcard)
    return shape


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _merge_siblings(siblings: DataFrame, chi_square: float) -> DataFrame:
    """Return the merged branch's ``first`` segment and ``size`` for each node and bad-label rate (``share``).

    Siblings with the same rate have distance 0 and merge first, so pre-aggregating them does not change the result.
    """

    @F.pandas_udf("array<struct<share: double, first: string, size: bigint>>")
    def merge(nodes: pd.Series) -> pd.Series:
        def merge_node(groups: list[dict]) -> list[dict]:
            by_first = {row["first"]: row for row in groups}
            assignments = []
            branches = [
                Branch((row["first"],), int(row["bad"]), int(row["labelled"]))
                for row in groups
            ]
            for branch in merge_similar_branches(branches, chi_square):
                members = [by_first[first] for first in branch.segments]
                summary = {
                    "first": min(branch.segments),
                    "size": sum(int(row["size"]) for row in members),
                }
                assignments += [{"share": row["share"]} | summary for row in members]
            return assignments

        return nodes.map(merge_node)

    aggs = {
        "first": F.min("segment"),
        "size": F.count("*"),
        "bad": F.sum("bad"),
        "labelled": F.sum("labelled"),
    }
    return (
        siblings.where("labelled > 0")
        .groupBy(*_NODE_KEY, "share")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .groupBy(*_NODE_KEY)
        .agg(F.collect_list(F.struct("share", *aggs)).alias("classes"))
        .select(*_NODE_KEY, F.inline(merge("classes")))
    )


def _branch_names(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``branch`` name for each node and ``segment`` that meets the minimum page count."""
    siblings = _sum_counts(shapes, *_NODE_KEY, "segment").where(
        F.col("pages") >= settings.least_pages
    )
    siblings = checkpoint_and_release(
        siblings.withColumn("share", F.try_divide("bad", "labelled"))
    )
    members = salted_join(
        siblings,
        _merge_siblings(siblings, settings.chi_square),
        [*_NODE_KEY, "share"],
        ["segment"],
    )

    is_long = F.col("size") > _MAX_LISTED_SEGMENTS
    branch_window = Window.partitionBy(
        *_NODE_KEY, F.when(~is_long, F.col("first")).otherwise(F.col("segment"))
    )
    joined_segments = F.array_join(
        F.sort_array(F.collect_list("segment").over(branch_window)), "|"
    )
    name = (
        F.when(is_long, F.format_string("{%s|+%d more}", "first", F.col("size") - 1))
        .when(F.col("size") > 1, F.format_string("{%s}", joined_segments))
        .otherwise(F.col("segment"))
    )
    return members.select(*_NODE_KEY, "segment", name.alias("branch"))


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the branch name of the segment at ``level`` to each shape's ``template``."""
    shapes = shapes.withColumn("segment", F.col("segments")[level])
    with_branches = salted_join(
        shapes, _branch_names(shapes, settings), [*_NODE_KEY, "segment"], ["shape"]
    )
    template = F.concat_ws("/", "template", F.coalesce("branch", F.lit(WILDCARD)))
    return with_branches.withColumn("template", template).drop("segment", "branch")


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template`` and its ``purity`` for each ``host`` and path ``shape``.

    ``is_bad`` labels a page as bad or good, and is null for unlabelled pages.
    """
    shape_counts = pages.groupBy("host", _path_shape().alias("shape")).agg(
        F.count("*").alias("pages"),
        F.count_if(is_bad).alias("bad"),
        F.count(is_bad).alias("labelled"),
    )
    # A path starts with a slash, so segment 0 is empty and serves as the root template.
    active = shape_counts.withColumns(
        {"segments": F.split("shape", "/", settings.depth + 1), "template": F.lit("")}
    )
    active = checkpoint_and_release(active)
    finished = active.where(F.size("segments") == 1)
    for level in range(1, active.agg(F.max(F.size("segments"))).first()[0] or 0):
        active = checkpoint_and_release(
            _extend_templates(active.where(F.size("segments") > level), level, settings)
        )
        finished = finished.unionByName(active.where(F.size("segments") == level + 1))

    prior_bad = settings.prior_labels * settings.prior_purity
    purity = (F.col("bad") + prior_bad) / (F.col("labelled") + settings.prior_labels)
    templates = _sum_counts(finished, *_NODE_KEY).select(
        *_NODE_KEY, purity.alias("purity")
    )
    return salted_join(finished, templates, _NODE_KEY, ["shape"]).select(
        "host", "shape", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``. Rules override templates.

    The tree is trained on ``is_bad``, falling back to rule verdicts where it is omitted or null.
    An unlabelled template gets the prior purity, so it is allowed by default.

    A null or malformed URL has an empty host, path and template. Every row is classified, and duplicate
    rows are counted separately. Other columns, including their nulls, are preserved unless they share
    a name with an output column. Empty input returns no rows.
    """
    if invalid := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid))}"
        )
    label_col = temp_column_name()
    labelled = pages.withColumn(
        label_col, F.lit(None).cast("boolean") if is_bad is None else is_bad
    )
    with_rules = with_host_and_path(labelled).withColumn("rule", matching_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    blocked_by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block_rules))
    templates = learn_templates(
        with_rules, F.coalesce(label_col, blocked_by_rule), settings
    )

    with_rules = with_rules.drop(label_col, "template", "purity")
    rows = with_rules.select(
        "host", "url", _path_shape().alias("shape"), F.struct("*").alias("row")
    )
    salt_cols = ["url", "row.page_id"] if "page_id" in pages.columns else ["url"]
    scored = salted_join(rows, templates, ["host", "shape"], salt_cols).select(
        "row.*", "template", "purity"
    )
    is_blocked = F.coalesce(blocked_by_rule, F.col("purity") >= settings.block_purity)
    return scored.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
